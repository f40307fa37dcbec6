SELECT nullif(workbook, '#NULL!') AS workbook, sheet_row,
    nullif(Iden_Codigo, '#NULL!') AS Iden_Codigo, nullif(Iden_Sede, '#NULL!') AS Iden_Sede,
    nullif(edaddestete, '#NULL!') AS edaddestete, nullif(oxigenoalaentrada, '#NULL!') AS oxigenoalaentrada,
    nullif(pesodesteteoxigeno, '#NULL!') AS pesodesteteoxigeno, nullif(algoLM3meses, '#NULL!') AS algoLM3meses,
    nullif(algoLM6meses, '#NULL!') AS algoLM6meses, nullif(algoLM40sem, '#NULL!') AS algoLM40sem,
    nullif(LME40, '#NULL!') AS LME40, nullif(LME3m, '#NULL!') AS LME3m, nullif(LME6m, '#NULL!') AS LME6m
FROM feeding_sheet
