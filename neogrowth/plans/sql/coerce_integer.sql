SELECT workbook, sheet_row, Iden_Codigo, Iden_Sede FROM sheet
