SELECT s.Iden_Sede, s.Iden_Codigo, count(*) AS sheet_rows, list_sort(list_distinct(list(s.workbook))) AS workbooks,
    EXISTS (SELECT 1 FROM patients p WHERE p.Iden_Sede = s.Iden_Sede AND p.Iden_Codigo = s.Iden_Codigo) AS matched
FROM sheet s WHERE s.Iden_Sede IS NOT NULL AND s.Iden_Codigo IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
