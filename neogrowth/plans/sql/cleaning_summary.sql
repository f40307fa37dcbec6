SELECT source_table, reason, column_name, count(*) AS dropped_rows, count(DISTINCT Paciente_ID) AS patients
FROM cleaning_audit GROUP BY 1, 2, 3
