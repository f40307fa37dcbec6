SELECT *, 'visit' AS source FROM visit_measurements
UNION ALL
SELECT *, 'birth' AS source FROM birth_rows
