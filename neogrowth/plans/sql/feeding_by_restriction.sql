WITH flags_long AS (
    UNPIVOT patient_flags ON RCIU_Peso, RCIU_Talla, RCIU_PC, RCEU_Peso, RCEU_Talla, RCEU_PC
    INTO NAME flag VALUE value
),
vars_long AS (
    SELECT flag, value, 'edaddestete' AS variable, edaddestete AS x FROM flags_long
    UNION ALL SELECT flag, value, 'oxigenoalaentrada', oxigenoalaentrada FROM flags_long
    UNION ALL SELECT flag, value, 'pesodesteteoxigeno', pesodesteteoxigeno FROM flags_long
    UNION ALL SELECT flag, value, 'algoLM3meses', algoLM3meses FROM flags_long
    UNION ALL SELECT flag, value, 'algoLM6meses', algoLM6meses FROM flags_long
    UNION ALL SELECT flag, value, 'algoLM40sem', algoLM40sem FROM flags_long
    UNION ALL SELECT flag, value, 'LME40', LME40 FROM flags_long
    UNION ALL SELECT flag, value, 'LME3m', LME3m FROM flags_long
    UNION ALL SELECT flag, value, 'LME6m', LME6m FROM flags_long
)
SELECT flag, value, variable, count(*) AS patients, count(x) AS present, avg(x) AS mean
FROM vars_long GROUP BY 1, 2, 3
