SELECT b.standard, e.Iden_Sexo AS sex, b.measure, b.Semana, b.band_min, b.band_max,
    count(*) AS points, count(DISTINCT b.Paciente_ID) AS patients
FROM bands_long b JOIN eligible e ON e.Paciente_ID = b.Paciente_ID
WHERE e.Iden_Sexo IN (1, 2)
GROUP BY 1, 2, 3, 4, 5, 6
