SELECT x.Paciente_ID, x.AC_Num, x.AC_EG_Dias, 'AC_Peso' AS measure, x.std AS standard, x.value,
    CAST(CASE WHEN std = 'fenton' THEN CASE WHEN x.value < w.des_3Neg THEN 'outlier_neg' WHEN x.value < w.des_2Neg THEN 'des_3Neg' WHEN x.value < w.des_1Neg THEN 'des_2Neg' WHEN x.value < w.des_0 THEN 'des_1Neg' WHEN x.value < w.des_1 THEN 'des_0' WHEN x.value < w.des_2 THEN 'des_1' WHEN x.value < w.des_3 THEN 'des_2' ELSE NULL END ELSE CASE WHEN x.value < w.des_2Neg THEN 'outlier_neg' WHEN x.value < w.des_1Neg THEN 'des_2Neg' WHEN x.value < w.des_0 THEN 'des_1Neg' WHEN x.value < w.des_1 THEN 'des_0' WHEN x.value < w.des_2 THEN 'des_1' ELSE NULL END END AS VARCHAR) AS band_min,
    CAST(CASE WHEN std = 'fenton' THEN CASE WHEN x.value < w.des_3Neg THEN NULL WHEN x.value < w.des_2Neg THEN 'des_2Neg' WHEN x.value < w.des_1Neg THEN 'des_1Neg' WHEN x.value < w.des_0 THEN 'des_0' WHEN x.value < w.des_1 THEN 'des_1' WHEN x.value < w.des_2 THEN 'des_2' WHEN x.value < w.des_3 THEN 'des_3' ELSE 'outlier_pos' END ELSE CASE WHEN x.value < w.des_2Neg THEN NULL WHEN x.value < w.des_1Neg THEN 'des_1Neg' WHEN x.value < w.des_0 THEN 'des_0' WHEN x.value < w.des_1 THEN 'des_1' WHEN x.value < w.des_2 THEN 'des_2' ELSE 'outlier_pos' END END AS VARCHAR) AS band_max
FROM (
    SELECT c.Paciente_ID, c.AC_Num, c.AC_EG_Dias, e.Iden_Sexo AS sex, c.AC_Peso / 1000 AS value,
        CASE WHEN c.AC_EG_Dias <= 280 THEN 'fenton' ELSE 'who' END AS std
    FROM cohort c JOIN eligible e ON e.Paciente_ID = c.Paciente_ID WHERE e.Iden_Sexo IN (1, 2)
) x
LEFT JOIN catalogue w ON w.standard = x.std AND w.sex = x.sex AND w.measure = 'peso' AND w.days = x.AC_EG_Dias
UNION ALL
SELECT x.Paciente_ID, x.AC_Num, x.AC_EG_Dias, 'AC_Talla' AS measure, x.std AS standard, x.value,
    CAST(CASE WHEN std = 'fenton' THEN CASE WHEN x.value < l.des_3Neg THEN 'outlier_neg' WHEN x.value < l.des_2Neg THEN 'des_3Neg' WHEN x.value < l.des_1Neg THEN 'des_2Neg' WHEN x.value < l.des_0 THEN 'des_1Neg' WHEN x.value < l.des_1 THEN 'des_0' WHEN x.value < l.des_2 THEN 'des_1' WHEN x.value < l.des_3 THEN 'des_2' ELSE NULL END ELSE CASE WHEN x.value < l.des_2Neg THEN 'outlier_neg' WHEN x.value < l.des_1Neg THEN 'des_2Neg' WHEN x.value < l.des_0 THEN 'des_1Neg' WHEN x.value < l.des_1 THEN 'des_0' WHEN x.value < l.des_2 THEN 'des_1' ELSE NULL END END AS VARCHAR) AS band_min,
    CAST(CASE WHEN std = 'fenton' THEN CASE WHEN x.value < l.des_3Neg THEN NULL WHEN x.value < l.des_2Neg THEN 'des_2Neg' WHEN x.value < l.des_1Neg THEN 'des_1Neg' WHEN x.value < l.des_0 THEN 'des_0' WHEN x.value < l.des_1 THEN 'des_1' WHEN x.value < l.des_2 THEN 'des_2' WHEN x.value < l.des_3 THEN 'des_3' ELSE 'outlier_pos' END ELSE CASE WHEN x.value < l.des_2Neg THEN NULL WHEN x.value < l.des_1Neg THEN 'des_1Neg' WHEN x.value < l.des_0 THEN 'des_0' WHEN x.value < l.des_1 THEN 'des_1' WHEN x.value < l.des_2 THEN 'des_2' ELSE 'outlier_pos' END END AS VARCHAR) AS band_max
FROM (
    SELECT c.Paciente_ID, c.AC_Num, c.AC_EG_Dias, e.Iden_Sexo AS sex, c.AC_Talla AS value,
        CASE WHEN c.AC_EG_Dias <= 280 THEN 'fenton' ELSE 'who' END AS std
    FROM cohort c JOIN eligible e ON e.Paciente_ID = c.Paciente_ID WHERE e.Iden_Sexo IN (1, 2)
) x
LEFT JOIN catalogue l ON l.standard = x.std AND l.sex = x.sex AND l.measure = 'talla' AND l.days = x.AC_EG_Dias
UNION ALL
SELECT x.Paciente_ID, x.AC_Num, x.AC_EG_Dias, 'AC_PC' AS measure, x.std AS standard, x.value,
    CAST(CASE WHEN std = 'fenton' THEN CASE WHEN x.value < h.des_3Neg THEN 'outlier_neg' WHEN x.value < h.des_2Neg THEN 'des_3Neg' WHEN x.value < h.des_1Neg THEN 'des_2Neg' WHEN x.value < h.des_0 THEN 'des_1Neg' WHEN x.value < h.des_1 THEN 'des_0' WHEN x.value < h.des_2 THEN 'des_1' WHEN x.value < h.des_3 THEN 'des_2' ELSE NULL END ELSE CASE WHEN x.value < h.des_2Neg THEN 'outlier_neg' WHEN x.value < h.des_1Neg THEN 'des_2Neg' WHEN x.value < h.des_0 THEN 'des_1Neg' WHEN x.value < h.des_1 THEN 'des_0' WHEN x.value < h.des_2 THEN 'des_1' ELSE NULL END END AS VARCHAR) AS band_min,
    CAST(CASE WHEN std = 'fenton' THEN CASE WHEN x.value < h.des_3Neg THEN NULL WHEN x.value < h.des_2Neg THEN 'des_2Neg' WHEN x.value < h.des_1Neg THEN 'des_1Neg' WHEN x.value < h.des_0 THEN 'des_0' WHEN x.value < h.des_1 THEN 'des_1' WHEN x.value < h.des_2 THEN 'des_2' WHEN x.value < h.des_3 THEN 'des_3' ELSE 'outlier_pos' END ELSE CASE WHEN x.value < h.des_2Neg THEN NULL WHEN x.value < h.des_1Neg THEN 'des_1Neg' WHEN x.value < h.des_0 THEN 'des_0' WHEN x.value < h.des_1 THEN 'des_1' WHEN x.value < h.des_2 THEN 'des_2' ELSE 'outlier_pos' END END AS VARCHAR) AS band_max
FROM (
    SELECT c.Paciente_ID, c.AC_Num, c.AC_EG_Dias, e.Iden_Sexo AS sex, c.AC_PC AS value,
        CASE WHEN c.AC_EG_Dias <= 280 THEN 'fenton' ELSE 'who' END AS std
    FROM cohort c JOIN eligible e ON e.Paciente_ID = c.Paciente_ID WHERE e.Iden_Sexo IN (1, 2)
) x
LEFT JOIN catalogue h ON h.standard = x.std AND h.sex = x.sex AND h.measure = 'pc' AND h.days = x.AC_EG_Dias
