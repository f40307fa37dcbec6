WITH lines AS (
    SELECT standard, sex, CASE measure WHEN 'peso' THEN 'AC_Peso' WHEN 'talla' THEN 'AC_Talla' ELSE 'AC_PC' END AS measure, days,
        UNNEST(CASE WHEN standard = 'fenton'
            THEN ['outlier_neg', 'des_3Neg', 'des_2Neg', 'des_1Neg', 'des_0', 'des_1', 'des_2', 'des_3', 'outlier_pos']
            ELSE ['outlier_neg', 'des_2Neg', 'des_1Neg', 'des_0', 'des_1', 'des_2', 'outlier_pos'] END) AS line,
        UNNEST(CASE WHEN standard = 'fenton'
            THEN [des_0 - 5 * (des_1 - des_0), des_3Neg, des_2Neg, des_1Neg, des_0, des_1, des_2, des_3, des_0 + 5 * (des_1 - des_0)]
            ELSE [des_0 - 5 * (des_1 - des_0), des_2Neg, des_1Neg, des_0, des_1, des_2, des_0 + 5 * (des_1 - des_0)] END) AS at,
        UNNEST(range(CASE WHEN standard = 'fenton' THEN 9 ELSE 7 END)) AS place
    FROM catalogue
),
points AS (
    SELECT b.Paciente_ID, b.Semana, b.measure, b.standard, b.value, CASE WHEN e.Iden_Sexo IN (1, 2) THEN e.Iden_Sexo END AS sex
    FROM bands_long b JOIN eligible e ON e.Paciente_ID = b.Paciente_ID
),
above AS (
    SELECT p.Paciente_ID, p.Semana, p.measure, min(l.place) AS place
    FROM points p JOIN lines l ON l.standard = p.standard AND l.sex = p.sex AND l.measure = p.measure
        AND l.days = p.Semana * 7 AND l.at > p.value
    GROUP BY 1, 2, 3
),
banded AS (
    SELECT p.*, CASE WHEN a.place = 0 THEN 'outlier_neg' ELSE low.line END AS band_min,
        CASE WHEN p.sex IS NULL OR a.place = 0 THEN NULL WHEN a.place IS NULL THEN 'outlier_pos' ELSE high.line END AS band_max
    FROM points p
    LEFT JOIN above a ON a.Paciente_ID = p.Paciente_ID AND a.Semana = p.Semana AND a.measure = p.measure
    LEFT JOIN (SELECT DISTINCT standard, place, line FROM lines) low ON low.standard = p.standard AND low.place = a.place - 1
    LEFT JOIN (SELECT DISTINCT standard, place, line FROM lines) high ON high.standard = p.standard AND high.place = a.place
)
SELECT Paciente_ID, Semana, measure, standard, value,
    CASE WHEN sex IS NULL THEN NULL
         WHEN band_min IS NULL OR band_max IS NULL THEN CASE standard WHEN 'fenton' THEN '#ff7402' ELSE '#bd8f5d' END
         WHEN band_min = 'outlier_neg' OR band_max = 'outlier_pos' THEN CASE standard WHEN 'fenton' THEN '#bf0036' END
         WHEN band_min IN ('des_1Neg', 'des_0') THEN CASE standard WHEN 'fenton' THEN '#08c754' ELSE '#73bc90' END
         WHEN band_min IN ('des_2Neg', 'des_1') THEN CASE standard WHEN 'fenton' THEN '#0e7dc2' ELSE '#749eb8' END
         ELSE '#8310cc' END AS color,
    band_min, band_max
FROM banded
