WITH points AS (
    SELECT s.Paciente_ID, s.Semana, m.measure, e.Iden_Sexo AS sex, s.AC_EG_Dias AS day,
        CASE WHEN s.AC_EG_Dias <= 280 THEN 'fenton' ELSE 'who' END AS standard,
        CASE m.measure WHEN 'peso' THEN s.AC_Peso / 1000 WHEN 'talla' THEN s.AC_Talla ELSE s.AC_PC END AS value
    FROM weekly_series s JOIN eligible e ON e.Paciente_ID = s.Paciente_ID, (VALUES ('peso'), ('talla'), ('pc')) m(measure)
    WHERE e.Iden_Sexo IN (1, 2)
),
near AS (
    SELECT p.Paciente_ID, p.Semana, p.measure, p.standard, p.sex, p.day, p.value,
        max(c.days) FILTER (c.days < p.day) AS day_before, min(c.days) FILTER (c.days > p.day) AS day_after
    FROM points p JOIN catalogue c ON c.standard = p.standard AND c.sex = p.sex AND c.measure = p.measure AND c.des_0 IS NOT NULL
    GROUP BY ALL HAVING count(*) FILTER (c.days = p.day) = 0
),
lines AS (
    SELECT n.*, UNNEST(['des_3Neg', 'des_2Neg', 'des_1Neg', 'des_0', 'des_1', 'des_2', 'des_3']) AS line, UNNEST(range(7)) AS place,
        UNNEST([a.des_3Neg, a.des_2Neg, a.des_1Neg, a.des_0, a.des_1, a.des_2, a.des_3]) AS low,
        UNNEST([b.des_3Neg, b.des_2Neg, b.des_1Neg, b.des_0, b.des_1, b.des_2, b.des_3]) AS high
    FROM near n
    JOIN catalogue a ON a.standard = n.standard AND a.sex = n.sex AND a.measure = n.measure AND a.days = n.day_before
    JOIN catalogue b ON b.standard = n.standard AND b.sex = n.sex AND b.measure = n.measure AND b.days = n.day_after
),
judged AS (
    SELECT *, low + (high - low) * (day - day_before) / (day_after - day_before) > value AS above
    FROM lines WHERE low + high IS NOT NULL AND (standard = 'fenton' OR place BETWEEN 1 AND 5)
),
firsts AS (
    SELECT *, min(place) FILTER (above) OVER (PARTITION BY Paciente_ID, Semana, measure) AS first_above FROM judged
)
SELECT Paciente_ID, Semana, measure, standard, day_before, day_after,
    CASE WHEN first_above IS NOT NULL THEN coalesce(arg_max(line, place) FILTER (place < first_above), 'outlier_neg') END AS band_min,
    CASE WHEN first_above IS NULL THEN 'outlier_pos'
         WHEN count(*) FILTER (place < first_above) > 0 THEN any_value(line) FILTER (place = first_above) END AS band_max
FROM firsts
GROUP BY Paciente_ID, Semana, measure, standard, day_before, day_after, first_above
