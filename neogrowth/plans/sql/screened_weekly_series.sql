WITH judged AS (
    SELECT c.*, c.AC_EG_Dias > (SELECT max(days) FROM catalogue WHERE standard = 'who') OR EXISTS (
        SELECT 1 FROM catalogue k
        WHERE k.sex = e.Iden_Sexo AND k.days = c.AC_EG_Dias AND k.standard = CASE WHEN c.AC_EG_Dias <= 280 THEN 'fenton' ELSE 'who' END
          AND (CASE k.measure WHEN 'peso' THEN c.AC_Peso / 1000 WHEN 'talla' THEN c.AC_Talla ELSE c.AC_PC END < k.des_0 - 5 * (k.des_1 - k.des_0)
            OR CASE k.measure WHEN 'peso' THEN c.AC_Peso / 1000 WHEN 'talla' THEN c.AC_Talla ELSE c.AC_PC END >= k.des_0 + 5 * (k.des_1 - k.des_0))
    ) AS implausible
    FROM cohort c JOIN eligible e ON e.Paciente_ID = c.Paciente_ID
),
seen AS (
    SELECT Paciente_ID, CAST(floor(AC_EG_Dias / 7.0) AS BIGINT) AS w, avg(AC_Peso) AS peso, avg(AC_PC) AS pc, avg(AC_Talla) AS talla
    FROM judged WHERE NOT implausible GROUP BY 1, 2
),
spans AS (
    SELECT *, lead(w) OVER p AS w1, lead(peso) OVER p AS peso1, lead(pc) OVER p AS pc1, lead(talla) OVER p AS talla1,
        min(w) OVER (PARTITION BY Paciente_ID) AS first_week
    FROM seen WINDOW p AS (PARTITION BY Paciente_ID ORDER BY w)
),
weeks AS (
    SELECT *, UNNEST(range(w, coalesce(w1, w + 1))) AS Semana FROM spans
)
SELECT Paciente_ID, Semana,
    CASE WHEN Semana = w THEN peso ELSE peso + (peso1 - peso) * (Semana - w) / (w1 - w) END AS AC_Peso,
    CASE WHEN Semana = w THEN pc ELSE pc + (pc1 - pc) * (Semana - w) / (w1 - w) END AS AC_PC,
    CASE WHEN Semana = w THEN talla ELSE talla + (talla1 - talla) * (Semana - w) / (w1 - w) END AS AC_Talla,
    Semana * 7 AS AC_EG_Dias, Semana - first_week AS AC_Num
FROM weeks
