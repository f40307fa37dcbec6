-- Stage-2 tables, continuing the stage-1 expressions: validation, weekly series,
-- the curve catalogue and restriction flags.
valid AS (
    SELECT * FROM measurements
    WHERE AC_EG_Dias >= 171
      AND AC_Peso > 500 AND NOT isnan(AC_Peso)
      AND AC_PC > 15 AND NOT isnan(AC_PC)
      AND AC_Talla > 25 AND NOT isnan(AC_Talla)
),
eligible AS (
    SELECT * FROM enriched e
    WHERE (e.Iden_Sexo IS NULL OR e.Iden_Sexo <> 3)
      AND EXISTS (SELECT 1 FROM valid v WHERE v.Paciente_ID = e.Paciente_ID AND v.AC_Num = 0)
      AND EXISTS (SELECT 1 FROM valid v WHERE v.Paciente_ID = e.Paciente_ID AND v.AC_Num = 1)
),
cohort AS (
    SELECT * FROM valid WHERE Paciente_ID IN (SELECT Paciente_ID FROM eligible)
),
weekly_obs AS (
    SELECT Paciente_ID, CAST(floor(AC_EG_Dias / 7.0) AS BIGINT) AS Semana,
        avg(AC_Peso) AS AC_Peso, avg(AC_PC) AS AC_PC, avg(AC_Talla) AS AC_Talla
    FROM cohort GROUP BY 1, 2
),
week_bounds AS (
    SELECT Paciente_ID, min(Semana) AS first_week, max(Semana) AS last_week FROM weekly_obs GROUP BY 1
),
week_grid AS (
    SELECT Paciente_ID, first_week, UNNEST(range(first_week, last_week + 1)) AS Semana FROM week_bounds
),
week_prev AS (
    SELECT g.Paciente_ID, g.Semana, g.first_week,
        p.Semana AS w0, p.AC_Peso AS peso0, p.AC_PC AS pc0, p.AC_Talla AS talla0
    FROM week_grid g ASOF JOIN weekly_obs p ON p.Paciente_ID = g.Paciente_ID AND p.Semana <= g.Semana
),
week_both AS (
    SELECT g.*, n.Semana AS w1, n.AC_Peso AS peso1, n.AC_PC AS pc1, n.AC_Talla AS talla1
    FROM week_prev g ASOF JOIN weekly_obs n ON n.Paciente_ID = g.Paciente_ID AND n.Semana >= g.Semana
),
weekly_grid AS (
    SELECT Paciente_ID, Semana, first_week, w0 = Semana AS observed,
        CASE WHEN w0 = Semana THEN peso0
             ELSE peso0 + (peso1 - peso0) * CAST(Semana - w0 AS DOUBLE) / CAST(w1 - w0 AS DOUBLE) END AS AC_Peso,
        CASE WHEN w0 = Semana THEN pc0
             ELSE pc0 + (pc1 - pc0) * CAST(Semana - w0 AS DOUBLE) / CAST(w1 - w0 AS DOUBLE) END AS AC_PC,
        CASE WHEN w0 = Semana THEN talla0
             ELSE talla0 + (talla1 - talla0) * CAST(Semana - w0 AS DOUBLE) / CAST(w1 - w0 AS DOUBLE) END AS AC_Talla
    FROM week_both
),
weekly_series AS (
    SELECT Paciente_ID, Semana, AC_Peso, AC_PC, AC_Talla,
        Semana * 7 AS AC_EG_Dias, Semana - first_week AS AC_Num
    FROM weekly_grid
),
curve_z AS (
    SELECT DISTINCT
        regexp_extract(source_file, '(z_scores|percentiles)_(pc|talla|peso)_(ninos|ninas)_(fenton|who)\.csv$', 4) AS standard,
        CASE regexp_extract(source_file, '(z_scores|percentiles)_(pc|talla|peso)_(ninos|ninas)_(fenton|who)\.csv$', 3)
             WHEN 'ninos' THEN 1 WHEN 'ninas' THEN 2 END AS sex,
        regexp_extract(source_file, '(z_scores|percentiles)_(pc|talla|peso)_(ninos|ninas)_(fenton|who)\.csv$', 2) AS measure,
        days, des_3Neg, des_2Neg, des_1Neg, des_0, des_1, des_2, des_3
    FROM curve_zscores
    WHERE regexp_matches(source_file, '(^|/)(z_scores|percentiles)_(pc|talla|peso)_(ninos|ninas)_(fenton|who)\.csv$')
),
curve_p AS (
    SELECT DISTINCT
        regexp_extract(source_file, '(z_scores|percentiles)_(pc|talla|peso)_(ninos|ninas)_(fenton|who)\.csv$', 4) AS standard,
        CASE regexp_extract(source_file, '(z_scores|percentiles)_(pc|talla|peso)_(ninos|ninas)_(fenton|who)\.csv$', 3)
             WHEN 'ninos' THEN 1 WHEN 'ninas' THEN 2 END AS sex,
        regexp_extract(source_file, '(z_scores|percentiles)_(pc|talla|peso)_(ninos|ninas)_(fenton|who)\.csv$', 2) AS measure,
        days, p10
    FROM curve_percentiles
    WHERE regexp_matches(source_file, '(^|/)(z_scores|percentiles)_(pc|talla|peso)_(ninos|ninas)_(fenton|who)\.csv$')
),
catalogue AS (
    SELECT standard, CAST(sex AS BIGINT) AS sex, measure, days,
        z.des_3Neg, z.des_2Neg, z.des_1Neg, z.des_0, z.des_1, z.des_2, z.des_3,
        CASE WHEN standard = 'fenton' THEN p.p10 END AS p10
    FROM curve_z z FULL OUTER JOIN (SELECT * FROM curve_p WHERE standard = 'fenton') p
        USING (standard, sex, measure, days)
),
flag_inputs AS (
    SELECT c.Paciente_ID, c.AC_Num, c.AC_EG_Dias, c.AC_Peso, c.AC_Talla, c.AC_PC, e.Iden_Sexo
    FROM cohort c JOIN eligible e ON e.Paciente_ID = c.Paciente_ID
    WHERE c.AC_Num IN (0, 1)
),
flag_checks AS (
    SELECT f.Paciente_ID, f.AC_Num,
        coalesce(f.AC_Peso / 1000 < w.p10, false) AS low_peso,
        coalesce(f.AC_Talla < l.p10, false) AS low_talla,
        coalesce(f.AC_PC < h.p10, false) AS low_pc
    FROM flag_inputs f
    LEFT JOIN catalogue w ON w.standard = 'fenton' AND w.sex = f.Iden_Sexo AND w.measure = 'peso' AND w.days = f.AC_EG_Dias
    LEFT JOIN catalogue l ON l.standard = 'fenton' AND l.sex = f.Iden_Sexo AND l.measure = 'talla' AND l.days = f.AC_EG_Dias
    LEFT JOIN catalogue h ON h.standard = 'fenton' AND h.sex = f.Iden_Sexo AND h.measure = 'pc' AND h.days = f.AC_EG_Dias
),
flags_per_patient AS (
    SELECT Paciente_ID,
        bool_or(AC_Num = 0 AND low_peso) AS RCIU_Peso,
        bool_or(AC_Num = 0 AND low_talla) AS RCIU_Talla,
        bool_or(AC_Num = 0 AND low_pc) AS RCIU_PC,
        bool_or(AC_Num = 1 AND low_peso) AS RCEU_Peso,
        bool_or(AC_Num = 1 AND low_talla) AS RCEU_Talla,
        bool_or(AC_Num = 1 AND low_pc) AS RCEU_PC
    FROM flag_checks GROUP BY 1
),
patient_flags AS (
    SELECT e.*,
        coalesce(f.RCIU_Peso, false) AS RCIU_Peso, coalesce(f.RCIU_Talla, false) AS RCIU_Talla,
        coalesce(f.RCIU_PC, false) AS RCIU_PC, coalesce(f.RCEU_Peso, false) AS RCEU_Peso,
        coalesce(f.RCEU_Talla, false) AS RCEU_Talla, coalesce(f.RCEU_PC, false) AS RCEU_PC
    FROM eligible e LEFT JOIN flags_per_patient f ON f.Paciente_ID = e.Paciente_ID
)
