SELECT g.Paciente_ID, min(g.Semana) AS first_week, max(g.Semana) AS last_week, count(*) AS weeks,
    count(*) FILTER (WHERE g.observed) AS observed_weeks,
    (SELECT count(*) FROM cohort c WHERE c.Paciente_ID = g.Paciente_ID) AS measurements,
    arg_min(g.AC_Peso, g.Semana) AS first_weight_g, arg_max(g.AC_Peso, g.Semana) AS last_weight_g
FROM weekly_grid g GROUP BY g.Paciente_ID
