SELECT Paciente_ID, Semana, AC_EG_Dias, AC_Peso AS weight_g,
    1000.0 * ln(AC_Peso / lag(AC_Peso) OVER w) / (AC_EG_Dias - lag(AC_EG_Dias) OVER w) AS weight_g_kg_day,
    (AC_Talla - lag(AC_Talla) OVER w) * 7.0 / (AC_EG_Dias - lag(AC_EG_Dias) OVER w) AS length_cm_week,
    (AC_PC - lag(AC_PC) OVER w) * 7.0 / (AC_EG_Dias - lag(AC_EG_Dias) OVER w) AS head_cm_week
FROM weekly_series
WINDOW w AS (PARTITION BY Paciente_ID ORDER BY Semana)
