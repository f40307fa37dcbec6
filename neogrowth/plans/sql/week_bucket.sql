SELECT Paciente_ID, AC_Num, AC_EG_Dias, CAST(floor(AC_EG_Dias / 7.0) AS BIGINT) AS Semana,
    CAST(floor(AC_EG_Dias / 7.0) AS BIGINT) * 7 AS Semana_Dias
FROM measurements WHERE AC_EG_Dias IS NOT NULL
