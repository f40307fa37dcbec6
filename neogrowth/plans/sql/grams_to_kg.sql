SELECT Paciente_ID, Semana, AC_Peso / 1000 AS AC_Peso FROM weekly_series
