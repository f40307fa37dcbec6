SELECT Paciente_ID, Semana, AC_Num FROM weekly_series
