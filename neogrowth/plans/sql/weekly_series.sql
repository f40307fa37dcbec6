SELECT Paciente_ID, Semana, AC_Peso, AC_PC, AC_Talla, AC_EG_Dias, AC_Num FROM weekly_series
