SELECT Paciente_ID, Semana, AC_Peso, AC_PC, AC_Talla FROM weekly_obs
