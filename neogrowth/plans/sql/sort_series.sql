SELECT * FROM weekly_bands ORDER BY Paciente_ID, AC_EG_Dias
