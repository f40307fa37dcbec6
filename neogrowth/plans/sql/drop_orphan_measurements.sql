SELECT Paciente_ID, AC_Num, AC_Talla, AC_Peso, AC_PC, AC_EG_Dias FROM valid
WHERE Paciente_ID NOT IN (SELECT Paciente_ID FROM eligible)
