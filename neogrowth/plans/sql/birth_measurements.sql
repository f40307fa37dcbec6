SELECT Paciente_ID, AC_Num, AC_Talla, AC_Peso, AC_PC, AC_EG_Dias FROM birth_rows
