SELECT pid AS Paciente_ID, vid AS AC_Num, talla AS AC_Talla, peso AS AC_Peso, pc AS AC_PC FROM visit_fields
