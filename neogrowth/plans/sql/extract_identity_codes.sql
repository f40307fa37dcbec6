SELECT pid AS Paciente_ID, codigo AS Iden_Codigo, sede AS Iden_Sede FROM codes_kept
