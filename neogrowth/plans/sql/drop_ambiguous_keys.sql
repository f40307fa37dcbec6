SELECT source_table, Paciente_ID, Iden_Sede, Iden_Codigo FROM key_drops
