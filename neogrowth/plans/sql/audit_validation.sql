SELECT source_table, rule, Paciente_ID, AC_Num FROM validation_audit
