SELECT source_table, reason, column_name, Paciente_ID FROM cleaning_audit
