SELECT source_table, column_name, Paciente_ID FROM null_drops
