SELECT Paciente_ID, RCEU_Peso, RCEU_Talla, RCEU_PC FROM patient_flags
