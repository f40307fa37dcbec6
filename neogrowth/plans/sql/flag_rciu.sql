SELECT Paciente_ID, RCIU_Peso, RCIU_Talla, RCIU_PC FROM patient_flags
