SELECT Paciente_ID, Iden_Sexo, HD_TotalDiasHospital, Iden_Codigo, Iden_Sede FROM patients
