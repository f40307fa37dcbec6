SELECT pid AS Paciente_ID, hd_days AS HD_TotalDiasHospital FROM docs WHERE hospital_ok
