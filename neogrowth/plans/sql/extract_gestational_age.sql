SELECT pid AS Paciente_ID, ga_whole AS EIP_EG_DiasTotales, ga_method AS EIP_EG_Selecciono FROM docs WHERE gestation_ok
