SELECT pid AS Paciente_ID, ern_talla AS ERN_Talla, ern_pc AS ERN_PC FROM docs WHERE newborn_ok
