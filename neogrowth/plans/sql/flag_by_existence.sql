SELECT e.Paciente_ID,
    EXISTS (SELECT 1 FROM valid v WHERE v.Paciente_ID = e.Paciente_ID AND v.AC_Num = 0) AS has_valid_birth,
    EXISTS (SELECT 1 FROM valid v WHERE v.Paciente_ID = e.Paciente_ID AND v.AC_Num = 1) AS has_valid_admission
FROM enriched e
