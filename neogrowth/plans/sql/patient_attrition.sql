SELECT d.pid AS Paciente_ID,
    CASE WHEN NOT d.identity_ok THEN 'Identificacion'
         WHEN d.pid NOT IN (SELECT Paciente_ID FROM patients) THEN 'datos_pacientes'
         WHEN d.pid NOT IN (SELECT Paciente_ID FROM enriched) THEN 'tabla_pacientes_alim_ox'
         WHEN d.pid NOT IN (SELECT Paciente_ID FROM eligible) THEN 'validation'
         ELSE 'eligible' END AS step,
    CASE WHEN NOT d.identity_ok THEN d.identity_missing
         WHEN d.pid NOT IN (SELECT Paciente_ID FROM enriched) OR d.pid IN (SELECT Paciente_ID FROM eligible) THEN NULL
         WHEN d.sexo = 3 THEN 'sex_is_3'
         WHEN d.pid NOT IN (SELECT Paciente_ID FROM valid WHERE AC_Num = 0) THEN 'no_valid_birth'
         ELSE 'no_valid_admission' END AS reason
FROM docs d
