-- Rows dropped for a missing value by the six stage-1 extractions.
null_drops AS (
    SELECT 'ExamenRecienNacido' AS source_table, newborn_missing AS column_name, pid AS Paciente_ID
    FROM docs WHERE newborn_missing IS NOT NULL
    UNION ALL
    SELECT 'HospitalizacionDiagnostico', hospital_missing, pid FROM docs WHERE hospital_missing IS NOT NULL
    UNION ALL
    SELECT 'Antropometria', visit_missing, pid FROM visit_checks WHERE visit_missing IS NOT NULL
    UNION ALL
    SELECT 'Antropometria', 'V_id', pid FROM docs WHERE visits IS NULL OR len(visits) = 0
    UNION ALL
    SELECT 'EIP_EG', gestation_missing, pid FROM docs WHERE gestation_missing IS NOT NULL
    UNION ALL
    SELECT 'Identificacion', identity_missing, pid FROM docs WHERE identity_missing IS NOT NULL
    UNION ALL
    SELECT 'Identificacion_codigo', CASE WHEN codigo IS NULL THEN 'Iden_Codigo' ELSE 'Iden_Sede' END, pid
    FROM codes WHERE codigo IS NULL OR sede IS NULL
),
key_drops AS (
    SELECT 'datos_pacientes' AS source_table, Paciente_ID, Iden_Sede, Iden_Codigo
    FROM patients_counted WHERE key_rows > 1
    UNION ALL
    SELECT 'tabla_pacientes_alim_ox', Paciente_ID, Iden_Sede, Iden_Codigo
    FROM enriched_counted WHERE key_rows > 1
),
cleaning_audit AS (
    SELECT source_table, 'null' AS reason, column_name, Paciente_ID FROM null_drops
    UNION ALL
    SELECT source_table, 'duplicate', CAST(NULL AS VARCHAR), Paciente_ID FROM key_drops
)
