-- One row per (input row, failed rule) of the stage-2 validation.
validation_audit AS (
    SELECT 'patients' AS source_table, 'sex_is_3' AS rule, Paciente_ID, CAST(NULL AS BIGINT) AS AC_Num
    FROM enriched WHERE Iden_Sexo = 3
    UNION ALL
    SELECT 'patients', 'no_valid_birth', Paciente_ID, NULL FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.Paciente_ID = e.Paciente_ID AND v.AC_Num = 0)
    UNION ALL
    SELECT 'patients', 'no_valid_admission', Paciente_ID, NULL FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.Paciente_ID = e.Paciente_ID AND v.AC_Num = 1)
    UNION ALL
    SELECT 'measurements', 'age_below_171', Paciente_ID, AC_Num FROM measurements
    WHERE NOT coalesce(AC_EG_Dias >= 171, false)
    UNION ALL
    SELECT 'measurements', 'age_null', Paciente_ID, AC_Num FROM measurements WHERE AC_EG_Dias IS NULL
    UNION ALL
    SELECT 'measurements', 'weight_null', Paciente_ID, AC_Num FROM measurements WHERE AC_Peso IS NULL OR isnan(AC_Peso)
    UNION ALL
    SELECT 'measurements', 'head_null', Paciente_ID, AC_Num FROM measurements WHERE AC_PC IS NULL OR isnan(AC_PC)
    UNION ALL
    SELECT 'measurements', 'length_null', Paciente_ID, AC_Num FROM measurements WHERE AC_Talla IS NULL OR isnan(AC_Talla)
    UNION ALL
    SELECT 'measurements', 'weight_le_500', Paciente_ID, AC_Num FROM measurements
    WHERE NOT coalesce(AC_Peso > 500 AND NOT isnan(AC_Peso), false)
    UNION ALL
    SELECT 'measurements', 'head_le_15', Paciente_ID, AC_Num FROM measurements
    WHERE NOT coalesce(AC_PC > 15 AND NOT isnan(AC_PC), false)
    UNION ALL
    SELECT 'measurements', 'length_le_25', Paciente_ID, AC_Num FROM measurements
    WHERE NOT coalesce(AC_Talla > 25 AND NOT isnan(AC_Talla), false)
    UNION ALL
    SELECT 'measurements', 'no_patient', Paciente_ID, AC_Num FROM measurements m
    WHERE NOT EXISTS (SELECT 1 FROM eligible e WHERE e.Paciente_ID = m.Paciente_ID)
),
all_rules AS (
    SELECT * FROM (VALUES
        ('patients', 'sex_is_3'), ('patients', 'no_valid_birth'), ('patients', 'no_valid_admission'),
        ('measurements', 'age_below_171'), ('measurements', 'age_null'), ('measurements', 'weight_null'),
        ('measurements', 'head_null'), ('measurements', 'length_null'), ('measurements', 'weight_le_500'),
        ('measurements', 'head_le_15'), ('measurements', 'length_le_25'), ('measurements', 'no_patient')
    ) AS t(source_table, rule)
)
