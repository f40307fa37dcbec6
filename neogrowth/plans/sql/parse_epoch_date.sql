SELECT pid AS Paciente_ID, 'Iden_FechaParto' AS field, CAST(NULL AS BIGINT) AS pos, birth_raw AS raw,
    epoch_ms(birth_ms) AS ts
FROM docs
UNION ALL
SELECT pid, 'AN_timestamp', pos, ts_raw, epoch_ms(ts_ms) FROM visit_parsed
