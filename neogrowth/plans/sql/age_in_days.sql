SELECT pid AS Paciente_ID, vid AS V_id, epoch_ms(ts_ms) AS AN_timestamp,
    CAST(floor((ts_ms - birth_ms) / 86400000.0) AS BIGINT) + ga_whole AS AC_EG_Dias
FROM visits_kept
