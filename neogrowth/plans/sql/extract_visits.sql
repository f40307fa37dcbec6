SELECT pid AS Paciente_ID, vid AS V_id, epoch_ms(ts_ms) AS AN_timestamp, talla AS AN_Talla, peso AS AN_Peso, pc AS AN_PC
FROM visit_checks WHERE visit_missing IS NULL
