-- Stage-1 tables over the raw views patient_docs, code_docs and feeding_sheet.
-- A list of common table expressions; a query file adds its final SELECT.
doc_fields AS (
    SELECT
        _id."$oid" AS pid,
        Identificacion.Iden_FechaParto."$date"."$numberLong" AS birth_raw,
        Identificacion.Iden_PesoParto AS birth_weight,
        Identificacion.Iden_Sexo AS sexo,
        Identificacion.Iden_Sede AS doc_sede,
        ExamenRecienNacido.ERN_Talla AS ern_talla,
        ExamenRecienNacido.ERN_PC AS ern_pc,
        HospitalizacionDiagnostico.HD_TotalDiasHospital AS hd_days,
        Pediatria.ExamenInicialPediatria.EIP_EdadGestacionalAlNacer.EIP_EG_DiasTotales AS ga_days,
        Pediatria.ExamenInicialPediatria.EIP_EdadGestacionalAlNacer.EIP_EG_Selecciono AS ga_method,
        Antropometria AS visits
    FROM patient_docs
),
doc_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(birth_raw, '-?[0-9]+')
              AND abs(TRY_CAST(birth_raw AS BIGINT)) <= 9223372036854
             THEN TRY_CAST(birth_raw AS BIGINT) END AS birth_ms
    FROM doc_fields
),
doc_checks AS (
    SELECT *,
        CASE WHEN birth_ms IS NULL THEN 'Iden_FechaParto'
             WHEN birth_weight IS NULL OR isnan(birth_weight) THEN 'Iden_PesoParto'
             WHEN sexo IS NULL THEN 'Iden_Sexo'
             WHEN doc_sede IS NULL THEN 'Iden_Sede' END AS identity_missing,
        CASE WHEN ern_talla IS NULL OR isnan(ern_talla) THEN 'ERN_Talla'
             WHEN ern_pc IS NULL OR isnan(ern_pc) THEN 'ERN_PC' END AS newborn_missing,
        CASE WHEN hd_days IS NULL THEN 'HD_TotalDiasHospital' END AS hospital_missing,
        CASE WHEN ga_days IS NULL OR isnan(ga_days) THEN 'EIP_EG_DiasTotales'
             WHEN ga_method IS NULL THEN 'EIP_EG_Selecciono' END AS gestation_missing
    FROM doc_parsed
),
docs AS (
    SELECT *,
        identity_missing IS NULL AS identity_ok,
        newborn_missing IS NULL AS newborn_ok,
        hospital_missing IS NULL AS hospital_ok,
        gestation_missing IS NULL AS gestation_ok,
        CASE WHEN gestation_missing IS NULL THEN CAST(trunc(ga_days) AS BIGINT) END AS ga_whole
    FROM doc_checks
),
visit_raw AS (
    SELECT pid, identity_ok, birth_ms, ga_whole, v.pos - 1 AS pos, v.visit
    FROM docs, UNNEST(list_transform(visits, lambda x, i: {'pos': i, 'visit': x})) AS t(v)
),
visit_fields AS (
    SELECT pid, identity_ok, birth_ms, ga_whole, pos,
        visit.V_id AS vid,
        visit.AN_timestamp."$date"."$numberLong" AS ts_raw,
        visit.AN_Talla AS talla, visit.AN_Peso AS peso, visit.AN_PC AS pc
    FROM visit_raw
),
visit_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(ts_raw, '-?[0-9]+')
              AND abs(TRY_CAST(ts_raw AS BIGINT)) <= 9223372036854
             THEN TRY_CAST(ts_raw AS BIGINT) END AS ts_ms
    FROM visit_fields
),
visit_checks AS (
    SELECT *,
        CASE WHEN vid IS NULL THEN 'V_id'
             WHEN ts_ms IS NULL THEN 'AN_timestamp'
             WHEN talla IS NULL OR isnan(talla) THEN 'AN_Talla'
             WHEN peso IS NULL OR isnan(peso) THEN 'AN_Peso'
             WHEN pc IS NULL OR isnan(pc) THEN 'AN_PC' END AS visit_missing
    FROM visit_parsed
),
visits_kept AS (
    SELECT pid, vid, ts_ms, talla, peso, pc,
        CASE WHEN identity_ok THEN birth_ms END AS birth_ms,
        ga_whole
    FROM visit_checks
    WHERE visit_missing IS NULL
),
visit_measurements AS (
    SELECT pid AS Paciente_ID, vid AS AC_Num, talla AS AC_Talla, peso AS AC_Peso, pc AS AC_PC,
        CAST(floor((ts_ms - birth_ms) / 86400000.0) AS BIGINT) + ga_whole AS AC_EG_Dias
    FROM visits_kept
),
birth_rows AS (
    SELECT pid AS Paciente_ID, CAST(0 AS BIGINT) AS AC_Num,
        CASE WHEN newborn_ok THEN ern_talla END AS AC_Talla,
        birth_weight AS AC_Peso,
        CASE WHEN newborn_ok THEN ern_pc END AS AC_PC,
        ga_whole AS AC_EG_Dias
    FROM docs
    WHERE identity_ok
),
measurements AS (
    SELECT * FROM visit_measurements
    UNION ALL
    SELECT * FROM birth_rows
),
codes AS (
    SELECT _id."$oid" AS pid, Identificacion.Iden_Codigo AS codigo, Identificacion.Iden_Sede AS sede
    FROM code_docs
),
codes_kept AS (
    SELECT * FROM codes WHERE codigo IS NOT NULL AND sede IS NOT NULL
),
patients_joined AS (
    SELECT d.pid AS Paciente_ID, d.sexo AS Iden_Sexo,
        CASE WHEN d.hospital_ok THEN d.hd_days END AS HD_TotalDiasHospital,
        c.codigo AS Iden_Codigo, c.sede AS Iden_Sede
    FROM docs d LEFT JOIN codes_kept c ON c.pid = d.pid
    WHERE d.identity_ok
),
patients_counted AS (
    SELECT *, count(*) OVER (PARTITION BY Iden_Sede, Iden_Codigo) AS key_rows FROM patients_joined
),
patients AS (
    SELECT Paciente_ID, Iden_Sexo, HD_TotalDiasHospital, Iden_Codigo, Iden_Sede
    FROM patients_counted WHERE key_rows = 1
),
sheet_trimmed AS (
    SELECT workbook, sheet_row,
        regexp_replace(Iden_Codigo, '^\s+|\s+$', '', 'g') AS codigo_t,
        regexp_replace(Iden_Sede, '^\s+|\s+$', '', 'g') AS sede_t,
        regexp_replace(edaddestete, '^\s+|\s+$', '', 'g') AS edaddestete,
        regexp_replace(oxigenoalaentrada, '^\s+|\s+$', '', 'g') AS oxigenoalaentrada,
        regexp_replace(pesodesteteoxigeno, '^\s+|\s+$', '', 'g') AS pesodesteteoxigeno,
        regexp_replace(algoLM3meses, '^\s+|\s+$', '', 'g') AS algoLM3meses,
        regexp_replace(algoLM6meses, '^\s+|\s+$', '', 'g') AS algoLM6meses,
        regexp_replace(algoLM40sem, '^\s+|\s+$', '', 'g') AS algoLM40sem,
        regexp_replace(LME40, '^\s+|\s+$', '', 'g') AS LME40,
        regexp_replace(LME3m, '^\s+|\s+$', '', 'g') AS LME3m,
        regexp_replace(LME6m, '^\s+|\s+$', '', 'g') AS LME6m
    FROM feeding_sheet
),
sheet AS (
    SELECT workbook, sheet_row,
        CASE WHEN regexp_full_match(codigo_t, '[+-]?[0-9]+') THEN TRY_CAST(codigo_t AS BIGINT)
             WHEN regexp_full_match(codigo_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(codigo_t AS DOUBLE)) AS BIGINT) END AS Iden_Codigo,
        CASE WHEN regexp_full_match(sede_t, '[+-]?[0-9]+') THEN TRY_CAST(sede_t AS BIGINT)
             WHEN regexp_full_match(sede_t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(sede_t AS DOUBLE)) AS BIGINT) END AS Iden_Sede,
        CASE WHEN regexp_full_match(edaddestete, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(edaddestete AS DOUBLE) END AS edaddestete,
        CASE WHEN regexp_full_match(oxigenoalaentrada, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(oxigenoalaentrada AS DOUBLE) END AS oxigenoalaentrada,
        CASE WHEN regexp_full_match(pesodesteteoxigeno, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(pesodesteteoxigeno AS DOUBLE) END AS pesodesteteoxigeno,
        CASE WHEN regexp_full_match(algoLM3meses, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(algoLM3meses AS DOUBLE) END AS algoLM3meses,
        CASE WHEN regexp_full_match(algoLM6meses, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(algoLM6meses AS DOUBLE) END AS algoLM6meses,
        CASE WHEN regexp_full_match(algoLM40sem, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(algoLM40sem AS DOUBLE) END AS algoLM40sem,
        CASE WHEN regexp_full_match(LME40, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(LME40 AS DOUBLE) END AS LME40,
        CASE WHEN regexp_full_match(LME3m, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(LME3m AS DOUBLE) END AS LME3m,
        CASE WHEN regexp_full_match(LME6m, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(LME6m AS DOUBLE) END AS LME6m
    FROM sheet_trimmed
),
enriched_joined AS (
    SELECT p.Iden_Sexo, p.HD_TotalDiasHospital, p.Iden_Sede, p.Iden_Codigo,
        s.edaddestete, s.oxigenoalaentrada, s.pesodesteteoxigeno, s.algoLM3meses, s.algoLM6meses,
        s.algoLM40sem, s.LME40, s.LME3m, s.LME6m, p.Paciente_ID
    FROM patients p LEFT JOIN sheet s ON s.Iden_Codigo = p.Iden_Codigo AND s.Iden_Sede = p.Iden_Sede
),
enriched_counted AS (
    SELECT *, count(*) OVER (PARTITION BY Iden_Sede, Iden_Codigo) AS key_rows FROM enriched_joined
),
enriched AS (
    SELECT * EXCLUDE (key_rows) FROM enriched_counted WHERE key_rows = 1
)
