SELECT d.pid AS Paciente_ID, v.pos AS pos, v.vid AS V_id, v.ts_raw AS AN_timestamp_text,
    v.talla AS AN_Talla, v.peso AS AN_Peso, v.pc AS AN_PC
FROM docs d LEFT JOIN visit_fields v ON v.pid = d.pid
