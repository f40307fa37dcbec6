SELECT Iden_Sede, count(*) AS patients,
    count(*) FILTER (WHERE RCIU_Peso) AS rciu_peso, count(*) FILTER (WHERE RCIU_Talla) AS rciu_talla,
    count(*) FILTER (WHERE RCIU_PC) AS rciu_pc, count(*) FILTER (WHERE RCEU_Peso) AS rceu_peso,
    count(*) FILTER (WHERE RCEU_Talla) AS rceu_talla, count(*) FILTER (WHERE RCEU_PC) AS rceu_pc
FROM patient_flags GROUP BY 1
