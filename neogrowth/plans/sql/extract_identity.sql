SELECT pid AS Paciente_ID, epoch_ms(birth_ms) AS Iden_FechaParto, birth_weight AS Iden_PesoParto,
    sexo AS Iden_Sexo, doc_sede AS Iden_Sede
FROM docs WHERE identity_ok
