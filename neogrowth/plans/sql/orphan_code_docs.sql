SELECT pid AS Paciente_ID, codigo AS Iden_Codigo, sede AS Iden_Sede
FROM codes WHERE pid NOT IN (SELECT _id."$oid" FROM patient_docs)
