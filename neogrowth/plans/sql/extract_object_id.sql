SELECT 'patients' AS source, _id."$oid" AS Paciente_ID FROM patient_docs
UNION ALL
SELECT 'codes', _id."$oid" FROM code_docs
