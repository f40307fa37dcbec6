SELECT _id."$oid" AS Paciente_ID, Identificacion, ExamenRecienNacido, HospitalizacionDiagnostico, Pediatria, Antropometria
FROM patient_docs
