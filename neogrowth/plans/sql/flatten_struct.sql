SELECT _id."$oid" AS Paciente_ID, ExamenRecienNacido.ERN_Talla AS ERN_Talla, ExamenRecienNacido.ERN_PC AS ERN_PC,
    ExamenRecienNacido.ERN_Observaciones AS ERN_Observaciones
FROM patient_docs
