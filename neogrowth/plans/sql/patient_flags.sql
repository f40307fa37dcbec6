SELECT * FROM patient_flags
