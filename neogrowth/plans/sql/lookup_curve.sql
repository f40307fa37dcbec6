SELECT Paciente_ID, Semana, measure, standard, des_3Neg, des_2Neg, des_1Neg, des_0, des_1, des_2, des_3
FROM curve_lookup
