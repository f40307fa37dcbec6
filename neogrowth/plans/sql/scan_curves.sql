SELECT standard, sex, measure, days, des_3Neg, des_2Neg, des_1Neg, des_0, des_1, des_2, des_3, p10 FROM catalogue
