SELECT standard, sex, measure, days, des_0 - 5 * (des_1 - des_0) AS outlier_neg, des_0 + 5 * (des_1 - des_0) AS outlier_pos
FROM catalogue WHERE des_0 IS NOT NULL AND des_1 IS NOT NULL
