SELECT standard, sex, measure, AC_EG_Dias, count(*) AS points FROM curve_lookup
WHERE sex IS NOT NULL AND des_3Neg IS NULL AND des_2Neg IS NULL AND des_1Neg IS NULL AND des_0 IS NULL
  AND des_1 IS NULL AND des_2 IS NULL AND des_3 IS NULL
GROUP BY 1, 2, 3, 4
