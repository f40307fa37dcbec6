-- The weekly bands in long form, one row per point and measure.
bands_long AS (
    SELECT Paciente_ID, Semana, 'AC_Peso' AS measure, CASE WHEN AC_EG_Dias <= 280 THEN 'fenton' ELSE 'who' END AS standard,
        AC_Peso AS value, AC_Peso_color AS color, AC_Peso_min AS band_min, AC_Peso_max AS band_max FROM weekly_bands
    UNION ALL
    SELECT Paciente_ID, Semana, 'AC_Talla', CASE WHEN AC_EG_Dias <= 280 THEN 'fenton' ELSE 'who' END,
        AC_Talla, AC_Talla_color, AC_Talla_min, AC_Talla_max FROM weekly_bands
    UNION ALL
    SELECT Paciente_ID, Semana, 'AC_PC', CASE WHEN AC_EG_Dias <= 280 THEN 'fenton' ELSE 'who' END,
        AC_PC, AC_PC_color, AC_PC_min, AC_PC_max FROM weekly_bands
)
