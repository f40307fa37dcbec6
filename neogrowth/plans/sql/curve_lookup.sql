-- Curve lines looked up for every routed weekly point and curve measure.
curve_lookup AS (
    SELECT r.Paciente_ID, r.Semana, r.AC_EG_Dias, r.sex, m.measure, r.standard,
        c.des_3Neg, c.des_2Neg, c.des_1Neg, c.des_0, c.des_1, c.des_2, c.des_3
    FROM routed r
    CROSS JOIN (VALUES ('peso'), ('talla'), ('pc')) AS m(measure)
    LEFT JOIN catalogue c ON c.standard = r.standard AND c.sex = r.sex AND c.measure = m.measure
        AND c.days = r.AC_EG_Dias
)
