-- Weekly series routed to a curve and banded, continuing the stage-2 expressions.
routed AS (
    SELECT s.Paciente_ID, s.Semana, s.AC_Peso / 1000 AS AC_Peso, s.AC_PC, s.AC_Talla, s.AC_EG_Dias, s.AC_Num,
        CASE WHEN s.AC_EG_Dias <= 280 THEN 'fenton' ELSE 'who' END AS standard,
        CASE WHEN e.Iden_Sexo IN (1, 2) THEN e.Iden_Sexo END AS sex
    FROM weekly_series s JOIN eligible e ON e.Paciente_ID = s.Paciente_ID
),
weekly_bands AS (
    SELECT r.Paciente_ID, r.Semana, r.AC_Peso, r.AC_PC, r.AC_Talla, r.AC_EG_Dias, r.AC_Num,
        CAST(CASE WHEN r.sex IS NULL THEN NULL WHEN r.standard = 'fenton' THEN CASE WHEN r.AC_Peso < w.des_3Neg THEN '#ff7402' WHEN r.AC_Peso < w.des_2Neg THEN '#8310cc' WHEN r.AC_Peso < w.des_1Neg THEN '#0e7dc2' WHEN r.AC_Peso < w.des_0 THEN '#08c754' WHEN r.AC_Peso < w.des_1 THEN '#08c754' WHEN r.AC_Peso < w.des_2 THEN '#0e7dc2' WHEN r.AC_Peso < w.des_3 THEN '#8310cc' ELSE '#ff7402' END ELSE CASE WHEN r.AC_Peso < w.des_2Neg THEN '#bd8f5d' WHEN r.AC_Peso < w.des_1Neg THEN '#749eb8' WHEN r.AC_Peso < w.des_0 THEN '#73bc90' WHEN r.AC_Peso < w.des_1 THEN '#73bc90' WHEN r.AC_Peso < w.des_2 THEN '#749eb8' ELSE '#bd8f5d' END END AS VARCHAR) AS AC_Peso_color,
        CAST(CASE WHEN r.sex IS NULL THEN NULL WHEN r.standard = 'fenton' THEN CASE WHEN r.AC_Peso < w.des_3Neg THEN 'outlier_neg' WHEN r.AC_Peso < w.des_2Neg THEN 'des_3Neg' WHEN r.AC_Peso < w.des_1Neg THEN 'des_2Neg' WHEN r.AC_Peso < w.des_0 THEN 'des_1Neg' WHEN r.AC_Peso < w.des_1 THEN 'des_0' WHEN r.AC_Peso < w.des_2 THEN 'des_1' WHEN r.AC_Peso < w.des_3 THEN 'des_2' ELSE NULL END ELSE CASE WHEN r.AC_Peso < w.des_2Neg THEN 'outlier_neg' WHEN r.AC_Peso < w.des_1Neg THEN 'des_2Neg' WHEN r.AC_Peso < w.des_0 THEN 'des_1Neg' WHEN r.AC_Peso < w.des_1 THEN 'des_0' WHEN r.AC_Peso < w.des_2 THEN 'des_1' ELSE NULL END END AS VARCHAR) AS AC_Peso_min,
        CAST(CASE WHEN r.sex IS NULL THEN NULL WHEN r.standard = 'fenton' THEN CASE WHEN r.AC_Peso < w.des_3Neg THEN NULL WHEN r.AC_Peso < w.des_2Neg THEN 'des_2Neg' WHEN r.AC_Peso < w.des_1Neg THEN 'des_1Neg' WHEN r.AC_Peso < w.des_0 THEN 'des_0' WHEN r.AC_Peso < w.des_1 THEN 'des_1' WHEN r.AC_Peso < w.des_2 THEN 'des_2' WHEN r.AC_Peso < w.des_3 THEN 'des_3' ELSE 'outlier_pos' END ELSE CASE WHEN r.AC_Peso < w.des_2Neg THEN NULL WHEN r.AC_Peso < w.des_1Neg THEN 'des_1Neg' WHEN r.AC_Peso < w.des_0 THEN 'des_0' WHEN r.AC_Peso < w.des_1 THEN 'des_1' WHEN r.AC_Peso < w.des_2 THEN 'des_2' ELSE 'outlier_pos' END END AS VARCHAR) AS AC_Peso_max,
        CAST(CASE WHEN r.sex IS NULL THEN NULL WHEN r.standard = 'fenton' THEN CASE WHEN r.AC_Talla < l.des_3Neg THEN '#ff7402' WHEN r.AC_Talla < l.des_2Neg THEN '#8310cc' WHEN r.AC_Talla < l.des_1Neg THEN '#0e7dc2' WHEN r.AC_Talla < l.des_0 THEN '#08c754' WHEN r.AC_Talla < l.des_1 THEN '#08c754' WHEN r.AC_Talla < l.des_2 THEN '#0e7dc2' WHEN r.AC_Talla < l.des_3 THEN '#8310cc' ELSE '#ff7402' END ELSE CASE WHEN r.AC_Talla < l.des_2Neg THEN '#bd8f5d' WHEN r.AC_Talla < l.des_1Neg THEN '#749eb8' WHEN r.AC_Talla < l.des_0 THEN '#73bc90' WHEN r.AC_Talla < l.des_1 THEN '#73bc90' WHEN r.AC_Talla < l.des_2 THEN '#749eb8' ELSE '#bd8f5d' END END AS VARCHAR) AS AC_Talla_color,
        CAST(CASE WHEN r.sex IS NULL THEN NULL WHEN r.standard = 'fenton' THEN CASE WHEN r.AC_Talla < l.des_3Neg THEN 'outlier_neg' WHEN r.AC_Talla < l.des_2Neg THEN 'des_3Neg' WHEN r.AC_Talla < l.des_1Neg THEN 'des_2Neg' WHEN r.AC_Talla < l.des_0 THEN 'des_1Neg' WHEN r.AC_Talla < l.des_1 THEN 'des_0' WHEN r.AC_Talla < l.des_2 THEN 'des_1' WHEN r.AC_Talla < l.des_3 THEN 'des_2' ELSE NULL END ELSE CASE WHEN r.AC_Talla < l.des_2Neg THEN 'outlier_neg' WHEN r.AC_Talla < l.des_1Neg THEN 'des_2Neg' WHEN r.AC_Talla < l.des_0 THEN 'des_1Neg' WHEN r.AC_Talla < l.des_1 THEN 'des_0' WHEN r.AC_Talla < l.des_2 THEN 'des_1' ELSE NULL END END AS VARCHAR) AS AC_Talla_min,
        CAST(CASE WHEN r.sex IS NULL THEN NULL WHEN r.standard = 'fenton' THEN CASE WHEN r.AC_Talla < l.des_3Neg THEN NULL WHEN r.AC_Talla < l.des_2Neg THEN 'des_2Neg' WHEN r.AC_Talla < l.des_1Neg THEN 'des_1Neg' WHEN r.AC_Talla < l.des_0 THEN 'des_0' WHEN r.AC_Talla < l.des_1 THEN 'des_1' WHEN r.AC_Talla < l.des_2 THEN 'des_2' WHEN r.AC_Talla < l.des_3 THEN 'des_3' ELSE 'outlier_pos' END ELSE CASE WHEN r.AC_Talla < l.des_2Neg THEN NULL WHEN r.AC_Talla < l.des_1Neg THEN 'des_1Neg' WHEN r.AC_Talla < l.des_0 THEN 'des_0' WHEN r.AC_Talla < l.des_1 THEN 'des_1' WHEN r.AC_Talla < l.des_2 THEN 'des_2' ELSE 'outlier_pos' END END AS VARCHAR) AS AC_Talla_max,
        CAST(CASE WHEN r.sex IS NULL THEN NULL WHEN r.standard = 'fenton' THEN CASE WHEN r.AC_PC < h.des_3Neg THEN '#ff7402' WHEN r.AC_PC < h.des_2Neg THEN '#8310cc' WHEN r.AC_PC < h.des_1Neg THEN '#0e7dc2' WHEN r.AC_PC < h.des_0 THEN '#08c754' WHEN r.AC_PC < h.des_1 THEN '#08c754' WHEN r.AC_PC < h.des_2 THEN '#0e7dc2' WHEN r.AC_PC < h.des_3 THEN '#8310cc' ELSE '#ff7402' END ELSE CASE WHEN r.AC_PC < h.des_2Neg THEN '#bd8f5d' WHEN r.AC_PC < h.des_1Neg THEN '#749eb8' WHEN r.AC_PC < h.des_0 THEN '#73bc90' WHEN r.AC_PC < h.des_1 THEN '#73bc90' WHEN r.AC_PC < h.des_2 THEN '#749eb8' ELSE '#bd8f5d' END END AS VARCHAR) AS AC_PC_color,
        CAST(CASE WHEN r.sex IS NULL THEN NULL WHEN r.standard = 'fenton' THEN CASE WHEN r.AC_PC < h.des_3Neg THEN 'outlier_neg' WHEN r.AC_PC < h.des_2Neg THEN 'des_3Neg' WHEN r.AC_PC < h.des_1Neg THEN 'des_2Neg' WHEN r.AC_PC < h.des_0 THEN 'des_1Neg' WHEN r.AC_PC < h.des_1 THEN 'des_0' WHEN r.AC_PC < h.des_2 THEN 'des_1' WHEN r.AC_PC < h.des_3 THEN 'des_2' ELSE NULL END ELSE CASE WHEN r.AC_PC < h.des_2Neg THEN 'outlier_neg' WHEN r.AC_PC < h.des_1Neg THEN 'des_2Neg' WHEN r.AC_PC < h.des_0 THEN 'des_1Neg' WHEN r.AC_PC < h.des_1 THEN 'des_0' WHEN r.AC_PC < h.des_2 THEN 'des_1' ELSE NULL END END AS VARCHAR) AS AC_PC_min,
        CAST(CASE WHEN r.sex IS NULL THEN NULL WHEN r.standard = 'fenton' THEN CASE WHEN r.AC_PC < h.des_3Neg THEN NULL WHEN r.AC_PC < h.des_2Neg THEN 'des_2Neg' WHEN r.AC_PC < h.des_1Neg THEN 'des_1Neg' WHEN r.AC_PC < h.des_0 THEN 'des_0' WHEN r.AC_PC < h.des_1 THEN 'des_1' WHEN r.AC_PC < h.des_2 THEN 'des_2' WHEN r.AC_PC < h.des_3 THEN 'des_3' ELSE 'outlier_pos' END ELSE CASE WHEN r.AC_PC < h.des_2Neg THEN NULL WHEN r.AC_PC < h.des_1Neg THEN 'des_1Neg' WHEN r.AC_PC < h.des_0 THEN 'des_0' WHEN r.AC_PC < h.des_1 THEN 'des_1' WHEN r.AC_PC < h.des_2 THEN 'des_2' ELSE 'outlier_pos' END END AS VARCHAR) AS AC_PC_max
    FROM routed r
    LEFT JOIN catalogue w ON w.standard = r.standard AND w.sex = r.sex AND w.measure = 'peso' AND w.days = r.AC_EG_Dias
    LEFT JOIN catalogue l ON l.standard = r.standard AND l.sex = r.sex AND l.measure = 'talla' AND l.days = r.AC_EG_Dias
    LEFT JOIN catalogue h ON h.standard = r.standard AND h.sex = r.sex AND h.measure = 'pc' AND h.days = r.AC_EG_Dias
)
