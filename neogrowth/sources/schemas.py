"""Declared schemas of the inputs.

Reading with a declared schema prunes unused fields at the scan and keeps a
wrongly typed JSON field from failing the job (it reads as null and its
siblings survive).
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

EJSON_DATE = StructType([StructField("$date", StructType([StructField("$numberLong", StringType())]))])

OBJECT_ID = StructType([StructField("$oid", StringType())])

IDENTITY = StructType([
    StructField("Iden_FechaParto", EJSON_DATE),
    StructField("Iden_PesoParto", DoubleType()),
    StructField("Iden_Sexo", LongType()),
    StructField("Iden_Sede", LongType()),
])

NEWBORN_EXAM = StructType([
    StructField("ERN_Talla", DoubleType()),
    StructField("ERN_PC", DoubleType()),
    StructField("ERN_Observaciones", StringType()),
])

HOSPITAL_STAY = StructType([StructField("HD_TotalDiasHospital", LongType())])

GESTATIONAL_AGE = StructType([
    StructField("EIP_EG_Semanas", LongType()),
    StructField("EIP_EG_Dias", LongType()),
    StructField("EIP_EG_DiasTotales", DoubleType()),
    StructField("EIP_EG_Selecciono", StringType()),
])

PEDIATRICS = StructType([
    StructField("ExamenInicialPediatria", StructType([
        StructField("EIP_EdadGestacionalAlNacer", GESTATIONAL_AGE),
    ])),
])

VISIT = StructType([
    StructField("V_id", LongType()),
    StructField("AN_timestamp", EJSON_DATE),
    StructField("AN_Talla", DoubleType()),
    StructField("AN_Peso", DoubleType()),
    StructField("AN_PC", DoubleType()),
])

PATIENT_DOC = StructType([
    StructField("_id", OBJECT_ID),
    StructField("Identificacion", IDENTITY),
    StructField("ExamenRecienNacido", NEWBORN_EXAM),
    StructField("HospitalizacionDiagnostico", HOSPITAL_STAY),
    StructField("Pediatria", PEDIATRICS),
    StructField("Antropometria", ArrayType(VISIT)),
])

CODE_DOC = StructType([
    StructField("_id", OBJECT_ID),
    StructField("Identificacion", StructType([
        StructField("Iden_Codigo", LongType()),
        StructField("Iden_Sede", LongType()),
        StructField("Iden_Observacion", StringType()),
    ])),
])

# Weaning and feeding variables of the sheet, in sheet order.
SHEET_VARIABLES = [
    "edaddestete",
    "oxigenoalaentrada",
    "pesodesteteoxigeno",
    "algoLM3meses",
    "algoLM6meses",
    "algoLM40sem",
    "LME40",
    "LME3m",
    "LME6m",
]

SHEET_KEYS = ["Iden_Codigo", "Iden_Sede"]

# Sheet rows as exported: every cell is text.
SHEET_CELLS = StructType(
    [StructField("workbook", StringType()), StructField("sheet_row", LongType())]
    + [StructField(c, StringType()) for c in SHEET_KEYS + SHEET_VARIABLES]
)

CURVE_LINES = ["des_3Neg", "des_2Neg", "des_1Neg", "des_0", "des_1", "des_2", "des_3"]

CURVE_ZSCORES = StructType(
    [StructField("source_file", StringType()), StructField("days", LongType())]
    + [StructField(c, DoubleType()) for c in CURVE_LINES]
)

PERCENTILES = ["p3", "p10", "p50", "p90", "p97"]

CURVE_PERCENTILES = StructType(
    [StructField("source_file", StringType()), StructField("days", LongType())]
    + [StructField(c, DoubleType()) for c in PERCENTILES]
)
