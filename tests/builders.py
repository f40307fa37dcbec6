"""Small hand-built inputs for tests.  All patients, codes and curves here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from neogrowth.sources.inputs import Inputs
from neogrowth.sources.schemas import (
    CODE_DOC,
    CURVE_LINES,
    CURVE_PERCENTILES,
    CURVE_ZSCORES,
    PATIENT_DOC,
    SHEET_CELLS,
)

DAY_MS = 86_400_000


def ejson(ms) -> dict | None:
    return None if ms is None else {"$date": {"$numberLong": str(ms)}}


def visit(v_id, ms, talla, peso, pc, raw=None) -> dict:
    return {"V_id": v_id, "AN_timestamp": raw if raw is not None else ejson(ms),
            "AN_Talla": talla, "AN_Peso": peso, "AN_PC": pc}


def patient(pid, birth_ms=1_609_502_400_000, weight=1000.0, sex=2, site=1, talla=36.0, pc=26.0,
            hospital=10, ga=210.0, method="ECO", visits=(), identity=True) -> dict:
    return {
        "_id": {"$oid": pid},
        "Identificacion": {"Iden_FechaParto": ejson(birth_ms), "Iden_PesoParto": weight,
                           "Iden_Sexo": sex, "Iden_Sede": site} if identity else None,
        "ExamenRecienNacido": {"ERN_Talla": talla, "ERN_PC": pc, "ERN_Observaciones": None},
        "HospitalizacionDiagnostico": {"HD_TotalDiasHospital": hospital},
        "Pediatria": {"ExamenInicialPediatria": {"EIP_EdadGestacionalAlNacer": {
            "EIP_EG_Semanas": None, "EIP_EG_Dias": None, "EIP_EG_DiasTotales": ga, "EIP_EG_Selecciono": method}}},
        "Antropometria": None if visits is None else list(visits),
    }


def code(pid, codigo, sede) -> dict:
    return {"_id": {"$oid": pid}, "Identificacion": {"Iden_Codigo": codigo, "Iden_Sede": sede,
                                                     "Iden_Observacion": None}}


def sheet_row(workbook, row, codigo, sede, *values) -> tuple:
    cells = list(values) + [None] * (9 - len(values))
    return (workbook, row, codigo, sede, *cells)


def zscore_rows(measure, sex_word, standard, days, lines) -> list[tuple]:
    src = f"curvas_desviaciones_{standard}/z_scores_{measure}_{sex_word}_{standard}.csv"
    return [(src, d, *lines) for d in days]


def percentile_rows(measure, sex_word, days, p10) -> list[tuple]:
    src = f"curvas_percentiles_fenton/percentiles_{measure}_{sex_word}_fenton.csv"
    return [(src, d, p10 - 0.1, p10, p10 + 0.1, p10 + 0.2, p10 + 0.3) for d in days]


def make_inputs(spark: SparkSession, docs, codes=(), sheet=(), zscores=(), percentiles=()) -> Inputs:
    from neogrowth.sources.documents import object_id, PATIENT_SUBDOCUMENTS

    patient_docs = object_id(spark.createDataFrame(list(docs), PATIENT_DOC)).select(
        "Paciente_ID", *PATIENT_SUBDOCUMENTS)
    code_docs = object_id(spark.createDataFrame(list(codes), CODE_DOC)).select("Paciente_ID", "Identificacion")
    return Inputs(
        patient_docs=patient_docs,
        code_docs=code_docs,
        feeding_sheet=spark.createDataFrame(list(sheet), SHEET_CELLS),
        curve_zscores=spark.createDataFrame(list(zscores), CURVE_ZSCORES),
        curve_percentiles=spark.createDataFrame(list(percentiles), CURVE_PERCENTILES),
    )


# Constant Fenton weight lines (kg) of the hand-worked patient, -3 SD to +3 SD.
WEIGHT_LINES = (1.1, 1.25, 1.4, 1.5, 1.6, 1.7, 1.8)

assert len(WEIGHT_LINES) == len(CURVE_LINES)
