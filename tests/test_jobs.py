"""The jobs from raw files to written tables, and what they leave in their folders.  All patients are made up."""

import json
import os

import pytest
from builders import DAY_MS, WEIGHT_LINES, code, make_inputs, patient, visit, zscore_rows
from neogrowth.plans import annotate, normalise, queries
from neogrowth.plans.jobs import run_normalise_stage
from neogrowth.plans.pipeline import Pipeline
from neogrowth.session import job_folder
from neogrowth.sources.documents import read_code_docs, read_patient_docs
from neogrowth.sources.inputs import Inputs
from neogrowth.sources.schemas import PATIENT_DOC
from neogrowth.sources.workbooks import read_xlsx_folder
from test_sources import _write_xlsx

BIRTH = 1_609_502_400_000
VISITS = [visit(1, BIRTH + 2 * DAY_MS, 40.0, 1600.0, 30.0)]


def test_first_stage_from_raw_files(spark, scratch):
    docs = [patient("a", visits=VISITS), patient("b", visits=VISITS)]
    docs[1]["ExamenRecienNacido"]["ERN_Talla"] = "tall"  # a wrongly typed field counts as missing
    for name, rows in (("patients.json", docs), ("codes.json", [code("a", 7, 1), code("b", 8, 1)])):
        with open(os.path.join(scratch, name), "w") as file:
            json.dump(rows, file)
    os.makedirs(os.path.join(scratch, "books"))
    cells = ["Iden_Codigo", "Iden_Sede", "edaddestete"], ["7", "1", "38.5"]
    _write_xlsx(os.path.join(scratch, "books", "one.xlsx"), [],
                [(i + 1, [(f"{c}{i + 1}", "inline", v) for c, v in zip("ABC", row)]) for i, row in enumerate(cells)])
    inputs = Inputs(read_patient_docs(spark, os.path.join(scratch, "patients.json"), fmt="json", multiline=True),
                    read_code_docs(spark, os.path.join(scratch, "codes.json"), fmt="json", multiline=True),
                    read_xlsx_folder(spark, os.path.join(scratch, "books")))
    paths = run_normalise_stage(spark, inputs, os.path.join(scratch, "out"))
    read = {name: spark.read.parquet(path).collect() for name, path in paths.items()}
    assert sorted((r.Paciente_ID, r.AC_Num, r.AC_Talla) for r in read["measurements"]) == [
        ("a", 0, 36.0), ("a", 1, 40.0), ("b", 0, None), ("b", 1, 40.0)]
    assert {r.Paciente_ID: r.edaddestete for r in read["patients_enriched"]} == {"a": 38.5, "b": None}
    assert {r.Paciente_ID for r in read["patients"]} == {"a", "b"}
    assert [tuple(r) for r in read["cleaning_audit"]] == [("ExamenRecienNacido", "null", "ERN_Talla", "b")]


def test_stream_reads_a_table_of_several_files(spark, scratch):
    docs = spark.createDataFrame([patient(str(i), visits=VISITS) for i in range(9)], PATIENT_DOC)
    docs.repartition(3).write.parquet(os.path.join(scratch, "patient_docs.parquet"))
    assert queries.stream_measurements(spark, scratch).count() == 18


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_second_stage_leaves_the_tables_of_the_first_alone(spark, folder):
    before = queries.normalise_stage(spark, folder)
    rows = before.count()
    queries.annotate_stage(spark, folder)
    assert before.filter("AC_Num >= 0").count() <= rows == before.count()


@pytest.mark.parametrize("job, tables", [
    ("extract_visits", ["cleaning_audit"]), ("extract_newborn_exam", ["cleaning_audit"]), ("audit_cleaning", ["cleaning_audit"]),
    ("stage_tables", ["measurements", "patients_enriched"]), ("patient_flags", ["patient_flags"]),
    ("validate_cohort", ["measurements", "patients", "validation_audit", "rule_counts"])])
def test_jobs_write_their_tables(spark, folder, job, tables):
    getattr(queries, job)(spark, folder)
    assert all(spark.read.parquet(f"{job_folder(spark, job, folder)}/{t}").count() for t in tables)


def test_points_without_curve_lines_can_stay_without_band(spark):
    docs = [patient("a", ga=300.0, visits=[visit(1, BIRTH + DAY_MS, 50.0, 3000.0, 34.0)])]
    curves = zscore_rows("peso", "ninas", "fenton", [210], WEIGHT_LINES)
    p = Pipeline(spark, "", make_inputs(spark, docs, [code("a", 1, 1)], zscores=curves))
    colours = {choice: {r.AC_Peso_color for r in annotate.attach_bands(p.banded, choice).collect()} for choice in ("null", "outlier_pos")}
    assert colours["null"] == {None} != colours["outlier_pos"]


def test_birth_weight_as_zscore(spark):
    weights = {"a": 1500.0, "b": 1325.0, "c": 1950.0, "d": 800.0, "e": None}
    docs = [patient(i, weight=w, visits=()) for i, w in weights.items()] + [patient("f", sex=3), patient("g", ga=211.0)]
    curves = zscore_rows("peso", "ninas", "fenton", [210], WEIGHT_LINES)
    p = Pipeline(spark, "", make_inputs(spark, docs, zscores=curves))
    found = annotate.zscores_at_birth(normalise.birth_measurements(p.docs, carry=["Iden_Sexo"]), p.catalogue).collect()
    scores = {r.Paciente_ID: r.Z_Peso for r in found}
    assert scores == {"a": 0.0, "b": pytest.approx(-1.5), "c": pytest.approx(4.5), "d": pytest.approx(-5.0), "f": None, "g": None}
    assert all(r.Z_Talla is None for r in found)
