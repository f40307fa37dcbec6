"""The two stage jobs, which write their tables.

Stage 1 writes ``measurements``, ``patients``, ``patients_enriched`` and
``cleaning_audit``; stage 2 reads the first and third back and writes
``patient_flags``, ``validation_audit``, ``rule_counts`` and ``weekly_bands``.
Every run writes new table folders and readers take the newest complete one, so
rerunning a stage on the same inputs gives the same tables and a stopped run can
simply be started again.
Written tables are read back where later steps need them, which cuts lineage:
a lost executor only costs recomputation back to the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neogrowth.operators.keys import mark_ambiguous_keys
from neogrowth.plans import annotate, normalise, validate
from neogrowth.plans.pipeline import Pipeline
from neogrowth.sources.inputs import Inputs
from neogrowth.sources.staging import read_stage_tables, write_stage_tables


def run_normalise_stage(spark: SparkSession, tables: str | Inputs, out_folder: str) -> dict[str, str]:
    """Stage 1: read the raw ``tables`` (their folder, or loaded inputs) and write the four stage-1 tables under ``out_folder``.

    The key-checked patient rows (``patient_key_check``, with an ``ambiguous``
    flag) and the sheet-joined patients (``enrich_key_check``, with the number
    of sheet rows per key) are written once and read back by both the tables
    and the audit, so the documents are scanned three times in all
    (measurements, patients, null audit) and the sheet once.
    """
    p = Pipeline(spark, "", tables) if isinstance(tables, Inputs) else Pipeline(spark, tables)
    paths = write_stage_tables({"measurements": p.measurements}, out_folder)
    checked = mark_ambiguous_keys(normalise.patient_rows(p.docs, p.code_docs), normalise.BUSINESS_KEY)
    paths |= write_stage_tables({"patient_key_check": checked}, out_folder)
    checked = spark.read.parquet(paths["patient_key_check"])
    paths |= write_stage_tables(
        {"patients": checked.filter(~F.col("ambiguous")).drop("ambiguous")}, out_folder)
    patients = spark.read.parquet(paths["patients"])
    first_pass = normalise.PatientTables(patients, checked.filter(F.col("ambiguous")).drop("ambiguous"))
    paths |= write_stage_tables({"enrich_key_check": normalise.join_sheet(patients, p.sheet)}, out_folder)
    enriched = normalise.split_sheet_join(spark.read.parquet(paths["enrich_key_check"]))
    paths |= write_stage_tables({"patients_enriched": enriched.patients}, out_folder)
    audit = normalise.cleaning_audit(p.docs, p.code_docs, normalise.dropped_for_keys(first_pass, enriched))
    paths |= write_stage_tables({"cleaning_audit": audit}, out_folder)
    return paths


def run_annotate_stage(spark: SparkSession, stage_folder: str, catalogue: DataFrame,
                       out_folder: str) -> dict[str, str]:
    """Stage 2: validate the staged tables, flag, resample and band; write the four stage-2 tables.

    ``catalogue`` is the curve catalogue (``curve_catalogue`` or the CSV reader
    followed by it).  ``weekly_bands`` is written ordered by patient and age.
    """
    staged = read_stage_tables(spark, stage_folder, ["measurements", "patients_enriched"])
    measurements, patients = staged["measurements"], staged["patients_enriched"]
    # The catalogue is small and used by every banding and flag join: write it once and read it back.
    paths = write_stage_tables({"curve_catalogue": catalogue}, out_folder)
    catalogue = spark.read.parquet(paths["curve_catalogue"])
    valid = validate.filter_valid_measurements(measurements)
    eligible = validate.filter_eligible_patients(patients, valid)

    paths |= write_stage_tables({"patient_flags": annotate.patient_flags(valid, eligible, catalogue)}, out_folder)
    flagged = spark.read.parquet(paths["patient_flags"])
    eligible_read = flagged.select(*patients.columns)

    paths |= write_stage_tables({"validation_audit": validate.validation_audit(measurements, patients, eligible_read)},
                                out_folder)
    audit = spark.read.parquet(paths["validation_audit"])
    paths |= write_stage_tables({"rule_counts": validate.rule_counts(audit)}, out_folder)

    paths |= write_stage_tables({"weekly_bands": annotate.sorted_bands(valid, eligible_read, catalogue)}, out_folder)
    return paths


def read_weekly_bands(spark: SparkSession, out_folder: str) -> DataFrame:
    """The written weekly bands, in patient and age order."""
    return read_stage_tables(spark, out_folder, ["weekly_bands"])["weekly_bands"].orderBy(*annotate.SERIES_ORDER)
