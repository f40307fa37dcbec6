"""Bringing the stage-1 tables up to date with a later export, without running the stage anew.

The patient documents of the export replace the stored ones with the same id or are added.  Only they are
extracted again.  A business key counts again only if a replaced or new patient has or had it, and
the feeding sheet is looked up only for patients whose row is new.  All other rows are carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neogrowth.operators.keys import mark_ambiguous_keys
from neogrowth.plans import normalise
from neogrowth.sources.inputs import Inputs
from neogrowth.sources.staging import read_stage_tables, write_stage_tables
from neogrowth.sources.workbooks import typed_sheet

TABLES = ["measurements", "patient_key_check", "patients", "enrich_key_check", "patients_enriched", "cleaning_audit"]


def _same_key(left: str, right: str) -> Column:
    parts = [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in normalise.BUSINESS_KEY]
    return parts[0] & parts[1]


def _checked_patients(stored: DataFrame, replaced: DataFrame, rows: DataFrame) -> DataFrame:
    """The key check over ``stored`` rows without the ``replaced`` ids and the new ``rows``, counting only keys that changed."""
    others = stored.join(replaced, "Paciente_ID", "left_anti")
    gone = stored.join(replaced, "Paciente_ID", "left_semi")
    keys = rows.select(*normalise.BUSINESS_KEY).union(gone.select(*normalise.BUSINESS_KEY)).distinct()
    count_again = others.alias("o").join(keys.alias("k"), _same_key("o", "k"), "left_semi").drop("ambiguous")
    settled = others.alias("o").join(keys.alias("k"), _same_key("o", "k"), "left_anti")
    return mark_ambiguous_keys(count_again.unionByName(rows), normalise.BUSINESS_KEY).unionByName(settled)


def refresh_stage_tables(spark: SparkSession, later: Inputs, folder: str) -> dict[str, str]:
    """Merge the export ``later`` into the stage-1 tables under ``folder``; returns the paths of the new versions.

    ``folder`` was written by ``run_normalise_stage``.  ``later.patient_docs`` may hold any part of the documents, each
    once; the code documents and the feeding sheet are complete, and unchanged for patients that are not in the
    export.  The tables then equal those of a run over all documents.  Every table is a new version
    beside the old one, and a step depends on the stored tables alone, so applying an export again
    changes nothing, and a stopped refresh is simply started again.
    """
    stored = read_stage_tables(spark, folder, ["measurements", "patient_key_check", "enrich_key_check", "cleaning_audit"])
    docs = later.patient_docs
    replaced = docs.select("Paciente_ID")
    paths = {}

    def write(name: str, table: DataFrame) -> DataFrame:
        paths.update(write_stage_tables({name: table}, folder))
        return spark.read.parquet(paths[name])

    others = stored["measurements"].join(replaced, "Paciente_ID", "left_anti")
    write("measurements", others.unionByName(normalise.build_measurements(docs)))

    rows = normalise.patient_rows(docs, later.code_docs)
    checked = write("patient_key_check", _checked_patients(stored["patient_key_check"], replaced, rows))
    patients = write("patients", checked.filter("NOT ambiguous").drop("ambiguous"))

    joined = stored["enrich_key_check"].join(replaced, "Paciente_ID", "left_anti").join(patients.select("Paciente_ID"), "Paciente_ID", "left_semi")
    fresh = patients.join(joined.select("Paciente_ID"), "Paciente_ID", "left_anti")
    joined = write("enrich_key_check", joined.unionByName(normalise.join_sheet(fresh, typed_sheet(later.feeding_sheet))))
    enriched = normalise.split_sheet_join(joined)
    write("patients_enriched", enriched.patients)

    # Rows about code documents stay: the export's code documents are the same.
    nulls = stored["cleaning_audit"].filter("reason = 'null'")
    carried = nulls.filter(F.col("source_table") != normalise.CODES[0]).join(replaced, "Paciente_ID", "left_anti")
    of_codes = nulls.filter(F.col("source_table") == normalise.CODES[0])
    first_pass = normalise.PatientTables(patients, checked.filter("ambiguous").drop("ambiguous"))
    audit = normalise.audit_rows(normalise.document_null_audit(docs), normalise.dropped_for_keys(first_pass, enriched))
    write("cleaning_audit", carried.unionByName(of_codes).unionByName(audit))
    return paths


def read_for_report(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The present version of the tables that ``refresh_report`` compares; it stays readable after a refresh."""
    return read_stage_tables(spark, folder, ["measurements", "patients_enriched", "cleaning_audit"])


def _documents(tables: dict[str, DataFrame]) -> DataFrame:
    """The ids of all documents behind stage-1 tables: each has a complete visit or an audit row for its visits."""
    audited = tables["cleaning_audit"].filter(F.col("source_table") == normalise.VISITS[0])
    return tables["measurements"].select("Paciente_ID").union(audited.select("Paciente_ID")).distinct()


def refresh_report(before: dict[str, DataFrame], after: dict[str, DataFrame], later_docs: DataFrame) -> DataFrame:
    """Whom a refresh touched: one row per patient document of either export.

    ``change`` is ``updated`` (in the stored tables and the export), ``new`` or ``kept`` (not in the export).
    ``measurements_before`` and ``_after`` count the patient's rows, ``enriched_before`` and ``_after`` say whether the
    enriched table has the patient: a new one can push another out by having the same business key.
    """

    def state(tables: dict[str, DataFrame], when: str) -> DataFrame:
        rows = tables["measurements"].groupBy("Paciente_ID").agg(F.count("*").alias(f"measurements_{when}"))
        enriched = tables["patients_enriched"].select("Paciente_ID", F.lit(True).alias(f"enriched_{when}"))
        return rows.join(enriched, "Paciente_ID", "full")

    known = _documents(before).withColumn("stored", F.lit(True))
    exported = later_docs.select("Paciente_ID", F.lit(True).alias("exported"))
    every = known.join(exported, "Paciente_ID", "full")
    change = F.when(F.isnull("exported"), "kept").when(F.isnull("stored"), "new").otherwise("updated")
    joined = every.join(state(before, "before"), "Paciente_ID", "left").join(state(after, "after"), "Paciente_ID", "left")
    return joined.select(
        "Paciente_ID", change.alias("change"),
        *[F.coalesce(f"measurements_{when}", F.lit(0)).cast("long").alias(f"measurements_{when}") for when in ("before", "after")],
        *[F.coalesce(f"enriched_{when}", F.lit(False)).alias(f"enriched_{when}") for when in ("before", "after")],
    )
