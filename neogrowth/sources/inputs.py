"""The five input tables of a run, read from one folder with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from neogrowth.sources.documents import read_code_docs, read_patient_docs
from neogrowth.sources.schemas import CURVE_PERCENTILES, CURVE_ZSCORES, SHEET_CELLS
from neogrowth.sources.workbooks import read_xlsx_folder


@dataclass(frozen=True)
class Inputs:
    """Raw inputs: patient documents, code documents, feeding-sheet cells and, for stage 2, the two curve tables."""

    patient_docs: DataFrame
    code_docs: DataFrame
    feeding_sheet: DataFrame
    curve_zscores: DataFrame | None = None
    curve_percentiles: DataFrame | None = None


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where the table ``name`` of ``folder`` lies: ``name.parquet``, or ``name`` where only that exists.

    Either may be a file or a folder of part files, on any file system that Spark knows.
    """
    paths = [f"{folder.rstrip('/')}/{name}{suffix}" for suffix in (".parquet", "")]
    found = [p for p in paths if file_status(spark, p)]
    return (found or paths)[0]


def file_status(spark: SparkSession, path: str) -> str | None:
    """``"folder"``, ``"file"`` or None for what lies at ``path``."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        return None
    return "folder" if files.getFileStatus(where).isDirectory() else "file"


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read ``patient_docs``, ``code_docs``, ``feeding_sheet``, ``curve_zscores`` and ``curve_percentiles``.

    Each table is a Parquet file or folder named after it inside ``folder``.
    """
    docs = read_patient_docs(spark, table_path(spark, folder, "patient_docs"))
    codes = read_code_docs(spark, table_path(spark, folder, "code_docs"))
    sheet = spark.read.schema(SHEET_CELLS).parquet(table_path(spark, folder, "feeding_sheet"))
    return Inputs(
        patient_docs=docs,
        code_docs=codes,
        feeding_sheet=sheet,
        curve_zscores=spark.read.schema(CURVE_ZSCORES).parquet(table_path(spark, folder, "curve_zscores")),
        curve_percentiles=spark.read.schema(CURVE_PERCENTILES).parquet(table_path(spark, folder, "curve_percentiles")),
    )


def raw_file_inputs(spark: SparkSession, patients: str, codes: str, workbooks: str) -> Inputs:
    """Stage-1 inputs from the raw exports: JSON arrays of patient and of code documents, and a folder of ``.xlsx`` workbooks.

    ``patients`` and ``codes`` are files or folders.  A field that is missing or has the wrong type reads as null.
    """
    return Inputs(
        read_patient_docs(spark, patients, fmt="json", multiline=True),
        read_code_docs(spark, codes, fmt="json", multiline=True),
        read_xlsx_folder(spark, workbooks),
    )
