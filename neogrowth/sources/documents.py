"""Patient and code documents exported from the clinical document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neogrowth.sources.schemas import CODE_DOC, PATIENT_DOC

PATIENT_SUBDOCUMENTS = [
    "Identificacion",
    "ExamenRecienNacido",
    "HospitalizacionDiagnostico",
    "Pediatria",
    "Antropometria",
]


def _reader(spark: SparkSession, schema, fmt: str, multiline: bool):
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "json":
        # An exported JSON array cannot be split; JSON Lines (multiline=False) can.
        reader = reader.option("multiLine", multiline).option("mode", "PERMISSIVE")
    return reader


def object_id(df: DataFrame) -> DataFrame:
    """Promote the document id ``_id.$oid`` to ``Paciente_ID`` (text kept as is)."""
    return df.select(F.col("_id").getField("$oid").alias("Paciente_ID"),
                     *[c for c in df.columns if c != "_id"])


def read_patient_docs(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                      multiline: bool = False) -> DataFrame:
    """Patient documents with the declared nested schema: ``Paciente_ID`` and the five sub-documents used.

    ``fmt`` is any Spark file format holding the document structure (Parquet,
    JSON Lines, or a JSON array with ``multiline=True``).
    """
    docs = _reader(spark, PATIENT_DOC, fmt, multiline).load(path)
    return object_id(docs).select("Paciente_ID", *PATIENT_SUBDOCUMENTS)


def read_code_docs(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                   multiline: bool = False) -> DataFrame:
    """Code documents: ``Paciente_ID`` and the ``Identificacion`` sub-document with code and site of record."""
    docs = _reader(spark, CODE_DOC, fmt, multiline).load(path)
    return object_id(docs).select("Paciente_ID", "Identificacion")
