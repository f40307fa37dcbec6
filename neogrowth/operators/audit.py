"""Audited removal of incomplete rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neogrowth.functions.missing import first_missing, is_missing


def null_audit(df: DataFrame, required: Sequence[str]) -> Column:
    """Name of the first missing column of ``required`` (null or NaN), or null when the row is complete."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return first_missing([(c, is_missing(F.col(c), types[c])) for c in required])


def drop_nulls_audited(df: DataFrame, required: Sequence[str], source_table: str,
                       id_col: str = "Paciente_ID") -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into complete rows and an audit of the others.

    A row is dropped when any ``required`` column is null (or NaN, for
    floating-point columns).  Each dropped row gives exactly one audit row,
    blamed on its first missing column in the order given:
    ``(source_table, column_name, <id_col>)``.  Kept plus dropped equals the input.
    """
    reason = null_audit(df, required)
    marked = df.withColumn("_missing", reason)
    kept = marked.filter(F.col("_missing").isNull()).drop("_missing")
    dropped = marked.filter(F.col("_missing").isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        F.col("_missing").alias("column_name"),
        F.col(id_col),
    )
    return kept, dropped
