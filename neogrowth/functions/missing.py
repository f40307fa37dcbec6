"""Missing-value tests: SQL null, and NaN for floating-point columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_missing(col: Column, data_type: DataType | None = None) -> Column:
    """True when the value is null, or NaN for a floating-point column; never null."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def first_missing(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first column, in the given order, whose value is missing; null when all are present.

    ``checks`` pairs each column name with its missing-value test.
    """
    return F.coalesce(*[F.when(test, F.lit(name)) for name, test in checks], F.lit(None).cast("string"))
