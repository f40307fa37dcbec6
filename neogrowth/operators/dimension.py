"""Joins to small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped to every task.  The curve tables take about 150 KB as
# files; anything far larger is joined by shuffle.
MAX_BROADCAST_BYTES = 8 << 20


def source_bytes(df: DataFrame) -> int:
    """The size of the tables that ``df`` is derived from, as Spark estimates it without running a job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def join_dimension(facts: DataFrame, dimension: DataFrame, on: Sequence[Column] | Sequence[str],
                   how: str = "left", max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join ``facts`` to ``dimension``, broadcasting the dimension only when its source tables are within bounds.

    The dimension must hold no more data than its sources.  Beyond the bound the join is left to the
    planner (shuffle join, or a broadcast chosen by adaptive execution from measured sizes).
    """
    small = source_bytes(dimension) <= max_bytes
    return facts.join(F.broadcast(dimension) if small else dimension, list(on), how)
