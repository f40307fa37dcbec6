"""Resampling irregular per-entity series onto a regular grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_mean(df: DataFrame, id_col: str, period: Column, period_col: str,
                value_cols: Sequence[str], count_col: str | None = None) -> DataFrame:
    """Arithmetic mean of each value column per entity and period; repeated rows count each time.

    With ``count_col`` a column of this name holds the number of rows.
    """
    counts = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    return (df.withColumn(period_col, period)
            .groupBy(id_col, period_col)
            .agg(*[F.avg(c).alias(c) for c in value_cols], *counts))


def gap_fill(observed: DataFrame, id_col: str, step_col: str, value_cols: Sequence[str],
             carry: Sequence[str] = (), only: int | None = None) -> DataFrame:
    """Every step from each entity's first to last observed step, with linear fill between observations.

    With ``only`` just this step is built, for the entities whose steps reach it.

    ``observed`` has one row per ``(id_col, step_col)`` (integer steps).  The
    result has ``id_col, step_col, observed, first_step``, the value columns
    and the ``carry`` columns (copied to every step from the last observed one).
    Observed steps pass through untouched; a missing step ``s`` between
    observations ``(s0, v0)`` and ``(s1, v1)`` gets
    ``(v1 - v0) / (s1 - s0) * (s - s0) + v0``.  Nothing is extrapolated.

    The window only sees observed steps (the next observation is taken before
    the grid is expanded), and it shares the entity partitioning with the
    caller's join or aggregation, so no further shuffle is added.
    """
    by_entity = Window.partitionBy(id_col)
    ordered = by_entity.orderBy(step_col)
    nxt = observed.select(
        id_col,
        F.col(step_col).alias("_s0"),
        F.lead(step_col).over(ordered).alias("_s1"),
        F.min(step_col).over(by_entity).alias("first_step"),
        *carry,
        *[F.col(v).alias(f"_v0_{v}") for v in value_cols],
        *[F.lead(v).over(ordered).alias(f"_v1_{v}") for v in value_cols],
    )
    last = F.coalesce(F.col("_s1") - 1, F.col("_s0"))
    if only is None:
        grid = nxt.withColumn(step_col, F.explode(F.sequence(F.col("_s0"), last)))
    else:
        grid = nxt.filter(F.lit(only).between(F.col("_s0"), last)).withColumn(step_col, F.lit(only).cast("long"))
    is_observed = F.col(step_col) == F.col("_s0")

    def filled(v: str) -> Column:
        v0, v1 = F.col(f"_v0_{v}"), F.col(f"_v1_{v}")
        passed, apart = F.col(step_col) - F.col("_s0"), F.col("_s1") - F.col("_s0")
        return F.when(is_observed, v0).otherwise(v0 + (v1 - v0) * passed / apart)

    return grid.select(id_col, step_col, is_observed.alias("observed"), "first_step",
                       *[filled(v).alias(v) for v in value_cols], *carry)
