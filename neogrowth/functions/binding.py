"""Expressions that use an intermediate value several times and compute it once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def computed_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``, whose columns are computed once however often later filters and expressions use them.

    Without it the planner moves a filter below the columns it names and repeats their expressions for every mention.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
