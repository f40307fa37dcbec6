"""Bands for weekly points whose day is missing in a curve file, from the nearest days before and after.

The curves are filled once: every missing day between two days of a curve gets lines between theirs.  Points then
look up their day as usual, so no point is compared with several days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neogrowth.functions.bands import BAND_THRESHOLDS
from neogrowth.operators.dimension import join_dimension
from neogrowth.sources.curves import CATALOGUE_KEY, MEASURES
from neogrowth.sources.schemas import CURVE_LINES


def missing_curve_rows(catalogue: DataFrame) -> DataFrame:
    """A row for every day that a curve lacks between two of its days: the curve's key, ``day_before``, ``day_after`` and lines.

    Lines are linear in between; one that either day lacks is null.  Nothing is added before the first or after the last day.
    """
    days = catalogue.filter(F.coalesce(*CURVE_LINES).isNotNull()).select(*CATALOGUE_KEY, F.struct("days", *CURVE_LINES).alias("before"))
    following = F.lead("before").over(Window.partitionBy("standard", "sex", "measure").orderBy("days")).alias("after")
    gaps = days.select("*", following).filter("after.days > days + 1")
    start, end = F.col("before.days"), F.col("after.days")
    missing = gaps.withColumn("days", F.explode(F.sequence(start + 1, end - 1)))

    def between(line: str) -> Column:
        low, high = F.col(f"before.{line}"), F.col(f"after.{line}")
        return (low + (high - low) * (F.col("days") - start) / (end - start)).alias(line)

    return missing.select(*CATALOGUE_KEY, start.alias("day_before"), end.alias("day_after"), *map(between, CURVE_LINES))


def _band(value: Column, standard: Column) -> tuple[Column, Column]:
    """The names of the lines below and above ``value``, among those that the row has."""
    lines = F.lit(None)
    for name, wanted in BAND_THRESHOLDS.items():
        lines = F.when(standard == name, F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("at")) for c in wanted])).otherwise(lines)
    lines = F.filter(lines, lambda line: line["at"].isNotNull())
    first = F.array_position(F.transform(lines, lambda line: line["at"] > value), True)  # 0: none is above
    low = F.when(first == 1, "outlier_neg").when(first > 1, F.get(lines, first.cast("int") - 2)["name"])
    return low, F.when(first == 0, "outlier_pos").when(first > 1, F.get(lines, first.cast("int") - 1)["name"])


def bands_in_curve_gaps(banded: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The likely band of each weekly point of ``banded`` whose day a curve file lacks, between two days that it has.

    ``banded`` comes from ``banded_series``.  Columns: ``Paciente_ID, Semana, measure, standard, day_before, day_after,
    band_min, band_max``.
    """
    points = F.array(*[
        F.struct(F.lit(measure).alias("measure"), F.col(column).alias("value"),
                 F.coalesce(*[F.col(measure).getField(c) for c in CURVE_LINES]).isNull().alias("unbanded"))
        for column, measure in MEASURES.items()])
    rows = banded.filter("sex IS NOT NULL").select("Paciente_ID", "Semana", "standard", "sex", F.col("AC_EG_Dias").alias("days"), F.inline(points))
    filled = join_dimension(rows.filter("unbanded"), missing_curve_rows(catalogue), CATALOGUE_KEY, "inner")
    low, high = _band(F.col("value"), F.col("standard"))
    return filled.select("Paciente_ID", "Semana", "measure", "standard", "day_before", "day_after", low.alias("band_min"), high.alias("band_max"))
