"""Measurements that do not fit the child's own growth, such as weights typed in kilograms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from neogrowth.functions.numbers import grams_to_kg
from neogrowth.plans.annotate import BANDED_MEASURES, curve_sex, curve_standard, with_curves, zscore
from neogrowth.sources.curves import MEASURES

# Fewest scores that a child's line is laid through.
MIN_SCORES = 5

# Distance from the line, in standard deviations, up to which a score fits.
MAX_RESIDUAL = 3

LINE = StructType().add("slope", DoubleType()).add("intercept", DoubleType())


def median_line(days: np.ndarray, scores: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the line through the medians: a few wrong scores hardly move it.

    The slope is the median over all pairs of scores on different days, 0 without any.
    """
    order = np.argsort(days, kind="stable")
    days, scores = days[order], scores[order]
    later = np.searchsorted(days, days, side="right")
    slopes = np.concatenate([(scores[j:] - scores[i]) / (days[j:] - days[i]) for i, j in enumerate(later)])
    slope = np.median(slopes) if len(slopes) else 0.0
    return slope, np.median(scores - slope * days)


@F.pandas_udf(LINE)
def _lines(days: pd.Series, scores: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([median_line(d, s) for d, s in zip(days, scores)], columns=["slope", "intercept"])


def conditional_outliers(measurements: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Measurements more than ``MAX_RESIDUAL`` away from the line through the z-scores of the same child and measure.

    ``measurements`` carry ``Iden_Sexo``.  Columns: ``Paciente_ID, AC_Num, AC_EG_Dias, measure, value, residual,
    unit_error``; the value is in kg or cm.  ``unit_error`` marks weights that fit once multiplied by 1000.  Values
    without a z-score, and children with fewer than ``MIN_SCORES``, are left out; repeated rows count and stay.
    The measurements of one child come from one document, so they fit one task; the line's memory grows with the
    square of their number (100 MB for 5,000 visits).
    """
    day = F.col("AC_EG_Dias")
    rows = with_curves(measurements, catalogue, curve_standard(day), curve_sex(F.col("Iden_Sexo")), day)

    def point(m: str):
        value = grams_to_kg(F.col(m)) if m == "AC_Peso" else F.col(m)
        rescaled = zscore(value * 1000, F.col(MEASURES[m])) if m == "AC_Peso" else F.lit(None).cast("double")
        return F.struct(F.lit(m).alias("measure"), value.alias("value"), zscore(value, F.col(MEASURES[m])).alias("z"), rescaled.alias("z_rescaled"))

    points = rows.select("Paciente_ID", "AC_Num", "AC_EG_Dias", F.inline(F.array(*map(point, BANDED_MEASURES)))).filter("z IS NOT NULL")
    children = points.groupBy("Paciente_ID", "measure").agg(
        F.collect_list(F.struct("AC_Num", "AC_EG_Dias", "value", "z", "z_rescaled")).alias("points")).filter(F.size("points") >= MIN_SCORES)
    lines = _lines.asNondeterministic()  # else the planner computes each line twice
    lined = children.withColumn("line", lines(F.col("points.AC_EG_Dias"), F.col("points.z")))
    expected = F.col("line.slope") * day + F.col("line.intercept")
    fits = F.abs(F.col("z_rescaled") - expected) <= MAX_RESIDUAL
    judged = lined.select("Paciente_ID", "measure", "line", F.inline("points")).select(
        "Paciente_ID", "AC_Num", "AC_EG_Dias", "measure", "value", (F.col("z") - expected).alias("residual"),
        F.coalesce(fits, F.lit(False)).alias("unit_error"))
    return judged.filter(F.abs("residual") > MAX_RESIDUAL)
