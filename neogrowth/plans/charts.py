"""The programme's own growth chart: smooth curves through its measurements, in the form of the standard curves."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neogrowth.functions.numbers import grams_to_kg, week_bucket
from neogrowth.sources.curves import MEASURES
from neogrowth.sources.schemas import CURVE_LINES

# Weight of a curve's bends against its distance from the measurements.
SMOOTHNESS = 1000.0

CHART = "sex long, measure string, days long, n long, " + ", ".join(f"{line} double" for line in CURVE_LINES)


def weekly_moments(measurements: DataFrame) -> DataFrame:
    """Count, mean and variance of the logarithms per ``sex, measure, week``; ``measurements`` carry the curve sex in ``sex``."""
    logs = {name: F.log(grams_to_kg(F.col(c)) if c == "AC_Peso" else F.col(c)) for c, name in MEASURES.items()}
    weeks = measurements.select("sex", week_bucket(F.col("AC_EG_Dias")).alias("week"), *[log.alias(name) for name, log in logs.items()])
    moments = weeks.groupBy("sex", "week").agg(*[
        F.struct(F.lit(name).alias("measure"), F.count(name).alias("n"), F.avg(name).alias("mean"), F.var_pop(name).alias("variance")).alias(name)
        for name in logs])
    return moments.select("sex", "week", F.inline(F.array(*logs))).filter("n > 0")


def growth_curves(measurements: DataFrame, smoothness: float = SMOOTHNESS) -> DataFrame:
    """``sex, measure, days, n`` and the lines ``des_3Neg`` to ``des_3`` for every week from the first to the last measured.

    ``measurements`` carry the curve sex in ``sex``; weights are in grams, the lines in kg.  The median curve minimises the
    squared distances of the logarithms plus ``smoothness`` times its squared second differences; the variance is
    smoothed likewise.  Repeated measurements count each time.  Only weekly moments reach the fit, so its input has
    one row per week, however many measurements there are.
    """

    def fit(weeks: pd.DataFrame) -> pd.DataFrame:
        first = weeks["week"].min()
        at = (weeks["week"] - first).to_numpy()
        grid = np.arange(at.max() + 1)
        n, mean, variance = np.zeros((3, len(grid)))
        n[at], mean[at], variance[at] = weeks["n"], weeks["mean"], weeks["variance"]
        bends = np.diff(np.eye(len(grid)), 2, axis=0)
        system = np.diag(n) + smoothness * bends.T @ bends
        middle = np.linalg.solve(system, n * mean)
        spread = np.linalg.solve(system, n * (variance + (mean - middle) ** 2))
        deviation = np.sqrt(np.maximum(spread, 0.0))
        return pd.DataFrame({"sex": weeks["sex"].iloc[0], "measure": weeks["measure"].iloc[0], "days": 7 * (first + grid), "n": n.astype("int64")}
                            | {line: np.exp(middle + (k - 3) * deviation) for k, line in enumerate(CURVE_LINES)})

    return weekly_moments(measurements).groupBy("sex", "measure").applyInPandas(fit, CHART)
