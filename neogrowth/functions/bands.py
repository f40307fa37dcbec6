"""Growth bands: where a measurement falls between the standard-deviation lines of a curve.

A curve row holds the measure's value at whole standard deviations for one
day of age.  A point belongs to the band whose lower line is at or below it
and whose upper line is strictly above it (closed below, open above).  Points
under the first line are ``outlier_neg``; points at or over the last line, and
points with no curve row, are ``outlier_pos``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Thresholds = Mapping[str, list[str]]

# Band lines of each growth standard, lowest first: Fenton curves give -3..+3
# standard deviations, WHO curves -2..+2.
BAND_THRESHOLDS: dict[str, list[str]] = {
    "fenton": ["des_3Neg", "des_2Neg", "des_1Neg", "des_0", "des_1", "des_2", "des_3"],
    "who": ["des_2Neg", "des_1Neg", "des_0", "des_1", "des_2"],
}

# The same lines between the outlier fences, which set outliers apart from extreme but possible values.
FENCED_THRESHOLDS = {name: ["outlier_neg", *lines, "outlier_pos"] for name, lines in BAND_THRESHOLDS.items()}

# Chart colour of each band, keyed by "<lower line>_<upper line>", and of the
# two outlier ends.  WHO curves have no colours for the bands next to the fences.
BAND_PALETTE: dict[str, dict[str, str]] = {
    "fenton": {
        "outlier_neg": "#ff7402",
        "outlier_pos": "#ff7402",
        "outlier_neg_des_3Neg": "#bf0036",
        "des_3Neg_des_2Neg": "#8310cc",
        "des_2Neg_des_1Neg": "#0e7dc2",
        "des_1Neg_des_0": "#08c754",
        "des_0_des_1": "#08c754",
        "des_1_des_2": "#0e7dc2",
        "des_2_des_3": "#8310cc",
        "des_3_outlier_pos": "#bf0036",
    },
    "who": {
        "outlier_neg": "#bd8f5d",
        "outlier_pos": "#bd8f5d",
        "des_2Neg_des_1Neg": "#749eb8",
        "des_1Neg_des_0": "#73bc90",
        "des_0_des_1": "#73bc90",
        "des_1_des_2": "#749eb8",
    },
}

# Distance of the outlier fences from the median line, in standard deviations.
OUTLIER_FENCE_SD = 5

BAND_TYPE = "struct<color:string,band_min:string,band_max:string>"


def _line(curve: Column, name: str) -> Column:
    low, high = outlier_fences(curve.getField("des_0"), curve.getField("des_1"))
    return {"outlier_neg": low, "outlier_pos": high}.get(name, curve.getField(name))


def _all_lines(thresholds: Thresholds) -> list[str]:
    """The band lines of every standard, lowest first: the longest list, which holds the lines of the others in the same order."""
    return max(thresholds.values(), key=len)


def band_position(value: Column, curve: Column, standard: Column, thresholds: Thresholds = BAND_THRESHOLDS) -> Column:
    """Index, among the lines of all standards, of the first line of ``standard`` strictly above ``value``.

    Equals the number of lines for points at or over the last line and for a
    missing curve row (every comparison is unknown).  Kept as a small integer
    so that a plan can compute it once and look up labels and colours from it.
    """
    lines = _all_lines(thresholds)
    position = None
    for i, line in enumerate(lines):
        above = value < _line(curve, line)
        users = [name for name, used in thresholds.items() if line in used]
        if len(users) < len(thresholds):
            above = standard.isin(users) & above
        position = F.when(above, F.lit(i)) if position is None else position.when(above, F.lit(i))
    return position.otherwise(F.lit(len(lines)))


def _label_table(standard: str, thresholds: Thresholds) -> Column:
    """The band of each position, as an array; positions that ``standard`` never takes have null fields."""
    palette, lines = BAND_PALETTE[standard], thresholds[standard]
    bands = {lines[0]: (palette["outlier_neg"], "outlier_neg", None)}
    bands |= {high: (palette.get(f"{low}_{high}"), low, high) for low, high in zip(lines, lines[1:])}
    rows = [*(bands.get(line, (None,) * 3) for line in _all_lines(thresholds)), (palette["outlier_pos"], None, "outlier_pos")]
    return F.array(*[F.struct(*[F.lit(v).cast("string").alias(n) for n, v in zip(("color", "band_min", "band_max"), row)]) for row in rows])


def band_labels(position: Column, standard: Column, thresholds: Thresholds = BAND_THRESHOLDS) -> Column:
    """``struct(color, band_min, band_max)`` of a band position found with the same ``thresholds``; null fields for an unknown standard."""
    tables = F
    for name in thresholds:
        tables = tables.when(standard == F.lit(name), _label_table(name, thresholds))
    band = F.get(tables, position)
    return F.struct(*[band.getField(n).alias(n) for n in ("color", "band_min", "band_max")])


def band_struct(value: Column, curve: Column, standard: Column) -> Column:
    """Band of ``value`` against the curve row ``curve`` (a struct with the line columns).

    Returns ``struct(color, band_min, band_max)`` for the standard named by
    ``standard`` ('fenton' or 'who'); null fields for any other standard.  A
    null curve row makes every comparison unknown, so the point is
    ``outlier_pos``.  For wide projections prefer computing ``band_position``
    once in its own column and applying ``band_labels`` to it.
    """
    return band_labels(band_position(value, curve, standard), standard)


def outlier_fences(median: Column, plus_one_sd: Column) -> tuple[Column, Column]:
    """Lower and upper outlier fences: the median line -+ OUTLIER_FENCE_SD times the +1 SD step."""
    step = (plus_one_sd - median) * F.lit(OUTLIER_FENCE_SD)
    return median - step, median + step
