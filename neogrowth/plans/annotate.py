"""Stage 2 annotation: growth-restriction flags, weekly series and growth bands.

Scale notes.  Raw measurements are reduced before any per-patient shuffle:
weekly means are aggregated map-side by (patient, week), and the flag inputs
by (patient, visit, day), so a patient with a very large share of the rows
costs a handful of rows per task.  The per-patient window of the gap fill
only sees observed weeks, and shares the patient partitioning of the join
that attaches the patient's sex.  The curve catalogue is a small dimension
joined once for all three measures, broadcast behind a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neogrowth.functions.bands import BAND_THRESHOLDS, Thresholds, band_labels, band_position, outlier_fences
from neogrowth.functions.binding import bound
from neogrowth.functions.numbers import grams_to_kg, week_bucket, week_start_day
from neogrowth.operators.dimension import join_dimension
from neogrowth.operators.timeseries import gap_fill, period_mean
from neogrowth.plans.validate import ADMISSION_VISIT, BIRTH_VISIT
from neogrowth.sources.curves import MEASURES, curves_by_day
from neogrowth.sources.schemas import CURVE_LINES

# Last day on the Fenton curves; later ages use WHO.
FENTON_LAST_DAY = 280

# Patient sex codes that have curves.
CURVE_SEXES = (1, 2)

# Measurement columns in the order of the weekly series.
SERIES_VALUES = ["AC_Peso", "AC_PC", "AC_Talla"]

# Order in which the weekly series is written.
SERIES_ORDER = ["Paciente_ID", "AC_EG_Dias"]

# Measurement columns in the order their band columns are written.
BANDED_MEASURES = ["AC_Peso", "AC_Talla", "AC_PC"]

# Flag columns of each checked visit, in output order.
FLAG_VISITS = {"RCIU": BIRTH_VISIT, "RCEU": ADMISSION_VISIT}
FLAG_MEASURES = {"Peso": "AC_Peso", "Talla": "AC_Talla", "PC": "AC_PC"}
FLAG_COLUMNS = [f"{prefix}_{suffix}" for prefix in FLAG_VISITS for suffix in FLAG_MEASURES]


def curve_sex(sex: Column) -> Column:
    """The patient's sex code when curves exist for it, else null (no curve applies)."""
    return F.when(sex.isin(*CURVE_SEXES), sex)


def curve_standard(day: Column) -> Column:
    """'fenton' up to FENTON_LAST_DAY, 'who' after."""
    return F.when(day <= F.lit(FENTON_LAST_DAY), F.lit("fenton")).otherwise(F.lit("who"))


def _curve_dimension(catalogue: DataFrame) -> DataFrame:
    """Curves keyed for joining: ``curve_standard, curve_sex, curve_day`` and one struct per measure."""
    wide = curves_by_day(catalogue)
    return wide.select(F.col("standard").alias("curve_standard"), F.col("sex").alias("curve_sex"),
                       F.col("days").alias("curve_day"), *MEASURES.values())


def with_curves(df: DataFrame, catalogue: DataFrame, standard: Column, sex: Column, day: Column) -> DataFrame:
    """Left-join the curve row of ``(standard, sex, day)`` to each row; adds a struct column per measure."""
    keyed = df.withColumns({"curve_standard": standard, "curve_sex": sex, "curve_day": day})
    return join_dimension(keyed, _curve_dimension(catalogue), ["curve_standard", "curve_sex", "curve_day"])


# ---------------------------------------------------------------- flags

def patient_flags(valid: DataFrame, eligible: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Eligible patients with their columns followed by the six restriction flags, never null.

    ``RCIU_*`` (birth) and ``RCEU_*`` (admission) are true when some valid
    measurement at that visit is strictly below the Fenton 10th percentile for
    the patient's sex and that exact day, whatever the age.  Weight is compared
    in kg.  No curve row, or a sex without curves, gives false.  Every eligible
    patient has valid measurements at both visits, so the inner join keeps all.
    """
    # "Some row below p10 on that day" equals "the day's minimum is below p10".
    lowest = (valid.filter(F.col("AC_Num").isin(*FLAG_VISITS.values()))
              .groupBy("Paciente_ID", "AC_Num", "AC_EG_Dias")
              .agg(*[F.min(c).alias(c) for c in FLAG_MEASURES.values()]))
    rows = with_curves(lowest.join(eligible, "Paciente_ID"), catalogue,
                       F.lit("fenton"), curve_sex(F.col("Iden_Sexo")), F.col("AC_EG_Dias"))

    def below_p10(measure_col: str) -> Column:
        value = grams_to_kg(F.col(measure_col)) if measure_col == "AC_Peso" else F.col(measure_col)
        return value < F.col(MEASURES[measure_col]).getField("p10")

    about = [F.first(c).alias(c) for c in eligible.columns if c != "Paciente_ID"]  # the same on all rows of a patient
    flags = [F.bool_or(F.coalesce((F.col("AC_Num") == F.lit(visit)) & below_p10(col), F.lit(False))).alias(f"{prefix}_{suffix}")
             for prefix, visit in FLAG_VISITS.items() for suffix, col in FLAG_MEASURES.items()]
    return rows.groupBy("Paciente_ID").agg(*about, *flags).select(*eligible.columns, *FLAG_COLUMNS)


# ---------------------------------------------------------------- weekly series

def weekly_mean(cohort: DataFrame, count: str | None = None) -> DataFrame:
    """Mean weight (g), head size and length per patient and week of corrected age; ``count`` names a column for their number."""
    return period_mean(cohort, "Paciente_ID", week_bucket(F.col("AC_EG_Dias")), "Semana", SERIES_VALUES, count)


def weekly_grid(observed_weeks: DataFrame) -> DataFrame:
    """Gap-free weeks of each patient with ``observed``, ``first_step`` and filled values (weight in g)."""
    return gap_fill(observed_weeks, "Paciente_ID", "Semana", SERIES_VALUES)


def series_from_grid(grid: DataFrame, *extra: str) -> DataFrame:
    """Weekly series columns from a gap-filled grid: age is the week's first day, ``AC_Num`` the 0-based week position."""
    return grid.select(
        "Paciente_ID", "Semana", *SERIES_VALUES,
        week_start_day(F.col("Semana")).alias("AC_EG_Dias"),
        (F.col("Semana") - F.col("first_step")).alias("AC_Num"),
        *extra,
    )


def weekly_series(cohort: DataFrame) -> DataFrame:
    """Each patient resampled to a gap-free weekly series; observed weekly means pass through untouched."""
    return series_from_grid(weekly_grid(weekly_mean(cohort)))


def weekly_series_with_sex(valid: DataFrame, patients: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Weekly series of the given patients, with their curve sex in ``_sex``.

    ``valid`` may hold measurements of other patients too: rows are averaged
    per (patient, week) first and restricted to ``patients`` afterwards, which
    gives the same series as restricting first but shuffles far fewer rows.
    The sex is carried through the gap fill, which reuses the join's patient
    partitioning.  With ``in_ranges`` each task gets a range of patients
    instead, so that sorting by patient later moves no rows between tasks.
    """
    observed = weekly_mean(valid).join(
        patients.select("Paciente_ID", curve_sex(F.col("Iden_Sexo")).alias("_sex")), "Paciente_ID")
    if in_ranges:
        observed = observed.repartitionByRange("Paciente_ID")
    grid = gap_fill(observed, "Paciente_ID", "Semana", SERIES_VALUES, carry=["_sex"])
    return series_from_grid(grid, "_sex")


# ---------------------------------------------------------------- bands

def banded_series(series: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Weekly series (weight converted to kg) with routing columns and the three curve structs joined.

    ``series`` must carry the patient's curve sex in ``_sex``.  Adds
    ``standard`` and ``sex`` (null when no curve applies).
    """
    routed = series.withColumns({
        "AC_Peso": grams_to_kg(F.col("AC_Peso")),
        "standard": curve_standard(F.col("AC_EG_Dias")),
        "sex": F.col("_sex"),
    }).drop("_sex")
    return with_curves(routed, catalogue, F.col("standard"), F.col("sex"), F.col("AC_EG_Dias"))


# What a point with no curve row for its day is labelled: 'outlier_pos' (every
# comparison with a missing line fails) or 'null' (no band at all).
MISSING_CURVE_CHOICES = ("outlier_pos", "null")


def with_band_positions(banded: DataFrame, measures=BANDED_MEASURES, missing_curve: str = "outlier_pos",
                        thresholds: Thresholds = BAND_THRESHOLDS) -> DataFrame:
    """Add ``_pos_<measure>``: the band position of each measure (null when no curve applies).

    Computed in its own projection so that the colour and both labels are
    looked up from one small integer instead of re-running the comparisons.
    With ``missing_curve='null'`` a point without a curve row gets no band
    rather than ``outlier_pos``.
    """
    if missing_curve not in MISSING_CURVE_CHOICES:
        raise ValueError(f"missing_curve must be one of {MISSING_CURVE_CHOICES}")

    def position(m: str) -> Column:
        curve = F.col(MEASURES[m])
        pos = F.when(F.col("sex").isNotNull(), band_position(F.col(m), curve, F.col("standard"), thresholds))
        return F.when(curve.getField("des_0").isNotNull(), pos) if missing_curve == "null" else pos

    return banded.withColumns({f"_pos_{m}": position(m) for m in measures})


def _band(measure_col: str) -> Column:
    return band_labels(F.col(f"_pos_{measure_col}"), F.col("standard"))


def attach_bands(banded: DataFrame, missing_curve: str = "outlier_pos", order: Sequence[str] = ()) -> DataFrame:
    """The wide weekly-bands table: the series and ``_color, _min, _max`` for weight, length and head size.

    With ``order`` the rows are sorted by these columns, before the nine labels make them several times wider.
    """
    positioned = with_band_positions(banded, missing_curve=missing_curve)
    if order:
        positioned = positioned.orderBy(*order)
    bands = {m: _band(m) for m in BANDED_MEASURES}
    return positioned.select(
        "Paciente_ID", "Semana", "AC_Peso", "AC_PC", "AC_Talla", "AC_EG_Dias", "AC_Num",
        *[bands[m].getField(f).alias(f"{m}_{suffix}")
          for m in BANDED_MEASURES for f, suffix in (("color", "color"), ("band_min", "min"), ("band_max", "max"))],
    )


def sorted_bands(valid: DataFrame, patients: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The weekly-bands table of the given patients, ordered by patient and age.

    The observed weeks are put in order of patient, not the filled and banded rows, which are many times larger.
    """
    series = weekly_series_with_sex(valid, patients, in_ranges=True)
    return attach_bands(banded_series(series, catalogue), order=SERIES_ORDER)


def annotate_bands_long(banded: DataFrame, missing_curve: str = "outlier_pos",
                        thresholds: Thresholds = BAND_THRESHOLDS, carry: Sequence[str] = ()) -> DataFrame:
    """One row per weekly point and measure: ``Paciente_ID, Semana, measure, standard, value, color, band_min, band_max``.

    The columns ``carry`` of ``banded`` follow.
    ``thresholds`` names the band lines of each standard; ``FENCED_THRESHOLDS`` adds the outlier fences.
    """
    positioned = with_band_positions(banded, missing_curve=missing_curve, thresholds=thresholds)
    points = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"_pos_{m}").alias("pos"))
        for m in BANDED_MEASURES
    ])
    exploded = positioned.select("Paciente_ID", "Semana", "standard", *carry, F.explode(points).alias("p"))
    band = band_labels(F.col("p.pos"), F.col("standard"), thresholds)
    return exploded.select(
        "Paciente_ID", "Semana", F.col("p.measure").alias("measure"), "standard",
        F.col("p.value").alias("value"), band.getField("color").alias("color"),
        band.getField("band_min").alias("band_min"), band.getField("band_max").alias("band_max"), *carry,
    )


def curve_lookup_long(banded: DataFrame) -> DataFrame:
    """One row per weekly point and curve measure with the looked-up lines (all null without a curve row)."""
    rows = F.array(*[
        F.struct(F.lit(name).alias("measure"),
                 *[F.col(name).getField(line).alias(line) for line in CURVE_LINES])
        for name in MEASURES.values()
    ])
    exploded = banded.select("Paciente_ID", "Semana", "AC_EG_Dias", "standard", "sex", F.explode(rows).alias("c"))
    return exploded.select("Paciente_ID", "Semana", "AC_EG_Dias", "sex", F.col("c.measure").alias("measure"),
                           "standard", *[F.col(f"c.{line}").alias(line) for line in CURVE_LINES])


def classify_measurements(cohort: DataFrame, eligible: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Band of each raw cohort measurement on its own day, for patients with curve sexes.

    Columns: ``Paciente_ID, AC_Num, AC_EG_Dias, measure, standard, value, band_min, band_max``.
    """
    sexes = eligible.select("Paciente_ID", curve_sex(F.col("Iden_Sexo")).alias("sex")).filter(F.col("sex").isNotNull())
    rows = cohort.join(sexes, "Paciente_ID").withColumns({
        "AC_Peso": grams_to_kg(F.col("AC_Peso")),
        "standard": curve_standard(F.col("AC_EG_Dias")),
    })
    joined = with_band_positions(with_curves(rows, catalogue, F.col("standard"), F.col("sex"), F.col("AC_EG_Dias")))
    points = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"_pos_{m}").alias("pos"))
        for m in BANDED_MEASURES
    ])
    exploded = joined.select("Paciente_ID", "AC_Num", "AC_EG_Dias", "standard", F.explode(points).alias("p"))
    band = band_labels(F.col("p.pos"), F.col("standard"))
    return exploded.select(
        "Paciente_ID", "AC_Num", "AC_EG_Dias", F.col("p.measure").alias("measure"), "standard",
        F.col("p.value").alias("value"), band.getField("band_min").alias("band_min"),
        band.getField("band_max").alias("band_max"),
    )


# ---------------------------------------------------------------- z-scores

def zscore(value: Column, curve: Column) -> Column:
    """The z-score of ``value`` between the standard-deviation lines of ``curve``.

    It is linear between neighbouring lines, and the outermost slopes go on beyond them.  Missing
    lines are left out; without two lines, or with lines that do not ascend, the result is null.
    """
    lines = F.filter(F.array(*[F.struct(F.lit(float(i - 3)).alias("z"), curve.getField(line).alias("at"))
                               for i, line in enumerate(CURVE_LINES)]), lambda p: p["at"].isNotNull())

    def neighbours(lines: Column) -> Column:
        count = F.greatest(F.size(lines) - 1, F.lit(0))
        return F.arrays_zip(F.slice(lines, 1, count).alias("low"), F.slice(lines, 2, count).alias("high"))

    def between(pair: Column) -> Column:
        low, high = pair["low"], pair["high"]
        return low["z"] + (high["z"] - low["z"]) * (value - low["at"]) / (high["at"] - low["at"])

    def score(pairs: Column) -> Column:
        ascending = F.forall(pairs, lambda p: p["low"]["at"] < p["high"]["at"])
        reached = F.size(F.filter(pairs, lambda p: p["low"]["at"] <= value))
        return F.when(ascending, bound(F.get(pairs, F.greatest(reached, F.lit(1)) - 1), between))

    return F.when(value.isNotNull() & ~F.isnan(value), bound(bound(lines, neighbours), score))


def zscores_at_birth(births: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each birth row's weight, length and head size as z-scores on the Fenton lines of its exact day.

    ``births`` carry the patient's ``Iden_Sexo``.  A score is null without the value, the age, a sex with
    curves or a curve row for the day.
    """
    rows = with_curves(births, catalogue, F.lit("fenton"), curve_sex(F.col("Iden_Sexo")), F.col("AC_EG_Dias"))
    value = {"AC_Peso": grams_to_kg(F.col("AC_Peso"))}
    return rows.select("Paciente_ID", "AC_EG_Dias", *[
        zscore(value.get(m, F.col(m)), F.col(MEASURES[m])).alias(f"Z_{name}") for name, m in FLAG_MEASURES.items()])


def zscore_change(banded: DataFrame, birth_scores: DataFrame) -> DataFrame:
    """``Paciente_ID, measure, z_birth, z_term, change`` for the weekly points of ``banded`` (one week per patient).

    ``birth_scores`` comes from ``zscores_at_birth``.  Where either score is null, so is the change.
    """
    scores = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"Z_{name}").alias("z_birth"),
                                zscore(F.col(m), F.col(MEASURES[m])).alias("z_term")) for name, m in FLAG_MEASURES.items()])
    rows = banded.join(birth_scores.drop("AC_EG_Dias"), "Paciente_ID", "left").select("Paciente_ID", F.inline(scores))
    return rows.withColumn("change", F.col("z_term") - F.col("z_birth"))


# ---------------------------------------------------------------- implausible measurements

def screen_measurements(cohort: DataFrame, eligible: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``cohort`` with the curve sex of the patient, ``sex``, and ``reason``: why a measurement is implausible on its own day, or null.

    ``beyond_curves``: older than the last day of the WHO curves, as after a mistyped year.
    ``outside_fences``: weight, length or head size lies beyond an outlier fence of that day.  Without a
    curve row for the day or the patient's sex, a value passes.
    """
    last_day = catalogue.filter("standard = 'who'").agg(F.max("days")).first()[0]
    sexes = eligible.select("Paciente_ID", curve_sex(F.col("Iden_Sexo")).alias("_sex"))
    day = F.col("AC_EG_Dias")
    rows = with_curves(cohort.join(sexes, "Paciente_ID"), catalogue, curve_standard(day), F.col("_sex"), day)

    def outside(m: str) -> Column:
        value = grams_to_kg(F.col(m)) if m == "AC_Peso" else F.col(m)
        low, high = outlier_fences(F.col(MEASURES[m]).getField("des_0"), F.col(MEASURES[m]).getField("des_1"))
        return F.coalesce((value < low) | (value >= high), F.lit(False))

    any_outside = outside("AC_Peso") | outside("AC_Talla") | outside("AC_PC")
    reason = F.when(day > F.lit(last_day), "beyond_curves").when(any_outside, "outside_fences")
    return rows.select(*cohort.columns, F.col("_sex").alias("sex"), reason.alias("reason"))
