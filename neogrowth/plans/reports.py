"""Cohort reports built on the stage tables: band distributions, restriction prevalence,
data-quality summaries and follow-up extent.  All are partial-aggregation friendly:
each task reduces its rows per group before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neogrowth.functions.bands import band_labels
from neogrowth.plans import normalise, validate
from neogrowth.plans.annotate import BANDED_MEASURES, FLAG_COLUMNS, with_band_positions
from neogrowth.sources.schemas import CURVE_LINES, SHEET_VARIABLES

# Week of term-equivalent age (40 weeks, day 280).
TERM_WEEK = 40

# Cohort percentiles reported per sex, measure and week.
COHORT_QUANTILES = (0.1, 0.5, 0.9)

# Accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def band_distribution(banded: DataFrame) -> DataFrame:
    """Weekly points per (standard, sex, measure, week, band) for patients with sex 1 or 2; null labels form groups.

    ``banded`` comes from ``banded_series``.  Weeks are first counted per combination of the bands of all measures,
    and only these few counts are unfolded per measure and labelled.  A patient has one point per week and measure,
    so points count patients too.
    """
    positions = {m: f"_pos_{m}" for m in BANDED_MEASURES}
    combos = (with_band_positions(banded.filter("sex IS NOT NULL"))
              .groupBy("standard", "sex", "Semana", *positions.values()).agg(F.count(F.lit(1)).alias("n")))
    points = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(pos).alias("pos")) for m, pos in positions.items()])
    unfolded = combos.select("standard", "sex", "Semana", "n", F.inline(points))
    counts = unfolded.groupBy("standard", "sex", "measure", "Semana", "pos").agg(F.sum("n").alias("points"))
    band = band_labels(F.col("pos"), F.col("standard"))
    return counts.select("standard", "sex", "measure", "Semana", band.getField("band_min").alias("band_min"),
                         band.getField("band_max").alias("band_max"), "points", F.col("points").alias("patients"))


def restriction_prevalence_by_site(flags: DataFrame) -> DataFrame:
    """Per site (null site is its own group): eligible patients and how many carry each restriction flag."""
    return flags.groupBy("Iden_Sede").agg(
        F.count(F.lit(1)).alias("patients"),
        *[F.count_if(F.col(c)).alias(c.lower()) for c in FLAG_COLUMNS],
    )


def cleaning_summary(audit: DataFrame) -> DataFrame:
    """Stage-1 dropped rows and distinct patients per (source_table, reason, column_name)."""
    return audit.groupBy("source_table", "reason", "column_name").agg(
        F.count(F.lit(1)).alias("dropped_rows"), F.count_distinct("Paciente_ID").alias("patients"))


def missing_curve_days(lookup_long: DataFrame) -> DataFrame:
    """Points with a curve sex that found no curve row, per (standard, sex, measure, day)."""
    no_row = F.lit(True)
    for line in CURVE_LINES:
        no_row = no_row & F.col(line).isNull()
    return (lookup_long.filter(F.col("sex").isNotNull() & no_row)
            .groupBy("standard", "sex", "measure", "AC_EG_Dias")
            .agg(F.count(F.lit(1)).alias("points")))


def patient_growth_summary(grid_series: DataFrame) -> DataFrame:
    """Follow-up extent per patient: first/last week, weeks, observed weeks, measurements, first/last weight (g).

    ``grid_series`` is the weekly series with the ``observed`` marker and, on observed weeks, their number of ``measurements``.
    """
    return grid_series.groupBy("Paciente_ID").agg(
        F.min("Semana").alias("first_week"),
        F.max("Semana").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(F.col("observed")).alias("observed_weeks"),
        F.sum(F.when(F.col("observed"), F.col("measurements"))).alias("measurements"),
        F.min_by("AC_Peso", "Semana").alias("first_weight_g"),
        F.max_by("AC_Peso", "Semana").alias("last_weight_g"),
    )


def bands_at_term_week(bands_long: DataFrame) -> DataFrame:
    """Each patient's band per measure at week 40, where the series reaches it."""
    return (bands_long.filter(F.col("Semana") == TERM_WEEK)
            .select("Paciente_ID", "measure", "value", "band_min", "band_max", "color"))


def feeding_by_restriction(flags: DataFrame) -> DataFrame:
    """Per flag, flag value and sheet variable: patients, patients with the variable, and its mean.

    The table is first reduced to one row per combination of the six flags
    (at most 64), with counts and sums per variable; only those few rows are
    then unfolded per flag and variable.
    """
    combos = flags.groupBy(*FLAG_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(v).alias(f"_c_{v}") for v in SHEET_VARIABLES],
        *[F.sum(v).alias(f"_s_{v}") for v in SHEET_VARIABLES],
    )
    pairs = F.array(*[
        F.struct(F.lit(flag).alias("flag"), F.col(flag).alias("value"), F.lit(v).alias("variable"),
                 F.col(f"_c_{v}").alias("present"), F.col(f"_s_{v}").alias("total"))
        for flag in FLAG_COLUMNS for v in SHEET_VARIABLES
    ])
    unfolded = combos.select("_n", F.explode(pairs).alias("p")).select("_n", "p.*")
    summed = unfolded.groupBy("flag", "value", "variable").agg(
        F.sum("_n").alias("patients"), F.sum("present").alias("present"), F.sum("total").alias("total"))
    return summed.select(
        "flag", "value", "variable", F.col("patients").cast("long").alias("patients"),
        F.col("present").cast("long").alias("present"),
        F.when(F.col("present") > 0, F.col("total") / F.col("present")).alias("mean"),
    )


def cohort_percentile_curves(banded: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th cohort percentiles per sex (1 or 2), measure and week (weight in kg)."""
    rows = banded.filter("sex IS NOT NULL")
    points = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in BANDED_MEASURES])
    long = rows.select("sex", "Semana", F.explode(points).alias("p")).select("sex", "Semana", "p.*")
    q = long.groupBy("sex", "measure", "Semana").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(COHORT_QUANTILES), PERCENTILE_ACCURACY).alias("_q"),
    )
    return q.select("sex", "measure", "Semana", "n",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def sheet_duplicate_keys(sheet: DataFrame, patients: DataFrame) -> DataFrame:
    """Business keys on two or more sheet rows, with their workbooks and whether a patient has the key."""
    repeated = (sheet.filter(F.col("Iden_Sede").isNotNull() & F.col("Iden_Codigo").isNotNull())
                .groupBy("Iden_Sede", "Iden_Codigo")
                .agg(F.count(F.lit(1)).alias("sheet_rows"),
                     F.array_sort(F.collect_set("workbook")).alias("workbooks"))
                .filter(F.col("sheet_rows") >= 2))
    keys = patients.select("Iden_Sede", "Iden_Codigo", F.lit(True).alias("_matched")).dropDuplicates(
        ["Iden_Sede", "Iden_Codigo"])
    joined = repeated.join(keys, ["Iden_Sede", "Iden_Codigo"], "left")
    return joined.select("Iden_Sede", "Iden_Codigo", "sheet_rows", "workbooks",
                         F.coalesce(F.col("_matched"), F.lit(False)).alias("matched"))


def orphan_code_docs(code_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Code documents whose id matches no patient document (exact text)."""
    orphans = code_docs.join(docs.select("Paciente_ID"), "Paciente_ID", "left_anti")
    ident = F.col("Identificacion")
    return orphans.select("Paciente_ID", ident.getField("Iden_Codigo").alias("Iden_Codigo"),
                          ident.getField("Iden_Sede").alias("Iden_Sede"))


def weekly_growth_velocity(series: DataFrame) -> DataFrame:
    """Growth velocity between consecutive weeks of each patient's weekly series.

    Weight velocity follows the exponential model, in g/kg/day:
    ``1000 * ln(W / W_prev) / (days - days_prev)`` with weights in grams;
    length and head velocities are cm per week.  The first week of a patient
    has no previous week and gives nulls.  The window holds one patient's
    weeks, which the gap-free series bounds by the follow-up span.
    """
    by_age = Window.partitionBy("Paciente_ID").orderBy("Semana")
    prev = {c: F.lag(c).over(by_age) for c in ("AC_Peso", "AC_Talla", "AC_PC", "AC_EG_Dias")}
    days = F.col("AC_EG_Dias") - prev["AC_EG_Dias"]
    return series.select(
        "Paciente_ID", "Semana", "AC_EG_Dias", F.col("AC_Peso").alias("weight_g"),
        (F.lit(1000.0) * F.log(F.col("AC_Peso") / prev["AC_Peso"]) / days).alias("weight_g_kg_day"),
        ((F.col("AC_Talla") - prev["AC_Talla"]) * F.lit(7.0) / days).alias("length_cm_week"),
        ((F.col("AC_PC") - prev["AC_PC"]) * F.lit(7.0) / days).alias("head_cm_week"),
    )


def patient_attrition(docs: DataFrame, first_pass: DataFrame, second_pass: DataFrame, patients: DataFrame,
                      valid: DataFrame) -> DataFrame:
    """For every patient document, the ``step`` at which it is lost and the ``reason``, or step ``eligible``.

    A document without a complete identity names its first missing column.  ``first_pass`` and ``second_pass``
    hold the patients dropped for a repeated business key, ``patients`` those that are left; each of them fails
    a validation rule or is eligible.  The four groups share no patient, so they need no join.
    """
    nothing = F.lit(None).cast("string").alias("reason")
    fields = normalise.document_fields(docs).filter(F.col("identity_missing").isNotNull())
    unidentified = fields.select("Paciente_ID", F.lit(normalise.IDENTITY[0]).alias("step"), F.col("identity_missing").alias("reason"))
    repeated = [rows.select("Paciente_ID", F.lit(name).alias("step"), nothing).distinct() for name, rows in (
        (normalise.PATIENTS_KEY_PASS, first_pass), (normalise.ENRICHED_KEY_PASS, second_pass))]
    failed = F.coalesce(*[F.when(condition, F.lit(rule)) for rule, condition in validate.patient_rule_failures()])
    judged = validate.existence_flags(patients, valid, ["Iden_Sexo"]).select("Paciente_ID", failed.alias("reason"))
    step = F.when(F.col("reason").isNull(), "eligible").otherwise("validation")
    return unidentified.union(repeated[0]).union(repeated[1]).union(judged.select("Paciente_ID", step.alias("step"), "reason"))
