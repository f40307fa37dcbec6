"""A patient worked by hand: weekly means, linear fill, band labels and restriction flags."""

import pytest

from builders import WEIGHT_LINES, code, make_inputs, patient, percentile_rows, visit, zscore_rows
from neogrowth.plans.pipeline import Pipeline

# A made-up girl born at 210 days of gestation on 2021-01-01 12:00 UTC.
BIRTH = 1_609_502_400_000


@pytest.fixture(scope="module")
def pipeline(spark):
    docs = [patient("p1", birth_ms=BIRTH, weight=1000.0, sex=2, talla=36.0, pc=26.0, ga=210.0, visits=[
        visit(1, 1_609_740_000_000, 37.0, 1100.0, 27.0),   # 2021-01-04 06:00: 2.75 days -> day 212
        visit(2, 1_611_316_800_000, 41.0, 1650.0, 29.5),   # 2021-01-22 12:00: day 231
    ])]
    days = range(154, 351)
    inputs = make_inputs(
        spark, docs, codes=[code("p1", 101, 1)],
        zscores=zscore_rows("peso", "ninas", "fenton", days, WEIGHT_LINES),
        percentiles=percentile_rows("peso", "ninas", days, 1.35),
    )
    return Pipeline(spark, "unused", inputs=inputs)


def test_measurement_ages(pipeline):
    rows = sorted((r.AC_Num, r.AC_EG_Dias) for r in pipeline.measurements.collect())
    assert rows == [(0, 210), (1, 212), (2, 231)]


def test_weekly_series_and_bands(pipeline):
    rows = [r.asDict() for r in pipeline.weekly_bands.orderBy("Semana").collect()]
    got = [(r["Semana"], r["AC_EG_Dias"], r["AC_Num"], r["AC_Peso"], r["AC_Talla"], r["AC_PC"],
            r["AC_Peso_color"], r["AC_Peso_min"], r["AC_Peso_max"]) for r in rows]
    expected = [
        (30, 210, 0, 1.05, 36.5, 26.5, "#ff7402", "outlier_neg", None),
        (31, 217, 1, 1.25, 38.0, 27.5, "#0e7dc2", "des_2Neg", "des_1Neg"),
        (32, 224, 2, 1.45, 39.5, 28.5, "#08c754", "des_1Neg", "des_0"),
        (33, 231, 3, 1.65, 41.0, 29.5, "#0e7dc2", "des_1", "des_2"),
    ]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:3] == e[:3] and g[6:] == e[6:]
        assert g[3:6] == pytest.approx(e[3:6], abs=1e-12)


def test_no_curve_row_is_outlier_pos(pipeline):
    # No length curves were supplied, so every length is outlier_pos with the Fenton colour.
    rows = pipeline.weekly_bands.select("AC_Talla_color", "AC_Talla_min", "AC_Talla_max").distinct().collect()
    assert [tuple(r) for r in rows] == [("#ff7402", None, "outlier_pos")]


def test_restriction_flags(pipeline):
    row = pipeline.patient_flags.collect()[0].asDict()
    assert row["RCIU_Peso"] is True and row["RCEU_Peso"] is True
    assert not any(row[c] for c in ("RCIU_Talla", "RCIU_PC", "RCEU_Talla", "RCEU_PC"))


def test_missing_curve_can_leave_bands_empty(pipeline):
    from neogrowth.plans.annotate import attach_bands

    rows = attach_bands(pipeline.banded, missing_curve="null").select(
        "AC_Talla_color", "AC_Talla_min", "AC_Talla_max", "AC_Peso_min").collect()
    assert all(r.AC_Talla_color is None and r.AC_Talla_min is None and r.AC_Talla_max is None for r in rows)
    assert all(r.AC_Peso_min is not None for r in rows)


def test_weekly_growth_velocity(pipeline):
    import math

    from neogrowth.plans.reports import weekly_growth_velocity

    rows = {r.Semana: r for r in weekly_growth_velocity(pipeline.weekly_series).collect()}
    assert rows[30].weight_g_kg_day is None
    assert rows[31].weight_g_kg_day == pytest.approx(1000 * math.log(1250 / 1050) / 7)
    assert rows[33].length_cm_week == pytest.approx(1.5) and rows[33].head_cm_week == pytest.approx(1.0)


def test_zscore_change(pipeline):
    from neogrowth.plans import annotate, normalise

    birth = annotate.zscores_at_birth(normalise.birth_measurements(pipeline.docs, carry=["Iden_Sexo"]), pipeline.catalogue)
    rows = {r.measure: r for r in annotate.zscore_change(pipeline.banded.filter("Semana = 33"), birth).collect()}
    # 1.0 kg lies 0.1 below the lowest line, where lines are 0.15 apart; 1.65 kg is halfway between +1 and +2.
    assert rows["AC_Peso"].z_birth == pytest.approx(-3 - 0.1 / 0.15)
    assert rows["AC_Peso"].z_term == pytest.approx(1.5)
    assert rows["AC_Peso"].change == pytest.approx(4.5 + 0.1 / 0.15)
    assert rows["AC_Talla"].change is None and rows["AC_PC"].change is None  # no curves for them


def test_cohort_percentiles_are_exact_ranks_within_the_allowed_error(spark):
    from neogrowth.plans.reports import PERCENTILE_ACCURACY, cohort_percentile_curves

    n = 20_000
    rows = spark.range(1, n + 1).selectExpr(
        "1L AS sex", "40L AS Semana", "id / 1000D AS AC_Peso", "double(id) AS AC_Talla", "double(-id) AS AC_PC")
    found = {r.measure: r for r in cohort_percentile_curves(rows.union(rows.selectExpr("NULL", "Semana", "9D", "9D", "9D"))).collect()}
    error = n / PERCENTILE_ACCURACY + 1
    assert {r.n for r in found.values()} == {n}
    assert [found["AC_Talla"][q] for q in ("p10", "p50", "p90")] == pytest.approx([2_000, 10_000, 18_000], abs=error)
    assert [found["AC_PC"][q] for q in ("p10", "p50", "p90")] == pytest.approx([-18_000, -10_000, -2_000], abs=error)
