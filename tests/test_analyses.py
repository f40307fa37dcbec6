"""Charts, follow-up, growth factors and outliers against direct computations.  All infants are made up for the tests."""

from datetime import datetime, timezone
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from builders import WEIGHT_LINES, DAY_MS, make_inputs, patient, visit, zscore_rows
from neogrowth.operators.regression import grouped_regression
from neogrowth.plans import charts, normalise, outliers, retention
from neogrowth.plans.pipeline import Pipeline
from neogrowth.sources.schemas import CURVE_LINES

BIRTH = 1_609_502_400_000


def test_regression_equals_least_squares_with_site_dummies(spark):
    rng = np.random.default_rng(3)
    site, a, b = rng.integers(0, 4, 60), rng.normal(50, 2, 60), rng.integers(0, 2, 60)
    y = 0.3 * a - 2.0 * b + site + rng.normal(0, 1, 60)
    rows = [(int(s), float(u), int(v), 2.0 * float(u) + int(s), 1.0, float(w)) for s, u, v, w in zip(site, a, b, y)]
    odd = [(None, 1.0, 1, 1.0, 1.0, 1.0), (1, None, 1, 1.0, 1.0, 1.0), (1, 1.0, 1, 1.0, 1.0, float("nan"))]
    schema = "site long, a double, b long, twice double, flat double, y double"
    table = spark.createDataFrame(rows + odd, schema).repartition(3)

    design = np.column_stack([a, b, site[:, None] == np.arange(4)])
    expected, (squares,), *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * squares / (60 - 6))
    found = {r.term: r for r in grouped_regression(table, "y", ["a", "b", "flat"], "site").collect()}
    assert {r.n for r in found.values()} == {60}
    for i, term in enumerate("ab"):
        assert (found[term].coefficient, found[term].std_error) == pytest.approx((expected[i], errors[i]))
    assert found["flat"].coefficient is None and found["flat"].std_error is None

    # Within a site, "twice" moves with "a": neither effect can be told from the other, but that of "b" can.
    found = {r.term: r.coefficient for r in grouped_regression(table, "y", ["a", "b", "twice"], "site").collect()}
    assert found == {"a": None, "b": pytest.approx(expected[1]), "twice": None}


def test_regression_without_enough_rows(spark):
    table = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 5.0)], "site long, a double, y double")
    assert [tuple(r) for r in grouped_regression(table, "y", ["a"], "site").collect()] == [("a", 2, pytest.approx(3.0), None)]
    assert [tuple(r) for r in grouped_regression(table.limit(0), "y", ["a", "site"], "site").collect()] == [("a", 0, None, None), ("site", 0, None, None)]


def test_chart_equals_direct_minimisation(spark):
    rng = np.random.default_rng(5)
    rows = [(1, d, 1000.0 + 20 * (d - 200) + float(e), 40.0, 30.0 + float(e) / 100) for d, e in zip(rng.integers(200, 290, 80).tolist(), rng.normal(0, 90, 80)) if not 230 <= d < 245]
    rows += rows[:5] + [(2, 215, 1500.0, 41.0, 30.0)]
    found = charts.growth_curves(spark.createDataFrame(rows, "sex long, AC_EG_Dias long, AC_Peso double, AC_Talla double, AC_PC double"), smoothness=50.0).collect()

    weeks = np.array([r[1] // 7 for r in rows[:-1]])
    y = np.log([r[2] / 1000 for r in rows[:-1]])
    grid = np.arange(weeks.min(), weeks.max() + 1)
    design = np.vstack([weeks[:, None] == grid, np.sqrt(50.0) * np.diff(np.eye(len(grid)), 2, axis=0)])

    def smooth(values):
        return np.linalg.lstsq(design, np.append(values, np.zeros(len(grid) - 2)), rcond=None)[0]

    middle = smooth(y)
    deviation = np.sqrt(np.maximum(smooth((y - middle[weeks - grid[0]]) ** 2), 0))
    boys = sorted((r for r in found if r.sex == 1 and r.measure == "peso"), key=lambda r: r.days)
    assert [(r.days, r.n) for r in boys] == [(7 * w, int((weeks == w).sum())) for w in grid]
    for k, line in enumerate(CURVE_LINES):
        assert [r[line] for r in boys] == pytest.approx(np.exp(middle + (k - 3) * deviation))
    assert [(r.days, r.n, r.des_3Neg, r.des_3) for r in found if r.sex == 2 and r.measure == "talla"] == [(210, 1, pytest.approx(41.0), pytest.approx(41.0))]


def test_retention_equals_a_sequential_count(spark):
    rng = np.random.default_rng(11)
    ends = [(str(i), [None, 1, 2][s], int(d), bool(gone)) for i, (s, d, gone) in enumerate(zip(rng.integers(0, 3, 90), rng.integers(0, 12, 90), rng.integers(0, 2, 90)))]
    expected = {}
    for site in (None, 1, 2):
        share = 1.0
        for day in range(12):
            at_risk, lost = (sum(s == site and test for _, s, d, gone in ends for test in [t(d, gone)]) for t in (lambda d, _: d >= day, lambda d, gone: d == day and gone))
            if lost:
                share *= 1 - lost / at_risk
                expected[site, day] = (at_risk, lost, pytest.approx(share))
    found = retention.retention(spark.createDataFrame(ends, "Paciente_ID string, Iden_Sede long, day long, lost boolean")).collect()
    assert {(r.Iden_Sede, r.day): tuple(r[2:]) for r in found} == expected


def test_who_counts_as_lost(spark):
    def at(*days):
        return [visit(1, BIRTH + int(d * DAY_MS), 40.0, 2000.0, 30.0) for d in days]

    docs = [
        patient("silent", visits=at(3, 10.5, 10.5, -2, 500)),  # before birth and after the key date: neither counts
        patient("recent", visits=at(3, 110)), patient("exactly 90 days", visits=at(110)), patient("complete", ga=280.0, visits=at(0, 182)),
        patient("never came", visits=()), patient("unknown age", ga=None, visits=at(3)),
    ]
    key_date = datetime.fromtimestamp((BIRTH + 200 * DAY_MS) / 1000, timezone.utc)
    inputs = make_inputs(spark, docs)
    patients = inputs.patient_docs.selectExpr("Paciente_ID", "1L AS Iden_Sede")
    found = retention.follow_up_ends(normalise.visit_spans(inputs.patient_docs, key_date), patients, key_date).collect()
    assert {r.Paciente_ID: (r.day, r.lost) for r in found} == {
        "silent": (7, True), "recent": (107, False), "exactly 90 days": (0, False), "complete": (182, False)}


def test_outliers_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    planted = {"a": {3: 0.001}, "b": {2: 1.9}, "c": {}, "d": {1: 0.001}}  # factor by visit; 0.001 is a weight in kg
    series = {}
    for name, wrong in planted.items():
        days = sorted(rng.integers(1, 60, 3 if name == "d" else 8).tolist())
        series[name] = [(210 + d, (1400.0 + 4 * d + float(rng.normal(0, 5))) * wrong.get(i, 1.0)) for i, d in enumerate(days)]
        series[name] += series[name][-1:]
    docs = [patient(name, weight=1400.0, visits=[visit(i + 1, BIRTH + (d - 210) * DAY_MS, 40.0, w, 30.0) for i, (d, w) in enumerate(rows)])
            for name, rows in series.items()]
    p = Pipeline(spark, "", make_inputs(spark, docs, zscores=zscore_rows("peso", "ninas", "fenton", range(200, 281), WEIGHT_LINES)))

    def score(kg):
        low = max([i for i, line in enumerate(WEIGHT_LINES[:-1]) if line <= kg], default=0)
        return low - 3 + (kg - WEIGHT_LINES[low]) / (WEIGHT_LINES[low + 1] - WEIGHT_LINES[low])

    expected = {}
    for name, rows in series.items():
        points = [(210, 1400.0), *rows]
        slope = median((score(w / 1000) - score(v / 1000)) / (e - d) for (d, v), (e, w) in combinations(points, 2) if d != e)
        start = median(score(w / 1000) - slope * d for d, w in points)
        for i, (day, grams) in enumerate(points):
            residual = score(grams / 1000) - slope * day - start
            if len(points) >= 5 and abs(residual) > 3:
                expected[name, i] = (day, "AC_Peso", grams / 1000, pytest.approx(residual), abs(score(grams) - slope * day - start) <= 3)
    found = outliers.conditional_outliers(normalise.build_measurements(p.docs, carry=["Iden_Sexo"]), p.catalogue).collect()
    assert {(r.Paciente_ID, r.AC_Num): (r.AC_EG_Dias, r.measure, r.value, r.residual, r.unit_error) for r in found} == expected
    assert expected["a", 4][-1] and not expected["b", 3][-1] and {name for name, _ in expected} >= {"a", "b"}
