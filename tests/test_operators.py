"""General operators checked against brute-force Python on generated rows."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from neogrowth.operators.audit import drop_nulls_audited
from neogrowth.operators.keys import drop_ambiguous_keys, flag_by_existence
from neogrowth.operators.timeseries import gap_fill

small_key = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(small_key, small_key), max_size=30), st.integers(1, 8))
def test_ambiguous_keys_match_brute_force(spark, keys, buckets):
    rows = [(f"id{i}", a, b) for i, (a, b) in enumerate(keys)]
    df = spark.createDataFrame(rows, "id string, a long, b long")
    kept, dropped = drop_ambiguous_keys(df, ["a", "b"], salt_buckets=buckets)
    counts = Counter((a, b) for _, a, b in rows)
    assert sorted(kept.collect()) == sorted(r for r in rows if counts[(r[1], r[2])] == 1)
    assert sorted(dropped.collect()) == sorted(r for r in rows if counts[(r[1], r[2])] > 1)


def test_hot_key_is_split_and_dropped_whole(spark):
    rows = [(f"id{i}", None, None) for i in range(2000)] + [("x", 1, 1)]
    df = spark.createDataFrame(rows, "id string, a long, b long")
    kept, dropped = drop_ambiguous_keys(df, ["a", "b"], salt_buckets=16)
    assert [r.id for r in kept.collect()] == ["x"]
    assert dropped.count() == 2000


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32)),
                          st.one_of(st.none(), st.integers(0, 5))), max_size=20))
def test_null_audit_partitions_input(spark, values):
    rows = [(f"id{i}", x, y) for i, (x, y) in enumerate(values)]
    df = spark.createDataFrame(rows, "Paciente_ID string, x double, y long")
    kept, dropped = drop_nulls_audited(df, ["x", "y"], "t")
    missing_x = [r for r in rows if r[1] is None or r[1] != r[1]]
    missing_y = [r for r in rows if r not in missing_x and r[2] is None]
    assert kept.count() + dropped.count() == len(rows)
    assert Counter(r.column_name for r in dropped.collect()) == Counter(
        ["x"] * len(missing_x) + ["y"] * len(missing_y))


def test_flag_by_existence_never_null(spark):
    entities = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    facts = spark.createDataFrame([("a", 0), ("a", 0), ("b", 1), ("z", 0), ("c", None)], "id string, n long")
    got = flag_by_existence(entities, facts, "id", {"zero": F.col("n") == 0, "one": F.col("n") == 1})
    assert sorted(tuple(r) for r in got.collect()) == [("a", True, False), ("b", False, True), ("c", False, False)]


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from(["p", "q"]),
                       st.dictionaries(st.integers(-5, 30), st.floats(-1e6, 1e6, allow_nan=False), min_size=1,
                                       max_size=6), min_size=1))
def test_gap_fill_is_contiguous_and_bounded(spark, series):
    rows = [(k, s, v) for k, obs in series.items() for s, v in obs.items()]
    df = spark.createDataFrame(rows, "id string, s long, v double")
    got = gap_fill(df, "id", "s", ["v"]).collect()
    for key, obs in series.items():
        mine = sorted((r.s, r.v, r.observed) for r in got if r.id == key)
        steps = [s for s, _, _ in mine]
        assert steps == list(range(min(obs), max(obs) + 1))
        known = sorted(obs)
        for s, v, observed in mine:
            if observed:
                assert v == obs[s]
            else:
                lo = max(k for k in known if k < s)
                hi = min(k for k in known if k > s)
                assert min(obs[lo], obs[hi]) - 1e-6 <= v <= max(obs[lo], obs[hi]) + 1e-6
