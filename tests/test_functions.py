"""Scalar column builders: dates, ages, sheet cells, weeks and bands."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from neogrowth.functions.bands import band_struct, outlier_fences
from neogrowth.functions.dates import age_in_days, parse_epoch_date
from neogrowth.functions.numbers import parse_decimal, parse_integer, sentinel_to_null, week_bucket


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_epoch_text_parsing(spark):
    raws = ["1613148710000", "-1", "", "NaN", "2021-02-12T16:51:50Z", "1.6131487e+12", "1613148710000.0",
            "9223372036854", "9223372036855", "-9223372036855", "99999999999999999999", None, " 1", "+1", "-9223372036854775808"]
    got = _one(spark, parse_epoch_date(F.col("raw")), [(r,) for r in raws], "raw string")
    assert got[0] == dt.datetime(2021, 2, 12, 16, 51, 50)
    assert got[1] == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    assert got[2:7] == [None] * 5
    assert got[7] is not None
    assert got[8:] == [None] * 7


def test_epoch_text_may_have_leading_zeros(spark):
    raws = ["007", "-0", "7 ", "7.0", "-"]
    got = _one(spark, parse_epoch_date(F.col("raw")), [(r,) for r in raws], "raw string")
    assert got == [dt.datetime(1970, 1, 1, 0, 0, 0, 7000), dt.datetime(1970, 1, 1), None, None, None]


def test_parsing_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        got = _one(spark, parse_epoch_date(F.col("raw")), [("1613148710000",)], "raw string")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2021, 2, 12, 16, 51, 50)]


def test_age_counts_whole_24_hour_periods(spark):
    hour = 3_600_000
    birth = 1_609_542_000_000                            # 2021-01-01 23:00 UTC
    rows = [(birth, birth + 2 * hour, 200),              # 01:00 the next calendar day: still 0 days
            (birth, birth - 12 * hour, 200),             # 12 hours before birth: -1
            (birth, birth + 72 * hour - 60_000, 200),    # 2 days 23:59: 2
            (birth, None, 200), (birth, birth, None)]
    got = _one(spark, age_in_days(F.col("v"), F.col("b"), F.col("ga")), rows, "b long, v long, ga long")
    assert got == [200, 199, 202, None, None]


def test_sheet_cells(spark):
    cells = ["1337.0", " 1337 ", "12.9", "-12.9", "36,4", "#NULL!", "", None, "1e3", "abc", "12.", ".5", "\t7\n"]
    ints = _one(spark, parse_integer(F.col("c")), [(c,) for c in cells], "c string")
    assert ints == [1337, 1337, 12, -12, None, None, None, None, 1000, None, None, None, 7]
    dbls = _one(spark, parse_decimal(F.col("c")), [(c,) for c in cells], "c string")
    assert dbls == [1337.0, 1337.0, 12.9, -12.9, None, None, None, None, 1000.0, None, None, None, 7.0]


def test_sentinel_only_exact(spark):
    cells = ["#NULL!", "#null!", " #NULL!", "", None, "3"]
    assert _one(spark, sentinel_to_null(F.col("c")), [(c,) for c in cells], "c string") == [
        None, "#null!", " #NULL!", "", None, "3"]


def test_week_bucket_floors(spark):
    assert _one(spark, week_bucket(F.col("d")), [(171,), (280,), (-1,), (0,), (6,), (7,)], "d long") == [
        24, 40, -1, 0, 0, 1]


LINES = "struct<des_3Neg:double,des_2Neg:double,des_1Neg:double,des_0:double,des_1:double,des_2:double,des_3:double>"


@pytest.mark.parametrize("value,standard,expected", [
    (0.5, "fenton", ("#ff7402", "outlier_neg", None)),
    (1.0, "fenton", ("#8310cc", "des_3Neg", "des_2Neg")),   # equal to a line: the band above it
    (3.5, "fenton", ("#08c754", "des_0", "des_1")),
    (6.0, "fenton", ("#ff7402", None, "outlier_pos")),      # equal to the last line
    (1.5, "who", ("#bd8f5d", "outlier_neg", None)),         # WHO starts at -2 SD
    (5.5, "who", ("#bd8f5d", None, "outlier_pos")),         # WHO ends at +2 SD
    (3.0, "who", ("#73bc90", "des_0", "des_1")),
])
def test_band_edges(spark, value, standard, expected):
    lines = {"des_3Neg": 1.0, "des_2Neg": 2.0, "des_1Neg": 2.5, "des_0": 3.0, "des_1": 4.0, "des_2": 5.0, "des_3": 6.0}
    df = spark.createDataFrame([(value, standard, lines)], f"v double, s string, c {LINES}")
    got = df.select(band_struct(F.col("v"), F.col("c"), F.col("s")).alias("b")).collect()[0].b
    assert tuple(got) == expected


def test_band_without_curve_row_is_outlier_pos(spark):
    df = spark.createDataFrame([(1.0, "fenton", None), (1.0, "who", None), (1.0, "other", None)],
                               f"v double, s string, c {LINES}")
    got = [tuple(r.b) if r.b else None for r in df.select(band_struct(F.col("v"), F.col("c"), F.col("s")).alias("b")).collect()]
    assert got == [("#ff7402", None, "outlier_pos"), ("#bd8f5d", None, "outlier_pos"), (None, None, None)]


def test_outlier_fences(spark):
    df = spark.createDataFrame([(3.0, 4.0)], "m double, p double")
    low, high = outlier_fences(F.col("m"), F.col("p"))
    assert tuple(df.select(low, high).collect()[0]) == (-2.0, 8.0)
