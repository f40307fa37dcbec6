"""Stage behaviour on hand-built edge cases.  Every patient here is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from builders import DAY_MS, WEIGHT_LINES, code, make_inputs, patient, percentile_rows, sheet_row, visit, zscore_rows
from neogrowth.plans import normalise
from neogrowth.plans.pipeline import Pipeline

B = 1_609_502_400_000  # birth time used throughout


def ok_visits(n=2, start_day=1):
    return [visit(i + 1, B + (start_day + 7 * i) * DAY_MS, 40.0 + i, 1500.0 + 100 * i, 30.0 + i) for i in range(n)]


def run(spark, docs, codes=None, sheet=(), zscores=(), percentiles=()):
    codes = codes if codes is not None else [code(d["_id"]["$oid"], i + 1, 1) for i, d in enumerate(docs)]
    return Pipeline(spark, "unused", inputs=make_inputs(spark, docs, codes, sheet, zscores, percentiles))


def audit_rows(p):
    return sorted(tuple(r) for r in p.cleaning_audit.collect())


def test_first_null_column_is_blamed_once(spark):
    docs = [patient("a", weight=float("nan"), sex=None, visits=ok_visits()),
            patient("b", talla=None, pc=None, visits=ok_visits())]
    rows = audit_rows(run(spark, docs))
    assert ("Identificacion", "null", "Iden_PesoParto", "a") in rows
    assert ("ExamenRecienNacido", "null", "ERN_Talla", "b") in rows
    assert len([r for r in rows if r[3] == "a"]) == 1


def test_missing_or_empty_visit_list(spark):
    docs = [patient("a", visits=None), patient("b", visits=[]), patient("c", visits=ok_visits())]
    p = run(spark, docs)
    rows = audit_rows(p)
    assert ("Antropometria", "null", "V_id", "a") in rows and ("Antropometria", "null", "V_id", "b") in rows
    births = {r.Paciente_ID for r in p.measurements.filter("AC_Num = 0").collect()}
    assert births == {"a", "b", "c"}
    assert {r.Paciente_ID for r in p.eligible.collect()} == {"c"}


def test_bad_dates_and_early_visit(spark):
    docs = [patient("a", ga=230.9, visits=[
        visit(1, None, 40.0, 1500.0, 30.0, raw={"$date": {"$numberLong": "2021-01-02T00:00:00Z"}}),
        visit(2, B - 12 * 3600 * 1000, 40.0, 1500.0, 30.0),
        visit(3, None, 40.0, 1500.0, 30.0, raw={"$date": None}),
    ])]
    p = run(spark, docs)
    rows = sorted((r.AC_Num, r.AC_EG_Dias) for r in p.measurements.collect())
    assert rows == [(0, 230), (2, 229)]
    assert sorted(r[2] for r in audit_rows(p)) == ["AN_timestamp", "AN_timestamp"]


def test_business_keys(spark):
    docs = [patient(x, visits=ok_visits()) for x in "abcdefg"]
    codes = [code("a", 7, 1), code("b", 7, 2),            # same code at two sites: both kept
             code("c", 8, 3), code("d", 8, 3)]            # same site and code: both dropped
    # e, f, g have no code document: three null keys, all dropped
    p = run(spark, docs, codes=codes)
    assert {r.Paciente_ID for r in p.patients.collect()} == {"a", "b"}
    dropped = sorted((r.source_table, r.Paciente_ID) for r in p.key_drops.collect())
    assert dropped == [("datos_pacientes", x) for x in "cdefg"]


def test_lone_patient_without_code_is_kept(spark):
    p = run(spark, [patient("a", visits=ok_visits()), patient("b", visits=ok_visits())], codes=[code("a", 1, 1)])
    rows = {r.Paciente_ID: (r.Iden_Codigo, r.Iden_Sede) for r in p.patients_enriched.collect()}
    assert rows == {"a": (1, 1), "b": (None, None)}


def test_sheet_join(spark):
    docs = [patient(x, visits=ok_visits()) for x in "abc"]
    codes = [code("a", 1, 5), code("b", 2, 5), code("c", 3, 5)]
    sheet = [sheet_row("w1.xlsx", 2, "1.0", " 5 ", "38.5", "#NULL!"),
             sheet_row("w1.xlsx", 3, "2", "5", "40"), sheet_row("w2.xlsx", 2, "2", "5.0", "40")]
    p = run(spark, docs, codes=codes, sheet=sheet)
    rows = {r.Paciente_ID: (r.edaddestete, r.oxigenoalaentrada) for r in p.patients_enriched.collect()}
    assert rows == {"a": (38.5, None), "c": (None, None)}
    drops = sorted((r.source_table, r.Paciente_ID) for r in p.key_drops.collect())
    assert drops == [("tabla_pacientes_alim_ox", "b"), ("tabla_pacientes_alim_ox", "b")]


def test_measurement_limits(spark):
    def pat(pid, day, peso=1500.0, talla=40.0, pc=30.0, ga=170.0):
        return patient(pid, ga=ga, visits=[visit(1, B + day * DAY_MS, talla, peso, pc)])
    docs = [pat("age170", 0), pat("age171", 1), pat("w500", 5, peso=500.0), pat("pc15", 5, pc=15.0),
            pat("t25", 5, talla=25.0)]
    p = run(spark, docs)
    valid = sorted((r.Paciente_ID, r.AC_Num, r.AC_EG_Dias) for r in p.valid.filter("AC_Num = 1").collect())
    assert valid == [("age171", 1, 171)]


def test_nan_weight_fails_null_and_range_rules(spark):
    docs = [patient("a", weight=1500.0, visits=ok_visits())]
    p = run(spark, docs)
    patched = p.measurements.withColumn(
        "AC_Peso", F.when(F.col("AC_Num") == 2, F.lit(float("nan"))).otherwise(F.col("AC_Peso")))
    from neogrowth.plans import validate
    audit = validate.validation_audit(patched, p.patients_enriched, p.eligible)
    rules = sorted(r.rule for r in audit.filter("AC_Num = 2").collect())
    assert rules == ["weight_le_500", "weight_null"]


def test_sex_codes(spark):
    days = range(154, 351)
    curves = dict(zscores=zscore_rows("peso", "ninos", "fenton", days, WEIGHT_LINES),
                  percentiles=percentile_rows("peso", "ninos", days, 99.0))
    docs = [patient("s3", sex=3, visits=ok_visits()), patient("s4", sex=4, visits=ok_visits()),
            patient("s1", sex=1, visits=ok_visits())]
    p = run(spark, docs, **curves)
    assert {r.Paciente_ID for r in p.eligible.collect()} == {"s1", "s4"}
    s4 = p.weekly_bands.filter("Paciente_ID = 's4'").collect()
    assert s4 and all(r.AC_Peso_color is None and r.AC_Peso_min is None and r.AC_Peso_max is None for r in s4)
    flags = {r.Paciente_ID: r for r in p.patient_flags.collect()}
    assert flags["s1"].RCIU_Peso is True
    assert not any(flags["s4"][c] for c in ("RCIU_Peso", "RCIU_Talla", "RCIU_PC", "RCEU_Peso", "RCEU_Talla", "RCEU_PC"))


def test_routing_by_week(spark):
    docs = [patient("a", ga=280.0, visits=[visit(1, B + 6 * DAY_MS, 40.0, 3000.0, 30.0),    # day 286 -> week 40
                                           visit(2, B + 7 * DAY_MS, 40.0, 3000.0, 30.0)])]  # day 287 -> week 41
    p = run(spark, docs)
    got = sorted((r.Semana, r.AC_EG_Dias, r.standard) for r in
                 p.banded.select("Semana", "AC_EG_Dias", "standard").collect())
    assert got == [(40, 280, "fenton"), (41, 287, "who")]


def test_one_week_gives_one_row(spark):
    docs = [patient("a", ga=200.0, visits=[visit(1, B + DAY_MS, 40.0, 1500.0, 30.0),
                                           visit(2, B + 2 * DAY_MS, 41.0, 1600.0, 31.0)])]
    rows = run(spark, docs).weekly_series.collect()
    assert len(rows) == 1 and rows[0].AC_Num == 0
    assert rows[0].AC_Peso == pytest.approx((1000.0 + 1500.0 + 1600.0) / 3)


def test_value_equal_to_p10_is_not_flagged(spark):
    days = range(154, 351)
    docs = [patient("a", sex=1, weight=1350.0, visits=ok_visits())]
    p = run(spark, docs, zscores=zscore_rows("peso", "ninos", "fenton", days, WEIGHT_LINES),
            percentiles=percentile_rows("peso", "ninos", days, 1.35))
    assert p.patient_flags.collect()[0].RCIU_Peso is False


def test_no_valid_patients_gives_typed_empty_tables(spark):
    p = run(spark, [patient("a", sex=3, visits=ok_visits())])
    assert p.weekly_bands.count() == 0
    assert p.weekly_bands.columns[:3] == ["Paciente_ID", "Semana", "AC_Peso"]
    assert p.patient_flags.count() == 0


def test_single_pass_measurements_equal_union(spark):
    docs = [patient("a", visits=ok_visits(3) + [visit(0, B, 40.0, 1500.0, 30.0), visit(1, B, 40.0, 1500.0, 30.0)]),
            patient("b", identity=False, visits=ok_visits()), patient("c", ga=None, visits=ok_visits())]
    p = run(spark, docs)
    single = sorted(tuple(r) for r in p.measurements.collect())
    unioned = sorted(tuple(r) for r in normalise.union_measurements(p.docs).drop("source").collect())
    # a: birth row and five visits; b: two visits but no birth row (no identity); c: birth and two visits
    assert single == unioned and len(single) == 6 + 2 + 3
