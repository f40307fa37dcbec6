"""Merging a later export gives the tables of a full run.  All patients are made up for the tests."""

import json
import os
from collections import Counter

from builders import DAY_MS, code, make_inputs, patient, sheet_row, visit
from neogrowth.__main__ import main
from neogrowth.plans.jobs import run_normalise_stage
from neogrowth.plans.refresh import TABLES, read_for_report, refresh_report, refresh_stage_tables
from neogrowth.sources.staging import read_stage_tables
from test_sources import _write_xlsx

BIRTH = 1_609_502_400_000
CODES = [code("a", 1, 1), code("b", 2, 1), code("c", 3, 1), code("d", 2, 1), code("e", None, 1), code("g", 4, 1), code("h", 4, 1)]
SHEET = [sheet_row("w", 2, "1", "1", "38"), sheet_row("w", 3, "3", "1", "39"), sheet_row("w", 4, "3", "1", "40"), sheet_row("w", 5, "4", "1", "41")]


def seen(*days):
    return [visit(i + 1, BIRTH + day * DAY_MS, 40.0, 1600.0 + day, 30.0 if day else None) for i, day in enumerate(days)]


def bags(spark, folder):
    return {name: Counter(map(str, df.select(*sorted(df.columns)).collect())) for name, df in read_stage_tables(spark, folder, TABLES).items()}


def test_refresh_equals_a_full_run(spark, scratch):
    stored = [patient("a", visits=seen(2, 9)), patient("b", visits=seen(3)), patient("c", visits=seen(0)), patient("e"), patient("f", visits=None),
              patient("g", visits=seen(1)), patient("h", visits=seen(1))]
    # a has another visit; d takes the business key of b; h loses its identity, which frees the key of g.
    later = [patient("a", visits=seen(2, 9, 20)), patient("d", visits=seen(4)), patient("h", weight=None, visits=seen(1))]
    newest = {d["_id"]["$oid"]: d for d in stored + later}
    old, new = os.path.join(scratch, "refreshed"), os.path.join(scratch, "full")
    run_normalise_stage(spark, make_inputs(spark, stored, CODES, SHEET), old)
    run_normalise_stage(spark, make_inputs(spark, newest.values(), CODES, SHEET), new)
    want, export = bags(spark, new), make_inputs(spark, later, CODES, SHEET)
    before = read_for_report(spark, old)
    for _ in range(2):  # a second time changes nothing
        refresh_stage_tables(spark, export, old)
        assert bags(spark, old) == want
    report = refresh_report(before, read_for_report(spark, old), export.patient_docs).collect()
    assert {r.Paciente_ID: tuple(r[1:]) for r in report} == {
        "a": ("updated", 3, 4, True, True), "b": ("kept", 2, 2, True, False), "c": ("kept", 1, 1, False, False),
        "d": ("new", 0, 2, False, False), "e": ("kept", 1, 1, False, False), "f": ("kept", 1, 1, False, False),
        "g": ("kept", 2, 2, False, True), "h": ("updated", 2, 1, False, False)}


def test_jobs_on_the_command_line(spark, scratch, capsys):
    def export(name, docs):
        with open(os.path.join(scratch, name), "w") as file:
            json.dump(docs, file)
        return os.path.join(scratch, name)

    os.makedirs(os.path.join(scratch, "books"))
    _write_xlsx(os.path.join(scratch, "books", "one.xlsx"), [], [(1, [("A1", "inline", "Iden_Codigo"), ("B1", "inline", "Iden_Sede")])])
    common = ["--codes", export("codes.json", CODES), "--workbooks", os.path.join(scratch, "books"), "--tables", os.path.join(scratch, "tables")]
    main(["normalise", "--patients", export("first.json", [patient("a", visits=seen(2)), patient("b", visits=seen(2))]), *common])
    paths = main(["refresh", "--patients", export("later.json", [patient("b", visits=seen(2, 5))]), *common])
    assert paths["measurements"] in capsys.readouterr().out
    assert Counter(r.Paciente_ID for r in spark.read.parquet(paths["measurements"]).collect()) == {"a": 2, "b": 3}
