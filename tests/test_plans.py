"""Physical plans: built-in expressions only, pruned scans, and a broadcast curve join."""

import os
import re

import pytest

from neogrowth.plans.annotate import attach_bands, sorted_bands
from neogrowth.plans.normalise import document_null_audit, join_sheet
from neogrowth.plans.pipeline import Pipeline
from neogrowth.plans.queries import patient_growth_summary
from neogrowth.plans.reports import band_distribution, restriction_prevalence_by_site
from neogrowth.sources.curves import MEASURES
from neogrowth.sources.schemas import CURVE_LINES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pipeline(spark, data_dir):
    return Pipeline(spark, os.path.join(data_dir, "sf0.001"))


def test_no_python_evaluation_in_the_weekly_bands(pipeline):
    plan = _plan(pipeline.weekly_bands)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_curve_join_is_broadcast(pipeline):
    assert "BroadcastHashJoin" in _plan(pipeline.weekly_bands)


def test_scans_read_only_needed_fields(pipeline):
    plan = pipeline.patients._jdf.queryExecution().executedPlan().toString()
    assert "Iden_Observacion" not in plan          # code documents: only code and site are read
    assert "ERN_Observaciones" not in plan         # long free-text notes are never read


def test_measurements_scan_documents_once(pipeline):
    plan = _plan(pipeline.measurements)
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_flags_scan_documents_few_times(pipeline):
    plan = pipeline.patient_flags._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<_id:struct<$oid:string>,Identificacion") <= 3


def test_filters_on_measurements_do_not_repeat_their_dates(pipeline):
    parsed = [df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") for df in (pipeline.measurements, pipeline.valid)]
    assert parsed[0] == parsed[1] > 0


def test_banding_code_is_small_enough_for_the_jit_compiler(spark, capsys):
    lines = ", ".join(f"{c}: double" for c in [*CURVE_LINES, "p10"])
    values = "Paciente_ID string, Semana long, AC_Peso double, AC_PC double, AC_Talla double, AC_EG_Dias long, AC_Num long"
    schema = f"{values}, standard string, sex long, " + ", ".join(f"{m} struct<{lines}>" for m in MEASURES.values())
    attach_bands(spark.createDataFrame([(None,) * 12], schema)).explain(mode="codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 5000  # methods over 8000 are only interpreted, and the steps around need room


def test_bands_are_sorted_before_weeks_are_filled(pipeline):
    plan = _plan(sorted_bands(pipeline.valid, pipeline.eligible, pipeline.catalogue))
    assert plan.count("rangepartitioning") == 1
    assert plan.index("explode(sequence") < plan.index("rangepartitioning")  # the sort comes below the filling


def test_bands_are_sorted_before_they_are_labelled(pipeline):
    plan = _plan(sorted_bands(pipeline.valid, pipeline.eligible, pipeline.catalogue))
    assert plan.index("AC_PC_color") < plan.index("Sort [")  # the wide labelled rows come above the sort


def test_null_audit_does_not_interpret_functions_per_visit(pipeline):
    assert "lambdafunction" not in _plan(document_null_audit(pipeline.docs))


def test_validation_audit_does_not_interpret_functions_per_row(pipeline):
    assert "lambdafunction" not in _plan(pipeline.validation_audit)


def test_sheet_rows_are_counted_without_sorting(pipeline):
    assert "SortAggregate" not in _plan(join_sheet(pipeline.patients, pipeline.sheet))


def test_weeks_are_counted_before_they_are_unfolded_per_measure(pipeline):
    plan = _plan(band_distribution(pipeline.banded))
    assert "HashAggregate" in plan[plan.index("Generate inline(array(struct(measure"):plan.index("explode(sequence")]


def test_eligibility_looks_only_at_birth_and_admission(pipeline):
    plan = pipeline.eligible._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "V_id" in line]
    assert filters and all(line.index("V_id") < line.index("RLIKE") for line in filters if "RLIKE" in line)  # before dates are parsed
    key_visits = pipeline.valid.filter("AC_Num IN (0, 1)")
    assert sorted(pipeline.valid_key_visits.collect()) == sorted(key_visits.collect())


def test_flags_are_counted_per_site_without_sorting_patients(pipeline):
    assert "SortAggregate(key=[Paciente_ID" not in _plan(restriction_prevalence_by_site(pipeline.patient_flags))


def test_growth_summary_reads_the_visits_twice(spark, data_dir):
    plan = _plan(patient_growth_summary(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Generate posexplode") == 2  # for eligibility and for the weeks, which also count the measurements


def test_visits_are_shuffled_once_for_the_weekly_series(pipeline):
    plan = _plan(pipeline.weekly_grid)
    assert "explode(sequence(_s0" in plan and not re.search(r"hashpartitioning\(Paciente_ID#\d+, Semana", plan)


def test_weekly_series_reads_no_sheet_variables(pipeline):
    assert "edaddestete" not in _plan(pipeline.weekly_grid)


def test_one_banded_week_is_built_without_the_others(pipeline):
    week = pipeline.banded_week(40)
    assert "explode(sequence(_s0" not in _plan(week)
    columns = ["Paciente_ID", "AC_Num", "AC_Peso", "AC_PC", "AC_Talla", "standard", "sex"]
    rows = [sorted(map(str, df.select(columns).collect())) for df in (week, pipeline.banded.filter("Semana = 40"))]
    assert rows[0] == rows[1] != []
