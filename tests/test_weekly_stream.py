"""The weekly series of a stream equals that of all its measurements, in any order of arrival.  All values are made up."""

import os

import numpy as np
import pytest
from neogrowth.plans.annotate import weekly_series
from neogrowth.streaming.weekly import AXIS, add_measurements, read_weekly_series, reopened_weeks, run_weekly_stream, WEEK

SCHEMA = "Paciente_ID string, AC_EG_Dias long, AC_Peso double, AC_PC double, AC_Talla double"


def test_series_after_every_batch_and_restart(spark, scratch):
    rng = np.random.default_rng(1)
    rows = [(f"p{rng.integers(4)}", int(rng.integers(171, 400)), *map(float, rng.uniform(20, 50, 3))) for _ in range(60)]
    rows += rows[:5]  # repeated measurements count each time
    source, log, progress = (os.path.join(scratch, name) for name in ("arrived", "log", "progress"))
    for batch in (rows[:20], rows[20:21], rows[21:]):
        spark.createDataFrame(batch, SCHEMA).repartition(2).write.mode("append").parquet(source)
        for _ in range(2):  # the second run finds nothing new
            run_weekly_stream(spark, source, spark.createDataFrame([], SCHEMA).schema, log, progress)
        want = weekly_series(spark.read.parquet(source)).orderBy("Paciente_ID", "Semana").collect()
        found = read_weekly_series(spark, log).orderBy("Paciente_ID", "Semana").collect()
        assert [r.asDict() for r in found] == [pytest.approx(r.asDict()) for r in want]


def test_only_the_weeks_between_neighbours_are_reopened():
    observed = add_measurements(np.zeros(0, WEEK), np.array([30, 34, 40, 50]), np.ones((4, 3)))
    observed = add_measurements(observed, np.array([36]), np.full((1, 3), 3.0))
    weeks, values = reopened_weeks(observed, np.array([36]))
    assert weeks.tolist() == [34, 35, 36, 37, 38, 39, 40]
    assert values[:, 0].tolist() == [1, 2, 3, 2.5, 2, 1.5, 1]


def test_patients_of_a_group_are_updated_together_but_never_mixed():
    weeks = np.array([30, 32, AXIS + 28, AXIS + 30, 2 * AXIS + 5])
    observed = add_measurements(np.zeros(0, WEEK), weeks, np.arange(15.0).reshape(5, 3))
    weeks, values = reopened_weeks(observed, np.array([32, AXIS + 28]))
    assert weeks.tolist() == [30, 31, 32, AXIS + 28, AXIS + 29, AXIS + 30]
    assert values[:, 0].tolist() == [0, 1.5, 3, 6, 7.5, 9]
