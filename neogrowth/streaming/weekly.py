"""Weekly series kept current while measurements arrive, in any order.

The state of a patient is one sum and count per observed week, so no measurement is ever too late.  Those of
a batch reopen only the weeks up to their observed neighbours; the new values of these weeks are
appended to a log, and readers take the latest value of each week.

Patients are spread over a fixed number of groups.  The weeks of a group's patients lie end to end on one axis,
``AXIS`` apart, so that a batch updates them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from neogrowth.functions.numbers import week_bucket, week_start_day

VALUES = ["AC_Peso", "AC_PC", "AC_Talla"]
LOG_SCHEMA = "Paciente_ID string, revision long, Semana long, " + ", ".join(f"{v} double" for v in VALUES)
# One entry per observed week: the number of measurements and the sum of each value.
WEEK = np.dtype([("week", "<i8"), ("n", "<i8"), ("sums", "<f8", len(VALUES))])

GROUPS = 512
AXIS = 1 << 24


def owner(weeks: np.ndarray) -> np.ndarray:
    """The place in its group of the patient whom each of ``weeks`` on the common axis belongs to."""
    return (weeks + AXIS // 2) // AXIS


def add_measurements(known: np.ndarray, weeks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``known`` observed weeks with further measurements, each a week and a row of ``values``."""
    every, place = np.unique(np.concatenate([known["week"], weeks]), return_inverse=True)
    merged = np.zeros(len(every), WEEK)
    merged["week"] = every
    merged["n"][place[: len(known)]] = known["n"]
    merged["sums"][place[: len(known)]] = known["sums"]
    np.add.at(merged["n"], place[len(known) :], 1)
    np.add.at(merged["sums"], place[len(known) :], values)
    return merged


def reopened_weeks(observed: np.ndarray, changed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weeks whose values depend on a ``changed`` week, and their values: means, and lines between them."""
    axis = observed["week"]
    at = np.searchsorted(axis, np.unique(changed))
    before = np.maximum(at - 1, 0)
    around = np.unique(np.concatenate([at, before[owner(axis[before]) == owner(axis[at])]]))
    start, end = axis[around], axis[np.minimum(around + 1, len(axis) - 1)]
    lengths = np.where(owner(start) == owner(end), end - start, 0) + 1
    weeks = np.unique(np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum()))
    means = observed["sums"] / observed["n"][:, None]
    return weeks, np.column_stack([np.interp(weeks, axis, means[:, i]) for i in range(len(VALUES))])


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    revision, known, stored = state.get if state.exists else (0, [], b"")
    batch = pd.concat(frames)
    places, patients = pd.factorize(np.concatenate([np.array(known, object), batch["Paciente_ID"].to_numpy(object)]))  # known ones keep their place
    changed = places[len(known):] * AXIS + batch["week"].to_numpy()
    observed = add_measurements(np.frombuffer(stored, WEEK), changed, batch[VALUES].to_numpy())
    state.update((revision + 1, patients.tolist(), observed.tobytes()))
    weeks, values = reopened_weeks(observed, changed)
    place = owner(weeks)
    yield pd.DataFrame({"Paciente_ID": patients[place], "revision": revision + 1, "Semana": weeks - place * AXIS} | dict(zip(VALUES, values.T)))


def start_weekly_stream(measurements: DataFrame, log_folder: str, checkpoint_folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep the weekly series of a stream of valid ``measurements`` in ``log_folder``.

    Repeated measurements count each time.  Progress and state live in ``checkpoint_folder``: started again on the
    same folders after a stop, the stream goes on where it was, and a batch that was under way counts once.
    """
    rows = measurements.filter("Paciente_ID IS NOT NULL AND AC_EG_Dias IS NOT NULL").select(
        "Paciente_ID", week_bucket(F.col("AC_EG_Dias")).alias("week"), *VALUES)
    grouped = rows.withColumn("part", F.pmod(F.xxhash64("Paciente_ID"), F.lit(GROUPS))).groupBy("part")
    log = grouped.applyInPandasWithState(
        _update, LOG_SCHEMA, "revision long, patients array<string>, weeks binary", "append", GroupStateTimeout.NoTimeout)
    writer = log.writeStream.format("parquet").outputMode("append").option("path", log_folder).option("checkpointLocation", checkpoint_folder)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_weekly_stream(spark: SparkSession, source_folder: str, schema: StructType, log_folder: str, checkpoint_folder: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every measurement file that ``source_folder`` holds now, then return."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    start_weekly_stream(reader.parquet(source_folder), log_folder, checkpoint_folder).awaitTermination()


def read_weekly_series(spark: SparkSession, log_folder: str) -> DataFrame:
    """The series as of now, like ``weekly_series`` over all measurements so far (weight in grams)."""
    log = spark.read.schema(LOG_SCHEMA).parquet(log_folder)
    weeks = log.groupBy("Paciente_ID", "Semana").agg(*[F.max_by(v, "revision").alias(v) for v in VALUES])
    firsts = log.groupBy("Paciente_ID").agg(F.min("Semana").alias("first_week"))
    return weeks.join(firsts, "Paciente_ID").select(
        "Paciente_ID", "Semana", *VALUES,
        week_start_day(F.col("Semana")).alias("AC_EG_Dias"), (F.col("Semana") - F.col("first_week")).alias("AC_Num"))
