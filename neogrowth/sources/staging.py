"""Stage tables: the hand-off between the normalise and annotate stages.

Every run writes a table to a new folder of its own, ``<folder>/<name>/run=<time>-<id>``, and readers
take the newest complete one.  So a rerun replaces the result without deleting anything, a run that
stops halfway leaves the last good table in place, and a DataFrame over an earlier run stays readable.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_stage_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as Parquet to a new run folder under ``folder/<name>``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        path = f"{folder.rstrip('/')}/{name}/run={run}"
        df.sparkSession.sparkContext.setJobDescription(f"write {name}")
        try:
            df.write.parquet(path)
        finally:
            df.sparkSession.sparkContext.setJobDescription(None)
        paths[name] = path
    return paths


def latest_run(spark: SparkSession, folder: str, name: str) -> str:
    """The newest complete run folder of a table; Spark marks a finished write with ``_SUCCESS``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}/run=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    done = [str(found.getPath().getParent()) for found in files.globStatus(pattern) or []]
    if not done:
        raise FileNotFoundError(f"no finished run of the table {name} in {folder}")
    return max(done)


def read_stage_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The newest complete version of tables written by ``write_stage_tables``."""
    return {name: spark.read.parquet(latest_run(spark, folder, name)) for name in names}
