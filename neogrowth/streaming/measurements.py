"""Measurement rows from patient-document exports as they arrive.

Every value a measurement row needs lives in its own document, so the stream
is stateless: each micro-batch of new export files is turned into measurement
rows and null-audit rows and appended to two Parquet sinks.  The file source
and file sinks are tracked in checkpoint folders, so a stopped job restarted
on the same folders continues where it stopped, without losing or repeating
rows (exactly-once file sink).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from neogrowth.plans.normalise import build_measurements, document_null_audit
from neogrowth.sources.documents import PATIENT_SUBDOCUMENTS, object_id
from neogrowth.sources.schemas import PATIENT_DOC


def start_measurement_stream(spark: SparkSession, source_folder: str, sink_folder: str, checkpoint_folder: str,
                             glob: str = "*.parquet", fmt: str = "parquet",
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> list[StreamingQuery]:
    """Start the measurement and audit streams; returns both queries.

    ``source_folder`` is watched for new files matching ``glob`` (documents in
    the declared schema).  Measurements go to ``sink_folder/measurements``,
    null-audit rows (visits, identity, newborn exam and gestational age) to
    ``sink_folder/null_audit``; progress is kept under ``checkpoint_folder``.
    With ``available_now`` the queries process what is there and stop.
    """
    reader = spark.readStream.schema(PATIENT_DOC).format(fmt).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = object_id(reader.load(source_folder)).select("Paciente_ID", *PATIENT_SUBDOCUMENTS)
    outputs = {
        "measurements": build_measurements(docs),
        "null_audit": document_null_audit(docs, with_hospital=False),
    }
    queries = []
    for name, df in outputs.items():
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{sink_folder.rstrip('/')}/{name}")
                  .option("checkpointLocation", f"{checkpoint_folder.rstrip('/')}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start())
    return queries


def run_measurement_stream(spark: SparkSession, source_folder: str, sink_folder: str, checkpoint_folder: str,
                           glob: str = "*.parquet", fmt: str = "parquet",
                           max_files_per_trigger: int | None = None) -> None:
    """Process every export file present now, then return (the queries stop by themselves)."""
    for query in start_measurement_stream(spark, source_folder, sink_folder, checkpoint_folder, glob, fmt,
                                          max_files_per_trigger, available_now=True):
        query.awaitTermination()
