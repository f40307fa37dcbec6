"""The measurement stream: restarts neither lose nor repeat rows."""

import os


from builders import DAY_MS, patient, visit
from neogrowth.plans.normalise import build_measurements, document_null_audit
from neogrowth.sources.documents import PATIENT_SUBDOCUMENTS, object_id
from neogrowth.sources.schemas import PATIENT_DOC
from neogrowth.streaming.measurements import run_measurement_stream, start_measurement_stream

B = 1_609_502_400_000


def _export(spark, folder, name, docs):
    spark.createDataFrame(docs, PATIENT_DOC).coalesce(1).write.parquet(os.path.join(folder, "_tmp_" + name))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp_" + name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_tmp_" + name, part), os.path.join(folder, f"{name}.parquet"))


def _docs(prefix, n):
    return [patient(f"{prefix}{i}", sex=1 + i % 2, weight=None if i == 3 else 1500.0,
                    visits=[visit(1, B + 2 * DAY_MS, 40.0, 1600.0, 30.0),
                            visit(2, None, 41.0, 1700.0, 31.0)] if i % 4 else None)
            for i in range(n)]


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_resumes_without_loss_or_repeats(spark, scratch):
    source, sink, checkpoints = (os.path.join(scratch, d) for d in ("exports", "sink", "checkpoints"))
    os.makedirs(source)
    batches = [_docs("a", 6), _docs("b", 5), _docs("c", 7)]
    _export(spark, source, "export0", batches[0])

    # First run: start, process what is there, stop.
    queries = start_measurement_stream(spark, source, sink, checkpoints, glob="export*.parquet",
                                       max_files_per_trigger=1, available_now=False)
    for q in queries:
        q.processAllAvailable()
        q.stop()

    # More exports arrive while the job is down; the restarted job picks up only those.
    _export(spark, source, "export1", batches[1])
    _export(spark, source, "export2", batches[2])
    run_measurement_stream(spark, source, sink, checkpoints, glob="export*.parquet", max_files_per_trigger=1)
    run_measurement_stream(spark, source, sink, checkpoints, glob="export*.parquet")  # nothing new: no change

    all_docs = object_id(spark.createDataFrame([d for b in batches for d in b], PATIENT_DOC)).select(
        "Paciente_ID", *PATIENT_SUBDOCUMENTS)
    assert _bag(spark.read.parquet(os.path.join(sink, "measurements"))) == _bag(build_measurements(all_docs))
    assert _bag(spark.read.parquet(os.path.join(sink, "null_audit"))) == _bag(
        document_null_audit(all_docs, with_hospital=False))
