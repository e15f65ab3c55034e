"""Streams equal their batch counterparts, also after a stop and restart from the checkpoint."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from casaflux.operators.flatten import flatten_pages
from casaflux.schemas import RESPONSES
from casaflux.sources.tables import read_responses, table_path
from casaflux.streaming import jobs
from casaflux.streaming.source import read_parquet_stream
from tests.oracle import assert_same_rows, rows_of_spark


def _split_source(spark, tables_dir: str, parts: int = 4) -> str:
    """The responses table rewritten as several files, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    raw = read_responses(spark, table_path(tables_dir, "responses"))
    raw.repartition(parts).write.parquet(folder + "/responses")
    return folder + "/responses"


def test_flatten_stream_survives_restart(spark, odd):
    source = _split_source(spark, odd)
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp") + "/listings"
    ckpt = tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp")
    first = jobs.flatten_stream(read_parquet_stream(spark, source, RESPONSES, max_files_per_trigger=1))
    query = (first.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
             .trigger(processingTime="1 second").start())
    while not query.recentProgress:
        query.awaitTermination(1)
    query.stop()
    again = jobs.flatten_stream(read_parquet_stream(spark, source, RESPONSES, max_files_per_trigger=1))
    jobs.run_to_files(again, out, ckpt)
    got = spark.read.parquet(out)
    raw = read_responses(spark, source).dropDuplicates()
    want = flatten_pages(raw.withColumn("copies", F.lit(1)))
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


def test_region_progress_counts_late_copies_once(spark, odd):
    source = _split_source(spark, odd, parts=3)
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp") + "/progress"
    ckpt = tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp")
    stream = read_parquet_stream(spark, source, RESPONSES, max_files_per_trigger=1)
    jobs.run_changelog(jobs.region_progress_stream(stream), out, ckpt)
    got = jobs.read_changelog(spark, out, ["run_id", "region"])
    raw = read_responses(spark, source).dropDuplicates()
    want = raw.groupBy("run_id", "region").agg(F.count(F.lit(1)).alias("requests"))
    assert_same_rows(rows_of_spark(got.select("run_id", "region", "requests")), rows_of_spark(want))


def test_failure_windows_emit_each_window_once(spark, odd):
    from casaflux.plans import streams
    got = streams.stream_failure_rate(spark, odd)
    assert got.groupBy("run_id", "window_start").count().filter(F.col("count") > 1).count() == 0
    raw = read_responses(spark, table_path(odd, "responses")).dropDuplicates()
    total = raw.filter(F.col("status").isNull() | (F.col("status") >= 400)).count()
    assert got.agg(F.sum("failures")).first()[0] == total



def test_view_counts_restart_and_late_rows(spark):
    import datetime as dt
    from casaflux.streaming.source import VIEWS_SCHEMA
    folder = tempfile.mkdtemp(prefix="run-views-", dir="/tmp")
    base = dt.datetime(2026, 9, 1, 10, 0)
    # Views made up for the test, in three files of arrival order; the last file holds one view
    # two hours behind the newest view already seen.
    files = [[(1, 7, base + dt.timedelta(minutes=5)), (2, 7, base + dt.timedelta(minutes=50))],
             [(3, 8, base + dt.timedelta(hours=2, minutes=10)), (4, 7, base + dt.timedelta(hours=3))],
             [(5, 8, base + dt.timedelta(hours=3, minutes=20)), (6, 7, base + dt.timedelta(hours=1, minutes=1))]]
    for i, rows in enumerate(files):
        (spark.createDataFrame([(v, lid, t, "web", "s1") for v, lid, t in rows], VIEWS_SCHEMA)
         .coalesce(1).write.parquet(f"{folder}/part{i}"))
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp") + "/counts"
    ckpt = tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp")

    def stream():
        return (spark.readStream.schema(VIEWS_SCHEMA).option("maxFilesPerTrigger", "1")
                .parquet(f"{folder}/part*"))

    query = (jobs.view_count_stream(stream()).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).trigger(processingTime="1 second").start())
    while not query.recentProgress:
        query.awaitTermination(1)
    query.stop()
    jobs.run_to_files(jobs.view_count_stream(stream()), out, ckpt)
    rows = spark.read.parquet(out).collect()
    got = {(r.listing_id, r.window_start): r.views for r in rows}
    assert len(got) == len(rows)
    assert got[(7, base)] == 2 and got[(8, base + dt.timedelta(hours=2))] == 1
    assert got.get((7, base + dt.timedelta(hours=1)), 1) == 1
    assert (7, base + dt.timedelta(hours=3)) not in got and (8, base + dt.timedelta(hours=3)) not in got


def test_region_progress_resumes_from_checkpoint(spark, odd):
    source = _split_source(spark, odd, parts=3)
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp") + "/progress"
    ckpt = tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp")

    def progress():
        return jobs.region_progress_stream(read_parquet_stream(spark, source, RESPONSES, max_files_per_trigger=1))

    def write_batch(batch, batch_id):
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    query = (progress().writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", ckpt).trigger(processingTime="1 second").start())
    while not query.recentProgress:
        query.awaitTermination(1)
    query.stop()
    jobs.run_changelog(progress(), out, ckpt)
    got = jobs.read_changelog(spark, out, ["run_id", "region"])
    raw = read_responses(spark, source).dropDuplicates()
    want = raw.groupBy("run_id", "region").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").isNull() | (F.col("status") >= 400)).alias("failures"),
        F.max("fetched_at").alias("last_fetched_at"))
    assert_same_rows(rows_of_spark(got.select("run_id", "region", "requests", "failures", "last_fetched_at")),
                     rows_of_spark(want))
