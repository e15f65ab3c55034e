"""Streaming jobs: flatten as responses land, region progress, failure rate and view counts.

All sinks are exactly-once: file sinks commit through their own log, and the changelog sink
rewrites only the partition of the micro-batch it is given, so a batch replayed after a crash
replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from casaflux.operators.common import latest_by
from casaflux.operators.flatten import explode_items, listing_fields
from casaflux.operators.health import tier_of
from casaflux.operators.responses import (document_counts, is_failure, is_search_document,
                                          parse_document)
from casaflux.schemas import LISTINGS_TABLE_COLUMNS, RESPONSE_KEY
from casaflux.streaming.source import body_digest

COPY_KEY = RESPONSE_KEY + ["fetched_at", "status", "_digest"]
"""Columns that tell a stored response from an identical copy."""


def without_copies(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Drop identical copies of a response, however late they come.

    Without `lateness` the deduplication state keeps one small key per distinct response (use
    the RocksDB state store at scale); with it, keys older than the watermark are released and
    rows behind the watermark are dropped.
    """
    keyed = stream.withColumn("_digest", body_digest())
    if lateness:
        keyed = keyed.withWatermark("fetched_at", lateness)
    return keyed.dropDuplicates(COPY_KEY)


def flatten_stream(responses: DataFrame, lateness: str | None = None) -> DataFrame:
    """Listing rows of each distinct 200 response with a usable body, as they arrive."""
    rows = without_copies(responses, lateness).filter(F.col("status") == 200)
    items = explode_items(rows, parse_document(F.col("body"))["explore_tabs"], RESPONSE_KEY + ["fetched_at"])
    return items.select(*RESPONSE_KEY, "fetched_at", "tab_pos", "section_pos", "item_pos",
                        *listing_fields(F.col("item"))).select(*LISTINGS_TABLE_COLUMNS)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_on_disk(writer, spark: SparkSession):
    """Start a query whose state lives on the executors' disks, so that it may outgrow their memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a stopped query hasn't emitted yet, from its own state: grouping keys and sums."""
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.first().operatorId).load(checkpoint)
    return state.select("key.*", "value.*")


def run_to_files(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                 output_mode: str = "append"):
    """Run a stream into a Parquet file sink; with `available_now`, process what exists and stop."""
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = start_on_disk(writer, stream.sparkSession)
    if available_now:
        query.awaitTermination()
    return query


def response_measures(stream: DataFrame) -> DataFrame:
    """Per response: failure flag, valid-page flag and listing items of a usable 200 body."""
    doc = parse_document(F.col("body"))
    rows = stream.select(*RESPONSE_KEY, "fetched_at", "status", "body", doc.alias("doc"))
    valid = (F.col("status") == 200) & is_search_document(F.col("doc"))
    items = document_counts(F.col("doc"))[2]
    return rows.select(*RESPONSE_KEY, "fetched_at", "status",
                       is_failure(F.col("status")).alias("failed"), valid.alias("ok_page"),
                       F.when(valid, F.coalesce(items, F.lit(0))).otherwise(0).alias("items"))


def with_rate(windows: DataFrame, cuts) -> DataFrame:
    """Rate and tier of windows given as run_id, window, failures and volume."""
    rate = F.when(F.col("volume") > 0, 100 * F.col("failures").cast("double") / F.col("volume").cast("double"))
    return windows.select("run_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          "failures", "volume", rate.alias("rate")).withColumn("tier", tier_of(F.col("rate"), cuts))


def failure_rate_windows(measures: DataFrame, every: str, cuts) -> DataFrame:
    """Failures, listing volume, rate and tier per run and tumbling window."""
    return with_rate(measures.groupBy("run_id", F.window("fetched_at", every)).agg(
        F.count_if("failed").alias("failures"), F.sum("items").cast("long").alias("volume")), cuts)


def failure_rate_stream(responses: DataFrame, lateness: str = "2 days", every: str = "15 minutes",
                        cuts=(0.01, 0.04)) -> DataFrame:
    """Closed tumbling windows of failure rate and tier, emitted once each (append mode)."""
    return failure_rate_windows(response_measures(without_copies(responses, lateness)), every, cuts)


def view_count_stream(views: DataFrame, lateness: str = "10 minutes", every: str = "1 hour") -> DataFrame:
    """Views per listing and closed hourly window, emitted once each."""
    per = (views.withWatermark("viewed_at", lateness)
           .groupBy("listing_id", F.window("viewed_at", every).alias("w")).agg(F.count(F.lit(1)).alias("views")))
    return per.select("listing_id", F.col("w.start").alias("window_start"), "views")


def region_progress_stream(responses: DataFrame) -> DataFrame:
    """Running counts per run and region: requests, valid pages, items, failures, last fetch."""
    m = response_measures(without_copies(responses))
    return m.groupBy("run_id", "region").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("ok_page").alias("ok_pages"),
        F.sum("items").cast("long").alias("items"), F.count_if("failed").alias("failures"),
        F.max("fetched_at").alias("last_fetched_at"))


def run_changelog(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Run an update-mode aggregation; each micro-batch writes its changed rows as its own partition."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output))
    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = start_on_disk(writer, stream.sparkSession)
    if available_now:
        query.awaitTermination()
    return query


def read_changelog(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The current result table of a changelog: the newest row of each key."""
    rows = spark.read.parquet(output)
    return latest_by(rows, keys, ["batch_id"]).drop("batch_id")


def final_watermark(query) -> str | None:
    """The event-time watermark a finished query reached, if any."""
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")
