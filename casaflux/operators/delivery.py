"""Delivery of listing records to a downstream service in batches, and replay of failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from casaflux.operators.scan import prefix_sum
from casaflux.schemas import LISTING_COLUMNS, LISTING_FIELDS

BATCH_SIZE = 100
GROUP = ["run_id", "region"]
PAGE = ["run_id", "region", "items_offset"]

RECORD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LISTING_FIELDS])
DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("batch_no", T.IntegerType()), T.StructField("n", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])


def number_records(listings: DataFrame) -> DataFrame:
    """Number each run and region's records from 0 by offset, tab, section and item position.

    Page sizes are summed with a chunked prefix over offsets, and records are ranked only
    within their own page, so a large region is numbered by many tasks.
    """
    pages = listings.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("_n"))
    starts = prefix_sum(pages, GROUP, "items_offset", F.col("_n"), out="_page_start").drop("_n")
    in_page = Window.partitionBy(*PAGE).orderBy("tab_pos", "section_pos", "item_pos")
    ranked = listings.withColumn("_in_page", F.row_number().over(in_page) - 1)
    return ranked.join(starts, PAGE).withColumn("record_no", F.col("_page_start") + F.col("_in_page")) \
        .drop("_page_start", "_in_page")


def assign_batches(listings: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Batch number and place in the batch of every record; only the last batch may be short."""
    numbered = number_records(listings)
    return (numbered.withColumn("batch_no", F.floor(F.col("record_no") / size).cast("int"))
            .withColumn("pos", (F.col("record_no") % size).cast("int")))


def pack_json_batches(batched: DataFrame, columns: list[str] = LISTING_COLUMNS) -> DataFrame:
    """One JSON array per batch, records in order, null fields written as null."""
    record = F.struct(*columns)
    per = batched.groupBy(*GROUP, "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.array_sort(F.collect_list(F.struct(F.col("pos"), record.alias("r")))).alias("_rs"))
    payload = F.to_json(F.transform("_rs", lambda x: x["r"]), {"ignoreNullFields": "false"})
    return per.select(*GROUP, "batch_no", "n", payload.alias("payload"))


def mark_delivered(batches: DataFrame, acks: DataFrame) -> DataFrame:
    """Batches with `delivered` true when any acknowledgement of that batch says 200."""
    accepted = acks.filter(F.col("status") == 200).select(*GROUP, "batch_no").distinct() \
        .withColumn("delivered", F.lit(True))
    return (batches.join(accepted, [*GROUP, "batch_no"], "left")
            .withColumn("delivered", F.coalesce("delivered", F.lit(False))))


def deliver_listing_batches(listings: DataFrame, acks: DataFrame) -> DataFrame:
    """Cut listings into batches of 100, pack them as JSON and mark the accepted ones."""
    return mark_delivered(pack_json_batches(assign_batches(listings)), acks) \
        .select(*GROUP, "batch_no", "n", "payload", "delivered")


def dead_letter_lines(batches: DataFrame) -> DataFrame:
    """Undelivered batches as text lines: one JSON object with the batch key and payload."""
    undelivered = batches.filter(~F.col("delivered"))
    return undelivered.select(F.to_json(F.struct(*GROUP, "batch_no", "n", "payload")).alias("value"))


def replay_dead_letters(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of every dead-letter line, and the lines that could not be read.

    Returns (records, bad_lines): records have the batch key, `pos` and the record's fields;
    a blank or unparsable line yields no record and one row of bad_lines.
    """
    parsed = lines.select("value", F.from_json("value", DEAD_LETTER_SCHEMA).alias("d"))
    records = F.from_json(F.col("d")["payload"], T.ArrayType(RECORD_SCHEMA))
    parsed = parsed.select("value", "d", records.alias("rs"))
    good = parsed.filter(F.col("d")["batch_no"].isNotNull() & F.col("rs").isNotNull())
    bad = parsed.filter(F.col("d")["batch_no"].isNull() | F.col("rs").isNull()).select("value")
    out = good.select(F.col("d")["run_id"].alias("run_id"), F.col("d")["region"].alias("region"),
                      F.col("d")["batch_no"].alias("batch_no"), F.posexplode("rs").alias("pos", "r"))
    return out.select("run_id", "region", "batch_no", F.col("pos").cast("int").alias("pos"), "r.*"), bad
