"""Listing page views: visits per browsing session and heavily viewed listings."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from casaflux.operators.scan import prefix_sum, running_max

DAY_MICROS = 86_400_000_000


def view_sessions(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Cut each session's views into visits separated by more than `gap_minutes` of inactivity.

    The previous view time and the visit number come from chunked scans over view time, so a
    session with a very large number of views is still spread over many tasks.
    """
    rows = views.select("session_id", "listing_id", "viewed_at", "view_id").withColumn(
        "_t", F.unix_micros("viewed_at"))
    order = ["_t", "view_id"]
    prev = running_max(rows, ["session_id"], order, F.col("viewed_at"), out="_prev", span=DAY_MICROS,
                       inclusive=False)
    gap = F.unix_micros("viewed_at") - F.unix_micros("_prev")
    starts = prev.withColumn("_start", F.when(F.col("_prev").isNull() | (gap > gap_minutes * 60 * 1_000_000), 1)
                             .otherwise(0))
    numbered = prefix_sum(starts, ["session_id"], order, F.col("_start"), out="_before", span=DAY_MICROS)
    numbered = numbered.withColumn("visit_no", (F.col("_before") + F.col("_start")).cast("int"))
    return numbered.groupBy("session_id", "visit_no").agg(
        F.min("viewed_at").alias("started_at"), F.max("viewed_at").alias("ended_at"),
        F.count(F.lit(1)).alias("views"), F.count_distinct("listing_id").alias("listings"))


HEAVY_SCHEMA = T.StructType([T.StructField("listing_id", T.LongType()), T.StructField("n", T.LongType()),
                             T.StructField("is_total", T.BooleanType())])


def _misra_gries(capacity: int):
    """Per-partition frequent-items summary with at most `capacity` counters.

    Each batch is counted with pandas, added to the counters, and when more than `capacity`
    remain the (capacity+1)-th largest count is subtracted from all (a mergeable Misra-Gries
    summary). A kept count underestimates the true one by at most n / (capacity + 1).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            ids = batch["listing_id"].dropna().astype("int64")
            total += len(batch)
            counters = counters.add(ids.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"listing_id": counters.index.astype("int64"), "n": counters.values.astype("int64"),
                            "is_total": False})
        yield pd.concat([out, pd.DataFrame({"listing_id": [None], "n": [total], "is_total": [True]})],
                        ignore_index=True).astype({"listing_id": "Int64"})
    return run


def heavy_viewed_listings_approx(views: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Listings drawing at least `share` of all views, from one bounded-memory pass.

    Every partition keeps a Misra-Gries summary of at most 1/error counters; summaries are
    merged by adding counts. Estimates are never above the true count and at most error * N
    below it, so reporting estimates of at least (share - error) * N finds every listing at
    `share` and none below `share - error`.
    """
    capacity = int(round(1 / error))
    summaries = views.select("listing_id").mapInPandas(_misra_gries(capacity), HEAVY_SCHEMA)
    merged = summaries.groupBy("listing_id", "is_total").agg(F.sum("n").alias("n"))
    total = merged.filter(F.col("is_total")).agg(F.sum("n")).scalar()
    bound = total * F.lit(share - error * capacity / (capacity + 1))
    return (merged.filter(~F.col("is_total") & (F.col("n") >= bound))
            .select("listing_id", F.col("n").cast("long").alias("views_estimate")))
