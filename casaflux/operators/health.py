"""Feed health: failure rates and tiers per interval, and a summary of each crawl run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from casaflux.operators.responses import is_failure, is_search_document, outcome, parse_document

CUTS = (0.01, 0.04)
"""Failure percentages below which a feed is in tier 1, and tier 2."""


def tier_of(rate: Column, cuts: tuple[float, float] = CUTS) -> Column:
    """1 below the first cut, 2 below the second, else 3; null when the rate is null."""
    return F.when(rate.isNull(), F.lit(None)).when(rate < cuts[0], 1).when(rate < cuts[1], 2).otherwise(3).cast("int")


def failure_rate_tiers(responses: DataFrame, listings: DataFrame, every: str = "15 minutes",
                       cuts: tuple[float, float] = CUTS) -> DataFrame:
    """Cumulative failure percentage of each run at the end of every interval, and its tier.

    Responses and listing rows are first counted per run and interval; the running sums and the
    escalation check then work on one row per interval, a table that grows with the crawl's
    duration, not with its volume.
    """
    # Identical copies count once; a body digest stands in for the body so no body is shuffled.
    digest = F.concat_ws(":", F.col("body").isNull().cast("string"), F.sha2(F.coalesce("body", F.lit("")), 256))
    distinct = responses.select("run_id", "region", "items_offset", "fetched_at", "status",
                                digest.alias("_body")).distinct()
    fails = (distinct.groupBy("run_id", F.window("fetched_at", every).alias("w"))
             .agg(F.count_if(is_failure(F.col("status"))).alias("_f")))
    volume = (listings.groupBy("run_id", F.window("fetched_at", every).alias("w"))
              .agg(F.count(F.lit(1)).alias("_v")))
    per = fails.join(volume, ["run_id", "w"], "left")
    run_so_far = Window.partitionBy("run_id").orderBy("w.start").rowsBetween(Window.unboundedPreceding, 0)
    per = per.select("run_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     F.sum("_f").over(run_so_far).alias("failures"),
                     F.sum(F.coalesce("_v", F.lit(0))).over(run_so_far).alias("volume"))
    rate = F.try_divide(100 * F.col("failures").cast("double"), F.col("volume").cast("double"))
    per = per.withColumn("rate", F.when(F.col("volume") > 0, rate)).withColumn("tier", tier_of(F.col("rate"), cuts))
    before = Window.partitionBy("run_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.coalesce(F.last("tier", ignorenulls=True).over(before), F.lit(3))
    escalated = F.coalesce(F.col("tier") > prev, F.lit(False))
    return per.select("run_id", "window_start", "window_end", F.col("failures").cast("long").alias("failures"),
                      F.col("volume").cast("long").alias("volume"), "rate", "tier", escalated.alias("escalated"))


def crawl_run_summary(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Requests by outcome, unusable bodies, regions, listing rows and fetch span of each run."""
    doc = parse_document(F.col("body"))
    bad_body = (F.col("status") == 200) & ~is_search_document(doc)
    kinds = responses.select("run_id", "region", "fetched_at", outcome(F.col("status")).alias("o"),
                             bad_body.alias("bad"))
    req = kinds.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("o") == "ok").alias("ok"),
        F.count_if(F.col("o") == "failed").alias("failed"), F.count_if(F.col("o") == "empty").alias("empty"),
        F.count_if(F.col("bad")).alias("bad_body"), F.count_distinct("region").alias("regions"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    rows = listings.groupBy("run_id").agg(F.count(F.lit(1)).alias("listing_rows"),
                                          F.count_distinct("listing_id").alias("distinct_listings"))
    out = req.join(rows, "run_id", "left")
    return out.select("run_id", "requests", "ok", "failed", "empty", "bad_body", "regions",
                      F.coalesce("listing_rows", F.lit(0)).alias("listing_rows"),
                      F.coalesce("distinct_listings", F.lit(0)).alias("distinct_listings"),
                      "first_fetch", "last_fetch")
