"""Listing history across pages and runs: latest row, lifecycle, changes and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from casaflux.functions.text import norm_key
from casaflux.operators.common import eq_null_safe_all, exact_median, latest_by, mapped, run_order

LATEST_ORDER = ["fetched_at", "run_id", "region", "items_offset", "tab_pos", "section_pos", "item_pos"]
"""Order that decides which observation of a listing is the newest."""

RUN_ORDER = ["fetched_at", "region", "items_offset", "tab_pos", "section_pos", "item_pos"]
"""Within one run, the order that picks a listing's observation."""

HISTORY_ATTRIBUTES = ["rate", "rate_with_fee", "host_id", "room_type_category", "bedrooms",
                      "person_capacity"]


def latest_listings(listings: DataFrame) -> DataFrame:
    """The newest row of each listing across all runs and pages, with how often it was seen."""
    rows = listings.filter(F.col("listing_id").isNotNull())
    return latest_by(rows, ["listing_id"], LATEST_ORDER, count_as="seen")


def run_observations(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per listing and run: the run's newest row of the listing.

    `columns` limits the carried values to those a job needs, so the aggregate shuffles only them.
    """
    rows = listings.filter(F.col("listing_id").isNotNull())
    if columns is not None:
        rows = rows.select("run_id", "listing_id", *RUN_ORDER, *[c for c in columns if c not in RUN_ORDER])
    return latest_by(rows, ["run_id", "listing_id"], RUN_ORDER)


def listing_lifecycle(listings: DataFrame) -> DataFrame:
    """First and last sighting, runs, rows, regions and hosts of each listing."""
    rows = listings.filter(F.col("listing_id").isNotNull())
    return rows.groupBy("listing_id").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count_distinct("run_id").cast("int").alias("runs_seen"),
        F.count(F.lit(1)).alias("rows_seen"),
        F.count_distinct("region").cast("int").alias("regions"),
        F.count_distinct("host_id").cast("int").alias("hosts"))


def _previous_runs(runs: list[str]) -> dict[str, str]:
    return {b: a for a, b in zip(runs, runs[1:])}


def _next_runs(runs: list[str]) -> dict[str, str]:
    return {a: b for a, b in zip(runs, runs[1:])}


def run_listing_changes(listings: DataFrame) -> DataFrame:
    """Listings new, removed or re-priced in each run against the run before it."""
    obs = run_observations(listings, ["rate"]).select("run_id", "listing_id", "rate")
    runs = run_order(obs)
    if len(runs) < 2:
        return obs.limit(0).select("run_id", F.lit(None).cast("string").alias("prev_run_id"), "listing_id",
                                   F.lit(None).cast("string").alias("change"),
                                   F.col("rate").alias("prev_rate"), "rate")
    shifted = (obs.withColumn("run_id", mapped(_next_runs(runs), F.col("run_id")))
               .filter(F.col("run_id").isNotNull()).withColumnRenamed("rate", "prev_rate")
               .withColumn("_was", F.lit(True)))
    now = obs.filter(F.col("run_id") != runs[0]).withColumn("_is", F.lit(True))
    both = now.join(shifted, ["run_id", "listing_id"], "full_outer")
    change = (F.when(F.col("_was").isNull(), "new").when(F.col("_is").isNull(), "removed")
              .when(~F.col("rate").eqNullSafe(F.col("prev_rate")), "rate_changed"))
    return (both.select("run_id", mapped(_previous_runs(runs), F.col("run_id")).alias("prev_run_id"),
                        "listing_id", change.alias("change"), "prev_rate", "rate")
            .filter(F.col("change").isNotNull()))


def host_changes_by_run(listings: DataFrame) -> DataFrame:
    """Hosts appearing for the first time in each run, and hosts of the previous run now absent."""
    rows = listings.filter(F.col("host_id").isNotNull())
    per_run = rows.groupBy("run_id", "host_id").agg(F.count_distinct("listing_id").alias("listings"))
    runs = run_order(per_run)
    first = per_run.withColumn("_first", F.min("run_id").over(Window.partitionBy("host_id")))
    new = first.filter(F.col("run_id") == F.col("_first")).select(
        "run_id", "host_id", F.lit("new").alias("change"), "listings")
    shifted = (per_run.withColumn("run_id", mapped(_next_runs(runs), F.col("run_id")))
               .filter(F.col("run_id").isNotNull()))
    gone = (shifted.join(per_run.select("run_id", "host_id"), ["run_id", "host_id"], "left_anti")
            .select("run_id", "host_id", F.lit("gone").alias("change"), "listings"))
    return new.unionByName(gone)


def listing_history_scd2(listings: DataFrame) -> DataFrame:
    """Versions of each listing's price and main attributes, one row per version.

    The windows run per listing over at most one row per run, so no group grows with the data.
    """
    obs = run_observations(listings, HISTORY_ATTRIBUTES).select("listing_id", "run_id", *HISTORY_ATTRIBUTES)
    by_run = Window.partitionBy("listing_id").orderBy("run_id")
    same = eq_null_safe_all([(F.col(a), F.lag(a).over(by_run)) for a in HISTORY_ATTRIBUTES])
    starts = obs.withColumn("_new", F.when(F.row_number().over(by_run) == 1, 1)
                            .when(~same, 1).otherwise(0))
    starts = starts.filter(F.col("_new") == 1)
    versions = starts.select(
        "listing_id", F.row_number().over(by_run).cast("int").alias("version"),
        F.col("run_id").alias("valid_from_run"),
        F.lead("run_id").over(by_run).alias("valid_to_run"), *HISTORY_ATTRIBUTES)
    return versions.select("listing_id", "version", "valid_from_run", "valid_to_run",
                           F.col("valid_to_run").isNull().alias("is_current"), *HISTORY_ATTRIBUTES)


CURRENT_VALUES = ["host_id", "city", "room_type_category", "bedrooms", "rate", "fetched_at"]


def current_state_of_run(run_rows: DataFrame) -> DataFrame:
    """Rows of one or more runs as entries of the current-listings table (before merging)."""
    rows = run_rows.filter(F.col("listing_id").isNotNull())
    values = [c for c in CURRENT_VALUES if c != "fetched_at"]
    return rows.groupBy("listing_id").agg(
        F.max(F.struct(F.struct(*LATEST_ORDER).alias("_order"), *[F.col(c) for c in values])).alias("_w"),
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
        F.array_sort(F.collect_set("run_id")).alias("runs"),
    ).select("listing_id", F.col("_w")["_order"].alias("_order"),
             *[(F.col("_w")["_order"]["fetched_at"] if c == "fetched_at" else F.col("_w")[c]).alias(c)
               for c in CURRENT_VALUES],
             "first_run", "last_run", "runs")


def merge_current_listings(current: DataFrame | None, run_rows: DataFrame) -> DataFrame:
    """Merge one run (or several) into the current-listings table.

    Matched listings take the newer observation, new ones are inserted, and every listing whose
    last run is not the newest run merged so far is marked inactive. The merge keeps maxima and
    set unions only, so merging runs in any grouping, or a run twice, gives the same table.
    """
    incoming = current_state_of_run(run_rows)
    if current is None:
        merged = incoming
    else:
        a = current.select("listing_id", "_order", *CURRENT_VALUES, "first_run", "last_run", "runs")
        both = a.unionByName(incoming)
        merged = both.groupBy("listing_id").agg(
            F.max(F.struct("_order", *CURRENT_VALUES)).alias("_w"),
            F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"))
        merged = merged.select("listing_id", "_w._order", *[F.col("_w")[c].alias(c) for c in CURRENT_VALUES],
                               "first_run", "last_run", "runs")
    newest = merged.agg(F.max("last_run")).scalar()
    return merged.withColumn("active", F.col("last_run") == newest)


def current_listings_view(table: DataFrame) -> DataFrame:
    """The current-listings table in its published columns."""
    return table.select("listing_id", *CURRENT_VALUES, "first_run", "last_run",
                        F.size("runs").cast("int").alias("runs_seen"), "active")


def city_rate_index(listings: DataFrame) -> DataFrame:
    """Median nightly rate per city and run, with the change against the previous run."""
    obs = run_observations(listings, ["rate", "city"]).filter(F.col("rate").isNotNull())
    obs = obs.withColumn("city_key", norm_key("city")).filter(F.col("city_key").isNotNull())
    per_run = obs.groupBy("run_id", "city_key").agg(
        F.count(F.lit(1)).alias("listings"), exact_median(F.col("rate")).alias("median_rate"))
    runs = run_order(listings.filter(F.col("listing_id").isNotNull()))
    prev = (per_run.withColumn("run_id", mapped(_next_runs(runs), F.col("run_id")))
            .filter(F.col("run_id").isNotNull())
            .select("run_id", "city_key", F.col("median_rate").alias("prev_median_rate")))
    out = per_run.join(prev, ["run_id", "city_key"], "left")
    change = F.try_divide(100 * (F.col("median_rate") - F.col("prev_median_rate")), F.col("prev_median_rate"))
    return out.select("run_id", "city_key", "listings", "median_rate", "prev_median_rate",
                      change.alias("change_pct"))


def distinct_hosts_approx(listings: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct hosts and listings per run and city from HyperLogLog sketches.

    DataSketches HLL with 2^16 buckets: exact while a group is small (sparse mode), about 0.4%
    relative standard error once it is large, and mergeable across partitions and runs.
    """
    rows = listings.withColumn("city_key", norm_key("city")).filter(F.col("city_key").isNotNull())

    def estimate(c: str) -> F.Column:
        return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k))).cast("long")

    return rows.groupBy("run_id", "city_key").agg(estimate("host_id").alias("approx_hosts"),
                                                  estimate("listing_id").alias("approx_listings"))
