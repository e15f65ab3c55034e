"""Region lists, expected pages, stop rules and coverage of a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from casaflux.functions.text import region_query, strip_line_breaks, trim_white
from casaflux.operators.responses import (document_counts, has_next_page, is_failure,
                                          is_search_document, parse_document)
from casaflux.operators.scan import prefix_sum, running_max
from casaflux.schemas import RESPONSE_KEY

PAGE_SIZE = 50


def region_list(lines: DataFrame) -> DataFrame:
    """Region lines with carriage returns and line feeds removed; blanks and repeats kept."""
    return lines.select("line_no", strip_line_breaks("region").alias("region"), "reported_total")


def encode_region_query(lines: DataFrame) -> DataFrame:
    """Each region line with the search query text the crawler sends for it."""
    region = strip_line_breaks("region")
    return lines.select("line_no", region.alias("region"), region_query(region).alias("query"))


def clean_regions(lines: DataFrame) -> DataFrame:
    """One row per distinct non-blank region with its greatest announced total."""
    cleaned = lines.select(trim_white(strip_line_breaks("region")).alias("region"), "reported_total")
    return (cleaned.filter(F.col("region") != "").groupBy("region")
            .agg(F.max("reported_total").alias("reported_total")))


def expected_pages(regions: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every offset a region should have at `page_size` items a page; offset 0 at least."""
    last = F.greatest(F.coalesce(F.col("reported_total"), F.lit(0)) - 1, F.lit(0))
    last = last - last % page_size
    return regions.select("region", F.explode(F.sequence(F.lit(0), last, F.lit(page_size))).alias("items_offset"))


def page_flags(pages: DataFrame) -> DataFrame:
    """Slim page rows with failure, validity, item count and paging flag of each page."""
    doc = parse_document(F.col("body"))
    parsed = pages.select(*RESPONSE_KEY, "fetched_at", "status", "body", doc.alias("doc"))
    valid = (F.col("status") == 200) & is_search_document(F.col("doc"))
    items = document_counts(F.col("doc"))[2]
    return parsed.select(
        *RESPONSE_KEY, "fetched_at", "status", is_failure(F.col("status")).alias("failed"),
        valid.alias("valid"), F.when(valid, F.coalesce(items, F.lit(0))).alias("items"),
        F.when(valid, has_next_page(F.col("doc"))).alias("has_next_page"))


def truncate_at_last_page(flags: DataFrame) -> DataFrame:
    """Pages of each run and region up to and including the first without a next page."""
    group = ["run_id", "region"]
    stops = (flags.filter(F.col("has_next_page") == F.lit(False)).groupBy(*group)
             .agg(F.min("items_offset").alias("_stop")))
    kept = flags.join(stops, group, "left").filter(
        F.col("_stop").isNull() | (F.col("items_offset") <= F.col("_stop")))
    return kept.select(*RESPONSE_KEY, "fetched_at", "status")


def failure_streaks(flags: DataFrame, max_failures: int = 5) -> DataFrame:
    """Consecutive failures per run and region, and where the crawler would give up.

    A page's streak is its position minus the position of the last page that did not fail.
    Positions and the last success come from chunked scans, so a large region is never
    processed by one task.
    """
    group = ["run_id", "region"]
    ranked = prefix_sum(flags.select(*group, "items_offset", "status", "failed"), group, "items_offset",
                        out="_pos")
    ranked = running_max(ranked, group, "items_offset", F.when(~F.col("failed"), F.col("_pos")), out="_ok")
    streak = F.when(F.col("failed"), F.col("_pos") - F.coalesce(F.col("_ok"), F.lit(-1))).otherwise(0)
    ranked = ranked.withColumn("streak", streak.cast("int"))
    gives_up = (ranked.filter(F.col("streak") > max_failures).groupBy(*group)
                .agg(F.min("_pos").alias("_quit")))
    out = ranked.join(gives_up, group, "left")
    abandoned = F.coalesce(F.col("_pos") >= F.col("_quit"), F.lit(False))
    return out.select(*RESPONSE_KEY, "status", "streak", abandoned.alias("abandoned"))


def region_coverage(flags: DataFrame, listings: DataFrame, regions: DataFrame, runs: list[str],
                    tolerance: float = 0.1, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per run and region: pages seen and valid, listings, expected total and missing offsets."""
    group = ["run_id", "region"]
    seen = flags.groupBy(*group).agg(F.count(F.lit(1)).alias("pages_seen"),
                                     F.count_if(F.col("valid")).alias("pages_ok"))
    counted = listings.groupBy(*group).agg(F.count(F.lit(1)).alias("listings"))
    run_regions = regions.select(F.explode(F.array(*[F.lit(r) for r in runs])).alias("run_id"), "region") \
        if runs else regions.limit(0).select(F.lit(None).cast("string").alias("run_id"), "region")
    expected = expected_pages(regions, page_size).select(
        F.explode(F.array(*[F.lit(r) for r in runs])).alias("run_id"), "region", "items_offset") \
        if runs else None
    keys = seen.select(*group).unionByName(run_regions.select(*group)).distinct()
    out = keys.join(seen, group, "left").join(counted, group, "left") \
        .join(regions.select("region", F.col("reported_total").alias("expected")), "region", "left")
    if expected is not None:
        valid_pages = flags.filter(F.col("valid")).select(*group, "items_offset")
        missing = (expected.join(valid_pages, [*group, "items_offset"], "left_anti")
                   .groupBy(*group).agg(F.count(F.lit(1)).alias("_missing")))
        out = out.join(missing, group, "left")
    else:
        out = out.withColumn("_missing", F.lit(None).cast("long"))
    in_list = regions.select("region", F.lit(True).alias("_listed"))
    out = out.join(in_list, "region", "left")
    listings_n = F.coalesce(F.col("listings"), F.lit(0))
    return out.select(
        "run_id", "region", F.coalesce("pages_seen", F.lit(0)).alias("pages_seen"),
        F.coalesce("pages_ok", F.lit(0)).alias("pages_ok"), listings_n.alias("listings"),
        F.col("expected").cast("int").alias("expected"),
        F.when(F.col("_listed"), F.coalesce(F.col("_missing"), F.lit(0))).alias("missing_offsets"),
        F.when(F.col("expected").isNotNull(), listings_n >= (1 - tolerance) * F.col("expected")).alias("complete"))



def region_recrawl_plan(flags: DataFrame, regions: DataFrame, runs: list[str], page_size: int = PAGE_SIZE) -> DataFrame:
    """Per run and listed region, the expected offsets to fetch again, with the reason.

    An expected offset is kept when the run has no page there ('missing'), or a page that
    failed ('failed'), came back empty ('empty') or could not be read ('unparsable'). Offsets
    after the first page that said there is no next page are not expected.
    """
    group = ["run_id", "region"]
    if not runs:
        return flags.limit(0).select(*group, "items_offset", F.lit(None).cast("string").alias("reason"))
    expected = expected_pages(regions, page_size).select(
        F.explode(F.array(*[F.lit(r) for r in runs])).alias("run_id"), "region", "items_offset")
    stops = (flags.filter(F.col("has_next_page") == F.lit(False)).groupBy(*group)
             .agg(F.min("items_offset").alias("_stop")))
    pages = flags.select(*group, "items_offset", "status", "failed", "valid")
    joined = (expected.join(stops, group, "left").filter(F.col("_stop").isNull() | (F.col("items_offset") <= F.col("_stop")))
              .join(pages, [*group, "items_offset"], "left"))
    reason = (F.when(F.col("failed").isNull(), "missing").when(F.col("failed"), "failed")
              .when(F.col("status") != 200, "empty").when(~F.col("valid"), "unparsable"))
    return joined.select(*group, "items_offset", reason.alias("reason")).filter(F.col("reason").isNotNull())
