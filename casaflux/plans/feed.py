"""Jobs on the crawl as a feed: region list, expected pages, stop rules, coverage and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casaflux.operators import health, paging
from casaflux.operators import pages as pages_ops
from casaflux.operators.common import run_order
from casaflux.operators.responses import dedupe_responses
from casaflux.plans.crawl import flattened, responses
from casaflux.plans.sql import DEDUPED_CTE, FLATTENED_CTE, VALID_DOC, with_ctes
from casaflux.sinks.derived import derived_table
from casaflux.sources.tables import read_table, table_path, with_stored_order


def region_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_stored_order(read_table(spark, tables_dir, "search_regions"))


def read_region_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region list in file order, line breaks removed, blank lines and repeats kept."""
    return paging.region_list(region_lines(spark, tables_dir))


READ_REGION_LIST_SQL = """
SELECT (row_number() OVER () - 1)::BIGINT AS line_no, regexp_replace(region, '[\\r\\n]', '', 'g') AS region, reported_total
FROM search_regions"""

# White space as the region encoding sees it, for DuckDB's regular expressions.
DUCK_WHITE_SPACE = "[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}\\x{1C}-\\x{1F}\\x{0B}]"


def encode_region_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region line with the search query text built from it."""
    return paging.encode_region_query(region_lines(spark, tables_dir))


ENCODE_REGION_QUERY_SQL = """
WITH r AS (SELECT (row_number() OVER () - 1)::BIGINT AS line_no, regexp_replace(region, '[\\r\\n]', '', 'g') AS region
  FROM search_regions)
SELECT line_no, region, translate(replace(regexp_replace(region, '""" + DUCK_WHITE_SPACE + """', '%2C%20', 'g'),
  'ñ', '%C3%B1'), 'áéíóú', 'aeiou') AS query FROM r"""


def expected_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page offset each listed region should have, from its announced total."""
    return paging.expected_pages(paging.clean_regions(region_lines(spark, tables_dir)))


CLEAN_REGIONS_CTE = """
clean_regions AS (
  SELECT region, max(reported_total) AS reported_total FROM (
    SELECT trim(regexp_replace(region, '[\\r\\n]', '', 'g')) AS region, reported_total FROM search_regions)
  WHERE region <> '' GROUP BY region),
expected AS (
  SELECT region, unnest(range(0, (greatest(coalesce(reported_total, 0) - 1, 0) // 50) * 50 + 1, 50))::INTEGER AS items_offset
  FROM clean_regions)"""

EXPECTED_PAGES_SQL = with_ctes(CLEAN_REGIONS_CTE, "SELECT * FROM expected")


PAGE_FLAGS_VERSION = 2
"""Raise this when the checks on pages change, so that the derived page-flags table is built anew."""


def _write_flags(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def _read_flags(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def page_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One slim row per page key (failure, validity, items, paging flag), derived once per input."""
    return derived_table(spark, "page_flags", table_path(tables_dir, "responses"),
                         lambda: paging.page_flags(dedupe_responses(responses(spark, tables_dir))),
                         _write_flags, _read_flags, version=PAGE_FLAGS_VERSION)


def truncate_at_last_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run and region's pages up to and including the first saying there is no next page."""
    return paging.truncate_at_last_page(page_flags(spark, tables_dir))


FLAGS_CTE = DEDUPED_CTE + """,
flags AS (
  SELECT run_id, region, items_offset, fetched_at, status, status IS NULL OR status >= 400 AS failed,
    """ + VALID_DOC + """ AS valid, body FROM deduped),
tab_flags AS (
  SELECT run_id, region, items_offset, t,
    json_extract(body::JSON, '$.explore_tabs[' || t || '].pagination_metadata') AS pm
  FROM (SELECT *, unnest(range(json_array_length(body::JSON, '$.explore_tabs')::BIGINT)) AS t FROM flags WHERE valid)),
has_next AS (
  SELECT f.run_id, f.region, f.items_offset,
    coalesce((SELECT json_extract(pm, '$.has_next_page')::VARCHAR FROM tab_flags x
      WHERE x.run_id = f.run_id AND x.region = f.region AND x.items_offset = f.items_offset
        AND json_type(pm) = 'OBJECT' AND list_contains(json_keys(pm), 'has_next_page') ORDER BY t DESC LIMIT 1), 'true') AS v
  FROM flags f WHERE valid),
page_next AS (
  SELECT run_id, region, items_offset, CASE WHEN v IN ('false', 'null', '0') THEN false ELSE true END AS has_next_page
  FROM has_next)"""

def page_has_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The has-next-page flag of every valid 200 page, one per page key."""
    return (page_flags(spark, tables_dir).filter("valid")
            .select("run_id", "region", "items_offset", "has_next_page"))


PAGE_HAS_NEXT_SQL = with_ctes(FLAGS_CTE, "SELECT * FROM page_next")

TRUNCATE_AT_LAST_PAGE_SQL = with_ctes(FLAGS_CTE, """
WITH stops AS (SELECT run_id, region, min(items_offset) AS stop FROM page_next WHERE NOT has_next_page GROUP BY ALL)
SELECT f.run_id, f.region, f.items_offset, f.fetched_at, f.status FROM flags f
LEFT JOIN stops s ON f.run_id = s.run_id AND f.region = s.region
WHERE s.stop IS NULL OR f.items_offset <= s.stop""")


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive failures per run and region and the page where the crawler gives up."""
    return paging.failure_streaks(page_flags(spark, tables_dir))


FAILURE_STREAKS_SQL = with_ctes(DEDUPED_CTE, """
WITH p AS (SELECT run_id, region, items_offset, status, status IS NULL OR status >= 400 AS failed,
    row_number() OVER (PARTITION BY run_id, region ORDER BY items_offset) - 1 AS pos FROM deduped),
q AS (SELECT *, max(CASE WHEN NOT failed THEN pos END) OVER (PARTITION BY run_id, region ORDER BY pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_ok FROM p),
s AS (SELECT *, (CASE WHEN failed THEN pos - coalesce(last_ok, -1) ELSE 0 END)::INTEGER AS streak FROM q),
g AS (SELECT run_id, region, min(pos) AS quit FROM s WHERE streak > 5 GROUP BY ALL)
SELECT s.run_id, s.region, s.items_offset, s.status, s.streak, coalesce(s.pos >= g.quit, false) AS abandoned
FROM s LEFT JOIN g ON s.run_id = g.run_id AND s.region = g.region""")


def failure_rate_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's cumulative failure percentage and tier per 15-minute interval."""
    return health.failure_rate_tiers(responses(spark, tables_dir), flattened(spark, tables_dir))


FAILURE_RATE_TIERS_SQL = with_ctes(FLATTENED_CTE, """
WITH d AS (SELECT DISTINCT * FROM responses),
w AS (SELECT run_id, time_bucket(INTERVAL 15 MINUTE, fetched_at) AS ws,
  count(*) FILTER (WHERE status IS NULL OR status >= 400) AS f FROM d GROUP BY ALL),
v AS (SELECT run_id, time_bucket(INTERVAL 15 MINUTE, fetched_at) AS ws, count(*) AS n FROM flat GROUP BY ALL),
c AS (SELECT w.run_id, w.ws, sum(w.f) OVER (PARTITION BY w.run_id ORDER BY w.ws) AS failures,
  sum(coalesce(v.n, 0)) OVER (PARTITION BY w.run_id ORDER BY w.ws) AS volume
  FROM w LEFT JOIN v ON w.run_id = v.run_id AND w.ws = v.ws),
r AS (SELECT *, CASE WHEN volume > 0 THEN 100.0 * failures / volume END AS rate FROM c),
t AS (SELECT *, CASE WHEN rate IS NULL THEN NULL WHEN rate < 0.01 THEN 1 WHEN rate < 0.04 THEN 2 ELSE 3 END AS tier FROM r)
SELECT run_id, ws AS window_start, ws + INTERVAL 15 MINUTE AS window_end, failures::BIGINT AS failures,
  volume::BIGINT AS volume, rate, tier::INTEGER AS tier,
  coalesce(tier > coalesce(last_value(tier IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY ws
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 3), false) AS escalated
FROM t""")


def region_coverage(spark: SparkSession, tables_dir: str, tolerance: float = 0.1) -> DataFrame:
    """Per run and region: pages, listings, expected total, missing offsets and completeness."""
    raw = responses(spark, tables_dir)
    regions = paging.clean_regions(region_lines(spark, tables_dir))
    return paging.region_coverage(page_flags(spark, tables_dir), flattened(spark, tables_dir), regions,
                                  run_order(raw.select("run_id")), tolerance)


REGION_COVERAGE_SQL = with_ctes(FLATTENED_CTE + "," + CLEAN_REGIONS_CTE, """
WITH f AS (SELECT run_id, region, items_offset, """ + VALID_DOC + """ AS valid FROM deduped),
runs AS (SELECT DISTINCT run_id FROM responses),
keys AS (SELECT DISTINCT run_id, region FROM f UNION SELECT runs.run_id, clean_regions.region FROM runs, clean_regions),
seen AS (SELECT run_id, region, count(*) AS pages_seen, count(*) FILTER (WHERE valid) AS pages_ok FROM f GROUP BY ALL),
lst AS (SELECT run_id, region, count(*) AS listings FROM flat GROUP BY ALL),
miss AS (SELECT runs.run_id, e.region, count(*) FILTER (WHERE f.run_id IS NULL) AS missing
  FROM runs CROSS JOIN expected e LEFT JOIN (SELECT * FROM f WHERE valid) f
    ON f.run_id = runs.run_id AND f.region = e.region AND f.items_offset = e.items_offset GROUP BY ALL)
SELECT k.run_id, k.region, coalesce(s.pages_seen, 0) AS pages_seen, coalesce(s.pages_ok, 0) AS pages_ok,
  coalesce(l.listings, 0) AS listings, c.reported_total AS expected,
  CASE WHEN c.region IS NOT NULL THEN coalesce(m.missing, 0) END AS missing_offsets,
  CASE WHEN c.reported_total IS NOT NULL THEN coalesce(l.listings, 0) >= 0.9 * c.reported_total END AS complete
FROM keys k LEFT JOIN seen s USING (run_id, region) LEFT JOIN lst l USING (run_id, region)
LEFT JOIN clean_regions c ON c.region = k.region LEFT JOIN miss m ON m.run_id = k.run_id AND m.region = k.region""")


def crawl_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests by outcome, unusable bodies, regions, listing rows and fetch span of each run."""
    return health.crawl_run_summary(responses(spark, tables_dir), flattened(spark, tables_dir))


CRAWL_RUN_SUMMARY_SQL = with_ctes(FLATTENED_CTE, """
WITH r AS (SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE status = 200) AS ok,
  count(*) FILTER (WHERE status IS NULL OR status >= 400) AS failed,
  count(*) FILTER (WHERE status IS NOT NULL AND status < 400 AND status <> 200) AS empty,
  count(*) FILTER (WHERE status = 200 AND NOT """ + VALID_DOC + """) AS bad_body,
  count(DISTINCT region) AS regions, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM responses GROUP BY run_id),
l AS (SELECT run_id, count(*) AS listing_rows, count(DISTINCT listing_id) AS distinct_listings FROM flat GROUP BY run_id)
SELECT r.run_id, requests, ok, failed, empty, bad_body, regions, coalesce(listing_rows, 0) AS listing_rows,
  coalesce(distinct_listings, 0) AS distinct_listings, first_fetch, last_fetch
FROM r LEFT JOIN l USING (run_id)""")


def html_first_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored page, the first heading inside an article, with a found flag."""
    return pages_ops.html_first_text(read_table(spark, tables_dir, "pages"))


HTML_FIRST_TEXT_SINGLE_ARTICLE_SQL = """
SELECT page_id,
  CASE WHEN regexp_matches(html, '(?is)<article\\b[^>]*>.*?<h1\\b[^>]*>(.*?)</h1\\s*>') THEN
    trim(regexp_replace(regexp_extract(html, '(?is)<article\\b[^>]*>.*?<h1\\b[^>]*>(.*?)</h1\\s*>', 1), '<[^>]*>', '', 'g'), ' ' || chr(9) || chr(10) || chr(13))
  END AS text,
  coalesce(regexp_matches(html, '(?is)<article\\b[^>]*>.*?<h1\\b[^>]*>(.*?)</h1\\s*>'), false) AS found
FROM pages"""
"""Valid only for pages with at most one article element (as in the test tables)."""


def region_recrawl_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page offsets each run should fetch again for its listed regions, with the reason."""
    raw = responses(spark, tables_dir)
    regions = paging.clean_regions(region_lines(spark, tables_dir))
    return paging.region_recrawl_plan(page_flags(spark, tables_dir), regions, run_order(raw.select("run_id")))


REGION_RECRAWL_PLAN_SQL = with_ctes(FLAGS_CTE + "," + CLEAN_REGIONS_CTE, """
WITH runs AS (SELECT DISTINCT run_id FROM responses),
stops AS (SELECT run_id, region, min(items_offset) AS stop FROM page_next WHERE NOT has_next_page GROUP BY ALL),
e AS (SELECT runs.run_id, expected.region, expected.items_offset FROM runs CROSS JOIN expected)
SELECT e.run_id, e.region, e.items_offset,
  CASE WHEN f.run_id IS NULL THEN 'missing' WHEN f.failed THEN 'failed' WHEN f.status <> 200 THEN 'empty'
       WHEN NOT f.valid THEN 'unparsable' END AS reason
FROM e LEFT JOIN stops s ON s.run_id = e.run_id AND s.region = e.region
LEFT JOIN flags f ON f.run_id = e.run_id AND f.region = e.region AND f.items_offset = e.items_offset
WHERE (s.stop IS NULL OR e.items_offset <= s.stop)
  AND (f.run_id IS NULL OR f.failed OR f.status <> 200 OR NOT f.valid)""")
