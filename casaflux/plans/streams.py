"""Streaming jobs over the stored tables, run until all available input is processed.

Each job streams the table's files with `availableNow` and returns the final result once the
input is exhausted. `target` names a folder, shared by the cluster, that holds the job's output and
its checkpoint. A later call with the same folder goes on where the last one ended or was stopped:
it reads only files that came since. Without `target` the job starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from casaflux.schemas import RESPONSES
from casaflux.sinks.listings_table import LISTINGS_TABLE_SCHEMA
from casaflux.sources.tables import table_path
from casaflux.storage import shared_folder
from casaflux.streaming import jobs
from casaflux.streaming.source import VIEWS_SCHEMA, read_parquet_stream
from casaflux.plans.sql import FLATTENED_CTE, VALID_DOC, with_ctes

FAILURE_SCHEMA = "run_id string, window_start timestamp, window_end timestamp, failures bigint, volume bigint, rate double, tier int"
VIEWS_OUT_SCHEMA = "listing_id bigint, window_start timestamp, views bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _emitted(spark: SparkSession, path: str, schema) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _places(spark: SparkSession, target: str | None) -> tuple[str, str]:
    """Where a job keeps its rows and its checkpoint."""
    folder = target or shared_folder(spark, "streams")
    return f"{folder}/rows", f"{folder}/checkpoint"


def stream_flatten_responses(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Flatten responses as they land into an append-only listings folder, then read it."""
    out, checkpoint = _places(spark, target)
    stream = read_parquet_stream(spark, table_path(tables_dir, "responses"), RESPONSES)
    jobs.run_to_files(jobs.flatten_stream(stream), out, checkpoint)
    return _emitted(spark, out, LISTINGS_TABLE_SCHEMA)


STREAM_FLATTEN_RESPONSES_SQL = with_ctes(FLATTENED_CTE.replace(
    "FROM ranked_responses WHERE rn = 1", "FROM (SELECT DISTINCT *, 1 AS copies FROM responses)"), "SELECT * FROM flat")


ITEMS_PER_RESPONSE_CTE = """
d AS (SELECT DISTINCT * FROM responses),
v AS (SELECT *, """ + VALID_DOC + """ AS valid FROM d),
vt AS (SELECT run_id, region, items_offset, fetched_at, status, body,
    unnest(range(json_array_length(body::JSON, '$.explore_tabs')::BIGINT)) AS ti FROM (SELECT * FROM v WHERE valid)),
vs AS (SELECT *, json_extract(body::JSON, '$.explore_tabs[' || ti || ']') AS tab FROM vt),
vss AS (SELECT *, unnest(range(json_array_length(tab, '$.sections')::BIGINT)) AS si FROM vs
  WHERE json_type(tab, '$.sections') = 'ARRAY'),
cnt AS (SELECT run_id, region, items_offset, fetched_at, status, body,
    sum(CASE WHEN json_type(json_extract(tab, '$.sections[' || si || ']'), '$.listings') = 'ARRAY'
      THEN json_array_length(json_extract(tab, '$.sections[' || si || ']'), '$.listings') ELSE 0 END) AS n
  FROM vss GROUP BY ALL),
t AS (SELECT v.*, CASE WHEN v.valid THEN coalesce(c.n, 0) ELSE 0 END AS items
  FROM v LEFT JOIN cnt c USING (run_id, region, items_offset, fetched_at, status, body))"""


def stream_region_progress(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Continuously updated request, page, item and failure counts per run and region."""
    out, checkpoint = _places(spark, target)
    stream = read_parquet_stream(spark, table_path(tables_dir, "responses"), RESPONSES)
    jobs.run_changelog(jobs.region_progress_stream(stream), out, checkpoint)
    return jobs.read_changelog(spark, out, ["run_id", "region"]).select(
        "run_id", "region", "requests", "ok_pages", "items", "failures", "last_fetched_at")


STREAM_REGION_PROGRESS_SQL = "WITH " + ITEMS_PER_RESPONSE_CTE + """
SELECT run_id, region, count(*) AS requests, count(*) FILTER (WHERE valid) AS ok_pages, sum(items)::BIGINT AS items,
  count(*) FILTER (WHERE status IS NULL OR status >= 400) AS failures, max(fetched_at) AS last_fetched_at
FROM t GROUP BY ALL"""


def stream_failure_rate(spark: SparkSession, tables_dir: str, lateness: str = "2 days",
                        every: str = "15 minutes", cuts=(0.01, 0.04), target: str | None = None) -> DataFrame:
    """Failure count, listing volume and tier per run and closed 15-minute window of fetch time.

    The stream emits each window once the watermark closes it. Windows still open when the input
    ends are read from the stream's state, as they stand.
    """
    out, checkpoint = _places(spark, target)
    stream = read_parquet_stream(spark, table_path(tables_dir, "responses"), RESPONSES)
    jobs.run_to_files(jobs.failure_rate_stream(stream, lateness, every, cuts), out, checkpoint)
    emitted = _emitted(spark, out, FAILURE_SCHEMA)
    if not _exists(spark, f"{checkpoint}/state"):
        return emitted
    still_open = jobs.open_windows(spark, checkpoint).withColumnsRenamed({"count": "failures", "sum": "volume"})
    return emitted.unionByName(jobs.with_rate(still_open, cuts))


STREAM_FAILURE_RATE_SQL = "WITH " + ITEMS_PER_RESPONSE_CTE + """,
w AS (SELECT run_id, time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start,
  count(*) FILTER (WHERE status IS NULL OR status >= 400) AS failures, sum(items)::BIGINT AS volume FROM t GROUP BY ALL)
SELECT run_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, failures, volume,
  CASE WHEN volume > 0 THEN 100.0 * failures / volume END AS rate,
  CASE WHEN volume = 0 THEN NULL WHEN 100.0 * failures / volume < 0.01 THEN 1
       WHEN 100.0 * failures / volume < 0.04 THEN 2 ELSE 3 END::INTEGER AS tier
FROM w"""


def stream_view_counts(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes", target: str | None = None) -> DataFrame:
    """Views per listing and closed hour as views stream in; hours still open come from the stream's state."""
    out, checkpoint = _places(spark, target)
    stream = read_parquet_stream(spark, table_path(tables_dir, "listing_views"), VIEWS_SCHEMA)
    jobs.run_to_files(jobs.view_count_stream(stream, lateness), out, checkpoint)
    emitted = _emitted(spark, out, VIEWS_OUT_SCHEMA)
    if not _exists(spark, f"{checkpoint}/state"):
        return emitted
    still_open = jobs.open_windows(spark, checkpoint)
    return emitted.unionByName(still_open.select("listing_id", F.col("window.start").alias("window_start"), F.col("count").alias("views")))


STREAM_VIEW_COUNTS_SQL = """
SELECT listing_id, time_bucket(INTERVAL 1 HOUR, viewed_at) AS window_start, count(*) AS views
FROM listing_views GROUP BY ALL"""

