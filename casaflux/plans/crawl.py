"""Jobs on the stored responses themselves: status, repeats, validity, paging and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casaflux.operators import flatten as flat_ops
from casaflux.operators import responses as resp_ops
from casaflux.plans.sql import DEDUPED_CTE, FLATTENED_CTE, VALID_DOC, with_ctes
from casaflux.sinks.derived import derived_table
from casaflux.sinks.listings_table import read_listings_table, write_listings_table
from casaflux.sources.tables import read_responses, table_path
from casaflux.storage import shared_folder

LISTINGS_VERSION = 2
"""Raise this when flattening gives other rows, so that the derived listings table is built anew."""


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_responses(spark, table_path(tables_dir, "responses"))


def flattened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows of the stored responses, from the typed listings table derived from them.

    The table is written once per version of the responses and then read with column pruning,
    so analyses never parse the JSON bodies again.
    """
    return derived_table(spark, "listings", table_path(tables_dir, "responses"),
                         lambda: flat_ops.flatten_responses(responses(spark, tables_dir)),
                         write_listings_table, read_listings_table, version=LISTINGS_VERSION)


def classify_response_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored response labelled ok, empty or failed, with the handled-error flag."""
    return resp_ops.classify_status(responses(spark, tables_dir))


CLASSIFY_RESPONSE_STATUS_SQL = """
SELECT run_id, region, items_offset, fetched_at, status,
  CASE WHEN status = 200 THEN 'ok' WHEN status IS NULL OR status >= 400 THEN 'failed' ELSE 'empty' END AS outcome,
  coalesce(status IN (400,401,402,403,405,406,407,408,409,410,411,412,413,414,415,416,417,500,501,503,504,505), false) AS listed_error
FROM responses"""


def dedupe_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored response per page request key, the latest, with the number of copies."""
    return resp_ops.dedupe_responses(responses(spark, tables_dir))


DEDUPE_RESPONSES_SQL = with_ctes(DEDUPED_CTE, "SELECT * FROM deduped")


def parse_response_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and size of every 200 response body."""
    return resp_ops.parse_response_bodies(responses(spark, tables_dir))


PARSE_RESPONSE_BODIES_SQL = """
WITH ok AS (SELECT *, """ + VALID_DOC + """ AS valid FROM responses WHERE status = 200),
distinct_ok AS (SELECT DISTINCT run_id, region, items_offset, fetched_at, body FROM ok WHERE valid),
tabs AS (
  SELECT d.*, unnest(range(json_array_length(body::JSON, '$.explore_tabs')::BIGINT)) AS t FROM distinct_ok d),
secs AS (
  SELECT run_id, region, items_offset, fetched_at, body, t,
    json_extract(body::JSON, '$.explore_tabs[' || t || ']') AS tab FROM tabs),
sec_rows AS (
  SELECT *, unnest(range(json_array_length(tab, '$.sections')::BIGINT)) AS s FROM secs WHERE json_type(tab, '$.sections') = 'ARRAY'),
counted AS (
  SELECT run_id, region, items_offset, fetched_at, body,
    count(*) AS n_sections,
    sum(CASE WHEN json_type(json_extract(tab, '$.sections[' || s || ']'), '$.listings') = 'ARRAY'
        THEN json_array_length(json_extract(tab, '$.sections[' || s || ']'), '$.listings') ELSE 0 END) AS n_items
  FROM sec_rows GROUP BY ALL)
SELECT o.run_id, o.region, o.items_offset, o.fetched_at, o.valid,
  CASE WHEN o.valid THEN json_array_length(o.body::JSON, '$.explore_tabs')::INTEGER END AS n_tabs,
  CASE WHEN o.valid THEN coalesce(c.n_sections, 0)::INTEGER END AS n_sections,
  CASE WHEN o.valid THEN coalesce(c.n_items, 0)::INTEGER END AS n_items
FROM ok o LEFT JOIN counted c
  ON o.run_id = c.run_id AND o.region = c.region AND o.items_offset = c.items_offset
  AND o.fetched_at = c.fetched_at AND o.body = c.body"""


def flatten_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the stored responses, write the run-partitioned listings table, and read it back.

    200 responses whose body is not a usable document are written beside it, under `_rejects`.
    """
    pages = resp_ops.dedupe_responses(responses(spark, tables_dir))
    path = shared_folder(spark, "listings")
    write_listings_table(flat_ops.flatten_pages(pages), path)
    flat_ops.unparsable_pages(pages).write.mode("errorifexists").parquet(path + "/_rejects")
    return read_listings_table(spark, path)


FLATTEN_RESPONSES_SQL = with_ctes(FLATTENED_CTE, "SELECT * FROM flat")


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside every stored response that cannot yield listings or repeats another.

    The quarantined rows go to their own table; the rows that pass go on unchanged to a second
    one. The quarantined rows are returned.
    """
    bad, good = resp_ops.split_quarantine(responses(spark, tables_dir))
    folder = shared_folder(spark, "quarantine")
    bad.write.parquet(folder + "/quarantined")
    good.write.parquet(folder + "/passed")
    return spark.read.parquet(folder + "/quarantined")


QUARANTINE_BAD_RESPONSES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, region, items_offset
      ORDER BY fetched_at DESC, status DESC NULLS LAST, body DESC NULLS LAST) AS rn FROM responses),
c AS (
  SELECT run_id, region, items_offset, fetched_at, status,
    CASE WHEN status IS NULL THEN 'no_status'
         WHEN status >= 400 THEN 'failed'
         WHEN status <> 200 THEN 'empty'
         WHEN body IS NULL OR trim(body) = '' THEN 'blank_body'
         WHEN NOT json_valid(body) THEN 'not_json'
         WHEN NOT (json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.explore_tabs') = 'ARRAY') THEN 'no_tabs'
         WHEN rn > 1 THEN 'repeat' END AS reason
  FROM r)
SELECT * FROM c WHERE reason IS NOT NULL"""
