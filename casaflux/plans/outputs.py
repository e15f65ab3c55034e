"""Jobs that present, export, deliver and maintain the listings table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from casaflux.functions.vocab import EXPECTED_LISTING_KEYS
from casaflux.operators import delivery, export
from casaflux.operators import flatten as flat_ops
from casaflux.operators.responses import dedupe_responses
from casaflux.plans.crawl import flattened, responses
from casaflux.plans.sql import DEDUPED_CTE, FLATTENED_CTE, VALID_DOC, with_ctes
from casaflux.sinks import listings_table
from casaflux.sinks.csv_export import read_listings_csv, write_listings_csv
from casaflux.sinks.ledger import pending_runs, record_runs
from casaflux.sources.tables import read_table
from casaflux.storage import shared_folder

log = logging.getLogger(__name__)

DEFAULT_SOURCE = "PORTAL"
"""Portal tag written in the export's first column."""
DEFAULT_BASE_URL = "https://portal.example"
"""Site address that listing page addresses are built on."""


def format_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude of every listing row as text with a decimal comma."""
    return export.format_coordinates(flattened(spark, tables_dir))


def _duck_plain(col: str) -> str:
    return f"regexp_replace(regexp_replace(CAST({col} AS VARCHAR), '(\\.\\d*?)0+$', '\\1'), '\\.$', '')"


KEY_COLS = "run_id, region, items_offset, tab_pos, section_pos, item_pos"

FORMAT_COORDINATES_SQL = with_ctes(FLATTENED_CTE, f"""
SELECT {KEY_COLS}, replace({_duck_plain('lat')}, '.', ',') AS lat_text, replace({_duck_plain('lng')}, '.', ',') AS lng_text
FROM flat""")


def listing_urls(spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Public page address and large host photo address of every listing row."""
    return export.listing_urls(flattened(spark, tables_dir), base_url)


LISTING_URLS_SQL = with_ctes(FLATTENED_CTE, f"""
SELECT {KEY_COLS}, '{DEFAULT_BASE_URL}/rooms/' || listing_id || '?' AS url,
  replace(host_thumbnail_url, 'profile_x_medium', 'profile_x_large') AS host_photo_url
FROM flat""")


def format_capture_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture time of every listing row as UTC text."""
    return export.format_capture_time(flattened(spark, tables_dir))


FORMAT_CAPTURE_TIME_SQL = with_ctes(FLATTENED_CTE, f"""
SELECT {KEY_COLS}, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS captured_at FROM flat""")


def export_listings_csv(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE,
                        base_url: str = DEFAULT_BASE_URL, target: str | None = None) -> DataFrame:
    """Write every run's listings as the 27-column CSV export, a folder per run, and read it back.

    `target` names a folder to continue: runs exported there earlier stay as they are, and only new
    runs, changed ones and those cut off by a stop are written. Without it a new folder is used.
    """
    folder = target or shared_folder(spark, "export")
    listings = flattened(spark, tables_dir)
    runs, digests = pending_runs(listings, listings.columns, f"{folder}/ledger")
    if runs:
        rows = export.export_rows(listings.where(F.col("run_id").isin(runs)), source, base_url, keep=["run_id"])
        write_listings_csv(rows, f"{folder}/csv")
        record_runs(spark, digests, f"{folder}/ledger")
    return read_listings_csv(spark, f"{folder}/csv").drop("run_id") if digests else export.export_rows(listings, source, base_url)


def _duck_text(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), '')"


EXPORT_LISTINGS_CSV_SQL = with_ctes(FLATTENED_CTE, f"""
SELECT '{DEFAULT_SOURCE}' AS source, {_duck_text('room_and_property_type')} AS room_and_property_type,
  {_duck_text('room_type_category')} AS room_type_category, {_duck_text('room_type')} AS room_type,
  {_duck_text('space_type')} AS space_type, {_duck_text('person_capacity')} AS person_capacity,
  {_duck_text('guest_label')} AS guest_label, {_duck_text('preview_amenities')} AS preview_amenities,
  {_duck_text('bedrooms')} AS bedrooms, {_duck_text('beds')} AS beds,
  coalesce({_duck_plain('bathrooms')}, '') AS bathrooms, {_duck_text('bathroom_label')} AS bathroom_label,
  {_duck_text('rate_type')} AS rate_type, coalesce({_duck_plain('rate')}, '') AS rate,
  coalesce({_duck_plain('rate_with_fee')}, '') AS rate_with_fee,
  coalesce({_duck_plain('weekly_factor')}, '') AS weekly_factor, coalesce({_duck_plain('monthly_factor')}, '') AS monthly_factor,
  coalesce(replace({_duck_plain('lat')}, '.', ','), '') AS lat, coalesce(replace({_duck_plain('lng')}, '.', ','), '') AS lng,
  {_duck_text('neighborhood')} AS neighborhood, {_duck_text('city')} AS city, {_duck_text('public_address')} AS public_address,
  {_duck_text('host_name')} AS host_name, {_duck_text('host_id')} AS host_id,
  coalesce(replace(host_thumbnail_url, 'profile_x_medium', 'profile_x_large'), '') AS host_photo_url,
  {_duck_text('listing_id')} AS listing_id,
  coalesce('{DEFAULT_BASE_URL}/rooms/' || listing_id || '?', '') AS url
FROM flat""")


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.deliver_listing_batches(flattened(spark, tables_dir), read_table(spark, tables_dir, "delivery_acks"))


def deliver_listing_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of 100 records as JSON arrays, marked delivered when accepted.

    Every undelivered batch is written to a dead-letter folder, one line per batch.
    """
    batches = _batches(spark, tables_dir).checkpoint()
    folder = shared_folder(spark, "dead_letters")
    delivery.dead_letter_lines(batches).write.text(folder)
    log.info("dead letters written to %s", folder)
    return batches.select("run_id", "region", "batch_no", "n", "payload", "delivered")


BATCHED_CTE = FLATTENED_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, region ORDER BY items_offset, tab_pos, section_pos, item_pos) - 1 AS k
  FROM flat),
batched AS (SELECT *, (k // 100)::INTEGER AS batch_no, (k % 100)::INTEGER AS pos FROM numbered),
accepted AS (SELECT DISTINCT run_id, region, batch_no FROM delivery_acks WHERE status = 200)"""

BATCH_SIZES_SQL = with_ctes(BATCHED_CTE, """
SELECT b.run_id, b.region, b.batch_no, count(*)::INTEGER AS n, bool_or(a.batch_no IS NOT NULL) AS delivered
FROM batched b LEFT JOIN accepted a USING (run_id, region, batch_no) GROUP BY ALL""")
"""Batch sizes and delivery flags; payload texts are compared by parsing them, since number formats differ."""


def replay_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the batches, then read the dead-letter folder back into one row per record."""
    batches = _batches(spark, tables_dir)
    folder = shared_folder(spark, "dead_letters")
    delivery.dead_letter_lines(batches).write.text(folder)
    records, bad = delivery.replay_dead_letters(spark.read.text(folder))
    bad_lines = bad.count()
    if bad_lines:
        log.warning("%d dead-letter lines could not be read", bad_lines)
    return records.select("run_id", "region", "batch_no", "pos", "listing_id", "host_id", "rate")


REPLAY_DEAD_LETTERS_SQL = with_ctes(BATCHED_CTE, """
SELECT run_id, region, batch_no, pos, listing_id, host_id, rate FROM batched b
WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.run_id = b.run_id AND a.region = b.region AND a.batch_no = b.batch_no)""")


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_ops.listing_objects(dedupe_responses(responses(spark, tables_dir)))


def extract_by_key_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing fields extracted by key-matching rules that tolerate renamed keys."""
    return flat_ops.extract_by_key_pattern(_objects(spark, tables_dir))


def listing_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, listing-object keys against those the extraction expects."""
    return flat_ops.listing_key_drift(_objects(spark, tables_dir), EXPECTED_LISTING_KEYS)


LISTING_KEY_DRIFT_SQL = with_ctes(DEDUPED_CTE, """
WITH p AS (SELECT run_id, body::JSON AS j FROM (SELECT * FROM deduped WHERE """ + VALID_DOC + """)),
t AS (SELECT run_id, json_extract(j, '$.explore_tabs[' || i || ']') AS tab FROM (
  SELECT *, unnest(range(json_array_length(j, '$.explore_tabs')::BIGINT)) AS i FROM p)),
s AS (SELECT run_id, json_extract(tab, '$.sections[' || i || ']') AS sec FROM (
  SELECT *, unnest(range(json_array_length(tab, '$.sections')::BIGINT)) AS i FROM t WHERE json_type(tab, '$.sections') = 'ARRAY')),
l AS (SELECT run_id, json_extract(sec, '$.listings[' || i || '].listing') AS obj FROM (
  SELECT *, unnest(range(json_array_length(sec, '$.listings')::BIGINT)) AS i FROM s WHERE json_type(sec, '$.listings') = 'ARRAY')),
o AS (SELECT run_id, list_distinct(json_keys(obj)) AS ks FROM l WHERE json_type(obj) = 'OBJECT'),
items AS (SELECT run_id, count(*) AS items FROM o GROUP BY run_id),
held AS (SELECT run_id, k AS key_name, count(*) AS present FROM (SELECT run_id, unnest(ks) AS k FROM o) GROUP BY ALL),
expected AS (SELECT unnest(['id', 'bathrooms', 'bathroom_label', 'bedrooms', 'beds', 'lat', 'lng', 'localized_city',
  'localized_neighborhood', 'public_address', 'guest_label', 'person_capacity', 'preview_amenities',
  'room_and_property_type', 'room_type_category', 'room_type', 'space_type', 'host_thumbnail_url', 'user']) AS key_name),
keys AS (SELECT run_id, key_name FROM held UNION SELECT run_id, key_name FROM items, expected)
SELECT k.run_id, k.key_name, k.key_name IN (SELECT key_name FROM expected) AS expected, i.items,
  coalesce(h.present, 0) AS present,
  CASE WHEN k.key_name IN (SELECT key_name FROM expected) THEN i.items - coalesce(h.present, 0) ELSE 0 END AS missing
FROM keys k JOIN items i USING (run_id) LEFT JOIN held h USING (run_id, key_name)""")


def flatten_new_runs(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Bring a listings table up to date: flatten only runs missing or incomplete in it.

    `table_path` names the table to continue; without it the job starts a new one.
    """
    path = table_path or shared_folder(spark, "listings")
    written = listings_table.flatten_new_runs(spark, responses(spark, tables_dir), path, flat_ops.flatten_responses)
    log.info("runs written: %s", written)
    return listings_table.read_updated_table(spark, path)


FLATTEN_NEW_RUNS_SQL = with_ctes(FLATTENED_CTE, "SELECT * FROM flat")

