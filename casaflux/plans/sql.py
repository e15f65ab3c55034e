"""DuckDB statements that state what some jobs return, used to check them on small tables.

Shared building blocks: the latest response per page key and the flattened listing rows.
"""

from __future__ import annotations

DEDUPED_CTE = """
ranked_responses AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, region, items_offset
      ORDER BY fetched_at DESC, status DESC NULLS LAST, body DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY run_id, region, items_offset) AS copies
  FROM responses),
deduped AS (
  SELECT run_id, region, items_offset, fetched_at, status, body, copies
  FROM ranked_responses WHERE rn = 1)"""

VALID_DOC = """(status = 200 AND coalesce(CASE WHEN json_valid(body) THEN
   json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.explore_tabs') = 'ARRAY' END, false))"""

FLATTENED_CTE = DEDUPED_CTE + """,
doc_pages AS (
  SELECT run_id, region, items_offset, fetched_at, body::JSON AS j
  FROM (SELECT * FROM deduped WHERE """ + VALID_DOC + """)),
tab_rows AS (
  SELECT *, unnest(range(json_array_length(j, '$.explore_tabs')::BIGINT)) AS tab_pos FROM doc_pages),
tabs AS (
  SELECT run_id, region, items_offset, fetched_at, tab_pos,
    json_extract(j, '$.explore_tabs[' || tab_pos || ']') AS tab FROM tab_rows),
section_rows AS (
  SELECT *, unnest(range(json_array_length(tab, '$.sections')::BIGINT)) AS section_pos FROM tabs
  WHERE json_type(tab, '$.sections') = 'ARRAY'),
sections AS (
  SELECT run_id, region, items_offset, fetched_at, tab_pos, section_pos,
    json_extract(tab, '$.sections[' || section_pos || ']') AS section FROM section_rows),
item_rows AS (
  SELECT *, unnest(range(json_array_length(section, '$.listings')::BIGINT)) AS item_pos FROM sections
  WHERE json_type(section, '$.listings') = 'ARRAY'),
items AS (
  SELECT run_id, region, items_offset, fetched_at, tab_pos, section_pos, item_pos,
    json_extract(section, '$.listings[' || item_pos || ']') AS item FROM item_rows),
flat AS (
  SELECT run_id, region, items_offset, fetched_at,
    tab_pos::INTEGER AS tab_pos, section_pos::INTEGER AS section_pos, item_pos::INTEGER AS item_pos,
    TRY_CAST(json_extract(item, '$.listing.id') AS BIGINT) AS listing_id,
    json_extract_string(item, '$.listing.room_and_property_type') AS room_and_property_type,
    json_extract_string(item, '$.listing.room_type_category') AS room_type_category,
    json_extract_string(item, '$.listing.room_type') AS room_type,
    json_extract_string(item, '$.listing.space_type') AS space_type,
    TRY_CAST(json_extract(item, '$.listing.person_capacity') AS INTEGER) AS person_capacity,
    json_extract_string(item, '$.listing.guest_label') AS guest_label,
    json_extract_string(item, '$.listing.preview_amenities') AS preview_amenities,
    TRY_CAST(json_extract(item, '$.listing.bedrooms') AS INTEGER) AS bedrooms,
    TRY_CAST(json_extract(item, '$.listing.beds') AS INTEGER) AS beds,
    TRY_CAST(json_extract(item, '$.listing.bathrooms') AS DECIMAL(4,1)) AS bathrooms,
    json_extract_string(item, '$.listing.bathroom_label') AS bathroom_label,
    json_extract_string(item, '$.pricing_quote.rate_type') AS rate_type,
    TRY_CAST(json_extract(item, '$.pricing_quote.rate.amount') AS DECIMAL(12,2)) AS rate,
    TRY_CAST(json_extract(item, '$.pricing_quote.rate_with_service_fee.amount') AS DECIMAL(12,2)) AS rate_with_fee,
    TRY_CAST(json_extract(item, '$.pricing_quote.weekly_price_factor') AS DECIMAL(5,4)) AS weekly_factor,
    TRY_CAST(json_extract(item, '$.pricing_quote.monthly_price_factor') AS DECIMAL(5,4)) AS monthly_factor,
    TRY_CAST(json_extract(item, '$.listing.lat') AS DECIMAL(10,7)) AS lat,
    TRY_CAST(json_extract(item, '$.listing.lng') AS DECIMAL(10,7)) AS lng,
    json_extract_string(item, '$.listing.localized_neighborhood') AS neighborhood,
    json_extract_string(item, '$.listing.localized_city') AS city,
    json_extract_string(item, '$.listing.public_address') AS public_address,
    json_extract_string(item, '$.listing.user.first_name') AS host_name,
    TRY_CAST(json_extract(item, '$.listing.user.id') AS BIGINT) AS host_id,
    json_extract_string(item, '$.listing.host_thumbnail_url') AS host_thumbnail_url
  FROM items)"""

LATEST_CTE = FLATTENED_CTE + """,
latest_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, run_id DESC,
      region DESC, items_offset DESC, tab_pos DESC, section_pos DESC, item_pos DESC) AS lrn,
    count(*) OVER (PARTITION BY listing_id) AS seen
  FROM flat WHERE listing_id IS NOT NULL),
latest AS (SELECT * EXCLUDE (lrn) FROM latest_ranked WHERE lrn = 1)"""


def with_ctes(ctes: str, body: str) -> str:
    """A statement made of shared CTEs followed by its own (which may add more CTEs)."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + ctes.strip() + ",\n" + body[5:]
    return "WITH " + ctes.strip() + "\n" + body
