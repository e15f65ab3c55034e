"""Jobs over the listing rows: current listings, history across runs and market analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from casaflux.operators import listings as lst
from casaflux.operators import market as mkt
from casaflux.operators import valuation as val
from casaflux.plans.crawl import flattened
from casaflux.plans.sql import FLATTENED_CTE, LATEST_CTE, with_ctes
from casaflux.sinks.ledger import pending_runs, record_runs
from casaflux.sinks.versioned import read_latest_version, write_new_version
from casaflux.sources.tables import read_table
from casaflux.storage import shared_folder


def latest(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current listings; with `columns`, only those values are carried (with the ordering ones).

    Narrowing before the latest-row aggregate keeps long texts such as amenity lists out of the
    shuffle of analyses that do not read them.
    """
    rows = flattened(spark, tables_dir)
    if columns is not None:
        rows = rows.select("listing_id", *lst.LATEST_ORDER, *[c for c in columns if c not in lst.LATEST_ORDER])
    return lst.latest_listings(rows)


def latest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest observed row of every listing, with how many rows saw it."""
    return latest(spark, tables_dir)


LATEST_LISTINGS_SQL = with_ctes(LATEST_CTE, "SELECT * FROM latest")


def listing_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each listing was first and last seen, in how many runs, pages and regions."""
    return lst.listing_lifecycle(flattened(spark, tables_dir))


LISTING_LIFECYCLE_SQL = with_ctes(FLATTENED_CTE, """
SELECT listing_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
  count(DISTINCT run_id)::INTEGER AS runs_seen, count(*) AS rows_seen,
  count(DISTINCT region)::INTEGER AS regions, count(DISTINCT host_id)::INTEGER AS hosts
FROM flat WHERE listing_id IS NOT NULL GROUP BY listing_id""")

RUN_OBS_CTE = FLATTENED_CTE + """,
run_obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, listing_id ORDER BY fetched_at DESC,
      region DESC, items_offset DESC, tab_pos DESC, section_pos DESC, item_pos DESC) AS orn
    FROM flat WHERE listing_id IS NOT NULL) WHERE orn = 1),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id
  FROM (SELECT DISTINCT run_id FROM flat WHERE listing_id IS NOT NULL))"""


def run_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that appeared, disappeared or changed rate between consecutive runs."""
    return lst.run_listing_changes(flattened(spark, tables_dir))


RUN_LISTING_CHANGES_SQL = with_ctes(RUN_OBS_CTE, """
WITH cur AS (
  SELECT o.run_id, r.prev_run_id, o.listing_id, o.rate FROM run_obs o JOIN runs r USING (run_id)
  WHERE r.prev_run_id IS NOT NULL),
prev AS (
  SELECT r.run_id, r.prev_run_id, o.listing_id, o.rate FROM run_obs o JOIN runs r ON o.run_id = r.prev_run_id)
SELECT coalesce(c.run_id, p.run_id) AS run_id, coalesce(c.prev_run_id, p.prev_run_id) AS prev_run_id,
  coalesce(c.listing_id, p.listing_id) AS listing_id,
  CASE WHEN p.listing_id IS NULL THEN 'new' WHEN c.listing_id IS NULL THEN 'removed' ELSE 'rate_changed' END AS change,
  p.rate AS prev_rate, c.rate AS rate
FROM cur c FULL JOIN prev p ON c.run_id = p.run_id AND c.listing_id = p.listing_id
WHERE p.listing_id IS NULL OR c.listing_id IS NULL OR c.rate IS DISTINCT FROM p.rate""")


def host_changes_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts new in each run and hosts of the previous run that are gone."""
    return lst.host_changes_by_run(flattened(spark, tables_dir))


HOST_CHANGES_BY_RUN_SQL = with_ctes(FLATTENED_CTE, """
WITH hr AS (SELECT run_id, host_id, count(DISTINCT listing_id) AS listings FROM flat
  WHERE host_id IS NOT NULL GROUP BY ALL),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id FROM (SELECT DISTINCT run_id FROM hr)),
firsts AS (SELECT host_id, min(run_id) AS first_run FROM hr GROUP BY host_id)
SELECT hr.run_id, hr.host_id, 'new' AS change, hr.listings FROM hr JOIN firsts f
  ON hr.host_id = f.host_id AND hr.run_id = f.first_run
UNION ALL
SELECT r.run_id, p.host_id, 'gone' AS change, p.listings FROM runs r JOIN hr p ON p.run_id = r.prev_run_id
WHERE NOT EXISTS (SELECT 1 FROM hr c WHERE c.run_id = r.run_id AND c.host_id = p.host_id)""")


def listing_history_scd2(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Versioned history of each listing, written to a history table.

    `target` names a table to continue; without it the job starts a new one. The history follows
    from all observations, so it is written again only if these changed, and a rerun never adds
    a version to a listing.
    """
    folder = target or shared_folder(spark, "listing_history")
    listings = flattened(spark, tables_dir)
    runs, digests = pending_runs(listings, ["listing_id", *lst.LATEST_ORDER, *lst.HISTORY_ATTRIBUTES], f"{folder}/ledger")
    if runs or not digests:
        write_new_version(lst.listing_history_scd2(listings), f"{folder}/table")
        record_runs(spark, digests, f"{folder}/ledger")
    return read_latest_version(spark, f"{folder}/table")


LISTING_HISTORY_SCD2_SQL = with_ctes(RUN_OBS_CTE, """
WITH o AS (
  SELECT listing_id, run_id, rate, rate_with_fee, host_id, room_type_category, bedrooms, person_capacity,
    lag(struct_pack(rate, rate_with_fee, host_id, room_type_category, bedrooms, person_capacity))
      OVER (PARTITION BY listing_id ORDER BY run_id) AS prev,
    row_number() OVER (PARTITION BY listing_id ORDER BY run_id) AS k
  FROM run_obs),
s AS (
  SELECT * FROM o WHERE k = 1 OR prev.rate IS DISTINCT FROM rate OR prev.rate_with_fee IS DISTINCT FROM rate_with_fee
    OR prev.host_id IS DISTINCT FROM host_id OR prev.room_type_category IS DISTINCT FROM room_type_category
    OR prev.bedrooms IS DISTINCT FROM bedrooms OR prev.person_capacity IS DISTINCT FROM person_capacity)
SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY run_id))::INTEGER AS version,
  run_id AS valid_from_run, lead(run_id) OVER (PARTITION BY listing_id ORDER BY run_id) AS valid_to_run,
  lead(run_id) OVER (PARTITION BY listing_id ORDER BY run_id) IS NULL AS is_current,
  rate, rate_with_fee, host_id, room_type_category, bedrooms, person_capacity
FROM s""")


def upsert_current_listings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge new and changed crawl runs into a current-listings table.

    `target` names a table to continue; without it the job starts a new one. One merge takes all
    runs that the table doesn't hold yet, and writes the next version of it. Merges keep maxima and
    set unions only, so a merge repeated after a stop changes nothing.
    """
    folder = target or shared_folder(spark, "current_listings")
    listings = flattened(spark, tables_dir)
    runs, digests = pending_runs(listings, ["listing_id", *lst.LATEST_ORDER, *lst.CURRENT_VALUES], f"{folder}/ledger")
    if runs or not digests:
        current = read_latest_version(spark, f"{folder}/table", missing_ok=True)
        write_new_version(lst.merge_current_listings(current, listings.filter(F.col("run_id").isin(runs))), f"{folder}/table")
        record_runs(spark, digests, f"{folder}/ledger")
    return lst.current_listings_view(read_latest_version(spark, f"{folder}/table"))


UPSERT_CURRENT_LISTINGS_SQL = with_ctes(LATEST_CTE, """
WITH spans AS (SELECT listing_id, min(run_id) AS first_run, max(run_id) AS last_run,
  count(DISTINCT run_id)::INTEGER AS runs_seen FROM flat WHERE listing_id IS NOT NULL GROUP BY listing_id)
SELECT l.listing_id, l.host_id, l.city, l.room_type_category, l.bedrooms, l.rate, l.fetched_at,
  s.first_run, s.last_run, s.runs_seen, s.last_run = (SELECT max(run_id) FROM flat WHERE listing_id IS NOT NULL) AS active
FROM latest l JOIN spans s USING (listing_id)""")


def city_rate_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's median nightly rate per run and its change against the previous run."""
    return lst.city_rate_index(flattened(spark, tables_dir))


CITY_RATE_INDEX_SQL = with_ctes(RUN_OBS_CTE, """
WITH c AS (SELECT run_id, lower(trim(city)) AS city_key, count(*) AS listings, median(rate::DOUBLE) AS median_rate
  FROM run_obs WHERE rate IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT c.run_id, c.city_key, c.listings, c.median_rate, p.median_rate AS prev_median_rate,
  100 * (c.median_rate - p.median_rate) / p.median_rate AS change_pct
FROM c JOIN runs r USING (run_id) LEFT JOIN c p ON p.run_id = r.prev_run_id AND p.city_key = c.city_key""")


def distinct_hosts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct hosts and listings per run and city, from HyperLogLog++ sketches."""
    return lst.distinct_hosts_approx(flattened(spark, tables_dir))


DISTINCT_HOSTS_EXACT_SQL = with_ctes(FLATTENED_CTE, """
SELECT run_id, lower(trim(city)) AS city_key, count(DISTINCT host_id) AS hosts, count(DISTINCT listing_id) AS listings
FROM flat WHERE city IS NOT NULL GROUP BY ALL""")


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply, hosts, mean and median rate by city, neighbourhood and room type, with subtotals."""
    cols = ["city", "neighborhood", "room_type_category", "host_id", "rate"]
    return mkt.market_summary(latest(spark, tables_dir, cols))


MARKET_SUMMARY_SQL = with_ctes(LATEST_CTE, """
WITH k AS (SELECT lower(trim(city)) AS city_key, lower(trim(neighborhood)) AS neighborhood_key,
  room_type_category, host_id, rate FROM latest)
SELECT (3 - (grouping(city_key) + grouping(neighborhood_key) + grouping(room_type_category)))::INTEGER AS level,
  city_key, neighborhood_key, room_type_category, count(*) AS listings, count(DISTINCT host_id) AS hosts,
  avg(rate::DOUBLE) AS mean_rate, median(rate::DOUBLE) AS median_rate
FROM k GROUP BY ROLLUP (city_key, neighborhood_key, room_type_category)""")


def discount_offer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly discounts of current listings per city and room type."""
    cols = ["city", "room_type_category", "weekly_factor", "monthly_factor"]
    return mkt.discount_offer_summary(latest(spark, tables_dir, cols))


DISCOUNT_OFFER_SUMMARY_SQL = with_ctes(LATEST_CTE, """
SELECT lower(trim(city)) AS city_key, room_type_category, count(*) AS listings,
  count(*) FILTER (WHERE weekly_factor < 1) AS weekly_discounted,
  count(*) FILTER (WHERE monthly_factor < 1) AS monthly_discounted,
  avg(weekly_factor::DOUBLE) AS mean_weekly_factor, avg(monthly_factor::DOUBLE) AS mean_monthly_factor
FROM latest WHERE city IS NOT NULL GROUP BY ALL""")


def amenity_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each city's current listings that advertise each amenity."""
    return mkt.amenity_share_by_city(latest(spark, tables_dir, ["city", "preview_amenities"]))


AMENITY_SHARE_BY_CITY_SQL = with_ctes(LATEST_CTE, """
WITH l AS (SELECT listing_id, lower(trim(city)) AS city_key, preview_amenities FROM latest WHERE city IS NOT NULL),
tot AS (SELECT city_key, count(*) AS n FROM l GROUP BY ALL),
a AS (SELECT DISTINCT city_key, listing_id,
    regexp_replace(unnest(string_split(coalesce(preview_amenities, ''), ',')), '^[\\s"]+|[\\s"]+$', '', 'g') AS amenity FROM l)
SELECT a.city_key, amenity, count(*) AS listings, count(*) / any_value(tot.n) AS share
FROM a JOIN tot USING (city_key) WHERE amenity <> '' GROUP BY a.city_key, amenity""")


def host_portfolio_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each city's supply is among its hosts."""
    return mkt.host_portfolio_concentration(latest(spark, tables_dir, ["city", "host_id"]))


HOST_PORTFOLIO_CONCENTRATION_SQL = with_ctes(LATEST_CTE, """
WITH h AS (SELECT lower(trim(city)) AS city_key, host_id, count(*) AS n FROM latest
  WHERE host_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL),
c AS (SELECT city_key, sum(n) AS listings, count(*) AS hosts, count(*) FILTER (WHERE n >= 2) AS multi_hosts,
  sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS multi_n, arg_max(host_id, n * 1e12 - host_id) AS top_host_id, max(n) AS top_n
  FROM h GROUP BY city_key)
SELECT city_key, listings::BIGINT AS listings, hosts, multi_hosts, multi_n / listings AS multi_share, top_host_id,
  top_n / listings AS top_host_share FROM c""")


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, hosts and mean rate per 0.01-degree map cell."""
    return mkt.geo_grid_density(latest(spark, tables_dir, ["lat", "lng", "host_id", "rate"]))


GEO_GRID_DENSITY_SQL = with_ctes(LATEST_CTE, """
SELECT floor(lat * 100)::INTEGER AS cell_lat, floor(lng * 100)::INTEGER AS cell_lng, count(*) AS listings,
  count(DISTINCT host_id) AS hosts, avg(rate::DOUBLE) AS mean_rate
FROM latest WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY ALL""")


def city_rate_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate nightly-rate quantiles per city from mergeable sketches."""
    return mkt.city_rate_quantiles_approx(latest(spark, tables_dir, ["city", "rate"]))


CITY_RATES_SQL = with_ctes(LATEST_CTE, """
SELECT lower(trim(city)) AS city_key, rate FROM latest WHERE rate IS NOT NULL AND city IS NOT NULL""")


def profile_advertisers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: listings, cities, capacity, mean rate and whether they look professional."""
    cols = ["host_id", "host_name", "city", "person_capacity", "rate"]
    return mkt.profile_advertisers(latest(spark, tables_dir, cols))


PROFILE_ADVERTISERS_SQL = with_ctes(LATEST_CTE, """
SELECT host_id, arg_max(host_name, struct_pack(f := fetched_at, l := -listing_id)) AS host_name, count(*) AS listings,
  count(DISTINCT lower(trim(city))) AS cities, sum(coalesce(person_capacity, 0))::BIGINT AS capacity,
  avg(rate::DOUBLE) AS mean_rate, count(*) >= 3 AS professional
FROM latest WHERE host_id IS NOT NULL GROUP BY host_id""")


def rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings priced far from the median of their city, room type and bedroom segment."""
    return mkt.rate_outliers(latest(spark, tables_dir, ["city", "room_type_category", "bedrooms", "rate"]))


RATE_OUTLIERS_SQL = with_ctes(LATEST_CTE, """
WITH l AS (SELECT listing_id, lower(trim(city)) AS city_key, room_type_category, bedrooms, rate
  FROM latest WHERE rate IS NOT NULL),
s AS (SELECT city_key, room_type_category, bedrooms, count(*) AS n, median(rate::DOUBLE) AS m FROM l GROUP BY ALL)
SELECT l.listing_id, l.city_key, l.room_type_category, l.bedrooms, l.rate, s.m AS segment_median, l.rate::DOUBLE / s.m AS ratio
FROM l JOIN s ON l.city_key IS NOT DISTINCT FROM s.city_key AND l.room_type_category IS NOT DISTINCT FROM s.room_type_category
  AND l.bedrooms IS NOT DISTINCT FROM s.bedrooms
WHERE s.n >= 5 AND (l.rate > 3 * s.m OR l.rate < s.m / 3)""")


def demand_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing views against listings on offer per city."""
    return mkt.demand_by_city(latest(spark, tables_dir, ["city"]), read_table(spark, tables_dir, "listing_views"))


DEMAND_BY_CITY_SQL = with_ctes(LATEST_CTE, """
WITH l AS (SELECT listing_id, lower(trim(city)) AS city_key FROM latest),
s AS (SELECT city_key, count(*) AS listings FROM l GROUP BY ALL),
v AS (SELECT l.city_key, count(*) AS views, count(DISTINCT session_id) AS viewers
  FROM listing_views w JOIN l USING (listing_id) GROUP BY ALL)
SELECT s.city_key, s.listings, coalesce(v.views, 0) AS views, coalesce(v.views, 0) / s.listings AS views_per_listing,
  coalesce(v.viewers, 0) AS viewers
FROM s LEFT JOIN v ON s.city_key IS NOT DISTINCT FROM v.city_key""")


def top_viewed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed current listings of each city."""
    return mkt.top_viewed_listings(latest(spark, tables_dir, ["city"]), read_table(spark, tables_dir, "listing_views"))


TOP_VIEWED_LISTINGS_SQL = with_ctes(LATEST_CTE, """
WITH v AS (SELECT listing_id, count(*) AS views FROM listing_views GROUP BY ALL),
r AS (SELECT lower(trim(city)) AS city_key, l.listing_id, coalesce(v.views, 0) AS views,
  row_number() OVER (PARTITION BY lower(trim(city)) ORDER BY coalesce(v.views, 0) DESC, l.listing_id) AS rank
  FROM latest l LEFT JOIN v USING (listing_id) WHERE city IS NOT NULL)
SELECT city_key, rank::INTEGER AS rank, listing_id, views FROM r WHERE rank <= 10""")


def value_by_comparables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing valued by the mean rate of comparable other listings, with its basis."""
    return val.value_by_comparables(latest(spark, tables_dir, ["city", "room_type_category", "bedrooms", "rate"]))


VALUE_BY_COMPARABLES_SQL = with_ctes(LATEST_CTE, """
WITH l AS (SELECT listing_id, lower(trim(city)) AS city_key, room_type_category, bedrooms, rate FROM latest
  WHERE city IS NOT NULL),
seg AS (SELECT a.listing_id, count(b.rate) AS n, avg(b.rate::DOUBLE) AS m FROM l a LEFT JOIN l b
  ON a.city_key = b.city_key AND a.room_type_category IS NOT DISTINCT FROM b.room_type_category
  AND a.bedrooms IS NOT DISTINCT FROM b.bedrooms AND a.listing_id <> b.listing_id GROUP BY a.listing_id),
cty AS (SELECT a.listing_id, count(b.rate) AS n, avg(b.rate::DOUBLE) AS m FROM l a LEFT JOIN l b
  ON a.city_key = b.city_key AND a.listing_id <> b.listing_id GROUP BY a.listing_id)
SELECT l.listing_id, l.city_key, l.rate,
  CASE WHEN seg.n >= 5 THEN seg.m WHEN cty.n >= 1 THEN cty.m END AS estimate,
  CASE WHEN seg.n >= 5 THEN 'segment' WHEN cty.n >= 1 THEN 'city' ELSE 'none' END AS basis,
  CASE WHEN seg.n >= 5 THEN seg.n WHEN cty.n >= 1 THEN cty.n ELSE 0 END AS comps
FROM l JOIN seg USING (listing_id) JOIN cty USING (listing_id)""")

HAVERSINE_SQL = """2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.lat::DOUBLE - a.lat::DOUBLE) / 2), 2)
  + cos(radians(a.lat::DOUBLE)) * cos(radians(b.lat::DOUBLE)) * pow(sin(radians(b.lng::DOUBLE - a.lng::DOUBLE) / 2), 2))))"""


def nearby_comparables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: same-bedroom listings within one kilometre and their mean rate."""
    return val.nearby_comparables(latest(spark, tables_dir, ["lat", "lng", "bedrooms", "rate"]))


NEARBY_COMPARABLES_SQL = with_ctes(LATEST_CTE, """
WITH p AS (SELECT listing_id, lat, lng, bedrooms, rate FROM latest WHERE lat IS NOT NULL AND lng IS NOT NULL)
SELECT a.listing_id, any_value(a.rate) AS rate, count(b.listing_id) AS neighbours, avg(b.rate::DOUBLE) AS mean_rate
FROM p a LEFT JOIN p b ON a.bedrooms IS NOT DISTINCT FROM b.bedrooms AND a.listing_id <> b.listing_id
  AND abs(a.lat - b.lat) < 0.02 AND """ + HAVERSINE_SQL + """ <= 1000
GROUP BY a.listing_id""")


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely duplicates: listings of one host alike in bedrooms and room type within 50 metres."""
    cols = ["host_id", "lat", "lng", "bedrooms", "room_type_category"]
    return val.duplicate_listings(latest(spark, tables_dir, cols))


DUPLICATE_LISTINGS_SQL = with_ctes(LATEST_CTE, """
WITH p AS (SELECT listing_id, host_id, bedrooms, room_type_category, lat, lng FROM latest
  WHERE host_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL)
SELECT a.listing_id AS listing_id_a, b.listing_id AS listing_id_b, a.host_id, """ + HAVERSINE_SQL + """ AS distance_m
FROM p a JOIN p b ON a.host_id = b.host_id AND a.bedrooms IS NOT DISTINCT FROM b.bedrooms
  AND a.room_type_category IS NOT DISTINCT FROM b.room_type_category AND a.listing_id < b.listing_id
WHERE """ + HAVERSINE_SQL + """ <= 50""")
