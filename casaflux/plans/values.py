"""Jobs that value ads and what subscribers own, and that screen prices, licences and complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casaflux.operators import licences, market, peers, retention, reviews
from casaflux.operators.ads import dedupe_property_ads
from casaflux.plans.classifieds import (LATEST_ADS_CTE, MATCHES_CTE, SUB_KEYS_CTE, duck_contact_key, match_subscriber_assets,
                                        match_subscriber_goods)
from casaflux.plans.crawl import flattened
from casaflux.plans.listings import RUN_OBS_CTE, latest
from casaflux.plans.sql import LATEST_CTE, with_ctes
from casaflux.sources.tables import read_table


def priced_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest capture of each property ad, with the columns that valuations use."""
    ads = read_table(spark, tables_dir, "property_ads")
    return dedupe_property_ads(ads.select("ad_id", "captured_at", "operation", "unit_type", "city", "price", "area_m2"))


def value_used_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each used-goods ad valued by the asking prices of the same model at the same age."""
    return peers.value_used_goods(read_table(spark, tables_dir, "secondhand_ads"))


USED_GOODS_VALUES_CTE = """
goods AS (SELECT ad_id, category, upper(trim(brand)) AS brand_key, lower(trim(model)) AS model_key,
  (year(posted_at) - year_made)::INTEGER AS age, price, seller_phone FROM secondhand_ads),
goods_peers AS (
  SELECT g.ad_id, count(*) FILTER (WHERE p.age = g.age) AS n, median(p.price::DOUBLE) FILTER (WHERE p.age = g.age) AS m,
    count(*) AS near_n, median(p.price::DOUBLE) AS near_m
  FROM goods g JOIN goods p ON p.category = g.category AND p.brand_key = g.brand_key AND p.model_key = g.model_key
    AND abs(p.age - g.age) <= 1 AND p.ad_id <> g.ad_id AND p.price IS NOT NULL GROUP BY g.ad_id),
goods_values AS (
  SELECT g.ad_id, category, brand_key, model_key, age, price, CASE WHEN n >= 5 THEN m ELSE near_m END AS estimate,
    CASE WHEN n >= 5 THEN 'age' WHEN near_n >= 1 THEN 'near_age' ELSE 'none' END AS basis,
    CASE WHEN n >= 5 THEN n ELSE coalesce(near_n, 0) END AS comps
  FROM goods g LEFT JOIN goods_peers USING (ad_id))"""

VALUE_USED_GOODS_SQL = "WITH " + USED_GOODS_VALUES_CTE + " SELECT * FROM goods_values"


def value_property_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each classified property ad valued by the metre price of comparable ads."""
    return peers.value_property_ads(priced_ads(spark, tables_dir))


PROPERTY_VALUES_CTE = """
homes AS (
  SELECT ad_id, upper(trim(operation)) AS operation_norm, upper(trim(unit_type)) AS unit_type_norm, lower(trim(city)) AS city_key,
    price, area_m2, CASE WHEN price > 0 AND area_m2 > 0 THEN price::DOUBLE / area_m2 END AS m2 FROM latest_ads
  WHERE upper(trim(operation)) IN ('BUY', 'RENT') AND upper(trim(unit_type)) IN ('FLAT', 'HOUSE', 'LAND', 'PREMISES', 'STORAGE',
    'GARAGE', 'NAVE', 'BUSINESS', 'OFFICE', 'BUILDING')),
home_peers AS (
  SELECT h.ad_id, count(*) FILTER (WHERE p.city_key = h.city_key) AS n, median(p.m2) FILTER (WHERE p.city_key = h.city_key) AS m,
    count(*) AS all_n, median(p.m2) AS all_m
  FROM homes h JOIN homes p ON p.operation_norm = h.operation_norm AND p.unit_type_norm = h.unit_type_norm
    AND p.ad_id <> h.ad_id AND p.m2 IS NOT NULL GROUP BY h.ad_id),
home_values AS (
  SELECT h.ad_id, operation_norm, unit_type_norm, city_key, price, area_m2, CASE WHEN n >= 5 THEN m ELSE all_m END AS m2_price,
    CASE WHEN area_m2 > 0 THEN CASE WHEN n >= 5 THEN m ELSE all_m END * area_m2 END AS estimate,
    CASE WHEN n >= 5 THEN 'city' WHEN all_n >= 1 THEN 'all' ELSE 'none' END AS basis,
    CASE WHEN n >= 5 THEN n ELSE coalesce(all_n, 0) END AS comps
  FROM homes h LEFT JOIN home_peers USING (ad_id))"""

VALUE_PROPERTY_ADS_SQL = "WITH " + LATEST_ADS_CTE + "," + PROPERTY_VALUES_CTE + " SELECT * FROM home_values"


def subscriber_asset_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything newly found under each subscriber's phone, with its estimated market value."""
    return retention.subscriber_asset_value(
        match_subscriber_assets(spark, tables_dir), value_property_ads(spark, tables_dir),
        match_subscriber_goods(spark, tables_dir), value_used_goods(spark, tables_dir))


SUBSCRIBER_ASSET_VALUE_SQL = "WITH " + MATCHES_CTE + "," + PROPERTY_VALUES_CTE + "," + USED_GOODS_VALUES_CTE + f""",
found AS (
  SELECT m.subscriber_id, 'property' AS kind, v.operation_norm AS operation, v.estimate FROM matches m LEFT JOIN home_values v USING (ad_id)
  UNION ALL SELECT s.subscriber_id, 'goods', 'GOODS', v.estimate
  FROM goods g JOIN sub_keys s ON {duck_contact_key('g.seller_phone')} = s.contact_key JOIN goods_values v USING (ad_id))
SELECT subscriber_id, count(*) FILTER (WHERE kind = 'property') AS properties,
  coalesce(sum(estimate) FILTER (WHERE operation = 'BUY'), 0) AS sale_value,
  coalesce(sum(estimate) FILTER (WHERE operation = 'RENT'), 0) AS monthly_rent, count(*) FILTER (WHERE kind = 'goods') AS goods,
  coalesce(sum(estimate) FILTER (WHERE kind = 'goods'), 0) AS goods_value
FROM found GROUP BY subscriber_id"""


def find_goods_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellers of used goods who are not subscribers, ranked per city."""
    return retention.find_goods_prospects(read_table(spark, tables_dir, "secondhand_ads"), read_table(spark, tables_dir, "subscribers"))


FIND_GOODS_PROSPECTS_SQL = "WITH " + SUB_KEYS_CTE + f""",
a AS (SELECT lower(trim(city)) AS city_key, {duck_contact_key('seller_phone')} AS contact_key, category, price FROM secondhand_ads),
p AS (SELECT city_key, contact_key, count(*) AS ads, coalesce(sum(price), 0)::DECIMAL(22,2) AS total_price,
    list_sort(list(DISTINCT category)) AS categories FROM a
  WHERE contact_key IS NOT NULL AND contact_key NOT IN (SELECT contact_key FROM sub_keys) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY ads DESC, total_price DESC, contact_key) AS rank FROM p)
SELECT city_key, rank::INTEGER AS rank, contact_key, ads, total_price, categories FROM r WHERE rank <= 10"""


def rental_returns_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a home earns per city, let for long or by the night."""
    return market.rental_returns_by_city(priced_ads(spark, tables_dir), latest(spark, tables_dir, ["city", "room_type_category", "rate"]))


RENTAL_RETURNS_BY_CITY_SQL = with_ctes(LATEST_CTE + "," + LATEST_ADS_CTE, """
WITH h AS (SELECT lower(trim(city)) AS city_key, upper(trim(operation)) AS op, price::DOUBLE AS price,
    CASE WHEN area_m2 > 0 THEN price::DOUBLE / area_m2 END AS m2 FROM latest_ads
  WHERE price > 0 AND upper(trim(unit_type)) IN ('FLAT', 'HOUSE') AND upper(trim(operation)) IN ('BUY', 'RENT')),
a AS (SELECT city_key, median(m2) FILTER (WHERE op = 'BUY') AS sale_m2, median(m2) FILTER (WHERE op = 'RENT') AS rent_m2,
  median(price) FILTER (WHERE op = 'RENT') AS monthly_rent FROM h GROUP BY ALL),
n AS (SELECT lower(trim(city)) AS city_key, median(rate::DOUBLE) AS nightly_rate FROM latest
  WHERE rate > 0 AND room_type_category = 'entire_home' GROUP BY ALL)
SELECT city_key, sale_m2, rent_m2, 1200 * rent_m2 / sale_m2 AS gross_yield_pct, monthly_rent, nightly_rate,
  monthly_rent / nightly_rate AS breakeven_nights FROM a LEFT JOIN n USING (city_key)""")


def listing_price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How listing views react to the nightly rate, per city and room type."""
    return market.listing_price_elasticity(latest(spark, tables_dir, ["city", "room_type_category", "rate"]),
                                           read_table(spark, tables_dir, "listing_views"))


LISTING_PRICE_ELASTICITY_SQL = with_ctes(LATEST_CTE, """
WITH v AS (SELECT listing_id, count(*) AS views FROM listing_views GROUP BY ALL),
s AS (SELECT lower(trim(city)) AS city_key, room_type_category, rate, coalesce(views, 0) AS views,
  ln(rate::DOUBLE) AS x, ln(1 + coalesce(views, 0)::DOUBLE) AS y
  FROM latest LEFT JOIN v USING (listing_id) WHERE city IS NOT NULL AND rate > 0)
SELECT city_key, room_type_category, count(*) AS listings, sum(views)::BIGINT AS views,
  CASE WHEN count(DISTINCT rate) > 1 AND count(DISTINCT views) > 1 THEN regr_slope(y, x) END AS elasticity,
  CASE WHEN count(DISTINCT rate) > 1 AND count(DISTINCT views) > 1 THEN corr(y, x) END AS correlation
FROM s GROUP BY ALL""")


def complaint_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much likelier a low rating is when a word appears in a review."""
    return reviews.complaint_terms(read_table(spark, tables_dir, "guest_reviews"))


COMPLAINT_TERMS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS k, rating NOT IN (4, 5) AS low FROM (SELECT DISTINCT * FROM guest_reviews WHERE rating IS NOT NULL)),
t AS (SELECT DISTINCT k, lang, low, lower(w) AS term FROM (
  SELECT *, unnest(regexp_extract_all(coalesce(review_text, ''), '\\p{L}+')) AS w FROM r) WHERE length(w) >= 4),
u AS (SELECT lang, avg(low::INTEGER) AS usual FROM r GROUP BY lang)
SELECT lang, term, count(*) AS reviews, count(*) FILTER (WHERE low) AS low_reviews,
  CASE WHEN any_value(usual) > 0 THEN count(*) FILTER (WHERE low) / count(*) / any_value(usual) END AS lift
FROM t JOIN u USING (lang) GROUP BY lang, term"""


def flag_licence_misuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings without a tourist-licence number, or with one that another host uses too."""
    return licences.flag_licence_misuse(latest(spark, tables_dir, ["host_id"]), read_table(spark, tables_dir, "listing_licences"))


LICENCE_KEYS_CTE = """
licence_keys AS (SELECT listing_id, CASE WHEN regexp_matches(licence_no, '[0-9]')
  THEN upper(regexp_replace(licence_no, '[^A-Za-z0-9]', '', 'g')) END AS licence_key FROM listing_licences)"""

FLAG_LICENCE_MISUSE_SQL = with_ctes(LATEST_CTE + "," + LICENCE_KEYS_CTE, """
WITH l AS (SELECT a.listing_id, a.host_id, k.licence_key, k.listing_id IS NOT NULL AS is_read
  FROM latest a LEFT JOIN licence_keys k USING (listing_id)),
h AS (SELECT licence_key, count(DISTINCT host_id) AS hosts FROM l WHERE licence_key IS NOT NULL GROUP BY ALL)
SELECT listing_id, host_id, licence_key, coalesce(hosts, 0) AS hosts,
  CASE WHEN NOT is_read THEN 'unread' WHEN licence_key IS NULL THEN 'missing' WHEN hosts >= 2 THEN 'shared' ELSE 'ok' END AS flag
FROM l LEFT JOIN h USING (licence_key)""")


def host_response_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that hosts take off and put up again, per run."""
    return licences.host_response_by_run(flattened(spark, tables_dir), read_table(spark, tables_dir, "listing_licences"))


HOST_RESPONSE_BY_RUN_SQL = with_ctes(RUN_OBS_CTE + "," + LICENCE_KEYS_CTE, """
WITH removed AS (
  SELECT r.run_id, p.host_id, p.listing_id, k.licence_key FROM runs r JOIN run_obs p ON p.run_id = r.prev_run_id
  LEFT JOIN licence_keys k USING (listing_id)
  WHERE NOT EXISTS (SELECT 1 FROM run_obs c WHERE c.run_id = r.run_id AND c.listing_id = p.listing_id)),
came AS (
  SELECT c.run_id, c.host_id, c.listing_id, k.licence_key,
    EXISTS (SELECT 1 FROM run_obs e WHERE e.listing_id = c.listing_id AND e.run_id < c.run_id) AS known
  FROM runs r JOIN run_obs c USING (run_id) LEFT JOIN licence_keys k USING (listing_id) WHERE r.prev_run_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM run_obs p WHERE p.run_id = r.prev_run_id AND p.listing_id = c.listing_id)),
marks AS (
  SELECT run_id, host_id, 1 AS removed, 0 AS returned, 0 AS renewed FROM removed
  UNION ALL SELECT run_id, host_id, 0, 1, 0 FROM came WHERE known
  UNION ALL SELECT run_id, host_id, 0, 0, 1 FROM came c WHERE NOT known AND EXISTS (
    SELECT 1 FROM removed x WHERE x.run_id = c.run_id AND x.host_id = c.host_id AND x.licence_key = c.licence_key))
SELECT run_id, host_id, sum(removed)::BIGINT AS removed, sum(returned)::BIGINT AS returned, sum(renewed)::BIGINT AS renewed
FROM marks WHERE host_id IS NOT NULL GROUP BY ALL""")
