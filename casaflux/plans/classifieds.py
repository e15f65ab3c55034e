"""Jobs on classified ads: captures, categories, contact keys, identities, leads and used goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casaflux.operators import ads as ad_ops
from casaflux.operators import goods as goods_ops
from casaflux.operators import identity, retention
from casaflux.sources.tables import read_table


def _ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "property_ads")


def _contact_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest capture of each ad, with the columns that leads use; its document stays behind."""
    return ad_ops.dedupe_property_ads(_ads(spark, tables_dir).select(
        "ad_id", "captured_at", "contact_phone", "unit_type", "operation", "city", "price"))


def _subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscribers")


# DuckDB form of the contact key of a phone text.
def duck_contact_key(col: str) -> str:
    digits = f"regexp_replace({col}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({digits}) >= 9 THEN sha256(right({digits}, 9)) END)"


def dedupe_property_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest capture of each ad, with its number of captures and first capture time."""
    return ad_ops.dedupe_property_ads(_ads(spark, tables_dir))


LATEST_ADS_CTE = """
latest_ads AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY captured_at DESC) AS rn,
      count(*) OVER (PARTITION BY ad_id) AS captures, min(captured_at) OVER (PARTITION BY ad_id) AS first_captured_at
    FROM property_ads) WHERE rn = 1)"""

DEDUPE_PROPERTY_ADS_SQL = "WITH " + LATEST_ADS_CTE + " SELECT * FROM latest_ads"


def ad_price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price cut of an ad between consecutive priced captures."""
    return ad_ops.ad_price_drops(_ads(spark, tables_dir))


AD_PRICE_DROPS_SQL = """
WITH p AS (SELECT DISTINCT ad_id, captured_at, price FROM property_ads WHERE price IS NOT NULL),
l AS (SELECT *, lag(price) OVER (PARTITION BY ad_id ORDER BY captured_at) AS prev_price FROM p)
SELECT ad_id, captured_at, prev_price, price,
  CASE WHEN prev_price <> 0 THEN 100 * (prev_price - price)::DOUBLE / prev_price::DOUBLE END AS drop_pct
FROM l WHERE price < prev_price"""


def normalize_street_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard street type at the start of each ad's address."""
    return ad_ops.normalize_street_type(_ads(spark, tables_dir))


NORMALIZE_STREET_TYPE_SQL = """
WITH t AS (SELECT ad_id, captured_at, address,
  regexp_extract(lower(regexp_replace(address, '^\\s+', '')), '^([^\\s/]*/|[^\\s]*)', 1) AS token FROM property_ads)
SELECT ad_id, captured_at, address, CASE
  WHEN token IN ('c/', 'c', 'c.', 'calle') THEN 'CALLE'
  WHEN token IN ('av', 'av.', 'av/', 'avda', 'avda.', 'avenida') THEN 'AVENIDA'
  WHEN token IN ('paseo', 'pso', 'pso.') THEN 'PASEO'
  WHEN token IN ('plaza', 'pza', 'pza.') THEN 'PLAZA'
  WHEN token IN ('vía', 'via') THEN 'VÍA'
  WHEN token IN ('callejon', 'callejón') THEN 'CALLEJÓN'
  WHEN token IN ('camino') THEN 'CAMINO'
  WHEN token IN ('carretera', 'ctra', 'ctra.') THEN 'CARRETERA'
  WHEN token IN ('pasaje') THEN 'PASAJE' END AS street_type
FROM t"""


def validate_ad_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad's operation and unit type checked against the declared vocabularies."""
    return ad_ops.validate_ad_categories(_ads(spark, tables_dir))


VALIDATE_AD_CATEGORIES_SQL = """
WITH n AS (SELECT ad_id, captured_at, upper(trim(operation)) AS operation_norm, upper(trim(unit_type)) AS unit_type_norm
  FROM property_ads)
SELECT *, coalesce(operation_norm IN ('BUY', 'RENT'), false) AS valid_operation,
  coalesce(unit_type_norm IN ('FLAT', 'HOUSE', 'LAND', 'PREMISES', 'STORAGE', 'GARAGE', 'NAVE', 'BUSINESS', 'OFFICE',
    'BUILDING'), false) AS valid_unit_type,
  coalesce(operation_norm IN ('BUY', 'RENT'), false) AND coalesce(unit_type_norm IN ('FLAT', 'HOUSE', 'LAND', 'PREMISES',
    'STORAGE', 'GARAGE', 'NAVE', 'BUSINESS', 'OFFICE', 'BUILDING'), false) AS valid
FROM n"""


def audit_ad_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each declared ad-document key is missing and each undeclared key appears."""
    return ad_ops.audit_ad_keys(_ads(spark, tables_dir))


AUDIT_AD_KEYS_SQL = """
WITH d AS (SELECT list_distinct(json_keys(ad_doc::JSON)) AS ks FROM property_ads
  WHERE json_valid(ad_doc) AND json_type(CASE WHEN json_valid(ad_doc) THEN ad_doc::JSON END) = 'OBJECT'),
n AS (SELECT count(*) AS docs FROM d),
h AS (SELECT k AS key_name, count(*) AS holding FROM (SELECT unnest(ks) AS k FROM d) GROUP BY k),
decl AS (SELECT unnest(['id', 'promotionId', 'typeId', 'subtypeId', 'isNew', 'features', 'transactions', 'address',
  'date', 'description', 'detail', 'advertiser']) AS key_name),
k AS (SELECT key_name FROM h UNION SELECT key_name FROM decl)
SELECT k.key_name, k.key_name IN (SELECT key_name FROM decl) AS declared, (SELECT docs FROM n) AS docs,
  CASE WHEN k.key_name IN (SELECT key_name FROM decl) THEN (SELECT docs FROM n) - coalesce(h.holding, 0) ELSE 0 END AS missing,
  CASE WHEN k.key_name IN (SELECT key_name FROM decl) THEN 0 ELSE coalesce(h.holding, 0) END AS unexpected
FROM k LEFT JOIN h USING (key_name)"""


def contact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed contact keys of every ad and subscriber phone number."""
    return ad_ops.contact_keys(_ads(spark, tables_dir), _subscribers(spark, tables_dir))


SUB_KEYS_CTE = f"""
sub_keys AS (
  SELECT DISTINCT subscriber_id, contact_key FROM (
    SELECT subscriber_id, {duck_contact_key('phone')} AS contact_key FROM subscribers
    UNION ALL SELECT subscriber_id, {duck_contact_key('alt_phone')} FROM subscribers) WHERE contact_key IS NOT NULL)"""

CONTACT_KEYS_SQL = f"""
WITH {SUB_KEYS_CTE.strip()}
SELECT DISTINCT 'ad' AS party, ad_id AS party_id, {duck_contact_key('contact_phone')} AS contact_key
FROM property_ads WHERE {duck_contact_key('contact_phone')} IS NOT NULL
UNION SELECT 'subscriber', subscriber_id, contact_key FROM sub_keys"""


def advertiser_identity_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads grouped into advertiser identities linked by phone key or by name in a city."""
    return identity.advertiser_identity_graph(_ads(spark, tables_dir))


ADVERTISER_IDENTITY_GRAPH_SQL = f"""
WITH RECURSIVE m AS (
  SELECT DISTINCT ad_id, grp FROM (
    SELECT ad_id, 'phone:' || {duck_contact_key('contact_phone')} AS grp FROM property_ads
    UNION ALL SELECT ad_id, 'name:' || lower(trim(advertiser_name)) || chr(1) || lower(trim(city)) FROM property_ads)
  WHERE grp IS NOT NULL),
e AS (SELECT DISTINCT a.ad_id AS src, b.ad_id AS dst FROM m a JOIN m b USING (grp)),
cc(ad_id, comp) AS (
  SELECT DISTINCT ad_id, ad_id FROM property_ads
  UNION SELECT e.dst, cc.comp FROM cc JOIN e ON cc.ad_id = e.src),
r AS (SELECT ad_id, min(comp) AS identity_id FROM cc GROUP BY ad_id)
SELECT ad_id, identity_id, count(*) OVER (PARTITION BY identity_id) AS size FROM r"""


def match_subscriber_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads placed from a subscriber's phone that are not yet among the subscriber's assets."""
    return retention.match_subscriber_assets(
        _contact_ads(spark, tables_dir), _subscribers(spark, tables_dir), read_table(spark, tables_dir, "assets_on_file"))


MATCHES_CTE = LATEST_ADS_CTE + "," + SUB_KEYS_CTE + f""",
matches AS (
  SELECT DISTINCT s.subscriber_id, a.ad_id, upper(trim(a.unit_type)) AS unit_type_norm,
    upper(trim(a.operation)) AS operation_norm, lower(trim(a.city)) AS city_key
  FROM latest_ads a JOIN sub_keys s ON {duck_contact_key('a.contact_phone')} = s.contact_key
  WHERE NOT EXISTS (SELECT 1 FROM assets_on_file f WHERE f.subscriber_id = s.subscriber_id AND f.ad_id = a.ad_id)),
offers AS (
  SELECT m.subscriber_id, m.ad_id, s.sector, o.offer_code, o.offer_text
  FROM matches m JOIN subscribers s USING (subscriber_id)
  JOIN offer_rules o ON o.unit_type = m.unit_type_norm AND o.sector = s.sector)"""

MATCH_SUBSCRIBER_ASSETS_SQL = "WITH " + MATCHES_CTE + " SELECT * FROM matches"


def cross_sell_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers that apply to each newly found subscriber asset."""
    subs = _subscribers(spark, tables_dir)
    matches = match_subscriber_assets(spark, tables_dir)
    return retention.cross_sell_offers(matches, subs, read_table(spark, tables_dir, "offer_rules"))


CROSS_SELL_OFFERS_SQL = "WITH " + MATCHES_CTE + " SELECT * FROM offers"


def retention_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lead per subscriber with newly found assets."""
    subs = _subscribers(spark, tables_dir)
    matches = match_subscriber_assets(spark, tables_dir)
    offers = retention.cross_sell_offers(matches, subs, read_table(spark, tables_dir, "offer_rules"))
    return retention.retention_leads(matches, offers)


RETENTION_LEADS_SQL = "WITH " + MATCHES_CTE + """
SELECT m.subscriber_id, count(*) AS new_assets,
  list_sort(list_distinct(list(m.unit_type_norm) FILTER (WHERE m.unit_type_norm IS NOT NULL))) AS unit_types,
  list_sort(list_distinct(list(m.city_key) FILTER (WHERE m.city_key IS NOT NULL))) AS cities,
  coalesce(any_value(o.n), 0) AS offers
FROM matches m LEFT JOIN (SELECT subscriber_id, count(DISTINCT offer_code) AS n FROM offers GROUP BY ALL) o USING (subscriber_id)
GROUP BY m.subscriber_id"""


def find_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisers who are not subscribers, ranked per city."""
    return retention.find_prospects(_contact_ads(spark, tables_dir), _subscribers(spark, tables_dir))


FIND_PROSPECTS_SQL = "WITH " + LATEST_ADS_CTE + "," + SUB_KEYS_CTE + f""",
a AS (SELECT ad_id, price, lower(trim(city)) AS city_key, {duck_contact_key('contact_phone')} AS contact_key FROM latest_ads),
p AS (SELECT city_key, contact_key, count(DISTINCT ad_id) AS ads, coalesce(sum(price), 0)::DECIMAL(24,2) AS total_price
  FROM a WHERE contact_key IS NOT NULL AND contact_key NOT IN (SELECT contact_key FROM sub_keys) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY ads DESC, total_price DESC, contact_key) AS rank FROM p)
SELECT city_key, rank::INTEGER AS rank, contact_key, ads, total_price FROM r WHERE rank <= 10"""


def match_subscriber_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Used-goods ads posted from a subscriber's phone."""
    return retention.match_subscriber_goods(read_table(spark, tables_dir, "secondhand_ads"), _subscribers(spark, tables_dir))


MATCH_SUBSCRIBER_GOODS_SQL = "WITH " + SUB_KEYS_CTE + f"""
SELECT DISTINCT s.subscriber_id, g.ad_id, g.category, g.posted_at
FROM secondhand_ads g JOIN sub_keys s ON {duck_contact_key('g.seller_phone')} = s.contact_key"""


def depreciation_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median asking price per model and age, relative to the youngest age, with the model's slope."""
    return goods_ops.depreciation_curve(read_table(spark, tables_dir, "secondhand_ads"))


DEPRECIATION_CURVE_SQL = """
WITH g AS (SELECT category, upper(trim(brand)) AS brand_key, lower(trim(model)) AS model_key,
  (year(posted_at) - year_made)::INTEGER AS age, price FROM secondhand_ads WHERE price IS NOT NULL AND year_made IS NOT NULL),
a AS (SELECT category, brand_key, model_key, age, count(*) AS n, median(price::DOUBLE) AS median_price FROM g GROUP BY ALL),
s AS (SELECT category, brand_key, model_key,
  CASE WHEN count(DISTINCT age) > 1 THEN regr_slope(price::DOUBLE, age::DOUBLE) END AS slope FROM g GROUP BY ALL),
y AS (SELECT category, brand_key, model_key, arg_min(median_price, age) AS young FROM a GROUP BY ALL)
SELECT a.category, a.brand_key, a.model_key, a.age, a.n, a.median_price,
  CASE WHEN y.young <> 0 THEN a.median_price / y.young END AS ratio_to_youngest, s.slope
FROM a JOIN s USING (category, brand_key, model_key) JOIN y USING (category, brand_key, model_key)"""


def used_goods_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ads, distinct sellers and median asking price per used-goods model."""
    return goods_ops.used_goods_supply(read_table(spark, tables_dir, "secondhand_ads"))


USED_GOODS_SUPPLY_SQL = f"""
SELECT category, upper(trim(brand)) AS brand_key, lower(trim(model)) AS model_key,
  date_trunc('month', posted_at)::DATE AS month, count(*) AS ads,
  count(DISTINCT {duck_contact_key('seller_phone')}) AS sellers, median(price::DOUBLE) AS median_price
FROM secondhand_ads GROUP BY ALL"""
