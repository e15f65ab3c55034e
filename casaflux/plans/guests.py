"""Jobs on guest behaviour and hosts' declarations: reviews, page views and income screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casaflux.operators import fiscal, reviews, views
from casaflux.plans.listings import latest
from casaflux.plans.sql import LATEST_CTE, with_ctes
from casaflux.sources.tables import read_table


def summarize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: reviews, rated reviews, positive share and most frequent terms."""
    return reviews.summarize_reviews(read_table(spark, tables_dir, "guest_reviews"))


SUMMARIZE_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM guest_reviews),
s AS (SELECT listing_id, count(*) AS reviews, count(rating) AS rated,
  CASE WHEN count(rating) > 0 THEN (count(*) FILTER (WHERE rating >= 4))::DOUBLE / count(rating) END AS positive_share
  FROM r GROUP BY listing_id),
t AS (SELECT listing_id, lower(w) AS term FROM (
  SELECT listing_id, unnest(regexp_extract_all(coalesce(review_text, ''), '\\p{L}+')) AS w FROM r) WHERE length(w) >= 4),
c AS (SELECT listing_id, term, count(*) AS n FROM t GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY n DESC, term) AS rk FROM c),
top AS (SELECT listing_id, list(term ORDER BY rk) AS top_terms FROM k WHERE rk <= 3 GROUP BY listing_id)
SELECT s.listing_id, reviews, rated, positive_share, coalesce(top_terms, []::VARCHAR[]) AS top_terms
FROM s LEFT JOIN top USING (listing_id)"""


def listing_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating summary of each reviewed listing, placed in its city with its current rate."""
    return reviews.listing_rating_summary(read_table(spark, tables_dir, "guest_reviews"),
                                          latest(spark, tables_dir, ["city", "rate"]))


LISTING_RATING_SUMMARY_SQL = with_ctes(LATEST_CTE, """
WITH r AS (SELECT DISTINCT * FROM guest_reviews),
s AS (SELECT listing_id, count(*) AS reviews, avg(rating) AS mean_rating, max(posted_at) AS last_review_at
  FROM r GROUP BY listing_id)
SELECT s.*, lower(trim(l.city)) AS city_key, l.rate FROM s LEFT JOIN latest l USING (listing_id)""")


def view_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each browsing session cut into visits separated by 30 minutes of inactivity."""
    return views.view_sessions(read_table(spark, tables_dir, "listing_views"))


VIEW_SESSIONS_SQL = """
WITH v AS (SELECT *, lag(viewed_at) OVER (PARTITION BY session_id ORDER BY viewed_at, view_id) AS prev FROM listing_views),
s AS (SELECT *, CASE WHEN prev IS NULL OR viewed_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st FROM v),
n AS (SELECT *, sum(st) OVER (PARTITION BY session_id ORDER BY viewed_at, view_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM s)
SELECT session_id, visit_no::INTEGER AS visit_no, min(viewed_at) AS started_at, max(viewed_at) AS ended_at,
  count(*) AS views, count(DISTINCT listing_id) AS listings FROM n GROUP BY ALL"""


def heavy_viewed_listings_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings drawing at least one percent of all views, from bounded per-partition summaries."""
    return views.heavy_viewed_listings_approx(read_table(spark, tables_dir, "listing_views"))


VIEW_COUNTS_SQL = "SELECT listing_id, count(*) AS views, (SELECT count(*) FROM listing_views) AS total FROM listing_views GROUP BY ALL"


def latest_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's effective declaration per tax year."""
    return fiscal.latest_declarations(read_table(spark, tables_dir, "income_declarations"))


LATEST_DECLARATIONS_CTE = """
latest_decl AS (
  SELECT host_id, tax_year, declaration_id, declared_income, filed_at, kind, filings FROM (
    SELECT *, row_number() OVER (PARTITION BY host_id, tax_year ORDER BY filed_at DESC, declaration_id DESC) AS rn,
      count(*) OVER (PARTITION BY host_id, tax_year) AS filings FROM income_declarations) WHERE rn = 1)"""

LATEST_DECLARATIONS_SQL = "WITH " + LATEST_DECLARATIONS_CTE + " SELECT * FROM latest_decl"


def flag_undeclared_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts whose 2026 declaration is missing or well below the income their rates suggest."""
    effective = fiscal.latest_declarations(read_table(spark, tables_dir, "income_declarations"))
    return fiscal.flag_undeclared_income(latest(spark, tables_dir, ["host_id", "rate"]), effective)


FLAG_UNDECLARED_INCOME_SQL = with_ctes(LATEST_CTE + "," + LATEST_DECLARATIONS_CTE, """
WITH h AS (SELECT host_id, count(*) AS listings, (coalesce(sum(rate), 0) * 60)::DECIMAL(24,2) AS estimate
  FROM latest WHERE host_id IS NOT NULL GROUP BY host_id)
SELECT h.host_id, h.listings, h.estimate, d.declared_income AS declared,
  CASE WHEN d.declared_income IS NULL THEN 'undeclared' WHEN d.declared_income < 0.8 * h.estimate THEN 'under' ELSE 'ok' END AS flag
FROM h LEFT JOIN (SELECT * FROM latest_decl WHERE tax_year = 2026) d USING (host_id)""")


