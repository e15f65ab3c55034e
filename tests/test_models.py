"""Learned models meet their held-out targets; market areas cover every located listing once."""

from __future__ import annotations

from pyspark.sql import functions as F

from casaflux.operators import models
from casaflux.operators.areas import market_areas
from casaflux.plans import listings
from casaflux.plans import models as model_jobs
from casaflux.sources.tables import read_table


def test_rate_model_held_out_error(spark, sf01):
    rows = models.rate_features(listings.latest(spark, sf01))
    priced = rows.filter(F.col("rate").isNotNull())
    model = models.fit_rate_model(priced.filter(~models.held_out("listing_id")))
    assert models.median_relative_error(models.score_rates(model, priced.filter(models.held_out("listing_id")))) <= 0.4
    scored = model_jobs.rate_model(spark, sf01)
    assert scored.count() == rows.count() and scored.filter(F.col("predicted_rate") <= 0).count() == 0


def test_sentiment_model_held_out_accuracy(spark, sf01):
    reviews = models.review_features(read_table(spark, sf01, "guest_reviews").distinct())
    labelled = reviews.filter(F.col("is_positive").isNotNull())
    model = models.fit_sentiment_model(labelled.filter(~models.held_out("review_id")))
    assert models.accuracy(models.score_reviews(model, labelled.filter(models.held_out("review_id")))) >= 0.85
    scored = models.score_reviews(model, reviews)
    assert scored.filter((F.col("predicted") == 1) != (F.col("probability") >= 0.5)).count() == 0
    assert scored.select("review_id").distinct().count() == reviews.select("review_id").distinct().count()


def test_market_areas_cover_listings_once(spark, odd):
    areas = model_jobs.listing_geo_clusters(spark, odd)
    located = listings.latest(spark, odd).filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    assert areas.count() == located.count() == areas.select("listing_id").distinct().count()


def test_market_areas_hold_few_listings_however_many_there_are(spark):
    for n in (500, 20000):
        spread = spark.range(n).selectExpr("id AS listing_id", "'x' AS city", "40 + pow(rand(1), 3) AS lat", "-4 + rand(2) AS lng")
        areas = market_areas(spread, 100)
        sizes = areas.groupBy("cluster_id").agg(F.count("*").alias("n"), F.max("cluster_listings").alias("said")).collect()
        assert sum(r.n for r in sizes) == n and max(r.n for r in sizes) <= 100 and all(r.n == r.said for r in sizes)
        assert len(sizes) < n / 10
    same_place = spark.range(300).selectExpr("id AS listing_id", "'x' AS city", "90.0 AS lat", "180.0 AS lng")
    assert market_areas(same_place, 100).select("cluster_id").distinct().count() == 1


def test_rate_model_takes_any_number_of_cities(spark):
    rows = spark.range(3000).selectExpr(
        "id AS listing_id", "concat('c', id % 500) AS city", "'flat' AS room_type_category", "2 AS bedrooms", "2 AS beds",
        "1 AS bathrooms", "4 AS person_capacity", "40.0 AS lat", "-3.0 AS lng", "50 + id % 500 AS rate")
    features = models.rate_features(rows)
    model = models.fit_rate_model(features.where(~models.held_out("listing_id")))
    assert models.median_relative_error(models.score_rates(model, features.where("listing_id % 5 = 0"))) < 0.4
