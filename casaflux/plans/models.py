"""Jobs that fit, save and apply learned models."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from casaflux.operators import models
from casaflux.operators.areas import market_areas
from casaflux.plans.listings import latest
from casaflux.sources.tables import read_table
from casaflux.storage import shared_folder

log = logging.getLogger(__name__)


def _save(spark: SparkSession, model, name: str, metrics: dict) -> str:
    folder = shared_folder(spark, "models", name)
    model.write().save(folder + "/model")
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.text(folder + "/metrics")
    log.info("%s saved to %s with %s", name, folder, metrics)
    return folder


def rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a nightly-rate model on four fifths of the priced listings and value every listing.

    The held-out fifth (listing ids divisible by five) is never trained on; its median relative
    error is logged and saved beside the fitted model.
    """
    cols = ["rate", "city", "room_type_category", *models.RATE_NUMERIC]
    rows = models.rate_features(latest(spark, tables_dir, cols)).cache()
    priced = rows.filter(F.col("rate").isNotNull())
    model = models.fit_rate_model(priced.filter(~models.held_out("listing_id")))
    error = models.median_relative_error(models.score_rates(model, priced.filter(models.held_out("listing_id"))))
    _save(spark, model, "rate_model", {"held_out_median_relative_error": error})
    scored = models.score_rates(model, rows).select("listing_id", "predicted_rate")
    return scored


def review_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a review sentiment model on the labelled reviews and score every review.

    Reviews with ids divisible by five are held out; their accuracy is logged and saved.
    """
    reviews = models.review_features(read_table(spark, tables_dir, "guest_reviews").distinct()).cache()
    labelled = reviews.filter(F.col("is_positive").isNotNull())
    model = models.fit_sentiment_model(labelled.filter(~models.held_out("review_id")))
    acc = models.accuracy(models.score_reviews(model, labelled.filter(models.held_out("review_id"))))
    _save(spark, model, "review_sentiment", {"held_out_accuracy": acc})
    return models.score_reviews(model, reviews).select("review_id", "predicted", "probability")


def listing_geo_clusters(spark: SparkSession, tables_dir: str, listings_per_area: int = 250) -> DataFrame:
    """Market areas: current listings grouped by location, at most about 250 in each area."""
    return market_areas(latest(spark, tables_dir, ["city", "lat", "lng"]), listings_per_area)
