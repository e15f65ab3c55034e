"""Guest reviews: per-listing summaries and frequent terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from casaflux.functions.text import norm_key

TERM_PATTERN = r"\p{L}+"
"""A term is a maximal run of Unicode letters."""
MIN_TERM_LETTERS = 4


def terms() -> Column:
    """All terms of a review's text, lower-cased, in their order."""
    runs = F.regexp_extract_all(F.coalesce("review_text", F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.transform(F.filter(runs, lambda t: F.length(t) >= MIN_TERM_LETTERS), lambda t: F.lower(t))


def review_terms(reviews: DataFrame) -> DataFrame:
    """(listing_id, term) for every term occurrence in the review texts."""
    return reviews.select("listing_id", F.explode(terms()).alias("term"))


def summarize_reviews(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Per listing: reviews, rated reviews, share rated 4 or 5, and the k most frequent terms.

    Term counts are aggregated per listing and term first; the per-listing ranking is a top-k
    window that Spark limits on the map side, so a listing with many reviews never ships all
    its terms to one task.
    """
    rows = reviews.distinct()
    stats = rows.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
        F.try_divide(F.count_if(F.col("rating") >= 4).cast("double"), F.count("rating").cast("double")).alias("positive_share"))
    counts = review_terms(rows).groupBy("listing_id", "term").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("listing_id").orderBy(F.col("n").desc(), F.col("term"))
    top = (counts.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= k)
           .groupBy("listing_id").agg(F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_t")))
    out = stats.join(top, "listing_id", "left")
    terms = F.coalesce(F.transform("_t", lambda x: x["term"]), F.array().cast("array<string>"))
    return out.select("listing_id", "reviews", "rated", "positive_share", terms.alias("top_terms"))


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Per language and term: the reviews with it, the low ones among them, and how much likelier it makes a low rating.

    A rating of 4 or 5 isn't low. A lift of 2 means that reviews with the term are twice as often
    low as all reviews of the language.
    """
    rows = reviews.where("rating IS NOT NULL").distinct().withColumn("low", F.when(F.col("rating").isin(4, 5), 0).otherwise(1))
    held = rows.select("lang", "low", F.explode(F.array_distinct(terms())).alias("term"))
    counts = held.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews"))
    usual = rows.groupBy("lang").agg(F.avg("low").alias("usual"))
    return counts.join(usual, "lang").select(
        "lang", "term", "reviews", "low_reviews", F.try_divide(F.col("low_reviews") / F.col("reviews"), "usual").alias("lift"))


def listing_rating_summary(reviews: DataFrame, latest: DataFrame) -> DataFrame:
    """Per reviewed listing: reviews, mean rating and last review, with its city and rate."""
    rows = reviews.distinct()
    per = rows.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
        F.max("posted_at").alias("last_review_at"))
    place = latest.select("listing_id", norm_key("city").alias("city_key"), "rate")
    return per.join(place, "listing_id", "left").select(
        "listing_id", "reviews", "mean_rating", "last_review_at", "city_key", "rate")
