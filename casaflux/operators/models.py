"""Learned models with Spark ML: nightly-rate valuation and review sentiment.

Training, scoring and evaluation are distributed Spark ML jobs; only the fitted coefficients
and a few metric values reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, Imputer, OneHotEncoder, RegexTokenizer, SQLTransformer,
                                StringIndexer, TargetEncoder, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, functions as F

from casaflux.functions.text import norm_key

RATE_NUMERIC = ["bedrooms", "beds", "bathrooms", "person_capacity", "lat", "lng"]
RATE_CATEGORIES = ["city_key", "room_type_category"]


def held_out(id_col: str) -> F.Column:
    """Rows kept out of training for evaluation: ids divisible by five."""
    return F.col(id_col) % 5 == 0


def rate_features(latest: DataFrame) -> DataFrame:
    rows = latest.withColumn("city_key", norm_key("city"))
    return rows.select("listing_id", "rate", *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in RATE_CATEGORIES],
                       *[F.col(c).cast("double").alias(c) for c in RATE_NUMERIC])


def fit_rate_model(train: DataFrame, seed: int = 7):
    """A random forest on the log of the nightly rate (trees are grown in parallel, level by level).

    Cities and room types enter as the mean log rate of their training rows, drawn towards the
    overall mean where rows are few, so any number of cities fits the trees' bins.
    """
    stages = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in RATE_CATEGORIES]
    stages.append(TargetEncoder(inputCols=[c + "_ix" for c in RATE_CATEGORIES], labelCol="log_rate",
                                outputCols=[c + "_mean" for c in RATE_CATEGORIES], targetType="continuous",
                                smoothing=5.0, handleInvalid="keep"))
    # The means still carry the labels of their categories, which trees would take for categories.
    means = ", ".join(f"{c}_mean + 0 AS {c}_level" for c in RATE_CATEGORIES)
    stages.append(SQLTransformer(statement=f"SELECT *, {means} FROM __THIS__"))
    stages.append(Imputer(inputCols=RATE_NUMERIC, outputCols=[c + "_f" for c in RATE_NUMERIC], strategy="median"))
    stages.append(VectorAssembler(inputCols=[c + "_level" for c in RATE_CATEGORIES] + [c + "_f" for c in RATE_NUMERIC],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(RandomForestRegressor(featuresCol="features", labelCol="log_rate", numTrees=30, maxDepth=10,
                                        maxBins=64, seed=seed))
    data = train.filter(F.col("rate") > 0).withColumn("log_rate", F.log(F.col("rate").cast("double")))
    return Pipeline(stages=stages).fit(data)


def score_rates(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("listing_id", "rate", F.exp("prediction").alias("predicted_rate"))


def median_relative_error(scored: DataFrame) -> float:
    err = F.abs(F.col("predicted_rate") - F.col("rate").cast("double")) / F.col("rate").cast("double")
    return scored.filter(F.col("rate") > 0).agg(F.percentile_approx(err, 0.5, 10000)).first()[0]


def review_features(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id", "is_positive", F.coalesce("review_text", F.lit("")).alias("text"),
        F.coalesce(F.col("rating").cast("string"), F.lit("none")).alias("rating_s"),
        F.coalesce("lang", F.lit("?")).alias("lang_s"))


def fit_sentiment_model(train: DataFrame, features: int = 1 << 15):
    """Logistic regression on TF-IDF letter-run terms, the star rating and the language."""
    stages = [
        RegexTokenizer(inputCol="text", outputCol="terms", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="tfidf"),
        StringIndexer(inputCol="rating_s", outputCol="rating_ix", handleInvalid="keep"),
        StringIndexer(inputCol="lang_s", outputCol="lang_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["rating_ix", "lang_ix"], outputCols=["rating_v", "lang_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["tfidf", "rating_v", "lang_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train.withColumn("label", F.col("is_positive").cast("double")))


def score_reviews(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select("review_id", "is_positive", p.alias("probability"),
                         F.when(p >= 0.5, 1).otherwise(0).alias("predicted"))


def accuracy(scored: DataFrame) -> float:
    return scored.filter(F.col("is_positive").isNotNull()).agg(
        F.avg((F.col("predicted") == F.col("is_positive")).cast("double"))).first()[0]
