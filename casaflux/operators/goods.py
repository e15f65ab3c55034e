"""Used goods for sale: depreciation curves and monthly supply per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from casaflux.functions.phone import contact_key
from casaflux.functions.text import trim_white
from casaflux.functions.timefmt import utc_wall_clock
from casaflux.operators.common import exact_median

MODEL = ["category", "brand_key", "model_key"]


def with_model_keys(goods: DataFrame) -> DataFrame:
    return (goods.withColumn("brand_key", F.upper(trim_white("brand")))
            .withColumn("model_key", F.lower(trim_white("model"))))


def with_age(goods: DataFrame) -> DataFrame:
    """The ads with their model keys and the goods' age in years when posted, null if unknown."""
    return with_model_keys(goods).withColumn("age", (F.year(utc_wall_clock("posted_at")) - F.col("year_made")).cast("int"))


def depreciation_curve(goods: DataFrame) -> DataFrame:
    """Median price per model and age, its ratio to the youngest age, and the price-on-age slope."""
    rows = with_age(goods.filter(F.col("price").isNotNull() & F.col("year_made").isNotNull()))
    per_age = rows.groupBy(*MODEL, "age").agg(F.count(F.lit(1)).alias("n"),
                                              exact_median(F.col("price")).alias("median_price"))
    slope = rows.groupBy(*MODEL).agg(
        F.when(F.count_distinct("age") > 1, F.regr_slope(F.col("price").cast("double"), F.col("age").cast("double")))
        .alias("slope"))
    youngest = Window.partitionBy(*MODEL).orderBy("age")
    per_age = per_age.withColumn("_young", F.first("median_price").over(youngest))
    ratio = F.when(F.col("_young") != 0, F.col("median_price") / F.col("_young"))
    return (per_age.join(slope, MODEL)
            .select(*MODEL, "age", "n", "median_price", ratio.alias("ratio_to_youngest"), "slope"))


def used_goods_supply(goods: DataFrame) -> DataFrame:
    """Ads posted, distinct sellers and median asking price per model and calendar month."""
    rows = with_model_keys(goods).withColumn("month", F.trunc(utc_wall_clock("posted_at").cast("date"), "month"))
    return rows.groupBy(*MODEL, "month").agg(
        F.count(F.lit(1)).alias("ads"), F.count_distinct(contact_key("seller_phone")).alias("sellers"),
        exact_median(F.col("price")).alias("median_price"))
