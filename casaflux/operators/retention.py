"""Retention and acquisition leads from classified ads and a company's subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from casaflux.functions.phone import contact_key
from casaflux.functions.text import norm_key
from casaflux.operators.ads import subscriber_keys, with_categories


def match_subscriber_assets(latest_ads: DataFrame, subscribers: DataFrame, assets: DataFrame) -> DataFrame:
    """Ads placed from a subscriber's phone that are not yet among the subscriber's assets."""
    ads = with_categories(latest_ads).select("ad_id", contact_key("contact_phone").alias("contact_key"),
                                             "unit_type_norm", "operation_norm", norm_key("city").alias("city_key"))
    ads = ads.filter(F.col("contact_key").isNotNull())
    pairs = ads.join(subscriber_keys(subscribers), "contact_key").drop("contact_key").distinct()
    known = assets.filter(F.col("ad_id").isNotNull()).select("subscriber_id", "ad_id").distinct()
    fresh = pairs.join(known, ["subscriber_id", "ad_id"], "left_anti")
    return fresh.select("subscriber_id", "ad_id", "unit_type_norm", "operation_norm", "city_key")


def cross_sell_offers(matches: DataFrame, subscribers: DataFrame, rules: DataFrame) -> DataFrame:
    """Offers of the subscriber's company line for the unit type of each newly found asset."""
    with_sector = matches.join(subscribers.select("subscriber_id", "sector"), "subscriber_id")
    offers = rules.select(F.col("unit_type").alias("unit_type_norm"), "sector", "offer_code", "offer_text")
    return (with_sector.join(offers, ["unit_type_norm", "sector"])
            .select("subscriber_id", "ad_id", "sector", "offer_code", "offer_text"))


def retention_leads(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """One lead per subscriber with new assets: count, unit types, cities and distinct offers."""
    per = matches.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("new_assets"),
        F.array_sort(F.collect_set("unit_type_norm")).alias("unit_types"),
        F.array_sort(F.collect_set("city_key")).alias("cities"))
    n_offers = offers.groupBy("subscriber_id").agg(F.count_distinct("offer_code").alias("offers"))
    return (per.join(n_offers, "subscriber_id", "left")
            .select("subscriber_id", "new_assets", "unit_types", "cities",
                    F.coalesce("offers", F.lit(0)).alias("offers")))


def find_prospects(latest_ads: DataFrame, subscribers: DataFrame, k: int = 10) -> DataFrame:
    """Advertisers who are not subscribers, ranked per city by ads and total asking price."""
    ads = latest_ads.select("ad_id", "price", norm_key("city").alias("city_key"),
                            contact_key("contact_phone").alias("contact_key")).filter(F.col("contact_key").isNotNull())
    known = subscriber_keys(subscribers).select("contact_key").distinct()
    prospects = ads.join(known, "contact_key", "left_anti")
    per = prospects.groupBy("city_key", "contact_key").agg(
        F.count_distinct("ad_id").alias("ads"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(24,2)").alias("total_price"))
    order = Window.partitionBy("city_key").orderBy(F.col("ads").desc(), F.col("total_price").desc(), "contact_key")
    ranked = per.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("city_key", F.col("rank").cast("int").alias("rank"), "contact_key", "ads", "total_price")


def find_goods_prospects(goods: DataFrame, subscribers: DataFrame, k: int = 10) -> DataFrame:
    """Sellers of used goods who are not subscribers, ranked per city by ads and total price, with what they sell."""
    ads = goods.select("category", "price", norm_key("city").alias("city_key"),
                       contact_key("seller_phone").alias("contact_key")).where("contact_key IS NOT NULL")
    known = subscriber_keys(subscribers).select("contact_key").distinct()
    per = ads.join(known, "contact_key", "left_anti").groupBy("city_key", "contact_key").agg(
        F.count(F.lit(1)).alias("ads"), F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,2)").alias("total_price"),
        F.array_sort(F.collect_set("category")).alias("categories"))
    order = Window.partitionBy("city_key").orderBy(F.col("ads").desc(), F.col("total_price").desc(), "contact_key")
    return per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "city_key", "rank", "contact_key", "ads", "total_price", "categories")


def subscriber_asset_value(properties: DataFrame, property_values: DataFrame, goods: DataFrame, goods_values: DataFrame) -> DataFrame:
    """What was newly found under each subscriber's phone, and its estimated value: homes for sale, rents and goods.

    An ad without an estimate counts but adds no value.
    """
    worth = property_values.select("ad_id", F.col("operation_norm").alias("operation"), "estimate")
    found = properties.select("subscriber_id", "ad_id").join(worth, "ad_id", "left").select(
        "subscriber_id", F.lit(1).alias("property"), F.lit(0).alias("good"), "operation", "estimate")
    sold = goods.select("subscriber_id", "ad_id").join(goods_values.select("ad_id", "estimate"), "ad_id", "left").select(
        "subscriber_id", F.lit(0).alias("property"), F.lit(1).alias("good"), F.lit("GOODS").alias("operation"), "estimate")

    def value(operation: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("operation") == operation, F.col("estimate"))), F.lit(0.0))

    return found.unionByName(sold).groupBy("subscriber_id").agg(
        F.sum("property").alias("properties"), value("BUY").alias("sale_value"), value("RENT").alias("monthly_rent"),
        F.sum("good").alias("goods"), value("GOODS").alias("goods_value"))


def match_subscriber_goods(goods: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Used-goods ads posted from a subscriber's phone, with the category sold."""
    ads = goods.select("ad_id", "category", "posted_at", contact_key("seller_phone").alias("contact_key"))
    pairs = ads.filter(F.col("contact_key").isNotNull()).join(subscriber_keys(subscribers), "contact_key")
    return pairs.select("subscriber_id", "ad_id", "category", "posted_at").distinct()
