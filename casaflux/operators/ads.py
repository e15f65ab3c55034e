"""Classified property ads: captures, prices, addresses, categories and document keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from casaflux.functions.phone import contact_key
from casaflux.functions.text import norm_code
from casaflux.functions.vocab import AD_KEYS, OPERATIONS, STREET_TYPES, UNIT_TYPES
from casaflux.operators.responses import is_json_object
from casaflux.operators.scan import running_max

DAY_MICROS = 86_400_000_000


def dedupe_property_ads(ads: DataFrame) -> DataFrame:
    """The latest capture of each ad, with how often and since when it was captured."""
    rest = [c for c in ads.columns if c not in ("ad_id", "captured_at")]
    out = ads.groupBy("ad_id").agg(
        F.max(F.struct("captured_at", *rest)).alias("_w"), F.count(F.lit(1)).alias("captures"),
        F.min("captured_at").alias("first_captured_at"))
    return out.select("ad_id", *[F.col("_w")[c].alias(c) for c in ["captured_at", *rest]],
                      "captures", "first_captured_at").select(*ads.columns, "captures", "first_captured_at")


def ad_price_drops(ads: DataFrame) -> DataFrame:
    """Every price cut between consecutive priced captures of an ad, with its size.

    The previous capture comes from a chunked running maximum over capture time, so an ad
    captured very often is still spread over many tasks.
    """
    priced = (ads.filter(F.col("price").isNotNull()).select("ad_id", "captured_at", "price").distinct()
              .withColumn("_t", F.unix_micros("captured_at")))
    prev = running_max(priced, ["ad_id"], "_t", F.struct("captured_at", "price"), out="_prev",
                       span=30 * DAY_MICROS, inclusive=False)
    prev_price = F.col("_prev")["price"]
    drops = prev.filter(prev_price.isNotNull() & (F.col("price") < prev_price))
    pct = F.when(prev_price != 0, 100 * (prev_price - F.col("price")).cast("double") / prev_price.cast("double"))
    return drops.select("ad_id", "captured_at", prev_price.alias("prev_price"), "price", pct.alias("drop_pct"))


def street_token(address) -> F.Column:
    """Leading street-type word: lower-cased, up to the first space or up to and including a '/'."""
    text = F.lower(F.regexp_replace(address, r"(?U)^\s+", ""))
    return F.regexp_extract(text, r"(?U)^([^\s/]*/|[^\s]*)", 1)


def normalize_street_type(ads: DataFrame) -> DataFrame:
    """Standard street type of each ad's address, null when the leading word is not one."""
    lookup = F.create_map(*[x for kind, spellings in STREET_TYPES.items() for s in spellings
                            for x in (F.lit(s), F.lit(kind))])
    return ads.select("ad_id", "captured_at", "address",
                      F.try_element_at(lookup, street_token(F.col("address"))).alias("street_type"))


def with_categories(ads: DataFrame) -> DataFrame:
    return ads.withColumn("operation_norm", norm_code("operation")).withColumn("unit_type_norm", norm_code("unit_type"))


def validate_ad_categories(ads: DataFrame) -> DataFrame:
    """Operation and unit type, trimmed and upper-cased, checked against the vocabularies."""
    rows = with_categories(ads)
    op_ok = F.coalesce(F.col("operation_norm").isin(OPERATIONS), F.lit(False))
    unit_ok = F.coalesce(F.col("unit_type_norm").isin(UNIT_TYPES), F.lit(False))
    return rows.select("ad_id", "captured_at", "operation_norm", "unit_type_norm",
                       op_ok.alias("valid_operation"), unit_ok.alias("valid_unit_type"),
                       (op_ok & unit_ok).alias("valid"))


def audit_ad_keys(ads: DataFrame) -> DataFrame:
    """How often each declared ad key is missing, and each undeclared key present, over all documents."""
    spark: SparkSession = ads.sparkSession
    keys = ads.select(F.when(is_json_object(F.col("ad_doc")), F.json_object_keys("ad_doc")).alias("k")).filter(F.col("k").isNotNull())
    docs = keys.agg(F.count(F.lit(1)).alias("docs"))
    held = keys.select(F.explode(F.array_distinct("k")).alias("key_name")).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("holding"))
    declared = spark.range(1).select(F.explode(F.array(*[F.lit(k) for k in AD_KEYS])).alias("key_name"))
    both = held.join(declared.withColumn("declared", F.lit(True)), "key_name", "full_outer")
    total = docs.scalar()
    holding = F.coalesce(F.col("holding"), F.lit(0))
    is_declared = F.coalesce(F.col("declared"), F.lit(False))
    return both.select("key_name", is_declared.alias("declared"), total.alias("docs"),
                       F.when(is_declared, total - holding).otherwise(0).cast("long").alias("missing"),
                       F.when(is_declared, 0).otherwise(holding).cast("long").alias("unexpected"))


def contact_keys(ads: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Distinct hashed contact keys of every ad and subscriber phone; no phone text is kept."""
    parts = [
        ads.select(F.lit("ad").alias("party"), F.col("ad_id").alias("party_id"), contact_key("contact_phone").alias("contact_key")),
        subscribers.select(F.lit("subscriber").alias("party"), F.col("subscriber_id").alias("party_id"), contact_key("phone").alias("contact_key")),
        subscribers.select(F.lit("subscriber").alias("party"), F.col("subscriber_id").alias("party_id"), contact_key("alt_phone").alias("contact_key")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(F.col("contact_key").isNotNull()).distinct()


def subscriber_keys(subscribers: DataFrame) -> DataFrame:
    """(subscriber_id, contact_key) for both phone columns, distinct, keys only."""
    both = subscribers.select("subscriber_id", F.array(contact_key("phone"), contact_key("alt_phone")).alias("ks"))
    return (both.select("subscriber_id", F.explode("ks").alias("contact_key"))
            .filter(F.col("contact_key").isNotNull()).distinct())
