"""Market analyses over the current listings (one row per listing, see `latest_listings`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from casaflux.functions.text import norm_key
from casaflux.operators.ads import with_categories
from casaflux.operators.common import exact_median


def with_city_key(df: DataFrame) -> DataFrame:
    return df.withColumn("city_key", norm_key("city"))


def market_summary(latest: DataFrame) -> DataFrame:
    """Supply, hosts, mean and median rate by city, neighbourhood and room type, with subtotals.

    A rollup yields the four levels in one aggregation; `level` counts the grouped columns, so a
    subtotal row is never mistaken for a group whose own value is null.
    """
    rows = latest.select(norm_key("city").alias("city_key"),
                         norm_key("neighborhood").alias("neighborhood_key"),
                         "room_type_category", "host_id", "rate")
    out = rows.rollup("city_key", "neighborhood_key", "room_type_category").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        F.avg(F.col("rate").cast("double")).alias("mean_rate"),
        exact_median(F.col("rate")).alias("median_rate"))
    level = F.lit(3) - F.bit_count("_gid")
    return out.select(level.cast("int").alias("level"), "city_key", "neighborhood_key",
                      "room_type_category", "listings", "hosts", "mean_rate", "median_rate")


def discount_offer_summary(latest: DataFrame) -> DataFrame:
    """Weekly and monthly discounts per city and room type: how many and how deep on average."""
    rows = with_city_key(latest).filter(F.col("city_key").isNotNull())
    return rows.groupBy("city_key", "room_type_category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("weekly_factor") < 1).alias("weekly_discounted"),
        F.count_if(F.col("monthly_factor") < 1).alias("monthly_discounted"),
        F.avg(F.col("weekly_factor").cast("double")).alias("mean_weekly_factor"),
        F.avg(F.col("monthly_factor").cast("double")).alias("mean_monthly_factor"))


def amenity_share_by_city(latest: DataFrame) -> DataFrame:
    """Share of a city's listings that advertise each amenity."""
    rows = with_city_key(latest).filter(F.col("city_key").isNotNull())
    totals = rows.groupBy("city_key").agg(F.count(F.lit(1)).alias("_all"))
    pieces = F.transform(F.split(F.coalesce("preview_amenities", F.lit("")), ","),
                         lambda p: F.regexp_replace(p, r'(?U)^[\s"]+|[\s"]+$', ""))
    amenities = F.array_distinct(F.filter(pieces, lambda p: p != ""))
    held = (rows.select("city_key", "listing_id", F.explode(amenities).alias("amenity"))
            .groupBy("city_key", "amenity").agg(F.count(F.lit(1)).alias("listings")))
    return held.join(totals, "city_key").select(
        "city_key", "amenity", "listings", (F.col("listings") / F.col("_all")).alias("share"))


def host_portfolio_concentration(latest: DataFrame) -> DataFrame:
    """How concentrated each city's supply is among its hosts."""
    rows = with_city_key(latest).filter(F.col("host_id").isNotNull() & F.col("city_key").isNotNull())
    per_host = rows.groupBy("city_key", "host_id").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy("city_key").agg(
        F.sum("n").alias("listings"), F.count(F.lit(1)).alias("hosts"),
        F.count_if(F.col("n") >= 2).alias("multi_hosts"),
        F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)).alias("_multi_n"),
        F.max(F.struct(F.col("n"), (-F.col("host_id")).alias("_neg"))).alias("_top"),
    ).select("city_key", "listings", "hosts", "multi_hosts",
             (F.col("_multi_n") / F.col("listings")).alias("multi_share"),
             (-F.col("_top")["_neg"]).alias("top_host_id"),
             (F.col("_top")["n"] / F.col("listings")).alias("top_host_share"))


def geo_grid_density(latest: DataFrame, cell_deg: str = "0.01") -> DataFrame:
    """Listings, hosts and mean rate per map cell; cells are computed on the exact decimals."""
    rows = latest.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    size = F.lit(cell_deg).cast("decimal(10,7)")
    cells = rows.select(F.floor(F.col("lat") / size).cast("int").alias("cell_lat"),
                        F.floor(F.col("lng") / size).cast("int").alias("cell_lng"), "host_id", "rate")
    return cells.groupBy("cell_lat", "cell_lng").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("host_id").alias("hosts"),
        F.avg(F.col("rate").cast("double")).alias("mean_rate"))


def city_rate_quantiles_approx(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Rate quantiles per city from mergeable sketches; rank error at most n / accuracy."""
    rows = with_city_key(latest).filter(F.col("rate").isNotNull() & F.col("city_key").isNotNull())
    qs = F.percentile_approx("rate", [0.10, 0.25, 0.50, 0.75, 0.90], accuracy)
    out = rows.groupBy("city_key").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select("city_key", "n", *[F.col("_q")[i].alias(name) for i, name in
                                         enumerate(["p10", "p25", "p50", "p75", "p90"])])


def profile_advertisers(latest: DataFrame, min_listings: int = 3) -> DataFrame:
    """Per host: listings, cities, guest capacity, mean rate and a professional flag."""
    rows = with_city_key(latest).filter(F.col("host_id").isNotNull())
    return rows.groupBy("host_id").agg(
        F.max(F.struct(F.col("fetched_at"), (-F.col("listing_id")).alias("_neg"), F.col("host_name"))).alias("_h"),
        F.count(F.lit(1)).alias("listings"), F.count_distinct("city_key").alias("cities"),
        F.sum(F.coalesce(F.col("person_capacity"), F.lit(0)).cast("long")).alias("capacity"),
        F.avg(F.col("rate").cast("double")).alias("mean_rate"),
    ).select("host_id", F.col("_h")["host_name"].alias("host_name"), "listings", "cities", "capacity",
             "mean_rate", (F.col("listings") >= min_listings).alias("professional"))


def rate_outliers(latest: DataFrame, min_segment: int = 5, factor: float = 3.0) -> DataFrame:
    """Listings priced above `factor` times, or below 1/`factor` of, their segment median."""
    rows = with_city_key(latest).filter(F.col("rate").isNotNull())
    seg = ["city_key", "room_type_category", "bedrooms"]
    medians = (rows.groupBy(*seg).agg(F.count(F.lit(1)).alias("_n"),
                                      exact_median(F.col("rate")).alias("segment_median"))
               .filter(F.col("_n") >= min_segment)
               .select(*[F.col(c).alias("_m_" + c) for c in seg], "segment_median"))
    joined = rows.join(medians, [F.col(c).eqNullSafe(F.col("_m_" + c)) for c in seg], "inner")
    rate = F.col("rate").cast("double")
    out = joined.select("listing_id", *seg, "rate", "segment_median",
                        F.try_divide(rate, F.col("segment_median")).alias("ratio"))
    return out.filter((rate > factor * F.col("segment_median")) | (rate < F.col("segment_median") / factor))


def demand_by_city(latest: DataFrame, views: DataFrame) -> DataFrame:
    """Views against listings on offer per city, with views per listing and distinct viewers.

    Views are first reduced to one row per listing and session with its count, so a listing
    drawing a large share of all views reaches the join as a handful of rows.
    """
    cities = latest.select("listing_id", norm_key("city").alias("city_key"))
    supply = cities.groupBy("city_key").agg(F.count(F.lit(1)).alias("listings"))
    per_session = views.groupBy("listing_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    seen = (per_session.join(cities, "listing_id")
            .groupBy("city_key").agg(F.sum("n").alias("views"), F.count_distinct("session_id").alias("viewers")))
    out = supply.join(seen, supply["city_key"].eqNullSafe(seen["city_key"]), "left")
    return out.select(supply["city_key"], "listings", F.coalesce("views", F.lit(0)).alias("views"),
                      (F.coalesce("views", F.lit(0)) / F.col("listings")).alias("views_per_listing"),
                      F.coalesce("viewers", F.lit(0)).alias("viewers"))


def top_viewed_listings(latest: DataFrame, views: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed listings of each city.

    View counts are aggregated before the join, and the per-city ranking keeps only a bounded
    top-k per city after Spark's window group limit is applied.
    """
    counts = views.groupBy("listing_id").agg(F.count(F.lit(1)).alias("views"))
    rows = (with_city_key(latest).filter(F.col("city_key").isNotNull())
            .select("city_key", "listing_id").join(counts, "listing_id", "left")
            .withColumn("views", F.coalesce("views", F.lit(0))))
    rank = F.row_number().over(Window.partitionBy("city_key").orderBy(F.col("views").desc(), "listing_id"))
    return (rows.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("city_key", F.col("rank").cast("int").alias("rank"), "listing_id", "views"))


def rental_returns_by_city(latest_ads: DataFrame, latest: DataFrame) -> DataFrame:
    """Per city with homes on offer: yield of long-term letting, and the nights a holiday let needs for a month's rent."""
    homes = with_categories(latest_ads).where(
        F.col("unit_type_norm").isin("FLAT", "HOUSE") & F.col("operation_norm").isin("BUY", "RENT") & (F.col("price") > 0))
    rent, m2 = F.col("operation_norm") == "RENT", F.when(F.col("area_m2") > 0, F.col("price").cast("double") / F.col("area_m2"))
    ads = homes.groupBy(norm_key("city").alias("city_key")).agg(
        F.median(F.when(~rent, m2)).alias("sale_m2"), F.median(F.when(rent, m2)).alias("rent_m2"),
        exact_median(F.when(rent, F.col("price"))).alias("monthly_rent"))
    nights = (latest.where((F.col("room_type_category") == "entire_home") & (F.col("rate") > 0))
              .groupBy(norm_key("city").alias("city_key")).agg(exact_median(F.col("rate")).alias("nightly_rate")))
    return ads.join(nights, "city_key", "left").select(
        "city_key", "sale_m2", "rent_m2", (100 * 12 * F.col("rent_m2") / F.col("sale_m2")).alias("gross_yield_pct"),
        "monthly_rent", "nightly_rate", (F.col("monthly_rent") / F.col("nightly_rate")).alias("breakeven_nights"))


def listing_price_elasticity(latest: DataFrame, views: DataFrame) -> DataFrame:
    """Per city and room type: how views change with the nightly rate, as slope and correlation of their logarithms."""
    counts = views.groupBy("listing_id").agg(F.count(F.lit(1)).alias("views"))
    rows = (latest.where((F.col("rate") > 0) & F.col("city").isNotNull()).join(counts, "listing_id", "left")
            .select(norm_key("city").alias("city_key"), "room_type_category", "rate", F.coalesce("views", F.lit(0)).alias("views")))
    x, y = F.log(F.col("rate").cast("double")), F.log1p(F.col("views").cast("double"))
    correlation = F.try_divide(F.covar_pop(y, x), F.stddev_pop(y) * F.stddev_pop(x))
    varied = (F.min("rate") < F.max("rate")) & (F.min("views") < F.max("views"))
    return rows.groupBy("city_key", "room_type_category").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("views").alias("views"),
        F.when(varied, F.regr_slope(y, x)).alias("elasticity"), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
