"""Values of an ad from the prices of comparable ads, its own price left out.

The median of all other ads of a group depends only on the group's three middle prices and on
which side of them the ad's own price lies. So no ad is ever paired with its peers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from casaflux.functions.text import norm_key
from casaflux.operators.ads import OPERATIONS, UNIT_TYPES, with_categories
from casaflux.operators.goods import MODEL, with_age
from casaflux.operators.scan import numbered

MIN_PEERS = 5


def middle_prices(peers: DataFrame, group: Sequence[str], price: str, prefix: str) -> DataFrame:
    """Per group: the number of prices and the three around the middle, as `<prefix>_n`, `_low`, `_mid` and `_high`."""
    ranked = numbered(peers.select(*group, F.col(price).alias("_price")), group, ["_price"])
    middle = F.floor(F.col("_n") / 2)
    near = ranked.where(F.col("_at").between(middle - 1, middle + 1))
    return near.groupBy(*group).agg(
        F.first("_n").alias(f"{prefix}_n"),
        *(F.max(F.when(F.col("_at") == middle + step, F.col("_price"))).alias(f"{prefix}_{name}")
          for step, name in ((-1, "low"), (0, "mid"), (1, "high"))))


def others(own: Column, prefix: str) -> tuple[Column, Column]:
    """How many other prices the group has, and their median; `own` is null for an ad that isn't among them."""
    n, low, mid, high = (F.col(f"{prefix}_{name}") for name in ("n", "low", "mid", "high"))
    even = n % 2 == 0
    whole = F.when(even, (low + mid) / 2).otherwise(mid)
    without = (F.when(even, F.when(own <= low, mid).otherwise(low))
               .when(own <= low, (mid + high) / 2).when(own <= mid, (low + high) / 2).otherwise((low + mid) / 2))
    return F.coalesce(n - own.isNotNull().cast("int"), F.lit(0)), F.when(own.isNull(), whole).otherwise(without)


def chosen(own: Column, first: tuple[str, str], second: tuple[str, str]) -> tuple[Column, Column, Column]:
    """Median, basis and number of peers: from the `first` (prefix, basis) with enough peers, else the `second` with any."""
    (n, value), (wider_n, wider) = others(own, first[0]), others(own, second[0])
    enough, some = n >= MIN_PEERS, wider_n >= 1
    return (F.when(enough, value).when(some, wider), F.when(enough, first[1]).when(some, second[1]).otherwise("none"),
            F.when(enough, n).when(some, wider_n).otherwise(0).cast("long"))


def value_used_goods(goods: DataFrame) -> DataFrame:
    """Each used-goods ad's value: the median price of other ads of the same model and age.

    With fewer than five of them, ads a year older or younger count too.
    """
    rows = with_age(goods)
    group = [*MODEL, "age"]
    own = F.when(F.col("age").isNotNull(), F.col("price").cast("double"))
    peers = rows.withColumn("_own", own).where("_own IS NOT NULL")
    same = rows.join(middle_prices(peers, group, "_own", "same"), group, "left")
    few = same.where((others(own, "same")[0] < MIN_PEERS) & F.col("age").isNotNull()).select(*group).distinct()
    around = peers.select(*MODEL, "_own", F.explode(F.sequence(F.col("age") - 1, F.col("age") + 1)).alias("age"))
    near = middle_prices(around.join(few, group, "left_semi"), group, "_own", "near")
    estimate, basis, comps = chosen(own, ("same", "age"), ("near", "near_age"))
    return same.join(near, group, "left").select(
        "ad_id", *group, "price", estimate.alias("estimate"), basis.alias("basis"), comps.alias("comps"))


def value_property_ads(latest_ads: DataFrame) -> DataFrame:
    """Each valid ad's value: its area times the median metre price of other ads of its kind in the city.

    With fewer than five of them, ads of that kind in all cities are used.
    """
    rows = with_categories(latest_ads).where(F.col("operation_norm").isin(OPERATIONS) & F.col("unit_type_norm").isin(UNIT_TYPES))
    rows = rows.select("ad_id", "operation_norm", "unit_type_norm", norm_key("city").alias("city_key"), "price", "area_m2")
    own = F.when((F.col("price") > 0) & (F.col("area_m2") > 0), F.col("price").cast("double") / F.col("area_m2"))
    peers = rows.withColumn("_own", own).where("_own IS NOT NULL")
    kind = ["operation_norm", "unit_type_norm"]
    joined = (rows.join(middle_prices(peers, [*kind, "city_key"], "_own", "city"), [*kind, "city_key"], "left")
              .join(middle_prices(peers, kind, "_own", "all"), kind, "left"))
    m2_price, basis, comps = chosen(own, ("city", "city"), ("all", "all"))
    return joined.select("ad_id", *kind, "city_key", "price", "area_m2", m2_price.alias("m2_price"),
                         F.when(F.col("area_m2") > 0, m2_price * F.col("area_m2")).alias("estimate"),
                         basis.alias("basis"), comps.alias("comps"))
