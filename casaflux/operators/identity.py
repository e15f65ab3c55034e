"""Advertiser identities: connected components of ads linked by phone key or by name and city.

Ads that share a phone key, or an advertiser name in the same city, belong to one group. A
group is treated as one hyper-edge: labels flow ad -> group -> ad as minima, so a group of any
size costs one row per member and no pairs are ever formed inside it. Pointer jumping (a label
takes its own label's label) shortens long chains, and each round is checkpointed to the shared
checkpoint folder so the lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from casaflux.functions.phone import contact_key
from casaflux.functions.text import norm_key
from casaflux.storage import checkpoint_root


def ad_groups(ads: DataFrame) -> DataFrame:
    """Distinct (ad_id, group) memberships from every capture of every ad."""
    by_phone = ads.select("ad_id", F.concat(F.lit("phone:"), contact_key("contact_phone")).alias("grp"))
    by_name = ads.select("ad_id", F.concat(F.lit("name:"), norm_key("advertiser_name"), F.lit("\u0001"),
                                           norm_key("city")).alias("grp"))
    return by_phone.unionByName(by_name).filter(F.col("grp").isNotNull()).distinct()


def connected_components(members: DataFrame, node: str = "ad_id", group: str = "grp") -> DataFrame:
    """(node, component) where component is the smallest node id connected to the node.

    Rounds go on until no label changes, so chains of any length are followed to their end.
    """
    checkpoint_root(members.sparkSession)
    members = members.select(F.col(node).alias("n"), F.col(group).alias("g")).checkpoint()
    labels = members.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    changed = 1
    while changed:
        group_min = (members.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl")))
        via_groups = members.join(group_min, "g").groupBy("n").agg(F.min("gl").alias("vl"))
        step = (labels.join(via_groups, "n", "left")
                .select("n", F.least("label", F.coalesce("vl", "label")).alias("label")))
        parent = step.select(F.col("n").alias("label"), F.col("label").alias("pl"))
        jumped = (step.join(parent, "label", "left")
                  .select("n", F.least("label", F.coalesce("pl", "label")).alias("label"))).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "n")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def advertiser_identity_graph(ads: DataFrame) -> DataFrame:
    """One row per ad: its identity (smallest ad_id of its component) and the identity's size."""
    comps = connected_components(ad_groups(ads))
    all_ads = ads.select("ad_id").distinct()
    full = (all_ads.join(comps, "ad_id", "left")
            .select("ad_id", F.coalesce("component", "ad_id").alias("identity_id")))
    sizes = full.groupBy("identity_id").agg(F.count(F.lit(1)).alias("size"))
    return full.join(sizes, "identity_id").select("ad_id", "identity_id", "size")
