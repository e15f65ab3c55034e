"""Tourist licences: numbers that are missing or shared between hosts, and homes listed again under a new id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from casaflux.operators.common import mapped, run_order
from casaflux.operators.listings import run_observations


def with_licence_key(licences: DataFrame) -> DataFrame:
    """(listing_id, licence_key): the letters and digits of each licence number, null if it has no digit."""
    key = F.upper(F.regexp_replace("licence_no", "[^A-Za-z0-9]", ""))
    return licences.select("listing_id", F.when(key.rlike("[0-9]"), key).alias("licence_key"))


def flag_licence_misuse(latest: DataFrame, licences: DataFrame) -> DataFrame:
    """Each current listing's licence: ok, missing, shared with another host, or unread if its page never was.

    Hosts are counted per number first, so that a number on very many listings is one row in the join.
    """
    rows = latest.select("listing_id", "host_id").join(with_licence_key(licences).withColumn("read", F.lit(True)), "listing_id", "left")
    hosts = rows.where("licence_key IS NOT NULL").groupBy("licence_key").agg(F.count_distinct("host_id").alias("hosts"))
    flag = (F.when(F.col("read").isNull(), "unread").when(F.col("licence_key").isNull(), "missing")
            .when(F.col("hosts") >= 2, "shared").otherwise("ok"))
    return rows.join(hosts, "licence_key", "left").select(
        "listing_id", "host_id", "licence_key", F.coalesce("hosts", F.lit(0)).alias("hosts"), flag.alias("flag"))


def host_response_by_run(listings: DataFrame, licences: DataFrame) -> DataFrame:
    """Per run and host: listings removed since the run before, returned after a gap, and renewed under a new id.

    A renewed listing is new but has the licence number of one that its host removed in the same run.
    """
    seen = run_observations(listings, ["host_id"]).select("run_id", "listing_id", "host_id")
    runs = run_order(seen)
    order = Window.partitionBy("listing_id").orderBy("run")
    number = mapped({run: i for i, run in enumerate(runs)}, F.col("run_id"))
    rows = (seen.withColumn("run", number).withColumn("before", F.lag("run").over(order)).withColumn("after", F.lead("run").over(order))
            .join(with_licence_key(licences), "listing_id", "left").where("host_id IS NOT NULL"))
    gone = (F.col("run") < len(runs) - 1) & ((F.col("after") > F.col("run") + 1) | F.col("after").isNull())
    removed = rows.where(gone).select((F.col("run") + 1).alias("run"), "host_id", "licence_key")
    returned = rows.where("before < run - 1").select("run", "host_id")
    renewed = rows.where("before IS NULL AND run > 0").select("run", "host_id", "licence_key").join(
        removed.distinct(), ["run", "host_id", "licence_key"], "left_semi")
    kinds = {"removed": removed, "returned": returned, "renewed": renewed}
    marks = [found.select("run", "host_id", *(F.lit(int(kind == name)).alias(name) for name in kinds)) for kind, found in kinds.items()]
    counts = marks[0].unionByName(marks[1]).unionByName(marks[2]).groupBy("run", "host_id").agg(*(F.sum(name).alias(name) for name in kinds))
    return counts.select(mapped(dict(enumerate(runs)), F.col("run")).cast("string").alias("run_id"), "host_id", *kinds)
