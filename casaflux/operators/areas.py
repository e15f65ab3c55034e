"""Market areas: squares of the map that are quartered until few enough listings lie in each."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from casaflux.functions.geo import haversine_m
from casaflux.functions.text import norm_key

FINEST_ZOOM = 20
"""Quarterings of the whole map down to the smallest square, about 38 m by 19 m at the equator."""


def market_areas(listings: DataFrame, capacity: int) -> DataFrame:
    """Each located listing with its area, the area's mean position and its number of listings.

    An area is the largest square with at most `capacity` listings, or a smallest square if even
    that holds more. Only counts per smallest square are compared across zooms, so the number of
    areas follows the listings without limit and no step compares listings with each other.
    """
    side = 1 << FINEST_ZOOM

    def square(degrees: str, span: int) -> F.Column:
        place = F.floor((F.col(degrees).cast("double") + span / 2) / span * side)
        return F.least(F.greatest(place, F.lit(0)), F.lit(side - 1)).cast("long")

    located = listings.where("lat IS NOT NULL AND lng IS NOT NULL").select(
        "listing_id", norm_key("city").alias("city_key"), "lat", "lng",
        square("lng", 360).alias("x"), square("lat", 180).alias("y"))
    cells = located.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("lat").cast("double")).alias("lats"),
                                          F.sum(F.col("lng").cast("double")).alias("lngs"))
    zooms = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(FINEST_ZOOM))).alias("zoom")).withColumn(
        "cluster_id", F.expr(f"(zoom * {side}L + shiftright(x, {FINEST_ZOOM} - zoom)) * {side}L"
                             f" + shiftright(y, {FINEST_ZOOM} - zoom)"))
    areas = (zooms.groupBy("cluster_id", "zoom")
             .agg(F.sum("n").alias("cluster_listings"), F.sum("lats").alias("lats"), F.sum("lngs").alias("lngs"))
             .where((F.col("cluster_listings") <= capacity) | (F.col("zoom") == FINEST_ZOOM))
             .select("cluster_id", "cluster_listings", (F.col("lats") / F.col("cluster_listings")).alias("center_lat"),
                     (F.col("lngs") / F.col("cluster_listings")).alias("center_lng")))
    # Ids grow with the zoom, so the smallest fitting id is the largest fitting square.
    area_of_cell = (zooms.select("x", "y", "cluster_id").join(areas, "cluster_id").groupBy("x", "y")
                    .agg(F.min(F.struct("cluster_id", "center_lat", "center_lng", "cluster_listings")).alias("area")))
    distance = haversine_m(F.col("lat"), F.col("lng"), F.col("center_lat"), F.col("center_lng"))
    return (located.join(area_of_cell, ["x", "y"]).select("listing_id", "city_key", "lat", "lng", "area.*")
            .select("listing_id", "city_key", "cluster_id", "center_lat", "center_lng", "cluster_listings",
                    distance.alias("distance_m")))
