"""Presentation of listing rows as the flat text export shows them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from casaflux.functions.text import comma_decimal_text, plain_decimal_text
from casaflux.functions.timefmt import utc_text
from casaflux.functions.vocab import EXPORT_COLUMNS
from casaflux.schemas import ITEM_KEY

PHOTO_MEDIUM, PHOTO_LARGE = "profile_x_medium", "profile_x_large"


def listing_url(base_url: str, listing_id: Column) -> Column:
    """Public page address of a listing; null without an id."""
    return F.when(listing_id.isNotNull(), F.concat(F.lit(base_url.rstrip("/") + "/rooms/"),
                                                   listing_id.cast("string"), F.lit("?")))


def large_photo_url(thumbnail: Column) -> Column:
    """The host photo address in its large size."""
    return F.replace(thumbnail, F.lit(PHOTO_MEDIUM), F.lit(PHOTO_LARGE))


def format_coordinates(listings: DataFrame) -> DataFrame:
    """Latitude and longitude as plain text with a decimal comma."""
    return listings.select(*ITEM_KEY, comma_decimal_text("lat").alias("lat_text"),
                           comma_decimal_text("lng").alias("lng_text"))


def listing_urls(listings: DataFrame, base_url: str) -> DataFrame:
    """Each row's public listing address and large host photo address."""
    return listings.select(*ITEM_KEY, listing_url(base_url, F.col("listing_id")).alias("url"),
                           large_photo_url(F.col("host_thumbnail_url")).alias("host_photo_url"))


def format_capture_time(listings: DataFrame) -> DataFrame:
    """Each row's capture time as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    return listings.select(*ITEM_KEY, utc_text("fetched_at").alias("captured_at"))


_DECIMALS = {"bathrooms", "rate", "rate_with_fee", "weekly_factor", "monthly_factor"}
_COORDINATES = {"lat", "lng"}


def export_rows(listings: DataFrame, source: str, base_url: str, keep: list[str] | None = None) -> DataFrame:
    """The 27 text columns of the export, in order; missing values become empty text."""
    def text(name: str) -> Column:
        if name == "source":
            value = F.lit(source)
        elif name == "url":
            value = listing_url(base_url, F.col("listing_id"))
        elif name == "host_photo_url":
            value = large_photo_url(F.col("host_thumbnail_url"))
        elif name in _COORDINATES:
            value = comma_decimal_text(name)
        elif name in _DECIMALS:
            value = plain_decimal_text(name)
        else:
            value = F.col(name).cast("string")
        return F.coalesce(value, F.lit("")).alias(name)
    return listings.select(*(keep or []), *[text(c) for c in EXPORT_COLUMNS])
