"""The one place that fixes the types of stored responses and of the listings table."""

from __future__ import annotations

from pyspark.sql import types as T

RESPONSE_KEY = ["run_id", "region", "items_offset"]
"""A page request: one crawl run asking one region for the page at one item offset."""

RESPONSES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("items_offset", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Texts and decimals are read as variants: a typed read would turn 5 into '5' and "40.1" into 40.1.
_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.VariantType()),
])

LISTING_OBJECT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("bathrooms", T.VariantType()),
    T.StructField("bathroom_label", T.VariantType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("beds", T.IntegerType()),
    T.StructField("lat", T.VariantType()),
    T.StructField("lng", T.VariantType()),
    T.StructField("localized_city", T.VariantType()),
    T.StructField("localized_neighborhood", T.VariantType()),
    T.StructField("public_address", T.VariantType()),
    T.StructField("guest_label", T.VariantType()),
    T.StructField("person_capacity", T.IntegerType()),
    T.StructField("preview_amenities", T.VariantType()),
    T.StructField("room_and_property_type", T.VariantType()),
    T.StructField("room_type_category", T.VariantType()),
    T.StructField("room_type", T.VariantType()),
    T.StructField("space_type", T.VariantType()),
    T.StructField("host_thumbnail_url", T.VariantType()),
    T.StructField("user", _USER),
])

_AMOUNT = T.StructType([T.StructField("amount", T.VariantType())])

PRICING_QUOTE = T.StructType([
    T.StructField("rate_type", T.VariantType()),
    T.StructField("weekly_price_factor", T.VariantType()),
    T.StructField("monthly_price_factor", T.VariantType()),
    T.StructField("rate", _AMOUNT),
    T.StructField("rate_with_service_fee", _AMOUNT),
])

ITEM = T.StructType([
    T.StructField("listing", LISTING_OBJECT),
    T.StructField("pricing_quote", PRICING_QUOTE),
])

SECTION = T.StructType([T.StructField("listings", T.ArrayType(ITEM))])

TAB = T.StructType([
    # A map, not a struct: the paging rule must tell an absent key from a null value.
    T.StructField("pagination_metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("sections", T.ArrayType(SECTION)),
])

BODY = T.StructType([T.StructField("explore_tabs", T.ArrayType(TAB))])
"""Search document as the portal sends it; unknown keys are ignored."""

LINEAGE = ["run_id", "region", "items_offset", "fetched_at", "tab_pos", "section_pos", "item_pos"]
ITEM_KEY = ["run_id", "region", "items_offset", "tab_pos", "section_pos", "item_pos"]

LISTING_FIELDS = [
    ("listing_id", T.LongType()),
    ("room_and_property_type", T.StringType()),
    ("room_type_category", T.StringType()),
    ("room_type", T.StringType()),
    ("space_type", T.StringType()),
    ("person_capacity", T.IntegerType()),
    ("guest_label", T.StringType()),
    ("preview_amenities", T.StringType()),
    ("bedrooms", T.IntegerType()),
    ("beds", T.IntegerType()),
    ("bathrooms", T.DecimalType(4, 1)),
    ("bathroom_label", T.StringType()),
    ("rate_type", T.StringType()),
    ("rate", T.DecimalType(12, 2)),
    ("rate_with_fee", T.DecimalType(12, 2)),
    ("weekly_factor", T.DecimalType(5, 4)),
    ("monthly_factor", T.DecimalType(5, 4)),
    ("lat", T.DecimalType(10, 7)),
    ("lng", T.DecimalType(10, 7)),
    ("neighborhood", T.StringType()),
    ("city", T.StringType()),
    ("public_address", T.StringType()),
    ("host_name", T.StringType()),
    ("host_id", T.LongType()),
    ("host_thumbnail_url", T.StringType()),
]
LISTING_COLUMNS = [name for name, _ in LISTING_FIELDS]
LISTINGS_TABLE_COLUMNS = LINEAGE + LISTING_COLUMNS
"""Column order of the typed listings table."""
