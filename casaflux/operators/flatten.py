"""Flattening stored search responses into one typed row per listing item.

Scan, status filter, JSON parse, explode and projection form one narrow stage: no shuffle is
needed once each page key holds a single response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from casaflux.functions.vocab import EXACT_KEY_RULES, KEY_PATTERN_RULES
from casaflux.operators.responses import dedupe_responses, is_search_document, parse_document
from casaflux.schemas import ITEM_KEY, LISTING_COLUMNS, LISTING_FIELDS, LISTINGS_TABLE_COLUMNS, RESPONSE_KEY

PAGE_LINEAGE = RESPONSE_KEY + ["fetched_at"]


def value_of_kind(value: Column, kind: T.DataType) -> Column:
    """A JSON value as text or decimal, null when it was sent as another kind of value."""
    sent = F.schema_of_variant(value)
    fits = sent == "STRING" if isinstance(kind, T.StringType) else ~sent.isin("STRING", "BOOLEAN")
    return F.when(fits, F.try_variant_get(value, "$", kind.simpleString()))


def listing_fields(item: Column) -> list[Column]:
    """The typed listing columns of an item; values of the wrong kind become null."""
    kinds = dict(LISTING_FIELDS)
    return [(value_of_kind(value, kinds[name]) if isinstance(kinds[name], (T.StringType, T.DecimalType)) else value)
            .alias(name) for name, value in _listing_values(item).items()]


def _listing_values(item: Column) -> dict[str, Column]:
    listing, quote = item["listing"], item["pricing_quote"]
    elsewhere = {
        "listing_id": listing["id"],
        "rate_type": quote["rate_type"],
        "rate": quote["rate"]["amount"],
        "rate_with_fee": quote["rate_with_service_fee"]["amount"],
        "weekly_factor": quote["weekly_price_factor"],
        "monthly_factor": quote["monthly_price_factor"],
        "neighborhood": listing["localized_neighborhood"],
        "city": listing["localized_city"],
        "host_name": listing["user"]["first_name"],
        "host_id": listing["user"]["id"],
    }
    return {name: elsewhere[name] if name in elsewhere else listing[name] for name in LISTING_COLUMNS}


def explode_items(docs: DataFrame, tabs: Column, keep: list[str]) -> DataFrame:
    """One row per element of tabs[t].sections[s].listings[i], with the three positions."""
    by_tab = docs.select(*keep, F.posexplode(tabs).alias("tab_pos", "tab"))
    by_section = by_tab.select(*keep, "tab_pos",
                               F.posexplode(F.col("tab")["sections"]).alias("section_pos", "section"))
    return by_section.select(*keep, "tab_pos", "section_pos",
                             F.posexplode(F.col("section")["listings"]).alias("item_pos", "item"))


def valid_documents(pages: DataFrame) -> DataFrame:
    """200 pages whose body is a usable search document, with the parsed document."""
    parsed = (pages.filter(F.col("status") == 200)
              .select(*PAGE_LINEAGE, parse_document(F.col("body")).alias("doc")))
    return parsed.filter(is_search_document(F.col("doc")))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Typed listing rows of pages that hold one response per page key.

    The body is parsed once, straight into the first explode: a body that is not a usable
    document has no tabs and so yields no rows, and no filter needs the parsed value.
    """
    ok = pages.filter(F.col("status") == 200)
    tabs = parse_document(F.col("body"))["explore_tabs"]
    items = explode_items(ok, tabs, PAGE_LINEAGE)
    return items.select(*PAGE_LINEAGE, "tab_pos", "section_pos", "item_pos",
                        *listing_fields(F.col("item"))).select(*LISTINGS_TABLE_COLUMNS)


def unparsable_pages(pages: DataFrame) -> DataFrame:
    """200 pages whose body is not a usable search document."""
    parsed = pages.filter(F.col("status") == 200).select(
        *PAGE_LINEAGE, "body", parse_document(F.col("body")).alias("doc"))
    return (parsed.filter(~is_search_document(F.col("doc")))
            .select(*PAGE_LINEAGE, F.length("body").alias("body_chars")))


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Typed listing rows from raw stored responses: latest response per page key, then flatten."""
    return flatten_pages(dedupe_responses(responses))


# Listing objects as ordered key/value maps, for audits that need the keys as sent.
_RAW_BODY = T.StructType([T.StructField("explore_tabs", T.ArrayType(T.StructType([
    T.StructField("sections", T.ArrayType(T.StructType([
        T.StructField("listings", T.ArrayType(T.StructType([
            T.StructField("listing", T.MapType(T.StringType(), T.StringType())),
        ]))),
    ]))),
])))])


def listing_objects(pages: DataFrame) -> DataFrame:
    """Every item of the valid 200 pages with its listing object as an ordered map of texts."""
    ok = pages.filter(F.col("status") == 200)
    items = explode_items(ok, parse_document(F.col("body"), _RAW_BODY)["explore_tabs"], PAGE_LINEAGE)
    return items.select(*PAGE_LINEAGE, "tab_pos", "section_pos", "item_pos",
                        F.col("item")["listing"].alias("listing"))


def _rule_of(key: Column) -> Column:
    """First extraction rule a key matches, in rule order; null when none does."""
    expr = None
    for rule in KEY_PATTERN_RULES:
        test = (key == rule) if rule in EXACT_KEY_RULES else F.contains(key, F.lit(rule))
        expr = F.when(test, F.lit(rule)) if expr is None else expr.when(test, F.lit(rule))
    return expr


def extract_by_key_pattern(objects: DataFrame) -> DataFrame:
    """Fields of each listing object by key-matching rules that tolerate renamed keys.

    Each key, in document order, goes to the first rule it matches; when several keys reach the
    same rule, the last one supplies the value. All of it runs inside the row.
    """
    tagged = F.transform(F.map_entries(F.col("listing")),
                         lambda e: F.struct(_rule_of(e["key"]).alias("rule"),
                                            e["key"].alias("source_key"), e["value"].alias("value")))
    def last_hit(rule: str) -> Column:
        def matches(x: Column) -> Column:
            return x["rule"] == F.lit(rule)
        return F.try_element_at(F.filter(F.col("tagged"), matches), F.lit(-1))

    hits = F.array(*[F.struct(F.lit(rule).alias("field"), last_hit(rule).alias("hit")) for rule in KEY_PATTERN_RULES])
    found = (objects.filter(F.col("listing").isNotNull())
             .select(*ITEM_KEY, tagged.alias("tagged"))
             .select(*ITEM_KEY, F.explode(F.filter(hits, lambda h: h["hit"].isNotNull())).alias("h")))
    return found.select(*ITEM_KEY, F.col("h")["field"].alias("field"),
                        F.col("h")["hit"]["source_key"].alias("source_key"),
                        F.col("h")["hit"]["value"].alias("value"))


def listing_key_drift(objects: DataFrame, expected: list[str]) -> DataFrame:
    """Per run and key: items with a listing object, items holding the key, and items missing it."""
    present = objects.filter(F.col("listing").isNotNull())
    items = present.groupBy("run_id").agg(F.count(F.lit(1)).alias("items"))
    seen = (present.select("run_id", F.explode(F.array_distinct(F.map_keys("listing"))).alias("key_name"))
            .groupBy("run_id", "key_name").agg(F.count(F.lit(1)).alias("present")))
    wanted = items.select("run_id", F.explode(F.array(*[F.lit(k) for k in expected])).alias("key_name"))
    keys = seen.join(wanted, ["run_id", "key_name"], "full_outer")
    is_expected = F.col("key_name").isin(expected)
    present_n = F.coalesce(F.col("present"), F.lit(0)).cast("long")
    return (keys.join(items, "run_id").select(
        "run_id", "key_name", is_expected.alias("expected"), F.col("items").cast("long").alias("items"),
        present_n.alias("present"),
        F.when(is_expected, F.col("items") - present_n).otherwise(F.lit(0)).cast("long").alias("missing")))
