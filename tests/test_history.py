"""Merges and histories are idempotent; key-pattern extraction agrees with typed extraction."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from casaflux.operators import listings as lst
from casaflux.operators.flatten import extract_by_key_pattern, listing_objects
from casaflux.operators.responses import dedupe_responses
from casaflux.plans.crawl import flattened, responses
from tests.oracle import assert_same_rows, rows_of_spark


def test_merging_runs_in_any_grouping_gives_one_table(spark, odd):
    flat = flattened(spark, odd).cache()
    runs = sorted(r[0] for r in flat.select("run_id").distinct().collect())
    one_by_one = None
    for run in runs:
        one_by_one = lst.merge_current_listings(one_by_one, flat.filter(F.col("run_id") == run)).cache()
    twice = lst.merge_current_listings(one_by_one, flat.filter(F.col("run_id") == runs[-1]))
    all_at_once = lst.merge_current_listings(None, flat)
    reversed_order = None
    for run in reversed(runs):
        reversed_order = lst.merge_current_listings(reversed_order, flat.filter(F.col("run_id") == run)).cache()
    want = rows_of_spark(lst.current_listings_view(all_at_once))
    for table in (one_by_one, twice, reversed_order):
        assert_same_rows(rows_of_spark(lst.current_listings_view(table)), want)


def test_history_is_the_same_when_recomputed(spark, odd):
    flat = flattened(spark, odd)
    first = rows_of_spark(lst.listing_history_scd2(flat))
    again = rows_of_spark(lst.listing_history_scd2(flat.unionByName(flat)))
    assert_same_rows(again, first)


def test_key_patterns_agree_with_typed_fields(spark, odd):
    typed = flattened(spark, odd)
    found = extract_by_key_pattern(listing_objects(dedupe_responses(responses(spark, odd))))
    same_key = found.filter(F.col("field") == F.col("source_key"))
    key = ["run_id", "region", "items_offset", "tab_pos", "section_pos", "item_pos"]
    checks = {"id": "listing_id", "bedrooms": "bedrooms", "lat": "lat", "lng": "lng", "room_type": "room_type",
              "localized_city": "city", "bathrooms": "bathrooms"}
    pairs = same_key.join(typed, key).select("field", "value", *set(checks.values())).collect()
    assert pairs
    for r in pairs:
        want = r[checks[r.field]] if r.field in checks else None
        if r.field not in checks or want is None:
            continue
        if isinstance(want, (int, Decimal)):
            assert Decimal(r.value) == Decimal(want), (r.field, r.value, want)
        else:
            assert r.value == want
