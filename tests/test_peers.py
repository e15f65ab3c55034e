"""Valuations by other ads' medians, and screens, against hand-worked and brute-force cases. All ads and hosts are made up."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from casaflux.operators import licences, market, peers, reviews
from casaflux.operators.scan import numbered

GOODS = "ad_id long, category string, brand string, model string, year_made int, price double, posted_at timestamp"
DAY = dt.datetime(2026, 9, 5)


def test_used_goods_match_a_search_of_all_peers(spark):
    rng = random.Random(2)
    rows = [(i, "cars", rng.choice(["Seat", " SEAT "]), rng.choice(["Ibiza", "leon"]), rng.choice([None, *range(2012, 2022)]),
             rng.choice([None, 100.0, 100.0, 200.0, 300.0, 450.0]), DAY) for i in range(140)]
    rows += [(900 + i, "bikes", "b", "m", 2020, price, DAY) for i, price in enumerate([5.0, 1.0, 4.0, 2.0, 3.0, None])]
    found = {row.ad_id: row for row in peers.value_used_goods(spark.createDataFrame(rows, GOODS)).collect()}
    assert len(found) == len(rows)
    for ad_id, category, _, model, year, _, _ in rows:
        others = [(abs(r[4] - year), r[5]) for r in rows if year and r[4] and r[5] is not None and r[0] != ad_id
                  and (r[1], r[3].lower()) == (category, model.lower())]
        same, near = [p for gap, p in others if gap == 0], [p for gap, p in others if gap <= 1]
        used = same if len(same) >= 5 else near
        row = found[ad_id]
        assert (row.comps, row.estimate) == (len(used), median(used) if used else None), row
        assert row.basis == ("age" if len(same) >= 5 else "near_age" if near else "none")
    # The ad without a price has five peers of its age; the others have four.
    assert found[905].basis == "age" and found[905].estimate == 3 and found[900].basis == "near_age" and found[900].estimate == 2.5


def test_property_values_leave_the_own_price_out(spark):
    rows = [(i, "buy", "FLAT", "Sol", price, 10) for i, price in enumerate([100.0, 200.0, 300.0, 400.0, 500.0, 600.0])]
    rows += [(10, "BUY", "flat ", "Luna", 9000.0, 10), (11, "BUY", "FLAT", "Luna", None, 20), (12, "BUY", "FLAT", "Luna", 700.0, None),
             (13, "RENT", "FLAT", "Sol", 50.0, 10), (14, "LEND", "FLAT", "Sol", 50.0, 10)]
    ads = spark.createDataFrame(rows, "ad_id long, operation string, unit_type string, city string, price double, area_m2 int")
    found = {row.ad_id: (row.m2_price, row.estimate, row.basis, row.comps) for row in peers.value_property_ads(ads).collect()}
    assert found[0] == (40, 400, "city", 5) and found[5] == (30, 300, "city", 5)
    assert found[10] == (35, 350, "all", 6) and found[11] == (40, 800, "all", 7) and found[12] == (40, None, "all", 7)
    assert found[13] == (None, None, "none", 0) and 14 not in found


def test_numbering_spreads_one_group_over_tasks(spark):
    rows = spark.range(4000).select(F.lit("all").alias("g"), (F.col("id") * 7 % 4001).alias("v"))
    ranked = numbered(rows, ["g"], ["v"])
    order = [row._at for row in ranked.orderBy("v").collect()]
    assert order == list(range(4000)) and ranked.select("_n").distinct().collect() == [(4000,)]


def test_complaint_terms(spark):
    rows = [(1, "es", 1, "Ruido ruido RUIDO"), (2, "es", 5, "ruido y calma"), (3, "es", 5, "calma"), (4, "es", 4, None), (4, "es", 4, None),
            (5, "en", 5, "quiet"), (6, "es", None, "calma")]
    found = {(r.lang, r.term): (r.reviews, r.low_reviews, r.lift) for r in reviews.complaint_terms(
        spark.createDataFrame(rows, "review_id long, lang string, rating int, review_text string")).collect()}
    assert found == {("es", "ruido"): (2, 1, 2.0), ("es", "calma"): (2, 0, 0.0), ("en", "quiet"): (1, 0, None)}


def test_licence_flags(spark):
    latest = spark.createDataFrame([(1, 7), (2, 8), (3, 7), (4, 7), (5, 9), (6, None)], "listing_id long, host_id long")
    numbers = spark.createDataFrame([(1, "vut/00/17"), (2, " VUT 00 17"), (3, "A-1"), (4, "a1"), (5, "EXENTO")], "listing_id long, licence_no string")
    found = {r.listing_id: (r.licence_key, r.hosts, r.flag) for r in licences.flag_licence_misuse(latest, numbers).collect()}
    assert found == {1: ("VUT0017", 2, "shared"), 2: ("VUT0017", 2, "shared"), 3: ("A1", 1, "ok"), 4: ("A1", 1, "ok"),
                     5: (None, 0, "missing"), 6: (None, 0, "unread")}


def test_hosts_that_cycle_listings(spark):
    # Listing 1 pauses in run b; listing 2 leaves after a and comes back as 3 with its licence; 4 is simply new.
    seen = [("a", 1), ("c", 1), ("a", 2), ("b", 3), ("c", 3), ("b", 4), ("c", 4)]
    rows = spark.createDataFrame([(run, listing, 5, DAY, "r", 0, 0, 0, 0) for run, listing in seen],
                                 "run_id string, listing_id long, host_id long, fetched_at timestamp, region string, items_offset int, "
                                 "tab_pos int, section_pos int, item_pos int")
    numbers = spark.createDataFrame([(2, "L 9"), (3, "l-9"), (4, "L 8"), (1, "L 7")], "listing_id long, licence_no string")
    assert sorted(map(tuple, licences.host_response_by_run(rows, numbers).collect())) == [("b", 5, 2, 0, 1), ("c", 5, 0, 1, 0)]


def test_price_elasticity(spark):
    latest = spark.createDataFrame([(1, "Sol", "room", 10.0), (2, " sol", "room", 100.0), (3, "Sol", "home", 50.0)],
                                   "listing_id long, city string, room_type_category string, rate double")
    views = spark.createDataFrame([(1,)] * 99 + [(2,)] * 9, "listing_id long")
    found = {r.room_type_category: r for r in market.listing_price_elasticity(latest, views).collect()}
    assert found["room"].elasticity == pytest.approx(-1) and found["room"].correlation == pytest.approx(-1) and found["room"].views == 108
    assert found["home"].elasticity is None and found["home"].correlation is None
