"""Hand-written cases for the crawler's rules and quirks, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from casaflux.functions.phone import contact_key
from casaflux.functions.text import comma_decimal_text, plain_decimal_text, region_query
from casaflux.operators import delivery, health, paging, responses
from casaflux.operators.ads import normalize_street_type
from casaflux.operators.flatten import extract_by_key_pattern, flatten_responses, listing_objects
from casaflux.operators.pages import html_first_text


def _one(spark, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl)


def test_region_query_encoding(spark):
    cases = {"Chamberí Madrid": "Chamberi%2C%20Madrid", "A Coruña": "A%2C%20Coru%C3%B1a", "Ávila": "Ávila",
             "Güímar": "Güimar", "Santa Cruña": "Santa%2C%20Cru%C3%B1a", "Aldarán Sur": "Aldaran%2C%20Sur",
             "Ávalos": "Ávalos", "": "", "a  b": "a%2C%20%2C%20b", "a b": "a%2C%20b", "Ñu": "Ñu"}
    df = spark.createDataFrame(list(cases.items()), "v string, want string")
    got = df.select("want", region_query("v").alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_decimal_texts(spark):
    df = spark.createDataFrame([(Decimal("40.4168000"),), (Decimal("-3.7038000"),), (Decimal("0.0005000"),),
                                (Decimal("2.0000000"),), (Decimal("-0.0005000"),), (None,)], "d decimal(10,7)")
    got = [r[0] for r in df.select(comma_decimal_text("d")).collect()]
    assert got == ["40,4168", "-3,7038", "0,0005", "2", "-0,0005", None]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        small = spark.createDataFrame([(Decimal("0.0000005"),), (Decimal("0"),), (Decimal("-10"),)], "d decimal(10,7)")
        assert [r[0] for r in small.select(comma_decimal_text("d")).collect()] == ["0,0000005", "0", "-10"]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert _one(spark, Decimal("2.50"), "v decimal(12,2)").select(plain_decimal_text("v")).first()[0] == "2.5"


def test_contact_keys_agree_across_formats(spark):
    # Phone numbers made up for the test.
    phones = ["+34 612 345 678", "0034612345678", "Tel. 612.345.678", "612-345-67", None]
    df = spark.createDataFrame([(p,) for p in phones], "p string")
    keys = [r[0] for r in df.select(contact_key("p")).collect()]
    assert keys[0] == keys[1] == keys[2] and len(keys[0]) == 64
    assert keys[3] is None and keys[4] is None


def test_street_types(spark):
    rows = [(1, dt.datetime(2026, 9, 1), a) for a in ["Avda. Mayor", "C/Mayor", "Ronda Sur", "  pza. Sol", None,
                                                      "VÍA Augusta", "av/ Diagonal", "c Sol"]]
    df = spark.createDataFrame(rows, "ad_id long, captured_at timestamp, address string")
    got = [r.street_type for r in normalize_street_type(df).collect()]
    assert got == ["AVENIDA", "CALLE", None, "PLAZA", None, "VÍA", "AVENIDA", "CALLE"]


def test_status_classes(spark):
    df = spark.createDataFrame([("r", "x", i * 50, dt.datetime(2026, 9, 1), s, None)
                                for i, s in enumerate([200, 204, 404, 503, None])],
                               "run_id string, region string, items_offset int, fetched_at timestamp, status int, body string")
    got = [(r.outcome, r.listed_error) for r in responses.classify_status(df).orderBy("items_offset").collect()]
    assert got == [("ok", False), ("empty", False), ("failed", False), ("failed", True), ("failed", False)]


def _pages(spark, bodies, statuses=None):
    statuses = statuses or [200] * len(bodies)
    rows = [("r", "x", i * 50, dt.datetime(2026, 9, 1, 0, i), s, b) for i, (b, s) in enumerate(zip(bodies, statuses))]
    return spark.createDataFrame(rows, "run_id string, region string, items_offset int, fetched_at timestamp, "
                                       "status int, body string")


def test_paging_flag_rules(spark):
    bodies = ['{"explore_tabs":[{"pagination_metadata":{"has_next_page":false}},{"pagination_metadata":{"has_next_page":true}}]}',
              '{"explore_tabs":[{"pagination_metadata":{"has_next_page":null}}]}',
              '{"explore_tabs":[{"pagination_metadata":{}}]}',
              '{"explore_tabs":[{"pagination_metadata":{"has_next_page":true}},{"pagination_metadata":{}}]}']
    got = [r.has_next_page for r in responses.page_has_next(_pages(spark, bodies)).orderBy("items_offset").collect()]
    assert got == [True, False, True, True]


def test_bad_bodies_are_flagged_not_fatal(spark):
    bodies = ["<html>captcha</html>", "", '{"explore_tabs":[{"sections":[{"listings":[{"listing":{"id":1}}]}', "[1,2]",
              '{"foo":1}', '{"explore_tabs":[]} trailing', '{"explore_tabs":[{"sections":[{"x":1},{"listings":[{"listing":null,"pricing_quote":null}]}]}]}']
    parsed = responses.parse_response_bodies(_pages(spark, bodies)).orderBy("items_offset").collect()
    assert [r.valid for r in parsed] == [False, False, False, False, False, False, True]
    assert (parsed[-1].n_tabs, parsed[-1].n_sections, parsed[-1].n_items) == (1, 2, 1)
    flat = flatten_responses(_pages(spark, bodies)).collect()
    assert len(flat) == 1 and flat[0].listing_id is None and flat[0].host_id is None
    bad, good = responses.split_quarantine(_pages(spark, bodies))
    reasons = [r.reason for r in bad.orderBy("items_offset").collect()]
    assert reasons == ["not_json", "blank_body", "not_json", "no_tabs", "no_tabs", "not_json"]
    assert good.count() == 1


def test_only_one_whole_object_is_a_document(spark):
    whole = '{"explore_tabs":[{"sections":[{"listings":[{"listing":{"id":1}}]}]}]}'
    bodies = [whole, whole + " ", whole + "}", whole + whole, whole + "," + whole, "[" + whole + "]", whole + "]"]
    valid = [r.valid for r in responses.parse_response_bodies(_pages(spark, bodies)).orderBy("items_offset").collect()]
    assert valid == [True, True, False, False, False, False, False]
    assert flatten_responses(_pages(spark, bodies)).count() == 2
    bad, _ = responses.split_quarantine(_pages(spark, bodies))
    assert [r.reason for r in bad.orderBy("items_offset").collect()] == ["not_json"] * 3 + ["no_tabs", "not_json"]


def test_values_of_the_wrong_kind_are_null(spark):
    body = ('{"explore_tabs":[{"sections":[{"listings":[{"listing":{"id":"1","room_type":5,"space_type":{"a":1},'
            '"city":true,"lat":"40.1","lng":-3.7038,"beds":"2","bedrooms":3,"room_type_category":"flat","user":7},'
            '"pricing_quote":{"rate":{"amount":"12"},"rate_with_service_fee":{"amount":13},"weekly_price_factor":true}},'
            '{"listing":{"id":2,"room_type":null,"lat":4.01e1}}]}]}]}')
    one, two = flatten_responses(_pages(spark, [body])).orderBy("item_pos").collect()
    assert (one.room_type, one.space_type, one.lat, one.rate, one.weekly_factor, one.host_id, one.beds, one.listing_id) == (None,) * 8
    assert (one.lng, one.bedrooms, one.room_type_category, one.rate_with_fee) == (Decimal("-3.7038"), 3, "flat", 13)
    assert (two.listing_id, two.room_type, two.lat) == (2, None, Decimal("40.1"))


def test_key_pattern_collisions(spark):
    body = ('{"explore_tabs":[{"sections":[{"listings":[{"listing":{"room_type":"Private","id":7,"lat":40.4,'
            '"cancellation_policy":"strict","room_type_category":"private_room","user_id":3}}]}]}]}')
    pages = responses.dedupe_responses(_pages(spark, [body]))
    got = {r.field: (r.source_key, r.value) for r in extract_by_key_pattern(listing_objects(pages)).collect()}
    assert got["lat"] == ("cancellation_policy", "strict")
    assert got["room_type"] == ("room_type", "Private") and got["room_type_category"][1] == "private_room"
    assert got["id"] == ("id", "7") and "user_id" not in {k for k, _ in got.values()}
    typed = flatten_responses(_pages(spark, [body])).first()
    assert typed.lat == Decimal("40.4000000") and typed.listing_id == 7


def test_expected_pages_offsets(spark):
    df = spark.createDataFrame([("a", 0), ("b", 50), ("c", 51), ("d", None)], "region string, reported_total int")
    got = {}
    for r in paging.expected_pages(df).collect():
        got.setdefault(r.region, []).append(r.items_offset)
    assert {k: sorted(v) for k, v in got.items()} == {"a": [0], "b": [0], "c": [0, 50], "d": [0]}


def test_failure_streak_gives_up_at_twelfth_page(spark):
    statuses = [500] * 5 + [204] + [503] * 6 + [200]
    flags = paging.page_flags(_pages(spark, [None] * len(statuses), statuses))
    rows = paging.failure_streaks(flags).orderBy("items_offset").collect()
    assert [r.streak for r in rows] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4, 5, 6, 0]
    assert [r.abandoned for r in rows] == [False] * 11 + [True, True]


def test_truncate_at_first_page_without_next(spark):
    tabs = '{"explore_tabs":[{"pagination_metadata":{"has_next_page":%s}}]}'
    pages = _pages(spark, [tabs % "true", tabs % "false", tabs % "true"])
    kept = paging.truncate_at_last_page(paging.page_flags(pages)).collect()
    assert sorted(r.items_offset for r in kept) == [0, 50]


def test_tiers(spark):
    df = spark.createDataFrame([(0.0,), (0.01,), (0.04,), (None,), (0.0399,)], "r double")
    assert [r[0] for r in df.select(health.tier_of(F.col("r"))).collect()] == [1, 2, 3, None, 2]


def _listing_rows(spark, n_by_region):
    rows = []
    for region, n in n_by_region.items():
        for i in range(n):
            rows.append(("run", region, (i // 50) * 50, i % 50, i))
    return spark.createDataFrame(rows, "run_id string, region string, items_offset int, item_pos int, listing_id long") \
        .withColumn("tab_pos", F.lit(0)).withColumn("section_pos", F.lit(0))


def test_batches_lose_nothing(spark):
    rows = _listing_rows(spark, {"a": 99, "b": 100, "c": 101, "d": 200})
    batches = delivery.pack_json_batches(delivery.assign_batches(rows), ["listing_id"]).collect()
    sizes = {}
    for b in batches:
        sizes.setdefault(b.region, []).append((b.batch_no, b.n))
    assert {k: sorted(v) for k, v in sizes.items()} == {
        "a": [(0, 99)], "b": [(0, 100)], "c": [(0, 100), (1, 1)], "d": [(0, 100), (1, 100)]}


def test_first_heading_in_article(spark):
    pages = spark.createDataFrame([
        (1, "<h1>out</h1><article><p>x</p><H1 class='a'> Hi <b>there</b> &amp; </H1></article>"),
        (2, "<article><article><p>a</p></article><h1>Outer</h1></article>"),
        (3, "<article>none</article><h1>outside</h1>"), (4, None), (5, ""),
        (6, "<article-card><h1>no</h1></article-card><article><h1-x>no</h1-x><!-- <h1>no</h1> --><h1>yes</h1></article>"),
        (7, "<article><h1>a<article>b</article>c</h1></article>"), (8, "<!-- <article> --><h1>no</h1>")],
        "page_id long, html string")
    got = [(r.text, r.found) for r in html_first_text(pages).orderBy("page_id").collect()]
    assert got == [("Hi there &amp;", True), ("Outer", True), (None, False), (None, False), (None, False),
                   ("yes", True), ("abc", True), (None, False)]


def test_recrawl_plan_reasons(spark):
    ok = '{"explore_tabs":[{"pagination_metadata":{"has_next_page":true},"sections":[]}]}'
    pages = _pages(spark, [ok, None, "<html>", None], [200, 503, 200, 204])
    regions = spark.createDataFrame([("x", 251)], "region string, reported_total int")
    got = {r.items_offset: r.reason for r in paging.region_recrawl_plan(paging.page_flags(pages), regions, ["r"]).collect()}
    assert got == {50: "failed", 100: "unparsable", 150: "empty", 200: "missing", 250: "missing"}
    stop = '{"explore_tabs":[{"pagination_metadata":{"has_next_page":false}}]}'
    stopped = _pages(spark, [ok, stop], [200, 200])
    assert paging.region_recrawl_plan(paging.page_flags(stopped), regions, ["r"]).count() == 0


def test_run_stamp(spark):
    from casaflux.functions.timefmt import run_stamp
    df = spark.createDataFrame([(dt.datetime(2026, 9, 3, 1, 30, 12, 999999),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        assert df.select(run_stamp("t")).first()[0] == "2026-09-03_01-30-12"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_headings_in_scripts_are_text(spark):
    pages = spark.createDataFrame([
        (1, "<article><script>var t = '<h1>no</h1>';</script><h1>Yes</h1></article>"),
        (2, "<article><STYLE>h1 { } <h1>no</h1></STYLE ></article><h1>out</h1>"),
        (3, "<script>'<article>'</script><h1>no</h1>"), (4, "<article><scripted><h1>kept</h1></scripted></article>")], "page_id long, html string")
    assert [r.text for r in html_first_text(pages).orderBy("page_id").collect()] == ["Yes", None, None, "kept"]
