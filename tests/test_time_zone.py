"""Results that involve calendar time do not depend on the session time zone."""

from __future__ import annotations

from casaflux.functions.timefmt import utc_text
from casaflux.plans import classifieds, outputs
from tests.oracle import assert_same


def test_capture_time_and_calendar_fields_in_utc(spark, odd):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same(outputs.format_capture_time(spark, odd), odd, outputs.FORMAT_CAPTURE_TIME_SQL)
        assert_same(classifieds.used_goods_supply(spark, odd), odd, classifieds.USED_GOODS_SUPPLY_SQL)
        assert_same(classifieds.depreciation_curve(spark, odd), odd, classifieds.DEPRECIATION_CURVE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_capture_time_when_clocks_go_back(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        instants = spark.sql("SELECT timestamp_seconds(s) AS t FROM VALUES (1792888200), (1792891800) AS v(s)")
        assert [r[0] for r in instants.select(utc_text("t")).collect()] == ["2026-10-25 00:30:00", "2026-10-25 01:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
