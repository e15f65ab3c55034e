"""Plan checks: scans read only the needed columns, top-k is limited early, no Python UDFs."""

from __future__ import annotations

from casaflux.operators.responses import dedupe_responses
from casaflux.plans import classifieds, crawl, feed, listings


def test_market_summary_reads_only_its_columns(spark, odd):
    spark.catalog.clearCache()
    plan = listings.market_summary(spark, odd)._jdf.queryExecution().sparkPlan().toString()
    assert "preview_amenities" not in plan and "host_thumbnail_url" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, odd):
    plan = listings.top_viewed_listings(spark, odd)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_python_udfs(spark, odd):
    for job in (listings.market_summary, listings.value_by_comparables, feed.failure_streaks,
                classifieds.advertiser_identity_graph, classifieds.find_prospects):
        plan = job(spark, odd)._jdf.queryExecution().sparkPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__


def test_bodies_of_single_pages_stay_where_they_are_read(spark, odd):
    union = dedupe_responses(crawl.responses(spark, odd))._jdf.queryExecution().sparkPlan()
    once, again = (union.children().apply(i).toString() for i in range(2))
    assert "Window" in again and "BroadcastHashJoin" in once
    assert not any(step in once for step in ("Window", "Sort", "Aggregate"))


def test_leads_leave_ad_documents_behind(spark, odd):
    for job in (classifieds.match_subscriber_assets, classifieds.retention_leads, classifieds.find_prospects):
        assert "ad_doc" not in job(spark, odd)._jdf.queryExecution().sparkPlan().toString(), job.__name__
