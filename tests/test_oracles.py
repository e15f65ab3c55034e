"""Every job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_same

MODULES = ["crawl", "feed", "listings", "classifieds", "guests", "outputs", "streams", "values"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module("casaflux.plans." + m)
        for name in sorted(dir(mod)):
            fn, sql = getattr(mod, name), getattr(mod, name.upper() + "_SQL", None)
            if callable(fn) and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=name))
    return out


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 60


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_duckdb_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c.id in {
    "flatten_responses", "latest_listings", "market_summary", "failure_streaks", "region_coverage",
    "advertiser_identity_graph", "summarize_reviews", "view_sessions", "replay_dead_letters"}])
def test_matches_duckdb_at_sf001(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_first_heading_on_single_article_pages(spark, odd):
    from casaflux.plans import feed
    assert_same(feed.html_first_text(spark, odd), odd, feed.HTML_FIRST_TEXT_SINGLE_ARTICLE_SQL)
