"""Approximate queries stay within their stated bounds; sketches are checked against brute force."""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import given, settings, strategies as st

from casaflux.operators import views
from casaflux.plans import guests, listings
from casaflux.sources.tables import read_table
from tests.oracle import duck


def test_distinct_estimates_within_two_percent(spark, sf01):
    got = {(r.run_id, r.city_key): (r.approx_hosts, r.approx_listings)
           for r in listings.distinct_hosts_approx(spark, sf01).collect()}
    want = duck(sf01).execute(listings.DISTINCT_HOSTS_EXACT_SQL).fetchall()
    assert len(got) == len(want)
    for run, city, hosts, lst in want:
        for est, exact in zip(got[(run, city)], (hosts, lst)):
            assert abs(est - exact) <= (1 if exact < 50 else 0.02 * exact)


def test_quantiles_within_rank_error(spark, sf01):
    rates = {}
    for city, rate in duck(sf01).execute(listings.CITY_RATES_SQL).fetchall():
        rates.setdefault(city, []).append(rate)
    for r in listings.city_rate_quantiles_approx(spark, sf01).collect():
        values = sorted(rates[r.city_key])
        n = len(values)
        assert r.n == n
        for pct, got in [(10, r.p10), (25, r.p25), (50, r.p50), (75, r.p75), (90, r.p90)]:
            target = math.ceil(pct / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, odd):
    got = {r.listing_id: r.views_estimate for r in guests.heavy_viewed_listings_approx(spark, odd).collect()}
    counts = read_table(spark, odd, "listing_views").groupBy("listing_id").count().collect()
    n = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * n:
            assert r.listing_id in got
        if r["count"] < 0.009 * n:
            assert r.listing_id not in got
    true = {r.listing_id: r["count"] for r in counts}
    assert all(abs(est - true[k]) <= 0.001 * n for k, est in got.items())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=400), st.integers(1, 8))
def test_misra_gries_never_overestimates(ids, capacity):
    summary = next(views._misra_gries(capacity)(iter([pd.DataFrame({"listing_id": ids[: len(ids) // 2]}),
                                                       pd.DataFrame({"listing_id": ids[len(ids) // 2:]})])))
    true = pd.Series(ids).value_counts()
    kept = summary[~summary["is_total"]]
    assert len(kept) <= capacity
    assert int(summary[summary["is_total"]]["n"].iloc[0]) == len(ids)
    for lid, est in zip(kept["listing_id"], kept["n"]):
        assert true[int(lid)] - len(ids) / (capacity + 1) <= est <= true[int(lid)]
    for lid, c in true.items():
        if c > len(ids) / (capacity + 1):
            assert lid in set(int(x) for x in kept["listing_id"])
