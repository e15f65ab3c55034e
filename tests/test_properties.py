"""Properties: scans and batches agree with brute force, whatever the partitioning."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from casaflux.operators import delivery
from casaflux.operators.scan import prefix_sum, running_max


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 10_000), st.integers(0, 9)),
                min_size=1, max_size=120, unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 5), st.sampled_from([7, 100, 100_000]))
def test_chunked_scans_match_brute_force(spark, rows, parts, span):
    df = spark.createDataFrame(rows, "g string, o long, w long").repartition(parts)
    got = prefix_sum(df, ["g"], "o", F.col("w"), out="s", span=span)
    got = running_max(got, ["g"], "o", F.col("w"), out="m", span=span, inclusive=False)
    result = {(r.g, r.o): (r.s, r.m) for r in got.collect()}
    for g in "abc":
        mine = sorted((o, w) for gg, o, w in rows if gg == g)
        total, best = 0, None
        for o, w in mine:
            assert result[(g, o)] == (total, best)
            total += w
            best = w if best is None else max(best, w)


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 330), min_size=1), st.integers(1, 6))
def test_batching_loses_and_repeats_nothing(spark, sizes, parts):
    rows = [("run", region, (i // 50) * 50, i % 50, i) for region, n in sizes.items() for i in range(n)]
    if not rows:
        return
    df = (spark.createDataFrame(rows, "run_id string, region string, items_offset int, item_pos int, listing_id long")
          .withColumn("tab_pos", F.lit(0)).withColumn("section_pos", F.lit(0)).repartition(parts))
    numbered = delivery.assign_batches(df).collect()
    for region, n in sizes.items():
        mine = sorted((r.batch_no, r.pos, r.listing_id) for r in numbered if r.region == region)
        assert [b * 100 + p for b, p, _ in mine] == list(range(n))
        assert [lid for _, _, lid in mine] == list(range(n))
