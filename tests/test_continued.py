"""Jobs that keep a target folder: a later call, after new data or a stop, gives the result over everything."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from casaflux.plans import listings, outputs, streams
from casaflux.sources.tables import read_responses, read_table, table_path
from tests.oracle import assert_same_rows, rows_of_spark


@pytest.fixture()
def growing(spark, odd):
    """A folder of tables of which the first half has arrived, and a function that lets the rest arrive."""
    folder = tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
    runs = sorted(r[0] for r in read_responses(spark, table_path(odd, "responses")).select("run_id").distinct().collect())
    early = F.col("run_id").isin(runs[:2]) | (F.col("run_id") == runs[2]) & (F.col("items_offset") == 0)
    rows = read_responses(spark, table_path(odd, "responses"))
    views = read_table(spark, odd, "listing_views")
    middle = views.agg(F.median("view_id")).first()[0]

    def arrive(first: bool) -> None:
        rows.where(early if first else ~early).write.mode("append").parquet(f"{folder}/responses.parquet")
        views.where(F.col("view_id") < middle if first else F.col("view_id") >= middle).write.mode("append").parquet(f"{folder}/listing_views.parquet")

    arrive(True)
    return folder, lambda: arrive(False)


JOBS = [listings.upsert_current_listings, listings.listing_history_scd2, outputs.export_listings_csv, streams.stream_flatten_responses,
        streams.stream_region_progress, streams.stream_failure_rate, streams.stream_view_counts]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_second_call_adds_what_arrived(spark, growing, odd, job):
    tables, arrive = growing
    target = tempfile.mkdtemp(prefix="run-target-", dir="/tmp") + "/kept"
    first = rows_of_spark(job(spark, tables, target=target))
    assert rows_of_spark(job(spark, tables, target=target)) == first
    arrive()
    again = rows_of_spark(job(spark, tables, target=target))
    assert len(again) > len(first)
    assert_same_rows(again, rows_of_spark(job(spark, odd)))


@pytest.mark.parametrize("job", JOBS[:3], ids=lambda job: job.__name__)
def test_call_after_a_stop_before_the_ledger(spark, odd, job):
    target = tempfile.mkdtemp(prefix="run-target-", dir="/tmp") + "/kept"
    want = rows_of_spark(job(spark, odd, target=target))
    # As if the first call had been stopped after its output and before its ledger entry.
    os.rename(f"{target}/ledger", f"{target}/lost")
    assert_same_rows(rows_of_spark(job(spark, odd, target=target)), want)
