"""Which crawl runs a job has already put into a folder that it keeps from call to call.

The ledger is written after the output it speaks of. A job that was stopped in between finds the
run missing from it and does that run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from casaflux.sinks.versioned import read_latest_version, write_new_version

SCHEMA = "run_id string, n long, digest decimal(38,0)"


def run_digests(rows: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """For each run, its number of rows and a checksum of the given columns. One small row per run is collected."""
    value = F.xxhash64(*columns).cast("decimal(38,0)")
    found = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("digest")).collect()
    return {row.run_id: (row.n, row.digest) for row in found}


def pending_runs(rows: DataFrame, columns: Sequence[str], ledger: str) -> tuple[list[str], dict[str, tuple]]:
    """The runs whose rows aren't recorded in `ledger` as they are now, in order, and all runs' digests."""
    current = run_digests(rows, columns)
    known = read_latest_version(rows.sparkSession, ledger, missing_ok=True)
    done = {row.run_id: (row.n, row.digest) for row in known.collect()} if known else {}
    return sorted(run for run, digest in current.items() if done.get(run) != digest), done | current


def record_runs(spark, digests: dict[str, tuple], ledger: str) -> None:
    """Write down that the output now holds these runs."""
    write_new_version(spark.createDataFrame([(run, *digest) for run, digest in digests.items()], SCHEMA), ledger)
