"""Append-only versioned tables: each write adds version n+1; readers take the newest.

Nothing is ever overwritten or deleted, so a reader never sees a half-written table and an
interrupted write only leaves an unused folder behind (versions are committed by Spark's
output committer, which writes `_SUCCESS` last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under `path` whose write completed."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def write_new_version(df: DataFrame, path: str) -> int:
    """Write `df` as the next version of the table at `path` and return its number."""
    versions = committed_versions(df.sparkSession, path)
    number = (versions[-1] + 1) if versions else 1
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v={number:08d}")
    return number


def read_latest_version(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame | None:
    """The newest committed version of the table at `path`."""
    versions = committed_versions(spark, path)
    if not versions:
        if missing_ok:
            return None
        raise FileNotFoundError(path)
    return spark.read.parquet(f"{path.rstrip('/')}/v={versions[-1]:08d}")
