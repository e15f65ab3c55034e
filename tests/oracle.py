"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v))
    return v


def _hard(v):
    """Sort key part that ignores float noise."""
    if isinstance(v, float):
        return ("f",)
    return (v is None, repr(v))


def _soft(v):
    if isinstance(v, float):
        return 0.0 if math.isnan(v) else v
    return 0.0


def _sorted(rows):
    return sorted(rows, key=lambda r: (tuple(_hard(x) for x in r), tuple(_soft(x) for x in r)))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        b = float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _close(b, float(a), rel)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return _sorted([tuple(_norm(v) for v in r) for r in df.collect()])


def rows_of_duck(con, sql: str):
    return _sorted([tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()])


def assert_same_rows(got, want, rel: float = 1e-9):
    if len(got) == len(want) and all(_close(a, b, rel) for a, b in zip(got, want)):
        return
    gs, ws = set(got), set(want)
    missing = [r for r in want if r not in gs][:5]
    extra = [r for r in got if r not in ws][:5]
    raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}")


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, columns: list[str] | None = None):
    """The Spark result equals the DuckDB result as a multiset of rows (floats within `rel`)."""
    if columns is not None:
        assert spark_df.columns == columns, spark_df.columns
    assert_same_rows(rows_of_spark(spark_df), rows_of_duck(duck(tables_dir), sql), rel)
