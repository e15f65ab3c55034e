"""Building blocks shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              count_as: str | None = None) -> DataFrame:
    """The row of each key that is greatest by `order` (compared left to right), all columns kept.

    An aggregate of max(struct) instead of a row_number window: partial aggregation keeps one
    candidate per key on each map task, so a key holding a large share of the rows (a promoted
    listing, a big host) never lands whole in one task. `order` must make rows unique per key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    aggs = [F.max(F.struct(*order, *rest)).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col("_w")[c].alias(c) for c in list(order) + rest]
    tail = [count_as] if count_as else []
    return out.select(*keys, *picked, *tail).select(*df.columns, *tail)


def run_order(df: DataFrame, column: str = "run_id") -> list[str]:
    """The distinct crawl runs present, in order. One small row per run reaches the driver."""
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect() if r[0] is not None]


def mapped(values: dict, key: Column) -> Column:
    """Look a column up in a small literal map; null when absent."""
    if not values:
        return F.lit(None)
    pairs = [x for k, v in values.items() for x in (F.lit(k), F.lit(v))]
    return F.create_map(*pairs)[key]


def eq_null_safe_all(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """All pairs equal, two nulls counting as equal."""
    out = F.lit(True)
    for a, b in pairs:
        out = out & a.eqNullSafe(b)
    return out


def exact_median(c: Column) -> Column:
    """Median; the mean of the two middle values for an even count (as a double)."""
    return F.median(c.cast("double"))
