"""Ordered scans within large groups without holding a group in one task.

A window partitioned by a crawl region would put the whole region, which may hold a large
share of all pages, into one task. These scans cut each group into chunks of the order key,
run the window inside each bounded chunk, and carry totals between chunks through a small
table of one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from casaflux.storage import checkpoint_root

DEFAULT_SPAN = 50 * 2048
"""Order-key span of one chunk: about two thousand pages of 50 items."""


def _order_cols(order: str | Sequence[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def _chunked(df: DataFrame, order: str | Sequence[str], span: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(_order_cols(order)[0]) / F.lit(span)))


def prefix_sum(df: DataFrame, group: Sequence[str], order: str | Sequence[str], weight: Column | None = None,
               out: str = "_start", span: int = DEFAULT_SPAN) -> DataFrame:
    """Add `out`: the sum of `weight` (1 by default) over the group's rows before this one.

    `order` is a column or list of columns that orders rows uniquely within a group; chunks are
    cut on the first, which must be an integer.
    """
    w = weight if weight is not None else F.lit(1)
    df = _chunked(df, order, span).withColumn("_wt", w.cast("long"))
    local = Window.partitionBy(*group, "_chunk").orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_local", F.coalesce(F.sum("_wt").over(local), F.lit(0)))
    chunks = df.groupBy(*group, "_chunk").agg(F.sum("_wt").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (df.join(chunks, [*group, "_chunk"])
            .withColumn(out, F.col("_base") + F.col("_local"))
            .drop("_chunk", "_wt", "_local", "_base"))


def running_max(df: DataFrame, group: Sequence[str], order: str | Sequence[str], value: Column,
                out: str = "_max", span: int = DEFAULT_SPAN, inclusive: bool = True) -> DataFrame:
    """Add `out`: the greatest `value` over the group's rows up to this one.

    The row itself counts when `inclusive`; otherwise only the rows before it do.
    """
    df = _chunked(df, order, span).withColumn("_v", value)
    last = 0 if inclusive else -1
    local = Window.partitionBy(*group, "_chunk").orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, last)
    df = df.withColumn("_local", F.max("_v").over(local))
    chunks = df.groupBy(*group, "_chunk").agg(F.max("_v").alias("_m"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_prior", F.max("_m").over(before)).drop("_m")
    return (df.join(chunks, [*group, "_chunk"])
            .withColumn(out, F.greatest("_prior", "_local"))
            .drop("_chunk", "_v", "_local", "_prior"))


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `_at`, the row's number from 0 within its group by `order`, and `_n`, the group's rows.

    Rows are sorted over all tasks at once, so a group of any size spreads over many. Group
    columns must not be null.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group, *order]
    rows = (df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
            .checkpoint().withColumn("_task", F.shiftright("_place", 33)))
    tasks = rows.groupBy(*group, "_task").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_here"))
    whole = Window.partitionBy(*group)
    before = F.coalesce(F.sum("_here").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = tasks.select(*group, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_here").over(whole).alias("_n"))
    return rows.join(starts, [*group, "_task"]).withColumn("_at", F.col("_place") + F.col("_shift")).drop("_place", "_task", "_shift")
