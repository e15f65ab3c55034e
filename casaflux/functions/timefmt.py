"""Time rendering that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from casaflux.functions.text import col_of


def utc_wall_clock(c: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)), epoch)


def utc_text(c: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """An instant written in UTC with a datetime pattern."""
    return F.date_format(utc_wall_clock(c), pattern)


RUN_STAMP_PATTERN = "yyyy-MM-dd_HH-mm-ss"
"""Pattern of a crawl run's stamp, which names the run's output folders."""


def run_stamp(c: str | Column) -> Column:
    """The stamp of a run started at the given instant, in UTC."""
    return utc_text(c, RUN_STAMP_PATTERN)
