"""Tumbling event-time windows.

Windows are epoch-aligned ``[start, end)`` intervals. ``tumble`` adds the
window bounds as plain columns so that later steps can group, join or filter
on them; Spark's ``window()`` is a projection here, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumble(
    df: DataFrame,
    ts: str | Column,
    seconds: int,
    start: str = "window_start",
    end: str | None = "window_end",
) -> DataFrame:
    """Add the bounds of the ``seconds``-long window holding ``ts``."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    w = F.window(ts_col, f"{seconds} seconds")
    out = df.withColumn("_tumble", w).withColumn(start, F.col("_tumble.start"))
    if end:
        out = out.withColumn(end, F.col("_tumble.end"))
    return out.drop("_tumble")


def window_end_micros(ts_micros: Column, seconds: int) -> Column:
    """End of the epoch-aligned window holding an epoch-microsecond value."""
    size = seconds * 1_000_000
    return ts_micros - F.pmod(ts_micros, F.lit(size)) + size


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds (DOUBLE)."""
    return ts.cast("double")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp; sessions run in UTC."""
    return F.to_date(ts)


def window_aggregate(
    df: DataFrame, ts: str | Column, seconds: int, keys: list[str], *aggs: Column, with_end: bool = False
) -> DataFrame:
    """Caller-defined aggregates per key and tumbling window.

    Built-in aggregates are combined map-side before the shuffle, so the
    exchange carries one partial row per key, window and task.
    """
    windowed = tumble(df, ts, seconds, end="window_end" if with_end else None)
    group = [*keys, "window_start"] + (["window_end"] if with_end else [])
    return windowed.groupBy(*group).agg(*aggs)
