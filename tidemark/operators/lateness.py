"""Dropping late records the way a bounded-disorder watermark does, replayed
exactly in arrival order.

A stream's watermark trails the largest event time seen so far by a fixed
delay. A record is late when its window has already closed at arrival: its
window end is at or before (largest earlier event time - delay). In batch the
"largest earlier event time" is a prefix maximum in arrival order, computed by
``tidemark.operators.prefix.arrival_prior_max`` without funnelling the table
through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.prefix import arrival_prior_max
from tidemark.operators.windows import window_end_micros


def with_arrival_high_mark(
    df: DataFrame,
    order_col: str,
    event_micros: Column,
    out: str = "high_mark",
    dedup_key: str | None = None,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the largest event time (epoch micros) among earlier rows."""
    return arrival_prior_max(df, order_col, event_micros, out, dedup_key=dedup_key, sizing=sizing)


def mark_late(
    df: DataFrame,
    order_col: str,
    event_micros: Column,
    window_seconds: int,
    delay_micros: int,
    margin_micros: int = 0,
    dedup_key: str | None = None,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Add ``late``: whether the row's window end is at or before
    (high mark - delay + margin).

    ``margin_micros`` shifts the comparison for engines that compare the
    window's last instant (end - 1 ms) instead of its end.
    """
    marked = with_arrival_high_mark(
        df.withColumn("_et", event_micros), order_col, F.col("_et"), "_hi", dedup_key, sizing
    )
    end = window_end_micros(F.col("_et"), window_seconds)
    late = F.coalesce(end <= F.col("_hi") - F.lit(delay_micros) + F.lit(margin_micros), F.lit(False))
    return marked.withColumn("late", late).drop("_et", "_hi")


def drop_late(df: DataFrame, *args, **kwargs) -> DataFrame:
    """The rows that ``mark_late``, with the same arguments, finds on time."""
    return mark_late(df, *args, **kwargs).where(~F.col("late")).drop("late")
