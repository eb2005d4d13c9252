"""File sources: day-partitioned Parquet dimensions and watched folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The channel dimension as stored: ``dt`` stays text (a reader that infers the
# partition type would turn 'yyyy-MM-dd' into a DATE).
CHANNEL_DIM_SCHEMA = "channel STRING, name STRING, dt STRING, landed_at TIMESTAMP"


def read_day_partitions(
    spark: SparkSession,
    path: str,
    schema: str = CHANNEL_DIM_SCHEMA,
    first_day: str | None = None,
    last_day: str | None = None,
    day_col: str = "dt",
) -> DataFrame:
    """Bounded read of a day-partitioned Parquet table with an explicit schema.

    The day filter compares text and is a partition filter: Spark lists and
    reads only the matching ``dt=...`` folders.
    """
    df = spark.read.schema(schema).parquet(path)
    if first_day is not None:
        df = df.where(F.col(day_col) >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col(day_col) <= F.lit(last_day))
    return df


def read_visible(dim: DataFrame, as_of: str, landed_col: str = "landed_at") -> DataFrame:
    """Dimension rows that had landed at or before ``as_of`` (UTC text)."""
    return dim.where(F.col(landed_col) <= F.to_timestamp(F.lit(as_of)))


def stream_new_partitions(
    spark: SparkSession, path: str, schema: str, start_day: str, day_col: str = "dt"
) -> DataFrame:
    """New partitions of a day-partitioned table from ``start_day`` on, as they land."""
    return spark.readStream.schema(schema).parquet(path).where(F.col(day_col) >= F.lit(start_day))
