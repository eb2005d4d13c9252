"""Following a dimension that grows by one partition a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.runner import run_with_restarts, start_foreach_batch, stream_session

PARTITION_SCHEMA = "channel STRING, name STRING, landed_at TIMESTAMP, dt STRING"


def newest_names(dimension: DataFrame) -> DataFrame:
    """``channel``, ``name``, ``dt`` and ``first_dt``: each channel's name in its
    latest partition, and the first that lists it.

    Within a partition the last landed row counts, then the greatest name; a null
    name gives way to others of the same moment. These are maxima and minima, so
    neither the order in which partitions land nor reading one twice matters.
    """
    newest = F.max(F.struct("dt", "landed_at", "name")).alias("newest")
    return dimension.groupBy("channel").agg(newest, F.min("dt").alias("first_dt")).select(
        "channel", "newest.name", "newest.dt", "first_dt"
    )


def follow_latest_names(
    spark: SparkSession, folder: str, table: str, checkpoint: str, start: str = "2026-03-01", poll: str | None = None
) -> DataFrame:
    """Keep ``table``, a folder with one row per channel, up to date with the
    ``dt=`` partitions in ``folder`` from day ``start`` on.

    New partitions are looked for every ``poll`` (such as "5 seconds"), or until
    all present ones are read. Folders of earlier days, and those whose name is no
    day, are not read. What is known of each channel lives in the stream's own
    state, so its size is that of the channel list, and a restart from
    ``checkpoint`` goes on where it stopped.
    """
    session = stream_session(spark)
    days = session.readStream.schema(PARTITION_SCHEMA).option("basePath", folder).parquet(folder)
    is_day = F.col("dt").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.col("dt").try_cast("date").isNotNull()
    names = newest_names(days.where(is_day & (F.col("dt") >= start)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    run_with_restarts(lambda: start_foreach_batch(names, publish, checkpoint, poll, output_mode="complete"))
    return spark.read.schema(names.schema).parquet(table)
