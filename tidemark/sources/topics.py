"""Topic transport.

Decoders in this package take a DataFrame with a ``value`` text column, so a
folder of records (Parquet, JSON lines) and a Kafka topic are interchangeable
inputs. ``read_topic`` returns a stream of ``msg_offset, topic_partition,
kafka_ts, value`` from Kafka when the connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict | None = None,
) -> DataFrame:
    """A streaming read of ``topic``, from the latest (default) or given offsets.

    ``options`` pass through to the reader, e.g. ``kafka.security.protocol``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Stream a ``value`` (and optional ``key``) column to a Kafka topic."""
    return (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
