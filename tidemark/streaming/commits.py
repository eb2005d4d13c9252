"""Day partitions published as a stream advances.

``PartitionCommitter`` is a ``foreachBatch`` step: it writes each micro-batch
into ``dt=`` partitions, and ``publish`` publishes every partition whose day plus
the delay is behind the event-time high mark (the largest ``proc_ts`` written):
a ``_SUCCESS`` marker in its folder and a catalog entry. Publishing is idempotent
(markers and ``ADD IF NOT EXISTS``), and each batch owns a sub-folder of the
partitions that it touches, so a batch that runs again replaces its own rows.
The written rows are the only state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.partitions import (
    commit_status,
    marker_exists,
    partition_folder,
    partition_name,
    partition_text,
    write_success_marker,
)

PAGE_VIEW_SCHEMA = "msg_offset BIGINT, channel STRING, goods_id BIGINT, proc_ts TIMESTAMP, dt STRING"


class PartitionCommitter:
    def __init__(self, spark: SparkSession, table: str, path: str, delay_days: int = 1):
        self.spark = spark
        self.table = table
        self.path = path.rstrip("/")
        self.delay_days = delay_days
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({PAGE_VIEW_SCHEMA}, batch_id BIGINT) USING parquet "
            f"PARTITIONED BY (dt, batch_id) LOCATION '{self.path}/_batches'"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("msg_offset", "channel", "goods_id", "proc_ts", partition_name(F.col("dt")).alias("dt"))
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt", "batch_id")
            .parquet(self.path + "/_batches")
        )

    def rows(self) -> DataFrame:
        rows = self.spark.read.schema(PAGE_VIEW_SCHEMA + ", batch_id BIGINT").parquet(self.path + "/_batches")
        return rows.withColumn("dt", partition_text(F.col("dt")))

    def publish(self) -> DataFrame:
        """Publish the partitions that are due; returns (dt, n_rows, committed)."""
        status = commit_status(self.rows(), "dt", "proc_ts", self.delay_days)
        # Due days are few (one per day); each newly due day gets catalog
        # entries for its batch folders, then its success marker.
        for row in status.where("committed").select("dt").collect():
            folder = partition_folder(self.path + "/_batches", "dt", row["dt"])
            if marker_exists(self.spark, folder):
                continue
            batches = self.rows().where(F.col("dt") == row["dt"]).select("batch_id").distinct().collect()
            for b in batches:
                self.spark.sql(
                    f"ALTER TABLE {self.table} ADD IF NOT EXISTS PARTITION (dt = '{row['dt']}', batch_id = {b['batch_id']})"
                )
            write_success_marker(self.spark, folder)
        return status
