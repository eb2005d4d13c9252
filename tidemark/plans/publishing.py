"""Publishing jobs: rows to a JSON topic folder, day partitions committed
after a delay, static partition inserts into an archive table, and nested
Parquet written and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.joins import ORDER_COLUMNS
from tidemark.operators.routing import new_batch_id
from tidemark.session import fresh_work_path
from tidemark.sinks.json_sink import json_value
from tidemark.sinks.partitions import (
    add_partition,
    commit_status,
    partition_folder,
    partition_name,
    partition_text,
    register_partitioned_table,
    write_success_marker,
)
from tidemark.sources.tables import once_per, read_table
from tidemark.plans.job import job


@job
def json_sink(spark: SparkSession, data_dir: str, target: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Order rows appended to a topic folder as JSON objects, null members
    written explicitly; every run adds a new batch, while a given batch id replaces
    that batch's files, so a replay lands once. The result is the published topic, read back."""
    rows = once_per(read_table(spark, data_dir, "stock_orders", *ORDER_COLUMNS), "msg_offset")
    target = target or fresh_work_path(spark, "order_topic_json")
    out = rows.select(json_value(rows).alias("value"), F.lit(new_batch_id() if batch_id is None else batch_id).cast("bigint").alias("batch_id"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").text(target)
    back = spark.read.text(target)
    return back.select(F.get_json_object("value", "$.msg_offset").cast("bigint").alias("msg_offset"), F.col("value").alias("json"))


# The page-view table as written (the partition column last).
PAGE_VIEW_SCHEMA = "msg_offset BIGINT, channel STRING, goods_id BIGINT, proc_ts TIMESTAMP, dt STRING"


@job
def partition_commit(spark: SparkSession, data_dir: str, target: str | None = None, delay_days: int = 1) -> DataFrame:
    """Page views written into day partitions named by ``dt`` (null and empty text
    are partitions of their own); partitions whose day plus the delay is behind the high mark of
    ``proc_ts`` get a success marker and a catalog entry."""
    hits = read_table(spark, data_dir, "channel_hits", "msg_offset", "channel", "goods_id", "dt", "proc_ts")
    target = target or fresh_work_path(spark, "page_views")
    hits.withColumn("dt", partition_name(F.col("dt"))).write.mode("append").partitionBy("dt").parquet(target)
    written = spark.read.schema(PAGE_VIEW_SCHEMA).parquet(target).withColumn("dt", partition_text(F.col("dt")))
    status = commit_status(written, "dt", "proc_ts", delay_days)
    table = "page_views_" + uuid.uuid4().hex[:12]
    register_partitioned_table(spark, table, PAGE_VIEW_SCHEMA, "dt", target)
    # The committed partitions are few (one per day): their names come to the
    # Spark driver to publish markers and catalog entries.
    for row in status.where("committed").select("dt").collect():
        write_success_marker(spark, partition_folder(target, "dt", row["dt"]))
        add_partition(spark, table, "dt", row["dt"])
    return status


# Archive partitions of the static insert: one replaced, one appended.
OVERWRITE_DAY = "2026-03-02"
APPEND_DAY = "2026-03-03"


@job
def static_partition_insert(spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Replace archive partition day=2026-03-02 with that day's orders and
    append the 2026-03-03 orders into partition day=2026-03-03."""
    orders = read_table(spark, data_dir, "stock_orders", "msg_offset", "order_no", "order_price", "ts_long")
    # A range of plain numbers reaches the Parquet scan, unlike a test on formatted days.
    start = F.unix_micros(F.lit(OVERWRITE_DAY).cast("timestamp"))
    end = F.unix_micros(F.date_add(F.lit(APPEND_DAY).cast("date"), 1).cast("timestamp"))
    src = once_per(orders.where((F.col("ts_long") >= start) & (F.col("ts_long") < end)), "msg_offset")
    src = src.withColumn("_day", F.date_format(F.timestamp_micros("ts_long"), "yyyy-MM-dd"))
    view = "archive_source_" + uuid.uuid4().hex[:12]
    src.createOrReplaceTempView(view)
    table = table or "order_archive_" + uuid.uuid4().hex[:12]
    location = location or fresh_work_path(spark, "order_archive")
    register_partitioned_table(spark, table, "order_no BIGINT, order_price BIGINT, day STRING", "day", location)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (day = '{OVERWRITE_DAY}') "
        f"SELECT order_no, order_price FROM {view} WHERE _day = '{OVERWRITE_DAY}'"
    )
    spark.sql(
        f"INSERT INTO {table} PARTITION (day = '{APPEND_DAY}') "
        f"SELECT order_no, order_price FROM {view} WHERE _day = '{APPEND_DAY}'"
    )
    return spark.table(table).select("day", "order_no", "order_price")


NESTED_SCHEMA = "id BIGINT, name STRING, group1 STRUCT<user_id: BIGINT, score: DOUBLE>"


@job
def nested_parquet_roundtrip(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """User rows written as uncompressed Parquet with a nested group,
    replacing the folder, then read back."""
    users = read_table(spark, data_dir, "user_scores", "id", "name", "user_id", "score")
    nested = users.select("id", "name", F.struct("user_id", "score").alias("group1"))
    target = target or fresh_work_path(spark, "nested_users")
    nested.write.mode("overwrite").option("compression", "uncompressed").parquet(target)
    return spark.read.schema(NESTED_SCHEMA).parquet(target)


STATIC_PARTITION_INSERT_SQL = """
SELECT strftime(make_timestamp(ts_long), '%Y-%m-%d') AS day, order_no, order_price
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_offset) AS _k FROM stock_orders) WHERE _k = 1)
WHERE ts_long IS NOT NULL AND strftime(make_timestamp(ts_long), '%Y-%m-%d') IN ('2026-03-02', '2026-03-03')
"""

PARTITION_COMMIT_SQL = """
SELECT dt, count(*) AS n_rows,
       coalesce(TRY_STRPTIME(dt, '%Y-%m-%d') + INTERVAL 1 DAY <= (SELECT max(proc_ts) FROM channel_hits)::TIMESTAMP
                AND strftime(TRY_STRPTIME(dt, '%Y-%m-%d'), '%Y-%m-%d') = dt, false) AS committed
FROM channel_hits GROUP BY dt
"""
