"""Streaming window jobs: early (partial) results, and the streaming forms of
the windowed jobs that print their rows for inspection (give each
micro-batch to ``sinks.console.print_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import render
from tidemark.plans.windows import IDNAME_TEMPLATE
from tidemark.sources.lines import decode_comma_events
from tidemark.plans.job import job
from tidemark.session import fresh_work_path
from tidemark.sources.json_orders import decode_orders
from tidemark.streaming.changelog import ORDER_SCHEMA
from tidemark.streaming.ingest import folder_stream
from tidemark.streaming.runner import drain, stream_session

EARLY_SCHEMA = "sec_code STRING, window_start TIMESTAMP, window_end TIMESTAMP, orders BIGINT, sum_order_price BIGINT"


def windowed_order_sums(orders: DataFrame, seconds: int = 10, delay: str = "5 seconds") -> DataFrame:
    """Order count and price sum per security and event-time window, under a
    watermark (state for closed windows is dropped); redelivered copies of a
    record are counted once."""
    timed = orders.where(F.col("ts_long").isNotNull()).withColumn("event_ts", F.timestamp_micros("ts_long"))
    return (
        timed.withWatermark("event_ts", delay)
        .dropDuplicatesWithinWatermark(["msg_offset"])
        .groupBy(F.window("event_ts", f"{seconds} seconds").alias("w"), "sec_code")
        .agg(F.count("*").alias("orders"), F.sum("order_price").alias("sum_order_price"))
        .select("sec_code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "orders", "sum_order_price")
    )


def start_early_results(
    orders: DataFrame, target: str, checkpoint: str, every: str | None = "1 second", seconds: int = 10
) -> StreamingQuery:
    """Update-mode windowed sums: every trigger (each second) appends the
    windows whose value changed, tagged with the batch id; a window's last
    update is its final value."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(target)
        )

    writer = (
        windowed_order_sums(orders, seconds)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def final_values(updates: DataFrame) -> DataFrame:
    """The last update of each window."""
    last = updates.groupBy("sec_code", "window_start").agg(F.max("batch_id").alias("batch_id"))
    cond = [updates["window_start"] == last["window_start"], updates["batch_id"] == last["batch_id"],
            updates["sec_code"].eqNullSafe(last["sec_code"])]
    return updates.join(last, cond, "left_semi")


@job
def early_window_results(
    spark: SparkSession, data_dir: str, every: str | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Partial per-window sums emitted at every trigger (each second when
    ``every`` is "1 second") before the window closes, then the final value;
    the result is every emitted update with its batch id."""
    orders = folder_stream(stream_session(spark, state_partitions), data_dir, ORDER_SCHEMA, "stock_orders*.parquet")
    target = fresh_work_path(spark, "early_results", "out")
    checkpoint = fresh_work_path(spark, "early_results", "checkpoint")
    drain(start_early_results(orders, target, checkpoint, every))
    return spark.read.schema(EARLY_SCHEMA + ", batch_id INT").parquet(target)


def emit_all_stream(orders: DataFrame, seconds: int = 3, delay: str = "5 seconds", buckets: int = 16) -> DataFrame:
    """Every order of a global window, emitted once the watermark closes the
    window (late orders are dropped by the watermark).

    The window has no key, so rows are spread over ``buckets`` hash buckets
    of the offset: each (window, bucket) holds its rows in state and releases
    them together in append mode.
    """
    timed = orders.where(F.col("ts_long").isNotNull()).withColumn("event_ts", F.timestamp_micros("ts_long"))
    held = (
        timed.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", f"{seconds} seconds").alias("w"), F.pmod(F.hash("msg_offset"), F.lit(buckets)).alias("_b"))
        .agg(F.collect_list(F.struct("msg_offset", "order_no", "sec_code", "order_type")).alias("_rows"))
    )
    return held.select(F.col("w.start").alias("window_start"), F.inline("_rows")).select(
        "msg_offset", "window_start", "order_no", "sec_code", "order_type"
    )


def proc_window_min_max_stream(messages: DataFrame, seconds: int = 10) -> DataFrame:
    """Lowest / highest price per security and processing-time window
    (``kafka_ts`` as arrival time); update mode gives every change."""
    decoded = decode_orders(
        messages, keep=("msg_offset", "kafka_ts"), fields=[("sec_code", "string"), ("order_price", "bigint")]
    )
    return decoded.groupBy(F.window("kafka_ts", f"{seconds} seconds").alias("w"), "sec_code").agg(
        F.min("order_price").alias("min_order_price"), F.max("order_price").alias("max_order_price")
    ).select("sec_code", F.col("w.start").alias("window_start"), "min_order_price", "max_order_price")


def volume_carry_stream(orders: DataFrame, seconds: int = 10, delay: str = "2 seconds") -> DataFrame:
    """Volume per security and window with a 2 s disorder bound, carrying the
    first record's fields; appended when the window closes."""
    timed = orders.where(F.col("ts_long").isNotNull()).withColumn("event_ts", F.timestamp_micros("ts_long"))
    first = F.struct("msg_offset", "order_no", "acct_id", "trade_dir", "order_price")
    return (
        timed.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", f"{seconds} seconds").alias("w"), "sec_code")
        .agg(F.sum("order_vol").alias("order_vol"), F.min_by(first, F.col("msg_offset")).alias("_f"))
        .select("sec_code", F.col("w.start").alias("window_start"), "order_vol", "_f.*")
    )


def idname_lines_stream(lines: DataFrame, seconds: int = 10, delay: str = "2 seconds") -> DataFrame:
    """Comma lines rendered with their window bounds (epoch milliseconds),
    released when a 2 s watermark closes the window (late lines dropped)."""
    parsed = decode_comma_events(lines)
    timed = parsed.withColumn("event_ts", F.timestamp_millis("ts")).withWatermark("event_ts", delay)
    held = timed.groupBy(F.window("event_ts", f"{seconds} seconds").alias("w"), "id").agg(
        F.collect_list(F.struct("line_no", "name", "ts")).alias("_rows")
    )
    rows = held.select("id", F.col("w"), F.inline("_rows"))
    start = F.unix_millis(F.col("w.start"))
    end = F.unix_millis(F.col("w.end"))
    return rows.select(
        "line_no", "id", render(IDNAME_TEMPLATE, F.col("id"), F.col("name"), F.col("ts"), start, end).alias("rendered")
    )


# --- The same results stated in SQL (DuckDB): one micro-batch, so each window's single update
# is its final value.

EARLY_WINDOW_RESULTS_SQL = """
SELECT sec_code, make_timestamp(ts_long - ts_long % 10000000) AS window_start,
       make_timestamp(ts_long - ts_long % 10000000 + 10000000) AS window_end,
       count(*) AS orders, sum(order_price) AS sum_order_price, CAST(0 AS BIGINT) AS batch_id
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_offset) AS _k FROM stock_orders) WHERE _k = 1)
WHERE ts_long IS NOT NULL GROUP BY sec_code, ts_long - ts_long % 10000000
"""
