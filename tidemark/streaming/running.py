"""The running (unwindowed) self-trade ratio per security as a stream.

Input is the order / confirmation changelog stream
(``tidemark.streaming.changelog.changelog_stream``), whose retractions carry
``is_acc`` false. Each micro-batch turns its rows into signed per-(security,
account) partial sums, adds them to the stored partials, recomputes the ratio
of the securities the batch touched, and upserts those into the alert table
(latest value per security). Partial sums and alerts are keyed tables, so a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import connect
from tidemark.operators.selftrade import ratio_from_partials, self_trade_partials
from tidemark.plans.job import job
from tidemark.session import fresh_work_path
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.streaming.changelog import CONFIRM_SCHEMA, ORDER_SCHEMA, ChangelogTables
from tidemark.streaming.ingest import folder_stream
from tidemark.streaming.runner import run_with_restarts, start_foreach_batch, stream_session


class RunningRatio:
    def __init__(self, spark: SparkSession, state_root: str):
        root = state_root.rstrip("/")
        self.spark = spark
        self.partials = KeyedTable(spark, root + "/partials", ["sec_code", "_acct"], null_keys=True, merge="sum")
        self.alerts = KeyedTable(spark, root + "/alerts", ["sec_code"], null_keys=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        signed = batch.withColumn("_sign", F.when(F.col("is_acc"), 1).otherwise(-1))
        fresh = self_trade_partials(
            signed, ["sec_code"], price="trade_price", volume="trade_vol", sign="_sign"
        )
        self.partials.upsert(fresh, batch_id)
        touched = fresh.select("sec_code").distinct()
        current = self.partials.read()
        cond = [current["sec_code"].eqNullSafe(touched["sec_code"])]
        affected = current.join(touched, cond, "left_semi")
        ratio = ratio_from_partials(affected, ["sec_code"], when_not_positive="zero")
        self.alerts.upsert(ratio.select("sec_code", "alert_percent"), batch_id)

    def result(self) -> DataFrame:
        out = self.alerts.read()
        if out is None:
            return self.spark.createDataFrame([], "sec_code STRING, alert_percent DOUBLE")
        return out.select("sec_code", "alert_percent")


@job
def self_trade_running_stream(spark: SparkSession, data_dir: str, poll: str | None = None) -> DataFrame:
    """The running ratio per security, maintained from streamed orders and
    confirmations: each micro-batch extends the left-join changelog
    (``ChangelogTables``) and folds that batch's changes into the ratio."""
    session = stream_session(spark)
    orders = folder_stream(session, data_dir, ORDER_SCHEMA, "stock_orders*.parquet")
    confirms = folder_stream(session, data_dir, CONFIRM_SCHEMA, "trade_confirms*.parquet")
    root = fresh_work_path(spark, "running_ratio")
    tables = ChangelogTables(spark, root + "/changelog", root + "/changes", None)
    ratio = RunningRatio(spark, root + "/ratio")

    def step(batch: DataFrame, batch_id: int) -> None:
        tables.process(batch, batch_id)
        ratio.process(tables.changes(batch_id), batch_id)

    run_with_restarts(lambda: start_foreach_batch(connect(orders, confirms), step, root + "/checkpoint", poll))
    return ratio.result()
