"""The self-trade alert job as a resumable stream.

Records arrive in offset order, a micro-batch at a time. Spark's checkpoint
holds the position in the topic; each batch only adds plain Parquet folders
named by its batch id:

* ``orders/``   the batch's on-time orders with their window;
* ``alerts/``   the sink: the alerts of the windows that the batch closed;
* ``marks/``    one row: the largest event time so far, and the first batch
                that holds orders of windows still open.

Per batch: decode, take event time, drop copies; replay the 5 s watermark
exactly (largest event time among lower offsets: the mark left by the previous
batch, then a prefix maximum inside the batch); write the on-time orders; read
the orders of the windows that the new mark closes, from the few batches that
can hold them, and write their alerts. A batch depends on earlier batches only
and replaces its own folders, so Spark may run it again after a failure, and
the job can be stopped after any batch. Nothing written before is rewritten.
Folders of ``orders/`` before the first open batch may be archived.
At the end of a bounded input, ``flush`` shows the windows still open (as the
end of a bounded stream does).

Plain ``withWatermark`` + two chained aggregations gives the same windows on
ordered input, but judges lateness per micro-batch instead of per record;
``watermarked_alerts`` builds that form for deployments that accept it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.functions.epochs import epoch_text_to_timestamp
from tidemark.operators.prefix import arrival_prior_max
from tidemark.operators.selftrade import ratio_from_partials, self_trade_partials
from tidemark.operators.windows import epoch_seconds
from tidemark.plans.job import job
from tidemark.plans.surveillance import RATIO_FIELDS
from tidemark.session import fresh_work_path
from tidemark.sources.json_orders import decode_orders
from tidemark.sources.topics import read_topic
from tidemark.streaming.ingest import TOPIC_SCHEMA, folder_stream
from tidemark.streaming.runner import run_with_restarts, start_foreach_batch, stream_session

GROUPS = ["sec_code", "window_start"]
ORDER_SCHEMA = ", ".join(["msg_offset BIGINT", *(f"{name} {kind}" for name, kind in RATIO_FIELDS), "window_start BIGINT"])
ALERT_SCHEMA = "sec_code STRING, alert_percent DOUBLE, window_start TIMESTAMP, window_end DOUBLE"
MARK_SCHEMA = "high BIGINT, first_open BIGINT"


class ResumableAlerts:
    """What each micro-batch of the resumable alert job does (see module doc)."""

    def __init__(self, spark: SparkSession, root: str, window_seconds: int = 10, delay_seconds: int = 5):
        self.spark = spark
        self.root = root.rstrip("/")
        self.size = window_seconds * 1_000_000
        self.delay = delay_seconds * 1_000_000
        self.shows_open = False

    def _folder(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    def _is_open(self, high: Column | int | None) -> Column:
        """Whether a window can still change once ``high`` has been seen."""
        mark = high if isinstance(high, Column) else F.lit(high).cast("bigint")
        return mark.isNull() | (F.col("window_start") + self.size > mark - self.delay)

    def _orders(self, first: int, last: int) -> DataFrame:
        """On-time orders of the batches ``first`` to ``last``, each offset once."""
        folders = [self._folder("orders", batch_id) for batch_id in range(first, last + 1)]
        return self.spark.read.schema(ORDER_SCHEMA).option("basePath", self.root + "/orders").parquet(*folders)

    def _alerts_of(self, orders: DataFrame) -> DataFrame:
        partials = self_trade_partials(orders.dropDuplicates(["msg_offset"]), GROUPS).where(F.col("_acct").isNotNull())
        return ratio_from_partials(partials, GROUPS).select(
            "sec_code",
            "alert_percent",
            F.timestamp_micros("window_start").alias("window_start"),
            epoch_seconds(F.timestamp_micros(F.col("window_start") + self.size)).alias("window_end"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prior, first_open = None, 0
        if batch_id > 0:
            prior, first_open = self.spark.read.schema(MARK_SCHEMA).parquet(self._folder("marks", batch_id - 1)).first()

        decoded = decode_orders(batch.select("msg_offset", "value"), fields=RATIO_FIELDS, with_raw_ts=True)
        event_time = F.unix_micros(epoch_text_to_timestamp(F.col("ts_raw"), digits_only=True))
        timed = decoded.withColumn("_et", event_time).where(F.col("_et").isNotNull()).dropDuplicates(["msg_offset"])
        # Read three times below; a micro-batch is bounded by the trigger's limits.
        timed = timed.persist()
        newest = timed.agg(F.max("_et")).first()[0]
        high = max((mark for mark in (prior, newest) if mark is not None), default=None)

        seen = F.greatest(F.col("_hi"), F.lit(prior).cast("bigint"))
        on_time = (
            arrival_prior_max(timed, "msg_offset", F.col("_et"), "_hi")
            .withColumn("window_start", F.col("_et") - F.pmod(F.col("_et"), F.lit(self.size)))
            .where(self._is_open(seen))
        )
        columns = ["msg_offset", *(name for name, _ in RATIO_FIELDS), "window_start"]
        on_time.select(*columns).write.mode("overwrite").parquet(self._folder("orders", batch_id))
        timed.unpersist()

        orders = self._orders(first_open, batch_id)
        closed = orders.where(self._is_open(prior) & ~self._is_open(high))
        self._alerts_of(closed).write.mode("overwrite").parquet(self._folder("alerts", batch_id))

        still_open = orders.where(self._is_open(high)).agg(F.min("batch_id")).first()[0]
        mark = self.spark.range(1).select(
            F.lit(high).cast("bigint").alias("high"),
            F.lit(batch_id + 1 if still_open is None else still_open).cast("bigint").alias("first_open"),
        )
        mark.write.mode("overwrite").parquet(self._folder("marks", batch_id))

    def last_batch(self) -> tuple[int, int | None, int] | None:
        """The last finished batch: its id, its high mark and the first batch
        with orders of open windows; None before the first one."""
        try:
            marks = self.spark.read.schema(MARK_SCHEMA + ", batch_id BIGINT").parquet(self.root + "/marks")
        except AnalysisException:
            return None
        last = marks.orderBy(F.desc("batch_id")).select("batch_id", "high", "first_open").first()
        return None if last is None else tuple(last)

    def flush(self) -> None:
        """Show windows still open as well (end of a bounded input).

        They are not written to the sink, so later input can still change them.
        """
        self.shows_open = True

    def alerts(self) -> DataFrame:
        last = self.last_batch()
        if last is None:
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        batch_id, high, first_open = last
        sink = self.spark.read.schema(ALERT_SCHEMA + ", batch_id BIGINT").parquet(self.root + "/alerts").drop("batch_id")
        if not self.shows_open or first_open > batch_id:
            return sink
        return sink.unionByName(self._alerts_of(self._orders(first_open, batch_id).where(self._is_open(high))))


def run_resumable_alerts(
    spark: SparkSession,
    topic_folder: str,
    state_root: str,
    checkpoint: str,
    file_glob: str = "order_messages*.parquet",
    trigger_every: str | None = None,
    flush: bool = True,
    restarts: int = 3,
    restart_delay_seconds: float = 10.0,
    process=None,
    max_files_per_trigger: int | None = None,
) -> ResumableAlerts:
    """Run (or resume) the job over a folder of topic records.

    Checkpoints source offsets every ``trigger_every`` (e.g.
    "30 seconds"); with the default ``availableNow`` trigger it stops once
    the folder is drained and, with ``flush``, the result shows the windows still open.
    A failed run restarts from the checkpoint up to ``restarts`` times,
    ``restart_delay_seconds`` apart."""
    job_state = ResumableAlerts(spark, state_root)
    session = stream_session(spark)
    step = process or job_state.process

    def start():
        stream = folder_stream(session, topic_folder, TOPIC_SCHEMA, file_glob, max_files_per_trigger).select("msg_offset", "value")
        return start_foreach_batch(stream, step, checkpoint, trigger_every)

    run_with_restarts(start, restarts, restart_delay_seconds)
    if flush and trigger_every is None:
        job_state.flush()
    return job_state


@job
def resumable_self_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship alert job run as a checkpointed stream over the raw order
    topic; the result is the sink's content."""
    state = fresh_work_path(spark, "resumable_alerts", "state")
    checkpoint = fresh_work_path(spark, "resumable_alerts", "checkpoint")
    return run_resumable_alerts(spark, data_dir, state, checkpoint).alerts()


def watermarked_alerts(messages: DataFrame, window_seconds: int = 10, delay_seconds: int = 5) -> DataFrame:
    """Windowed alerts with Spark's own watermark: two chained aggregations in
    append mode (per account, then per security); lateness is judged per
    micro-batch."""
    decoded = decode_orders(messages, fields=RATIO_FIELDS, with_raw_ts=True)
    timed = decoded.withColumn("event_ts", epoch_text_to_timestamp(F.col("ts_raw"), digits_only=True)).where(
        F.col("event_ts").isNotNull()
    )
    windowed = timed.withWatermark("event_ts", f"{delay_seconds} seconds").withColumn(
        "window", F.window("event_ts", f"{window_seconds} seconds")
    )
    partials = self_trade_partials(windowed, ["sec_code", "window"]).where(F.col("_acct").isNotNull())
    ratio = ratio_from_partials(partials, ["sec_code", "window"])
    return ratio.select(
        "sec_code",
        "alert_percent",
        F.col("window.start").alias("window_start"),
        epoch_seconds(F.col("window.end")).alias("window_end"),
    )


def run_alerts_from_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    state_root: str,
    checkpoint: str,
    trigger_every: str = "30 seconds",
    starting_offsets: str = "latest",
    options: dict | None = None,
    max_offsets_per_trigger: int | None = None,
) -> ResumableAlerts:
    """Run the alert job continuously on a Kafka topic.

    Source offsets are checkpointed every ``trigger_every``; a
    failure restarts the query from the checkpoint (3 times, 10 s apart).
    The topic's single partition order is its offset order, which is what the
    per-record watermark replay needs; ``max_offsets_per_trigger`` bounds a
    micro-batch.
    """
    job_state = ResumableAlerts(spark, state_root)
    session = stream_session(spark)
    opts = dict(options or {})
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)

    def start():
        stream = read_topic(session, bootstrap_servers, topic, starting_offsets, opts).select("msg_offset", "value")
        return start_foreach_batch(stream, job_state.process, checkpoint, trigger_every)

    run_with_restarts(start)
    return job_state
