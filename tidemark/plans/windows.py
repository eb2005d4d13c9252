"""Tumbling-window jobs: sums, shares, approximate dashboards, carried fields,
emit-all windows, late-arrival audits, and windows over trade reports and
comma-separated event files.

Jobs that replay a stream's watermark drop a record when its window had already
closed at arrival: window end at or before (largest earlier event time -
delay). Arrival order is the offset or line-number order, replayed exactly by
``tidemark.operators.lateness``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.epochs import epoch_text_to_timestamp, micros_to_timestamp
from tidemark.functions.money import int_div
from tidemark.functions.text import DIGITS, parse_long
from tidemark.operators.lateness import drop_late, with_arrival_high_mark
from tidemark.operators.prefix import spread
from tidemark.operators.windows import tumble, utc_date, window_aggregate
from tidemark.plans.oracle_parts import once_per_offset_sql, window_start_sql
from tidemark.sinks.console import printed
from tidemark.sinks.json_sink import read_json_lines, write_json_lines
from tidemark.session import fresh_work_path
from tidemark.functions.columns import render
from tidemark.sources.json_orders import decode_orders
from tidemark.sources.lines import decode_comma_events
from tidemark.sources.tables import once_per, read_table
from tidemark.plans.job import job


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return once_per(read_table(spark, data_dir, "stock_orders", "msg_offset", *columns), "msg_offset")


@job
def tumble_sum(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Sum of order prices per security and 10 s event-time window."""
    orders = _orders(spark, data_dir, "sec_code", "order_price", "ts_long").where(F.col("ts_long").isNotNull())
    w = tumble(orders, micros_to_timestamp(F.col("ts_long")), seconds)
    return w.groupBy("sec_code", "window_start", "window_end").agg(
        F.sum("order_price").alias("sum_order_price")
    )


@job
def cancel_share_window(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Orders, cancellations and the cancellation share per security and minute."""
    orders = _orders(spark, data_dir, "sec_code", "order_type", "ts_long").where(
        F.col("ts_long").isNotNull() & F.col("order_type").isNotNull()
    )
    w = tumble(orders, micros_to_timestamp(F.col("ts_long")), seconds, end=None)
    agg = w.groupBy("sec_code", "window_start").agg(
        F.count(F.when(F.col("order_type") == 0, 1)).alias("orders"),
        F.count(F.when(F.col("order_type") == 1, 1)).alias("cancels"),
    )
    both = F.col("orders") + F.col("cancels")
    return agg.withColumn("cancel_share", F.when(both > 0, F.col("cancels") / both))


@job
def approx_distinct_accounts_window(
    spark: SparkSession, data_dir: str, seconds: int = 60, method: str = "exact", rsd: float = 0.01
) -> DataFrame:
    """Distinct accounts per security and minute, for dashboards.

    ``method="exact"`` (default) counts distinct (security, window, account)
    triples: Spark deduplicates them map-side, shuffles only the distinct
    triples and counts per group, so the count is exact and stays distributed.
    ``method="hll"`` uses HyperLogLog++ sketches (relative standard deviation
    ``rsd``), whose shuffle is one sketch per task and group; Spark's sketch
    has no sparse mode, so a small group can be off by a collision.
    """
    rows = read_table(spark, data_dir, "stock_orders", "sec_code", "acct_id", "ts_long").where(
        F.col("ts_long").isNotNull() & F.col("sec_code").isNotNull() & F.col("acct_id").isNotNull()
    )
    w = tumble(rows, micros_to_timestamp(F.col("ts_long")), seconds, end=None)
    if method == "hll":
        estimate = F.approx_count_distinct("acct_id", rsd)
        return w.groupBy("sec_code", "window_start").agg(estimate.cast("double").alias("approx_accounts"))
    triples = w.select("sec_code", "window_start", "acct_id").distinct()
    return triples.groupBy("sec_code", "window_start").agg(
        F.count("*").cast("double").alias("approx_accounts")
    )


@job
def approx_price_quantiles_daily(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate median / 99th percentile price per security and day.

    ``percentile_approx`` keeps a mergeable quantile sketch per group whose
    rank error is at most n / ``accuracy``: with 1000, exact below a thousand
    rows and within 0.1% of the rank above, in a few kilobytes per group.
    """
    orders = _orders(spark, data_dir, "sec_code", "order_price", "ts_long").where(
        F.col("ts_long").isNotNull() & F.col("sec_code").isNotNull() & F.col("order_price").isNotNull()
    )
    dated = orders.withColumn("day", utc_date(micros_to_timestamp(F.col("ts_long"))))
    q = dated.groupBy("sec_code", "day").agg(
        F.count("*").alias("n"),
        F.percentile_approx("order_price", [0.5, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "sec_code",
        "day",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p99"),
    )


@job
def volume_window_carry(
    spark: SparkSession, data_dir: str, seconds: int = 10, delay_seconds: int = 2
) -> DataFrame:
    """Volume per security and window under a 2 s disorder bound, carrying the
    other fields of the window's first kept record (lowest offset). Each row is
    printed as well."""
    rows = read_table(
        spark, data_dir, "stock_orders",
        "msg_offset", "sec_code", "order_vol", "order_no", "acct_id", "trade_dir", "order_price", "ts_long",
    ).where(F.col("ts_long").isNotNull())
    kept = drop_late(
        rows, "msg_offset", F.col("ts_long"), seconds, delay_seconds * 1_000_000, dedup_key="msg_offset"
    )
    w = tumble(kept, micros_to_timestamp(F.col("ts_long")), seconds, end=None)
    first = F.struct("msg_offset", "order_no", "acct_id", "trade_dir", "order_price")
    agg = spread(w, rows, "sec_code", "window_start").groupBy("sec_code", "window_start").agg(
        F.sum("order_vol").alias("order_vol"), F.min_by(first, F.col("msg_offset")).alias("_first")
    )
    return printed(agg.select("sec_code", "window_start", "order_vol", "_first.*"), "volume_window_carry")


@job
def window_emit_all(
    spark: SparkSession, data_dir: str, seconds: int = 3, delay_seconds: int = 5
) -> DataFrame:
    """Every on-time order with its global 3 s window, duplicates kept.

    Buffering a window's rows and emitting them at close equals tagging each
    on-time row with its window; no key is needed and no shuffle beyond the
    watermark replay happens.
    """
    rows = read_table(
        spark, data_dir, "stock_orders", "msg_offset", "order_no", "sec_code", "order_type", "ts_long"
    ).where(F.col("ts_long").isNotNull())
    kept = drop_late(
        rows, "msg_offset", F.col("ts_long"), seconds, delay_seconds * 1_000_000, dedup_key="msg_offset"
    )
    w = tumble(kept, micros_to_timestamp(F.col("ts_long")), seconds, end=None)
    return w.select("msg_offset", "window_start", "order_no", "sec_code", "order_type")


@job
def late_order_audit(spark: SparkSession, data_dir: str, allowed_micros: int = 5_000_000) -> DataFrame:
    """Per UTC hour: rows, rows arriving later than the 5 s watermark allows,
    and the largest lag in milliseconds."""
    rows = read_table(spark, data_dir, "stock_orders", "msg_offset", "ts_long").where(
        F.col("ts_long").isNotNull()
    )
    marked = with_arrival_high_mark(rows, "msg_offset", F.col("ts_long"), "hi", dedup_key="msg_offset")
    lag = F.greatest(F.coalesce(F.col("hi") - F.col("ts_long"), F.lit(0)), F.lit(0))
    ts = micros_to_timestamp(F.col("ts_long"))
    return (
        marked.select(utc_date(ts).alias("day"), F.hour(ts).alias("hour"), lag.alias("lag"))
        .groupBy("day", "hour")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(F.when(F.col("lag") > allowed_micros, 1)).alias("late_rows"),
            int_div(F.max("lag"), 1000).alias("max_lag_ms"),
        )
        .select("day", F.col("hour").cast("int"), "n_rows", "late_rows", "max_lag_ms")
    )


SUM_MESSAGE_SCHEMA = (
    "sec_code STRING, sum_order_price BIGINT, window_start TIMESTAMP, window_end TIMESTAMP"
)


def window_price_sums_from_messages(
    messages: DataFrame, seconds: int = 10, delay_seconds: int = 5, materialize: bool = False
) -> DataFrame:
    """Price sums per security and window keyed on the ISO text time ``ts_iso``."""
    decoded = decode_orders(
        messages, fields=[("sec_code", "string"), ("order_price", "bigint"), ("ts_iso", "timestamp")]
    ).where(F.col("ts_iso").isNotNull())
    # Read twice by the watermark replay; see alert_ratio_from_messages.
    if materialize:
        decoded = decoded.checkpoint()
    kept = drop_late(
        decoded, "msg_offset", F.unix_micros("ts_iso"), seconds, delay_seconds * 1_000_000, dedup_key="msg_offset",
        sizing=None if materialize else messages.select("msg_offset"),
    )
    w = tumble(kept, "ts_iso", seconds)
    return w.groupBy("sec_code", "window_start", "window_end").agg(
        F.sum("order_price").alias("sum_order_price")
    ).select("sec_code", "sum_order_price", "window_start", "window_end")


@job
def window_price_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s price sums on ISO event time, published as JSON messages.

    Each closed window becomes one JSON object (timestamps as ISO-8601 text)
    in the group topic's folder; the result is the published messages read
    back with their schema.
    """
    messages = read_table(spark, data_dir, "order_messages", "msg_offset", "value")
    sums = window_price_sums_from_messages(messages)
    target = fresh_work_path(spark, "window_price_sum")
    write_json_lines(sums, target, mode="append")
    return read_json_lines(spark, target, SUM_MESSAGE_SCHEMA)


@job
def proc_window_min_max(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Lowest and highest price per security in processing-time windows, each
    row printed as well.

    The broker time ``kafka_ts`` stands in for arrival time, so replays agree.
    """
    messages = once_per(
        read_table(spark, data_dir, "order_messages", "msg_offset", "kafka_ts", "value"), "msg_offset"
    )
    decoded = decode_orders(
        messages, keep=("msg_offset", "kafka_ts"), fields=[("sec_code", "string"), ("order_price", "bigint")]
    )
    w = tumble(decoded, "kafka_ts", seconds, end=None)
    prices = w.groupBy("sec_code", "window_start").agg(
        F.min("order_price").alias("min_order_price"), F.max("order_price").alias("max_order_price")
    )
    return printed(prices, "proc_window_min_max")


# Text of a comma-file event rendered for inspection.
IDNAME_TEMPLATE = "IdNamePo{id='%s', name='%s', ts=%s}__start_%s__end_%s"


@job
def idname_window_tag(
    spark: SparkSession, data_dir: str, seconds: int = 10, delay_ms: int = 2000, strict: bool = False
) -> DataFrame:
    """Comma-separated ``id,name,ts`` lines tagged with their 10 s window, and
    printed.

    Blank lines are dropped; the watermark trails the largest earlier time by
    2 s, and a line is late when its window's last millisecond is at or
    before the watermark. A line without three fields and an integer time is
    skipped, or with ``strict`` fails the job.
    """
    lines = read_table(spark, data_dir, "idname_lines", "line_no", "line")
    parsed = decode_comma_events(lines, strict=strict)
    kept = drop_late(
        parsed, "line_no", F.col("ts") * 1000, seconds, delay_ms * 1000, margin_micros=1000
    )
    size = seconds * 1000
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size))
    rendered = render(IDNAME_TEMPLATE, F.col("id"), F.col("name"), F.col("ts"), start, start + size)
    return printed(kept.select("line_no", "id", rendered.alias("rendered")), "idname_window_tag")


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return once_per(read_table(spark, data_dir, "match_reports"), "report_id")


def _buy(key: str):
    return F.try_element_at(F.col("buy"), F.lit(key))


def _report_time():
    return epoch_text_to_timestamp(_buy("ts_long"), digits_only=True)


@job
def match_report_active_keys(spark: SparkSession, data_dir: str, seconds: int = 20) -> DataFrame:
    """Each security once per non-empty 20 s window of trade reports (buy side)."""
    rows = _reports(spark, data_dir).select(_buy("sec_code").alias("sec_code"), _report_time().alias("ts"))
    w = tumble(rows.where(F.col("sec_code").isNotNull() & F.col("ts").isNotNull()), "ts", seconds)
    return w.select("sec_code", "window_start", "window_end").distinct()


@job
def match_report_window_volume(spark: SparkSession, data_dir: str, seconds: int = 20) -> DataFrame:
    """Report count, total volume and highest price per security and 20 s window."""
    rows = _reports(spark, data_dir).select(
        _buy("sec_code").alias("sec_code"),
        _report_time().alias("ts"),
        parse_long(_buy("trade_vol"), DIGITS).alias("vol"),
        parse_long(_buy("trade_price"), DIGITS).alias("price"),
    )
    kept = rows.where(F.col("sec_code").isNotNull() & F.col("ts").isNotNull())
    return window_aggregate(
        kept, "ts", seconds, ["sec_code"],
        F.count("*").alias("reports"), F.sum("vol").alias("total_vol"), F.max("price").alias("max_price"),
    )


@job
def match_report_self_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and day, executed volume with the same account on both sides."""
    acct = _buy("acct_id")
    vol = parse_long(_buy("trade_vol"), DIGITS)
    rows = _reports(spark, data_dir).select(
        _buy("sec_code").alias("sec_code"),
        utc_date(_report_time()).alias("day"),
        vol.alias("vol"),
        F.coalesce(F.try_element_at(F.col("sell"), F.lit("acct_id")) == acct, F.lit(False)).alias("same"),
        acct.alias("acct"),
    ).where(
        F.col("sec_code").isNotNull() & F.col("acct").isNotNull() & F.col("vol").isNotNull() & F.col("day").isNotNull()
    )
    agg = rows.groupBy("sec_code", "day").agg(
        F.count("*").alias("reports"),
        F.sum("vol").alias("volume"),
        F.coalesce(F.sum(F.when(F.col("same"), F.col("vol"))), F.lit(0)).cast("bigint").alias("self_volume"),
    )
    return agg.withColumn(
        "self_share", F.when(F.col("volume") != 0, F.col("self_volume") / F.col("volume"))
    )


# --- The same results stated in SQL (DuckDB) --------------------------------

TUMBLE_SUM_SQL = f"""
SELECT sec_code, {window_start_sql('ts_long', 10)} AS window_start,
       {window_start_sql('ts_long', 10)} + INTERVAL 10 SECOND AS window_end,
       sum(order_price) AS sum_order_price
FROM {once_per_offset_sql('stock_orders')} WHERE ts_long IS NOT NULL GROUP BY ALL
"""

CANCEL_SHARE_WINDOW_SQL = f"""
SELECT sec_code, {window_start_sql('ts_long', 60)} AS window_start,
       count(CASE WHEN order_type = 0 THEN 1 END) AS orders,
       count(CASE WHEN order_type = 1 THEN 1 END) AS cancels,
       CASE WHEN count(CASE WHEN order_type IN (0, 1) THEN 1 END) > 0
            THEN count(CASE WHEN order_type = 1 THEN 1 END) / count(CASE WHEN order_type IN (0, 1) THEN 1 END) END AS cancel_share
FROM {once_per_offset_sql('stock_orders')} WHERE ts_long IS NOT NULL AND order_type IS NOT NULL GROUP BY ALL
"""

VOLUME_WINDOW_CARRY_SQL = f"""
WITH o AS (
  SELECT *, max(ts_long) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
  FROM {once_per_offset_sql('stock_orders')} WHERE ts_long IS NOT NULL
), k AS (
  SELECT *, ts_long - (ts_long % 10000000) AS ws FROM o
  WHERE hi IS NULL OR ts_long - (ts_long % 10000000) + 10000000 > hi - 2000000
)
SELECT sec_code, make_timestamp(ws) AS window_start, sum(order_vol) AS order_vol,
       min(msg_offset) AS msg_offset, arg_min_null(order_no, msg_offset) AS order_no,
       arg_min_null(acct_id, msg_offset) AS acct_id, arg_min_null(trade_dir, msg_offset) AS trade_dir,
       arg_min_null(order_price, msg_offset) AS order_price
FROM k GROUP BY sec_code, ws
"""

WINDOW_EMIT_ALL_SQL = f"""
WITH o AS (
  SELECT *, max(ts_long) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
  FROM {once_per_offset_sql('stock_orders')} WHERE ts_long IS NOT NULL
)
SELECT msg_offset, make_timestamp(ts_long - (ts_long % 3000000)) AS window_start, order_no, sec_code, order_type
FROM o WHERE hi IS NULL OR ts_long - (ts_long % 3000000) + 3000000 > hi - 5000000
"""

LATE_ORDER_AUDIT_SQL = f"""
WITH o AS (
  SELECT *, max(ts_long) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
  FROM {once_per_offset_sql('stock_orders')} WHERE ts_long IS NOT NULL
), l AS (SELECT *, greatest(coalesce(hi - ts_long, 0), 0) AS lag FROM o)
SELECT CAST(make_timestamp(ts_long) AS DATE) AS day, CAST(hour(make_timestamp(ts_long)) AS INTEGER) AS hour,
       count(*) AS n_rows, count(CASE WHEN lag > 5000000 THEN 1 END) AS late_rows, max(lag) // 1000 AS max_lag_ms
FROM l GROUP BY ALL
"""

IDNAME_WINDOW_TAG_SQL = """
WITH l AS (
  SELECT line_no, split_part(line, ',', 1) AS id, split_part(line, ',', 2) AS name,
         CAST(split_part(line, ',', 3) AS BIGINT) AS ts
  FROM idname_lines WHERE NOT regexp_full_match(line, '[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} ]*')
), h AS (
  SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM l
), k AS (SELECT *, ts - (ts % 10000) AS ws FROM h WHERE hi IS NULL OR ts - (ts % 10000) + 10000 - 1 > hi - 2000)
SELECT line_no, id, 'IdNamePo{id=''' || id || ''', name=''' || name || ''', ts=' || ts || '}__start_' || ws || '__end_' || (ws + 10000) AS rendered
FROM k
"""

MATCH_REPORT_WINDOW_VOLUME_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id) AS _k FROM match_reports) WHERE _k = 1),
b AS (
  SELECT buy['sec_code'] AS sec_code, buy['ts_long'] AS t, buy['trade_vol'] AS v, buy['trade_price'] AS p FROM r
), t AS (
  SELECT *, CASE WHEN NOT regexp_full_match(t, '[0-9]+') THEN NULL
                 WHEN length(t) = 10 THEN CAST(t AS BIGINT) * 1000
                 WHEN length(t) = 13 THEN CAST(t AS BIGINT)
                 WHEN length(t) > 13 THEN CAST(substr(t, 1, 13) AS BIGINT) END AS et FROM b
)
SELECT sec_code, make_timestamp((et - et % 20000) * 1000) AS window_start, count(*) AS reports,
       sum(CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END) AS total_vol,
       max(CASE WHEN regexp_full_match(p, '[0-9]+') THEN TRY_CAST(p AS BIGINT) END) AS max_price
FROM t WHERE sec_code IS NOT NULL AND et IS NOT NULL GROUP BY ALL
"""

_MATCH_TIME = """CASE WHEN NOT regexp_full_match(t, '[0-9]+') THEN NULL
                 WHEN length(t) = 10 THEN CAST(t AS BIGINT) * 1000
                 WHEN length(t) = 13 THEN CAST(t AS BIGINT)
                 WHEN length(t) > 13 THEN CAST(substr(t, 1, 13) AS BIGINT) END"""

MATCH_REPORT_ACTIVE_KEYS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (report_id) * FROM match_reports),
b AS (SELECT buy['sec_code'] AS sec_code, buy['ts_long'] AS t FROM r),
k AS (SELECT sec_code, {_MATCH_TIME} AS et FROM b)
SELECT DISTINCT sec_code, make_timestamp((et - et % 20000) * 1000) AS window_start,
       make_timestamp((et - et % 20000 + 20000) * 1000) AS window_end
FROM k WHERE sec_code IS NOT NULL AND et IS NOT NULL
"""

MATCH_REPORT_SELF_TRADES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (report_id) * FROM match_reports),
b AS (SELECT buy['sec_code'] AS sec_code, buy['acct_id'] AS a, buy['trade_vol'] AS v, buy['ts_long'] AS t, sell['acct_id'] AS sa FROM r),
k AS (SELECT sec_code, CAST(make_timestamp(({_MATCH_TIME}) * 1000) AS DATE) AS day, CAST(v AS BIGINT) AS v,
             coalesce(a = sa, false) AS same
      FROM b WHERE sec_code IS NOT NULL AND a IS NOT NULL AND regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
        AND ({_MATCH_TIME}) IS NOT NULL)
SELECT sec_code, day, count(*) AS reports, sum(v) AS volume, CAST(coalesce(sum(CASE WHEN same THEN v END), 0) AS BIGINT) AS self_volume,
       CASE WHEN sum(v) <> 0 THEN coalesce(sum(CASE WHEN same THEN v END), 0) / sum(v) END AS self_share
FROM k GROUP BY sec_code, day
"""

_MSG = (
    "(SELECT msg_offset, kafka_ts, CASE WHEN json_valid(value) THEN value END AS value FROM "
    "(SELECT *, row_number() OVER (PARTITION BY msg_offset) AS _k FROM order_messages) WHERE _k = 1)"
)
_OBJ_SQL = "json_valid(value) AND json_type(value) = 'OBJECT'"
_SEC = "CASE WHEN json_type(value, '$.sec_code') = 'VARCHAR' THEN value->>'$.sec_code' END"
_PRICE = (
    "CASE WHEN json_type(value, '$.order_price') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.order_price' AS BIGINT) "
    "WHEN json_type(value, '$.order_price') = 'VARCHAR' AND regexp_full_match(value->>'$.order_price', '[+-]?[0-9]+') "
    "THEN TRY_CAST(value->>'$.order_price' AS BIGINT) END"
)

PROC_WINDOW_MIN_MAX_SQL = f"""
WITH d AS (SELECT {_SEC} AS sec_code, {_PRICE} AS p, epoch_us(kafka_ts) AS t FROM {_MSG} WHERE {_OBJ_SQL})
SELECT sec_code, make_timestamp(t - t % 10000000) AS window_start, min(p) AS min_order_price, max(p) AS max_order_price
FROM d GROUP BY sec_code, t - t % 10000000
"""

_ISO = (
    "CAST(coalesce(TRY_STRPTIME(CASE WHEN json_type(value, '$.ts_iso') = 'VARCHAR' THEN value->>'$.ts_iso' END, '%Y-%m-%d %H:%M:%S.%g'), "
    "TRY_STRPTIME(CASE WHEN json_type(value, '$.ts_iso') = 'VARCHAR' THEN value->>'$.ts_iso' END, '%Y-%m-%dT%H:%M:%S.%gZ')) AS TIMESTAMP)"
)

WINDOW_PRICE_SUM_SQL = f"""
WITH d AS (SELECT msg_offset, {_SEC} AS sec_code, {_PRICE} AS p, epoch_us({_ISO}) AS t FROM {_MSG} WHERE {_OBJ_SQL}),
h AS (SELECT *, max(t) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM d WHERE t IS NOT NULL),
k AS (SELECT *, t - t % 10000000 AS ws FROM h WHERE hi IS NULL OR t - t % 10000000 + 10000000 > hi - 5000000)
SELECT sec_code, sum(p) AS sum_order_price, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end
FROM k GROUP BY sec_code, ws
"""
