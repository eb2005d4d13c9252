"""Self-trade surveillance jobs and reports.

The self-trade ratio is the share of a security's signed turnover that comes
from accounts trading both sides (see ``tidemark.operators.selftrade``). These
jobs apply it over raw topic records with event-time windows and late-record
dropping, over the decoded order table in windows or days, and rank the
accounts behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.epochs import epoch_text_to_timestamp, micros_to_timestamp
from tidemark.functions.money import int_div, order_side, signed_amount, whole_shares
from tidemark.functions.text import not_blank
from tidemark.operators.lateness import drop_late, mark_late
from tidemark.operators.prefix import prefix_aggregates, spread
from tidemark.operators.selftrade import (
    merge_partials,
    ratio_from_partials,
    self_trade_partials,
    self_trade_ratio,
    valid_ratio_row,
)
from tidemark.operators.windows import epoch_seconds, tumble, utc_date
from tidemark.plans.oracle_parts import (
    not_blank_sql,
    once_per_offset_sql,
    ratio_value_sql,
    self_trade_ratio_sql,
    window_start_sql,
)
from tidemark.sources.json_orders import decode_orders
from tidemark.sources.tables import once_per, read_table
from tidemark.plans.job import job

# Fields of a JSON order message the ratio needs.
RATIO_FIELDS = [
    ("order_type", "bigint"),
    ("acct_id", "string"),
    ("sec_code", "string"),
    ("trade_dir", "string"),
    ("order_price", "bigint"),
    ("order_vol", "bigint"),
]

RATIO_COLUMNS = ["order_type", "acct_id", "sec_code", "trade_dir", "order_price", "order_vol"]


def alert_ratio_from_messages(
    messages: DataFrame, window_seconds: int = 10, delay_seconds: int = 5, materialize: bool = False
) -> DataFrame:
    """Windowed self-trade alerts from raw JSON order messages.

    Decodes each record once per offset, takes event time from the
    mixed-precision ``ts_long`` (10 digits seconds, 13 milliseconds, longer
    ones cut to 13; anything else is skipped), drops records whose window had
    closed under a ``delay_seconds`` watermark when they arrived, and reports
    one row per security and window with a positive total.
    """
    decoded = decode_orders(messages, fields=RATIO_FIELDS, with_raw_ts=True)
    timed = (
        decoded.withColumn("event_ts", epoch_text_to_timestamp(F.col("ts_raw"), digits_only=True))
        .where(F.col("event_ts").isNotNull())
        .drop("ts_raw")
    )
    # The watermark replay reads the decoded rows twice (chunk maxima, then
    # the rows). By default the second read decodes again; ``materialize``
    # checkpoints the decoded rows once into the shared checkpoint folder
    # instead, trading a write for the second parse (worth it when decoding
    # dominates, and recovery then restarts from the decoded rows).
    if materialize:
        timed = timed.checkpoint()
    kept = drop_late(
        timed, "msg_offset", F.unix_micros("event_ts"), window_seconds, delay_seconds * 1_000_000,
        dedup_key="msg_offset", sizing=None if materialize else messages.select("msg_offset"),
    )
    windowed = tumble(kept, "event_ts", window_seconds)
    ratio = self_trade_ratio(windowed, ["sec_code", "window_start", "window_end"])
    return ratio.select(
        "sec_code",
        "alert_percent",
        "window_start",
        epoch_seconds(F.col("window_end")).alias("window_end"),
    )


def restated_alerts(messages: DataFrame, window_seconds: int = 10, delay_seconds: int = 5) -> DataFrame:
    """Windows whose alert changes when the records count that came too late.

    Each account's sums are kept apart for on-time and late records. The live
    alert adds up the former, the restated one both, in the same aggregation.
    """
    decoded = decode_orders(messages, fields=RATIO_FIELDS, with_raw_ts=True)
    timed = decoded.withColumn("event_ts", epoch_text_to_timestamp(F.col("ts_raw"), digits_only=True))
    marked = mark_late(
        timed.where("event_ts IS NOT NULL").drop("ts_raw"), "msg_offset", F.unix_micros("event_ts"), window_seconds,
        delay_seconds * 1_000_000, dedup_key="msg_offset", sizing=messages.select("msg_offset"),
    )
    groups = ["sec_code", "window_start"]
    partials = self_trade_partials(tumble(marked, "event_ts", window_seconds), [*groups, "late"])
    versions = F.when(F.col("late"), F.array(F.lit("restated"))).otherwise(F.array(F.lit("live"), F.lit("restated")))
    partials = partials.withColumn("version", F.explode(versions)).drop("late")
    ratio = ratio_from_partials(merge_partials(partials, [*groups, "version"]), [*groups, "version"], when_not_positive="null")
    of = lambda version, column: F.max(F.when(F.col("version") == version, F.col(column)))
    return ratio.groupBy(*groups).agg(
        of("live", "alert_percent").alias("live_percent"), of("restated", "alert_percent").alias("restated_percent"),
        (of("restated", "n_rows") - F.coalesce(of("live", "n_rows"), F.lit(0))).alias("late_records"),
    ).where("NOT live_percent <=> restated_percent")


@job
def alert_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live alerts that late orders would have changed, with both values."""
    return restated_alerts(read_table(spark, data_dir, "order_messages", "msg_offset", "value"))


@job
def self_trade_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: 10 s self-trade alerts from the raw order topic, 5 s watermark."""
    messages = read_table(spark, data_dir, "order_messages", "msg_offset", "value")
    return alert_ratio_from_messages(messages)


def decoded_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The decoded order table, once per offset."""
    cols = ("msg_offset", *columns) if columns else ()
    return once_per(read_table(spark, data_dir, "stock_orders", *cols), "msg_offset")


@job
def self_trade_windowed(spark: SparkSession, data_dir: str, window_seconds: int = 10) -> DataFrame:
    """Self-trade ratio per security and 10 s window over decoded orders, no row late."""
    orders = decoded_orders(spark, data_dir, *RATIO_COLUMNS, "ts_long").where(F.col("ts_long").isNotNull())
    windowed = tumble(orders, micros_to_timestamp(F.col("ts_long")), window_seconds)
    ratio = self_trade_ratio(windowed, ["sec_code", "window_start", "window_end"])
    return ratio.select("sec_code", "window_start", "window_end", "alert_percent")


@job
def daily_self_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and UTC day: order count, two-sided accounts and the
    day's self-trade share (null when the day's total is not positive)."""
    orders = decoded_orders(spark, data_dir, *RATIO_COLUMNS, "ts_long").where(F.col("ts_long").isNotNull())
    dated = orders.withColumn("day", utc_date(micros_to_timestamp(F.col("ts_long"))))
    ratio = self_trade_ratio(dated, ["sec_code", "day"], when_not_positive="null")
    return ratio.select(
        "sec_code",
        "day",
        F.col("n_rows").alias("orders"),
        "two_sided_accounts",
        "alert_percent",
    )


@job
def self_trade_account_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per security and day, the ``top`` accounts by self-trade turnover.

    An account's self amount is the sum of its buy and sell amounts in the
    group, for accounts with at least one row on each side. Ranking happens
    over per-account sums (one row per account and group), not over orders.
    """
    orders = decoded_orders(spark, data_dir, *RATIO_COLUMNS, "ts_long").where(F.col("ts_long").isNotNull())
    ot, ac, di, pr, vo = (F.col(c) for c in ("order_type", "acct_id", "trade_dir", "order_price", "order_vol"))
    side = order_side(di)
    valid = valid_ratio_row(ot, ac, di, pr, vo) & side.isNotNull()
    per_account = (
        orders.where(valid)
        .select(
            "sec_code",
            utc_date(micros_to_timestamp(F.col("ts_long"))).alias("day"),
            "acct_id",
            side.alias("side"),
            signed_amount(ot, pr, vo).alias("amount"),
        )
        .groupBy("sec_code", "day", "acct_id")
        .agg(
            F.sum("amount").alias("self_amount"),
            F.count(F.when(F.col("side") == "buy", 1)).alias("_nb"),
            F.count(F.when(F.col("side") == "sell", 1)).alias("_ns"),
        )
        .where((F.col("_nb") > 0) & (F.col("_ns") > 0))
    )
    # Per-group top-k: Spark plans rank <= k as a WindowGroupLimit, so each
    # task keeps only k rows per group before the final window.
    order = Window.partitionBy("sec_code", "day").orderBy(F.col("self_amount").desc(), F.col("acct_id").asc())
    ranked = per_account.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("sec_code", "day", F.col("rank").cast("int"), "acct_id", F.col("self_amount").try_cast("bigint"))


@job
def signed_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: whole shares, signed amount (null beyond 64 bits) and side."""
    orders = decoded_orders(spark, data_dir, "order_type", "trade_dir", "order_price", "order_vol")
    ot, di, pr, vo = (F.col(c) for c in ("order_type", "trade_dir", "order_price", "order_vol"))
    return orders.select(
        "msg_offset",
        whole_shares(vo).alias("shares"),
        signed_amount(ot, pr, vo).try_cast("bigint").alias("amount"),
        order_side(di).alias("side"),
    )


@job
def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose account and direction are present and not blank, unchanged."""
    orders = decoded_orders(spark, data_dir, "acct_id", "trade_dir")
    return orders.where(not_blank(F.col("acct_id")) & not_blank(F.col("trade_dir"))).select(
        "msg_offset", "acct_id", "trade_dir"
    )


@job
def quick_round_trips(spark: SparkSession, data_dir: str, within_seconds: int = 10) -> DataFrame:
    """Per account, security and UTC day: orders that reverse the account's
    own opposite-side order in the same security within ``within_seconds``
    (a buy soon after its sell, or a sell soon after its buy).

    Each order's latest earlier buy and sell times come from a running
    maximum per (account, security) in time order, cut into one-minute
    chunks, so no pairs of orders are formed and a busy account is spread
    over many tasks. Only groups with at least one round trip are reported,
    with the round trips' signed turnover.
    """
    rows = read_table(spark, data_dir, "stock_orders", "msg_offset", *RATIO_COLUMNS, "ts_long")
    side = F.lower(F.col("trade_dir"))
    kept = rows.where(
        (F.col("order_type") == 0)
        & F.col("ts_long").isNotNull()
        & F.col("sec_code").isNotNull()
        & not_blank(F.col("acct_id"))
        & side.isin("b", "s")
    ).withColumn("_side", side)
    marked = prefix_aggregates(
        kept,
        [
            ("_last_buy", F.when(F.col("_side") == "b", F.col("ts_long")), "max"),
            ("_last_sell", F.when(F.col("_side") == "s", F.col("ts_long")), "max"),
        ],
        order_cols=["ts_long", "msg_offset"],
        chunk=int_div(F.col("ts_long"), 60_000_000),
        partition_cols=["acct_id", "sec_code"],
        dedup_key="msg_offset",
        sizing=rows,
    )
    opposite = F.when(F.col("_side") == "b", F.col("_last_sell")).otherwise(F.col("_last_buy"))
    trip = F.coalesce(F.col("ts_long") - opposite <= within_seconds * 1_000_000, F.lit(False))
    amount = signed_amount(F.col("order_type"), F.col("order_price"), F.col("order_vol"))
    trips = marked.select(
        "acct_id", "sec_code", utc_date(micros_to_timestamp(F.col("ts_long"))).alias("day"),
        trip.alias("_trip"), amount.alias("_amt"),
    )
    return (
        spread(trips, rows, "acct_id", "sec_code", "day")
        .groupBy("acct_id", "sec_code", "day")
        .agg(
            F.count("*").alias("orders"),
            F.count(F.when(F.col("_trip"), 1)).alias("round_trips"),
            F.sum(F.when(F.col("_trip"), F.col("_amt"))).try_cast("bigint").alias("round_trip_amount"),
        )
        .where(F.col("round_trips") > 0)
    )


# --- The same results stated in SQL (DuckDB) --------------------------------


def _json_bigint(field: str) -> str:
    return (
        f"CASE WHEN json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.{field}' AS BIGINT) "
        f"WHEN json_type(value, '$.{field}') = 'VARCHAR' AND regexp_full_match(value->>'$.{field}', '[+-]?[0-9]+') "
        f"THEN TRY_CAST(value->>'$.{field}' AS BIGINT) END"
    )


def _json_string(field: str) -> str:
    return f"CASE WHEN json_type(value, '$.{field}') = 'VARCHAR' THEN value->>'$.{field}' END"


SELF_TRADE_ALERTS_SQL = f"""
WITH m AS {once_per_offset_sql('order_messages')},
d AS (
  SELECT msg_offset,
         {_json_bigint('order_type')} AS order_type, {_json_string('acct_id')} AS acct_id,
         {_json_string('sec_code')} AS sec_code, {_json_string('trade_dir')} AS trade_dir,
         {_json_bigint('order_price')} AS order_price, {_json_bigint('order_vol')} AS order_vol,
         value->>'$.ts_long' AS ts_raw
  FROM m WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
t AS (
  SELECT *, CASE WHEN NOT regexp_full_match(ts_raw, '[0-9]+') THEN NULL
                 WHEN length(ts_raw) = 10 THEN CAST(ts_raw AS BIGINT) * 1000
                 WHEN length(ts_raw) = 13 THEN CAST(ts_raw AS BIGINT)
                 WHEN length(ts_raw) > 13 THEN CAST(substr(ts_raw, 1, 13) AS BIGINT) END AS et
  FROM d
),
h AS (
  SELECT *, max(et) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
  FROM t WHERE et IS NOT NULL
),
k AS (
  SELECT *, et - (et % 10000) AS ws FROM h
  WHERE hi IS NULL OR et - (et % 10000) + 10000 > hi - 5000
),
{self_trade_ratio_sql('k', ['sec_code', 'ws'])}
SELECT sec_code, {ratio_value_sql()} AS alert_percent, make_timestamp(ws * 1000) AS window_start,
       (ws + 10000) / 1000.0 AS window_end
FROM _rg WHERE total > 0
"""

SELF_TRADE_WINDOWED_SQL = f"""
WITH o AS (SELECT *, {window_start_sql('ts_long', 10)} AS window_start
           FROM {once_per_offset_sql('stock_orders')} WHERE ts_long IS NOT NULL),
{self_trade_ratio_sql('o', ['sec_code', 'window_start'])}
SELECT sec_code, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       {ratio_value_sql()} AS alert_percent
FROM _rg WHERE total > 0
"""

DAILY_SELF_TRADE_REPORT_SQL = f"""
WITH o AS (SELECT *, CAST(make_timestamp(ts_long) AS DATE) AS day
           FROM {once_per_offset_sql('stock_orders')} WHERE ts_long IS NOT NULL),
n AS (SELECT sec_code, day, count(*) AS orders FROM o GROUP BY sec_code, day),
{self_trade_ratio_sql('o', ['sec_code', 'day'])}
SELECT n.sec_code, n.day, n.orders, coalesce(_rg.two_sided, 0) AS two_sided_accounts,
       CASE WHEN _rg.total > 0 THEN {ratio_value_sql('_rg.self_amount', '_rg.total')} END AS alert_percent
FROM n LEFT JOIN _rg ON n.sec_code IS NOT DISTINCT FROM _rg.sec_code AND n.day = _rg.day
"""

SELF_TRADE_ACCOUNT_RANKING_SQL = f"""
WITH o AS (SELECT *, CAST(make_timestamp(ts_long) AS DATE) AS day
           FROM {once_per_offset_sql('stock_orders')} WHERE ts_long IS NOT NULL),
v AS (
  SELECT sec_code, day, acct_id, lower(trade_dir) AS d,
         order_price * (order_vol // 1000) * (CASE WHEN order_type <> 0 THEN -1 ELSE 1 END) AS amt
  FROM o WHERE order_type IS NOT NULL AND order_price IS NOT NULL AND order_vol IS NOT NULL
    AND {not_blank_sql('acct_id')} AND {not_blank_sql('trade_dir')} AND order_vol // 1000 > 0
    AND lower(trade_dir) IN ('b', 's')
),
a AS (
  SELECT sec_code, day, acct_id, sum(amt) AS self_amount FROM v GROUP BY sec_code, day, acct_id
  HAVING count(CASE WHEN d = 'b' THEN 1 END) > 0 AND count(CASE WHEN d = 's' THEN 1 END) > 0
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY sec_code, day ORDER BY self_amount DESC, CAST(acct_id AS BLOB)) AS rank
  FROM a
)
SELECT sec_code, day, CAST(rank AS INTEGER) AS rank, acct_id, self_amount FROM r WHERE rank <= 10
"""

SIGNED_TURNOVER_SQL = f"""
SELECT msg_offset, order_vol // 1000 AS shares,
       order_price * (order_vol // 1000) * (CASE WHEN order_type <> 0 THEN -1 WHEN order_type = 0 THEN 1 END) AS amount,
       CASE WHEN lower(trade_dir) = 'b' THEN 'buy' WHEN lower(trade_dir) = 's' THEN 'sell' END AS side
FROM {once_per_offset_sql('stock_orders')}
"""

DROP_BLANK_ROWS_SQL = f"""
SELECT msg_offset, acct_id, trade_dir FROM {once_per_offset_sql('stock_orders')}
WHERE {not_blank_sql('acct_id')} AND {not_blank_sql('trade_dir')}
"""

QUICK_ROUND_TRIPS_SQL = f"""
WITH o AS (
  SELECT *, lower(trade_dir) AS side FROM {once_per_offset_sql('stock_orders')}
  WHERE order_type = 0 AND ts_long IS NOT NULL AND sec_code IS NOT NULL AND {not_blank_sql('acct_id')}
    AND lower(trade_dir) IN ('b', 's')
),
m AS (
  SELECT *,
    max(CASE WHEN side = 'b' THEN ts_long END) OVER w AS last_buy,
    max(CASE WHEN side = 's' THEN ts_long END) OVER w AS last_sell
  FROM o
  WINDOW w AS (PARTITION BY acct_id, sec_code ORDER BY ts_long, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
t AS (
  SELECT acct_id, sec_code, CAST(make_timestamp(ts_long) AS DATE) AS day,
         coalesce(ts_long - CASE WHEN side = 'b' THEN last_sell ELSE last_buy END <= 10000000, false) AS trip,
         order_price * (order_vol // 1000) AS amt
  FROM m
)
SELECT acct_id, sec_code, day, count(*) AS orders, count(CASE WHEN trip THEN 1 END) AS round_trips,
       sum(CASE WHEN trip THEN amt END) AS round_trip_amount
FROM t GROUP BY acct_id, sec_code, day HAVING count(CASE WHEN trip THEN 1 END) > 0
"""
