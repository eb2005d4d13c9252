"""Order / confirmation join jobs: the net left join, its changelog and the
windowed ratio over it, window joins and co-groups, routing of joined rows,
and the matching / reconciliation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.epochs import micros_to_timestamp
from tidemark.operators import joins as jn
from tidemark.operators.routing import route_all, route_first, write_routes
from tidemark.operators.selftrade import self_trade_ratio
from tidemark.operators.windows import tumble, utc_date
from tidemark.plans.oracle_parts import once_per_offset_sql, ratio_value_sql, self_trade_ratio_sql
from tidemark.session import fresh_work_path
from tidemark.sinks.json_sink import read_json_lines, write_json_lines
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.tables import once_per, read_table
from tidemark.plans.job import job

ORDER_COLUMNS = [
    "msg_offset", "order_type", "acct_id", "order_no", "sec_code", "trade_dir", "order_price",
    "order_vol", "act_no", "withdraw_order_no", "pbu", "order_status", "ts_long",
]
CONFIRM_COLUMNS = ["msg_offset", "order_no", "acct_id", "trade_dir", "trade_price", "trade_vol", "ts_long"]

CHANGELOG_SCHEMA = (
    "sec_code STRING, order_type BIGINT, acct_id STRING, trade_dir STRING, trade_price BIGINT, "
    "trade_vol BIGINT, ts_long BIGINT, is_acc BOOLEAN"
)


def orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Orders once per offset, partitioned by ``order_no`` for the join that
    follows (one shuffle covers copy removal and the join)."""
    cols = columns or tuple(ORDER_COLUMNS)
    if "msg_offset" not in cols:
        cols = ("msg_offset", *cols)
    return once_per(read_table(spark, data_dir, "stock_orders", *cols), "msg_offset", partition_by="order_no")


def confirms(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Confirmations once per offset, partitioned by ``order_no``."""
    cols = columns or tuple(CONFIRM_COLUMNS)
    if "msg_offset" not in cols:
        cols = ("msg_offset", *cols)
    return once_per(read_table(spark, data_dir, "trade_confirms", *cols), "msg_offset", partition_by="order_no")


@job
def order_confirm_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net left join of orders to confirmations by order number."""
    joined = jn.left_join_orders(
        orders(spark, data_dir, "order_no", "sec_code", "order_type", "acct_id", "ts_long"),
        confirms(spark, data_dir, "order_no", "trade_dir", "trade_price", "trade_vol"),
    )
    return joined.select(
        F.col("o_msg_offset").alias("order_offset"),
        "order_no",
        F.col("o_sec_code").alias("sec_code"),
        F.col("o_order_type").alias("order_type"),
        F.col("o_acct_id").alias("acct_id"),
        F.col("o_ts_long").alias("ts_long"),
        F.col("c_msg_offset").alias("confirm_offset"),
        F.col("c_trade_dir").alias("trade_dir"),
        F.col("c_trade_price").alias("trade_price"),
        F.col("c_trade_vol").alias("trade_vol"),
    )


def changelog_frame(spark: SparkSession, data_dir: str, order_filter=None) -> DataFrame:
    o = orders(spark, data_dir, "order_no", "sec_code", "order_type", "ts_long")
    if order_filter is not None:
        o = o.where(order_filter)
    return jn.changelog(o, confirms(spark, data_dir))


@job
def order_confirm_changelog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The left join's changelog, published as JSON objects (null fields kept)
    to the intermediate topic folder; the result is the published rows."""
    log = changelog_frame(spark, data_dir)
    target = target or fresh_work_path(spark, "order_confirm_changelog")
    write_json_lines(log, target)
    return read_json_lines(spark, target, CHANGELOG_SCHEMA)


@job
def changelog_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the insert rows of the changelog."""
    log = changelog_frame(spark, data_dir).where(F.col("is_acc"))
    return log.select("sec_code", "order_type", "ts_long", "acct_id", "trade_dir", "trade_price", "trade_vol")


@job
def confirmed_self_trade_window(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Self-trade ratio of confirmed trades per security and 10 s window of
    order time, read from the changelog written to an intermediate table.

    Padded rows carry no account, so they are skipped, and a retraction
    (``is_acc`` false) subtracts exactly what its insert added.
    """
    log = changelog_frame(spark, data_dir, F.col("ts_long").isNotNull())
    table = fresh_work_path(spark, "join_changelog")
    log.write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table)
    signed = stored.withColumn("_sign", F.when(F.col("is_acc"), 1).otherwise(-1))
    w = tumble(signed, micros_to_timestamp(F.col("ts_long")), seconds)
    ratio = self_trade_ratio(
        w, ["sec_code", "window_start", "window_end"], price="trade_price", volume="trade_vol",
        sign="_sign", when_not_positive="zero",
    )
    return ratio.select("sec_code", "window_start", "window_end", "alert_percent")


@job
def confirmed_price_window_sum(spark: SparkSession, data_dir: str, seconds: int = 3) -> DataFrame:
    """Inner join, then the orders' price sum per security and 3 s window of order time."""
    o = orders(spark, data_dir, "order_no", "sec_code", "order_price", "ts_long").where(F.col("ts_long").isNotNull())
    c = confirms(spark, data_dir, "order_no")
    pairs = o.drop("msg_offset").join(c.drop("msg_offset"), "order_no", "inner")
    w = tumble(pairs, micros_to_timestamp(F.col("ts_long")), seconds)
    return w.groupBy("sec_code", "window_start", "window_end").agg(F.sum("order_price").alias("sum_order_price"))


@job
def order_confirm_window_pairs(spark: SparkSession, data_dir: str, seconds: int = 3) -> DataFrame:
    return jn.window_pairs(orders(spark, data_dir), confirms(spark, data_dir), seconds)


@job
def order_confirm_cogroup(spark: SparkSession, data_dir: str, seconds: int = 3) -> DataFrame:
    return jn.window_cogroup(
        orders(spark, data_dir, "order_no", "ts_long"), confirms(spark, data_dir, "order_no", "ts_long"), seconds
    )


@job
def order_confirm_connect(spark: SparkSession, data_dir: str) -> DataFrame:
    return jn.connect(orders(spark, data_dir), confirms(spark, data_dir))


def _net_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return jn.left_join_orders(
        orders(spark, data_dir, "order_no", "sec_code", "order_type"), confirms(spark, data_dir, "order_no")
    ).select(
        F.col("o_sec_code").alias("sec_code"),
        F.col("o_order_type").alias("order_type"),
        F.when(F.col("c_msg_offset").isNotNull(), F.col("order_no")).alias("confirm_order_no"),
    )


# Sinks of the multi-insert and the exact security code each one takes.
def _ddl(df: DataFrame) -> str:
    """The columns of ``df`` as a schema to read them back with, which also
    holds when nothing was written."""
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


MULTI_SINK_ROUTES = [("side_output_01", "SEC00001"), ("side_output_02", "SEC00002")]


@job
def sec_route_multi_sink(spark: SparkSession, data_dir: str, target: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Route the net join rows to two sinks by exact security code.

    One pass writes both sinks (one folder each); the result is their content.
    """
    rows = _net_join_rows(spark, data_dir).select("sec_code", "order_type")
    routed = route_all(rows, [(name, F.col("sec_code") == code) for name, code in MULTI_SINK_ROUTES])
    target = target or fresh_work_path(spark, "multi_sink")
    write_routes(routed, target, "sink", batch_id)
    schema = f"{_ddl(routed.drop('sink'))}, sink STRING, batch_id BIGINT"
    return spark.read.schema(schema).parquet(target).select("sink", "sec_code", "order_type")


@job
def sec_side_output(spark: SparkSession, data_dir: str, target: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Every net join row to 'main'; the first case-insensitive security match
    also to side output 'p1' (sec_code, order_type) or 'p2' (sec_code, order_no)."""
    rows = _net_join_rows(spark, data_dir).withColumnRenamed("confirm_order_no", "order_no")
    lower = F.lower(F.col("sec_code"))
    routed = route_first(rows, [("p1", lower == "sec00001"), ("p2", lower == "sec00002")])
    shaped = routed.select(
        "route",
        "sec_code",
        F.when(F.col("route") != "p2", F.col("order_type")).alias("order_type"),
        F.when(F.col("route") != "p1", F.col("order_no")).alias("order_no"),
    )
    target = target or fresh_work_path(spark, "side_outputs")
    write_routes(shaped, target, "route", batch_id)
    schema = f"{_ddl(shaped.drop('route'))}, route STRING, batch_id BIGINT"
    return spark.read.schema(schema).parquet(target).select("route", "sec_code", "order_type", "order_no")


@job
def self_trade_running(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Running ratio per security over orders left-joined to confirmations,
    upserted by security into the alert table (latest value per security)."""
    joined = jn.left_join_orders(
        orders(spark, data_dir, "order_no", "sec_code", "order_type"),
        confirms(spark, data_dir, "order_no", "acct_id", "trade_dir", "trade_price", "trade_vol"),
    )
    ratio = self_trade_ratio(
        joined, ["o_sec_code"], order_type="o_order_type", acct="c_acct_id", direction="c_trade_dir",
        price="c_trade_price", volume="c_trade_vol", when_not_positive="zero",
    ).select(F.col("o_sec_code").alias("sec_code"), "alert_percent")
    table = KeyedTable(spark, table_path or fresh_work_path(spark, "alerts"), ["sec_code"], null_keys=True)
    last = table.last_batch()
    table.upsert(ratio, 0 if last is None else last + 1)
    return table.read()


@job
def order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order number: its lowest-offset row, all columns unchanged."""
    rows = read_table(spark, data_dir, "stock_orders", *ORDER_COLUMNS)
    others = [c for c in ORDER_COLUMNS if c != "order_no"]
    first = rows.groupBy("order_no").agg(F.min_by(F.struct(*others), F.col("msg_offset")).alias("_r"))
    return first.select(*[F.col("order_no") if c == "order_no" else F.col("_r." + c) for c in ORDER_COLUMNS])


@job
def unconfirmed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders (type 0, status '0') whose number no confirmation names."""
    cand = read_table(spark, data_dir, "stock_orders", "msg_offset", "order_no", "sec_code", "acct_id", "ts_long",
                      "order_type", "order_status").where((F.col("order_type") == 0) & (F.col("order_status") == "0"))
    first = cand.groupBy("order_no").agg(
        F.min_by(F.struct("sec_code", "acct_id", "ts_long"), F.col("msg_offset")).alias("_r")
    )
    named = read_table(spark, data_dir, "trade_confirms", "order_no")
    return first.join(named, "order_no", "left_anti").select("order_no", "_r.sec_code", "_r.acct_id", "_r.ts_long")


@job
def orphan_confirms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmations whose order number matches no order message."""
    c = confirms(spark, data_dir, "order_no", "acct_id", "ts_long")
    known = read_table(spark, data_dir, "stock_orders", "order_no")
    return c.join(known, "order_no", "left_anti").select("msg_offset", "order_no", "acct_id", "ts_long")


@job
def fill_ratio_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: ordered volume, confirmed volume and their ratio.

    Confirmed volume is summed per order number first, so the join carries one
    row per order.
    """
    rows = read_table(spark, data_dir, "stock_orders", "msg_offset", "order_no", "order_type", "acct_id", "order_vol", "ts_long")
    first = rows.groupBy("order_no").agg(
        F.min_by(F.struct("order_type", "acct_id", "order_vol", "ts_long"), F.col("msg_offset")).alias("_r")
    ).select("order_no", "_r.*").where(
        (F.col("order_type") == 0) & F.col("acct_id").isNotNull() & F.col("ts_long").isNotNull()
    )
    filled = confirms(spark, data_dir, "order_no", "trade_vol").groupBy("order_no").agg(
        F.sum("trade_vol").alias("filled")
    )
    per_order = first.join(filled, "order_no", "left")
    agg = per_order.groupBy("acct_id", utc_date(micros_to_timestamp(F.col("ts_long"))).alias("day")).agg(
        F.coalesce(F.sum("order_vol"), F.lit(0)).cast("bigint").alias("ordered_vol"),
        F.coalesce(F.sum("filled"), F.lit(0)).cast("bigint").alias("filled_vol"),
    )
    return agg.withColumn(
        "fill_ratio", F.when(F.col("ordered_vol") != 0, F.col("filled_vol") / F.col("ordered_vol"))
    )


@job
def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (order_no, acct_id) pairs seen in orders or confirmations."""
    a = read_table(spark, data_dir, "stock_orders", "order_no", "acct_id")
    b = read_table(spark, data_dir, "trade_confirms", "order_no", "acct_id")
    return a.union(b).distinct()


# --- The same results stated in SQL (DuckDB) --------------------------------

_O = once_per_offset_sql("stock_orders")
_C = once_per_offset_sql("trade_confirms")

ORDER_CONFIRM_JOIN_SQL = f"""
SELECT o.msg_offset AS order_offset, o.order_no, o.sec_code, o.order_type, o.acct_id, o.ts_long,
       c.msg_offset AS confirm_offset, c.trade_dir, c.trade_price, c.trade_vol
FROM {_O} o LEFT JOIN {_C} c ON o.order_no = c.order_no
"""

ORDER_CONFIRM_CHANGELOG_SQL = f"""
WITH o AS {_O}, c AS {_C},
f AS (
  SELECT o.msg_offset, o.sec_code, o.order_type, o.ts_long,
         EXISTS (SELECT 1 FROM c WHERE c.order_no = o.order_no AND c.ts_long < o.ts_long) AS earlier,
         EXISTS (SELECT 1 FROM c WHERE c.order_no = o.order_no) AS matched
  FROM o
)
SELECT sec_code, order_type, NULL::VARCHAR AS acct_id, NULL::VARCHAR AS trade_dir, NULL::BIGINT AS trade_price,
       NULL::BIGINT AS trade_vol, ts_long, true AS is_acc FROM f WHERE NOT earlier
UNION ALL
SELECT sec_code, order_type, NULL, NULL, NULL, NULL, ts_long, false FROM f WHERE NOT earlier AND matched
UNION ALL
SELECT o.sec_code, o.order_type, c.acct_id, c.trade_dir, c.trade_price, c.trade_vol, o.ts_long, true
FROM o JOIN c ON o.order_no = c.order_no
"""

CHANGELOG_INSERTS_SQL = f"""
SELECT sec_code, order_type, ts_long, acct_id, trade_dir, trade_price, trade_vol
FROM ({ORDER_CONFIRM_CHANGELOG_SQL}) WHERE is_acc
"""

CONFIRMED_SELF_TRADE_WINDOW_SQL = f"""
WITH o AS (SELECT * FROM {_O} WHERE ts_long IS NOT NULL),
p AS (
  SELECT o.sec_code, make_timestamp(o.ts_long - o.ts_long % 10000000) AS window_start, o.order_type,
         c.acct_id, c.trade_dir, c.trade_price AS order_price, c.trade_vol AS order_vol
  FROM o LEFT JOIN {_C} c ON o.order_no = c.order_no
),
g AS (SELECT DISTINCT sec_code, window_start FROM p),
{self_trade_ratio_sql('p', ['sec_code', 'window_start'])}
SELECT g.sec_code, g.window_start, g.window_start + INTERVAL 10 SECOND AS window_end,
       CASE WHEN _rg.total > 0 THEN {ratio_value_sql('_rg.self_amount', '_rg.total')} ELSE 0.0 END AS alert_percent
FROM g LEFT JOIN _rg ON g.sec_code IS NOT DISTINCT FROM _rg.sec_code AND g.window_start = _rg.window_start
"""

CONFIRMED_PRICE_WINDOW_SUM_SQL = f"""
SELECT o.sec_code, make_timestamp(o.ts_long - o.ts_long % 3000000) AS window_start,
       make_timestamp(o.ts_long - o.ts_long % 3000000 + 3000000) AS window_end, sum(o.order_price) AS sum_order_price
FROM {_O} o JOIN {_C} c ON o.order_no = c.order_no WHERE o.ts_long IS NOT NULL GROUP BY ALL
"""

ORDER_CONFIRM_WINDOW_PAIRS_SQL = f"""
WITH o AS (SELECT *, ts_long - ts_long % 3000000 AS ws FROM {_O} WHERE ts_long IS NOT NULL),
c AS (SELECT *, ts_long - ts_long % 3000000 AS ws FROM {_C} WHERE ts_long IS NOT NULL),
p AS (SELECT o.order_no, o.ws, o.msg_offset AS om, o.acct_id AS oa, o.trade_dir AS od, o.order_price AS op,
             o.order_vol AS ov, o.ts_long AS ot, c.msg_offset AS cm, c.acct_id AS ca, c.trade_dir AS cd,
             c.trade_price AS cp, c.trade_vol AS cv, c.ts_long AS ct
      FROM o JOIN c ON o.order_no = c.order_no AND o.ws = c.ws)
SELECT 'order' AS tag, order_no, make_timestamp(ws) AS window_start, om AS msg_offset, oa AS acct_id, od AS trade_dir,
       op AS price, ov AS vol, ot AS ts_long FROM p
UNION ALL
SELECT 'confirm', order_no, make_timestamp(ws), cm, ca, cd, cp, cv, ct FROM p
"""

ORDER_CONFIRM_COGROUP_SQL = f"""
WITH t AS (
  SELECT order_no, ts_long - ts_long % 3000000 AS ws, 0 AS side, msg_offset FROM {_O} WHERE ts_long IS NOT NULL
  UNION ALL
  SELECT order_no, ts_long - ts_long % 3000000, 1, msg_offset FROM {_C} WHERE ts_long IS NOT NULL
)
SELECT order_no, make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end,
       coalesce(list_sort(list(msg_offset) FILTER (WHERE side = 0)), []) AS order_offsets,
       coalesce(list_sort(list(msg_offset) FILTER (WHERE side = 1)), []) AS confirm_offsets
FROM t GROUP BY order_no, ws
"""

ORDER_CONFIRM_CONNECT_SQL = f"""
SELECT 'order' AS side, msg_offset, order_no, acct_id, trade_dir, ts_long, sec_code, order_type, order_price,
       order_vol, NULL::BIGINT AS trade_price, NULL::BIGINT AS trade_vol FROM {_O}
UNION ALL
SELECT 'confirm', msg_offset, order_no, acct_id, trade_dir, ts_long, NULL, NULL, NULL, NULL, trade_price, trade_vol
FROM {_C}
"""

SEC_ROUTE_MULTI_SINK_SQL = f"""
WITH j AS (SELECT o.sec_code, o.order_type FROM {_O} o LEFT JOIN {_C} c ON o.order_no = c.order_no)
SELECT 'side_output_01' AS sink, sec_code, order_type FROM j WHERE sec_code = 'SEC00001'
UNION ALL
SELECT 'side_output_02', sec_code, order_type FROM j WHERE sec_code = 'SEC00002'
"""

SEC_SIDE_OUTPUT_SQL = f"""
WITH j AS (SELECT o.sec_code, o.order_type, c.order_no FROM {_O} o LEFT JOIN {_C} c ON o.order_no = c.order_no)
SELECT 'main' AS route, sec_code, order_type, order_no FROM j
UNION ALL
SELECT 'p1', sec_code, order_type, NULL FROM j WHERE lower(sec_code) = 'sec00001'
UNION ALL
SELECT 'p2', sec_code, NULL, order_no FROM j WHERE lower(sec_code) = 'sec00002'
"""

SELF_TRADE_RUNNING_SQL = f"""
WITH p AS (
  SELECT o.sec_code, o.order_type, c.acct_id, c.trade_dir, c.trade_price AS order_price, c.trade_vol AS order_vol
  FROM {_O} o LEFT JOIN {_C} c ON o.order_no = c.order_no
),
g AS (SELECT DISTINCT sec_code FROM p),
{self_trade_ratio_sql('p', ['sec_code'])}
SELECT g.sec_code, CASE WHEN _rg.total > 0 THEN {ratio_value_sql('_rg.self_amount', '_rg.total')} ELSE 0.0 END AS alert_percent
FROM g LEFT JOIN _rg ON g.sec_code IS NOT DISTINCT FROM _rg.sec_code
"""

ORDER_DEDUP_SQL = """
SELECT msg_offset, order_type, acct_id, order_no, sec_code, trade_dir, order_price, order_vol, act_no,
       withdraw_order_no, pbu, order_status, ts_long
FROM (SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY msg_offset) AS _k FROM stock_orders) WHERE _k = 1
"""

UNCONFIRMED_ORDERS_SQL = """
SELECT order_no, sec_code, acct_id, ts_long FROM (
  SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY msg_offset) AS _k FROM stock_orders
  WHERE order_type = 0 AND order_status = '0'
) WHERE _k = 1 AND order_no NOT IN (SELECT order_no FROM trade_confirms)
"""

ORPHAN_CONFIRMS_SQL = f"""
SELECT msg_offset, order_no, acct_id, ts_long FROM {_C}
WHERE order_no NOT IN (SELECT order_no FROM stock_orders)
"""

FILL_RATIO_BY_ACCOUNT_SQL = f"""
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY msg_offset) AS _k FROM stock_orders)
  WHERE _k = 1 AND order_type = 0 AND acct_id IS NOT NULL AND ts_long IS NOT NULL
),
c AS (SELECT order_no, sum(trade_vol) AS filled FROM {_C} GROUP BY order_no),
a AS (
  SELECT f.acct_id, CAST(make_timestamp(f.ts_long) AS DATE) AS day,
         CAST(coalesce(sum(f.order_vol), 0) AS BIGINT) AS ordered_vol, CAST(coalesce(sum(c.filled), 0) AS BIGINT) AS filled_vol
  FROM f LEFT JOIN c ON f.order_no = c.order_no GROUP BY ALL
)
SELECT *, CASE WHEN ordered_vol <> 0 THEN filled_vol / ordered_vol END AS fill_ratio FROM a
"""

UNION_DISTINCT_SQL = """
SELECT order_no, acct_id FROM stock_orders UNION SELECT order_no, acct_id FROM trade_confirms
"""
