"""Trading patterns that surveillance looks for across orders and accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.money import int_div
from tidemark.functions.text import not_blank
from tidemark.operators.graph import strong_components
from tidemark.operators.prefix import prefix_aggregate
from tidemark.plans.job import job
from tidemark.plans.oracle_parts import not_blank_sql
from tidemark.sources.tables import read_table

SECOND = 1_000_000


@job
def circular_trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of a security among which traded shares can travel in a circle.

    A trade report moves shares from its seller to its buyer. Accounts that such
    transfers lead to from each other, over any number of others, form a ring.
    """
    text = lambda side, name: F.try_element_at(side, F.lit(name))
    reports = read_table(spark, data_dir, "match_reports").dropDuplicates(["report_id"])
    transfers = reports.select(
        text("buy", "sec_code").alias("sec_code"), text("sell", "acct_id").alias("seller"), text("buy", "acct_id").alias("buyer")
    ).where("sec_code IS NOT NULL AND seller <> buyer").groupBy("sec_code", "seller", "buyer").agg(F.count("*").alias("reports"))
    account = lambda name: F.struct("sec_code", F.col(name).alias("acct_id"))
    transfers = transfers.select(account("seller").alias("a"), account("buyer").alias("b"), "reports")
    rings = strong_components(transfers)
    ends = transfers.join(rings.toDF("a", "component"), "a").join(rings.toDF("b", "other"), "b").where("component = other")
    inside = ends.groupBy("component").agg(F.sum("reports").alias("ring_reports"))
    sizes = rings.groupBy("component").agg(F.count("*").alias("ring_accounts"))
    return rings.join(sizes, "component").join(inside, "component").select(
        "node.sec_code", "node.acct_id", F.col("component.acct_id").alias("ring_id"), "ring_accounts", "ring_reports"
    )


CIRCULAR_TRADING_RINGS_SQL = """
WITH RECURSIVE t AS (
  SELECT buy['sec_code'] AS sec_code, sell['acct_id'] AS a, buy['acct_id'] AS b
  FROM (SELECT *, row_number() OVER (PARTITION BY report_id) AS k FROM match_reports) WHERE k = 1
), e AS (SELECT * FROM t WHERE sec_code IS NOT NULL AND a <> b),
reach AS (SELECT sec_code, a, b FROM e UNION SELECT r.sec_code, r.a, e.b FROM reach r JOIN e ON e.sec_code = r.sec_code AND e.a = r.b),
ring AS (
  SELECT x.sec_code, x.a AS acct_id, min(x.b) AS ring_id, count(*) AS ring_accounts
  FROM reach x JOIN reach y ON x.sec_code = y.sec_code AND x.a = y.b AND x.b = y.a GROUP BY ALL HAVING count(*) > 1
)
SELECT r.sec_code, r.acct_id, r.ring_id, r.ring_accounts, (
  SELECT count(*) FROM e JOIN ring p ON p.sec_code = e.sec_code AND p.acct_id = e.a JOIN ring q ON q.sec_code = e.sec_code AND q.acct_id = e.b
  WHERE e.sec_code = r.sec_code AND p.ring_id = r.ring_id AND q.ring_id = r.ring_id
) AS ring_reports
FROM ring r
"""


def first_sent(orders: DataFrame) -> DataFrame:
    """Of each order that was sent again, the message with the lowest offset."""
    order = Window.partitionBy("order_no").orderBy("msg_offset")
    return orders.withColumn("_sent", F.row_number().over(order)).where("_sent = 1").drop("_sent")


def side_of(direction: Column) -> Column:
    """``B`` or ``S``, in whatever case it was sent; null for anything else."""
    return F.when(F.upper(direction).isin("B", "S"), F.upper(direction))


@job
def layering_cancel_bursts(
    spark: SparkSession, data_dir: str, cancel_seconds: int = 5, gap_seconds: int = 10, min_orders: int = 3
) -> DataFrame:
    """Bursts of orders that an account cancelled at once on one side, while it
    traded the security's other side.

    Bursts are runs of entries cancelled within ``cancel_seconds``, each at most
    ``gap_seconds`` after the one before. Running values in chunks of an hour find
    where a burst begins and which one an order falls into, so no orders are
    paired and a busy account is many tasks.
    """
    columns = ["msg_offset", "order_type", "acct_id", "order_no", "sec_code", "trade_dir", "order_vol", "withdraw_order_no", "order_status", "ts_long"]
    rows = first_sent(read_table(spark, data_dir, "order_flow", *columns)).where("ts_long IS NOT NULL AND NOT order_status <=> '2'")
    entries = rows.withColumn("side", side_of(F.col("trade_dir"))).where(
        (F.col("order_type") == 0) & F.col("sec_code").isNotNull() & not_blank(F.col("acct_id")) & F.col("side").isNotNull()
    ).select("order_no", "acct_id", "sec_code", "side", F.coalesce("order_vol", F.lit(0)).alias("vol"), F.col("ts_long").alias("ts"))
    cancels = rows.where("order_type = 1 AND withdraw_order_no IS NOT NULL").select(
        F.col("withdraw_order_no").alias("order_no"), F.col("ts_long").alias("cancel_ts")
    )
    after = entries.select("order_no", "ts").join(cancels, "order_no").where("cancel_ts >= ts")
    entries = entries.join(after.groupBy("order_no").agg(F.min("cancel_ts").alias("cancel_ts")), "order_no", "left")

    keys, hour = ["acct_id", "sec_code", "side"], int_div(F.col("ts"), 3600 * SECOND)
    fast = entries.where(F.col("cancel_ts") - F.col("ts") <= cancel_seconds * SECOND)
    fast = prefix_aggregate(fast, "ts", "before", ["ts", "order_no"], hour, keys)
    begins = F.when(F.col("before").isNull() | (F.col("ts") - F.col("before") > gap_seconds * SECOND), F.col("ts"))
    fast = prefix_aggregate(fast, begins, "start", ["ts", "order_no"], hour, keys, inclusive=True)
    bursts = fast.groupBy(*keys, "start").agg(
        F.max("cancel_ts").alias("end"), F.count("*").alias("cancelled_orders"), F.sum("vol").alias("cancelled_vol")
    ).where(F.col("cancelled_orders") >= min_orders)

    # A burst ends before the next one begins, so an order falls into the last
    # burst that began before it, or into none.
    other = F.when(F.col("side") == "B", "S").otherwise("B")
    held = entries.where("cancel_ts IS NULL").select("acct_id", "sec_code", other.alias("side"), "ts", "vol", F.lit(1).alias("kind"))
    marks = bursts.select(*keys, F.col("start").alias("ts"), F.lit(0).cast("bigint").alias("vol"), F.lit(0).alias("kind"))
    began = F.when(F.col("kind") == 0, F.col("ts"))
    placed = prefix_aggregate(marks.union(held.select(marks.columns)), began, "start", ["ts", "kind"], hour, keys, inclusive=True)
    opposite = placed.where("kind = 1").join(bursts.select(*keys, "start", "end"), [*keys, "start"]).where("ts <= end")
    opposite = opposite.groupBy(*keys, "start").agg(F.count("*").alias("opposite_orders"), F.sum("vol").alias("opposite_vol"))
    return bursts.join(opposite, [*keys, "start"]).select(
        "acct_id", "sec_code", F.col("side").alias("trade_dir"),
        F.timestamp_micros("start").alias("burst_start"), F.timestamp_micros("end").alias("burst_end"),
        "cancelled_orders", "cancelled_vol", "opposite_orders", "opposite_vol",
    )


LAYERING_CANCEL_BURSTS_SQL = f"""
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY msg_offset) AS k FROM order_flow)
  WHERE k = 1 AND ts_long IS NOT NULL AND order_status IS DISTINCT FROM '2'
), e AS (
  SELECT acct_id, sec_code, upper(trade_dir) AS side, coalesce(order_vol, 0) AS vol, ts_long AS ts, order_no,
    (SELECT min(c.ts_long) FROM r c WHERE c.order_type = 1 AND c.withdraw_order_no = r.order_no AND c.ts_long >= r.ts_long) AS cancel_ts
  FROM r WHERE order_type = 0 AND sec_code IS NOT NULL AND {not_blank_sql("acct_id")} AND upper(trade_dir) IN ('B', 'S')
), f AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= 10000000 THEN 0 ELSE 1 END AS begins
  FROM e WHERE cancel_ts - ts <= 5000000 WINDOW w AS (PARTITION BY acct_id, sec_code, side ORDER BY ts, order_no)
), b AS (
  SELECT acct_id, sec_code, side, min(ts) AS s, max(cancel_ts) AS t, count(*) AS n, sum(vol)::BIGINT AS v
  FROM (SELECT *, sum(begins) OVER (PARTITION BY acct_id, sec_code, side ORDER BY ts, order_no) AS g FROM f)
  GROUP BY acct_id, sec_code, side, g HAVING count(*) >= 3
)
SELECT b.acct_id, b.sec_code, b.side AS trade_dir, make_timestamp(s) AS burst_start, make_timestamp(t) AS burst_end,
  n AS cancelled_orders, v AS cancelled_vol, count(*) AS opposite_orders, sum(e.vol)::BIGINT AS opposite_vol
FROM b JOIN e ON e.acct_id = b.acct_id AND e.sec_code = b.sec_code AND e.side <> b.side AND e.cancel_ts IS NULL AND e.ts BETWEEN s AND t
GROUP BY ALL
"""


def next_in_time(rows: DataFrame, keys: list[str], span_seconds: int, value: Column, out: str, probes: Column) -> DataFrame:
    """The rows where ``probes`` holds, with ``out``: the first non-null ``value``
    of a later row (by ``ts``, then ``order_no``) with equal ``keys``. It may be
    missing if that row lies more than ``span_seconds`` ahead.

    Rows are cut by time into spans, and those with a value are also put into
    the span before, so no key's whole history meets in one task.
    """
    span = int_div(F.col("ts"), span_seconds * SECOND)
    cut = rows.withColumns({"_value": value, "_own": span, "_probe": probes})
    spans = F.when(F.col("_value").isNotNull(), F.array(F.col("_own"), F.col("_own") - 1)).otherwise(F.array("_own"))
    cut = cut.withColumn("_span", F.explode(spans))
    later = Window.partitionBy(*keys, "_span").orderBy("ts", "order_no").rowsBetween(1, Window.unboundedFollowing)
    found = cut.withColumn(out, F.first("_value", ignorenulls=True).over(later))
    return found.where("_probe AND _span = _own").drop("_value", "_own", "_probe", "_span")


@job
def front_running_candidates(
    spark: SparkSession, data_dir: str, large_vol: int = 5_000_000, lead_seconds: int = 60, exit_seconds: int = 600
) -> DataFrame:
    """Orders placed shortly before another account's large order on the same
    side, and reversed soon after it.

    Each large order names the next one of a different account. An order looks
    at the large order that follows it, or, if that is its own account's, at the
    one named there.
    """
    columns = ["msg_offset", "order_no", "order_type", "order_status", "acct_id", "sec_code", "trade_dir", "order_price", "order_vol", "ts_long"]
    orders = first_sent(read_table(spark, data_dir, "stock_orders", *columns)).withColumn("side", side_of(F.col("trade_dir"))).where(
        (F.col("order_type") == 0) & ~F.col("order_status").eqNullSafe("2") & F.col("ts_long").isNotNull()
        & F.col("sec_code").isNotNull() & not_blank(F.col("acct_id")) & F.col("side").isNotNull()
    ).select("order_no", "acct_id", "sec_code", "side", F.col("order_price").alias("price"), "order_vol", F.col("ts_long").alias("ts"))

    keys = ["sec_code", "side"]
    is_large = F.coalesce(F.col("order_vol") >= large_vol, F.lit(False))
    large = orders.where(is_large).select("order_no", "acct_id", *keys, "ts")
    # Where the account changes between large orders, the next one is another's.
    itself = F.struct("ts", "order_no", "acct_id")
    followed = next_in_time(large, keys, lead_seconds, itself, "next", F.lit(True))
    changes = F.when(F.col("next.acct_id") != F.col("acct_id"), F.col("next"))
    change = followed.withColumn("change", changes)
    other = next_in_time(change, keys, lead_seconds, F.col("change"), "later_change", F.lit(True))
    other = other.select("order_no", F.coalesce("change", "later_change").alias("other"))
    marked = orders.join(other, "order_no", "left")
    mark = F.when(is_large, F.struct("ts", "order_no", "acct_id", "other"))
    led = next_in_time(marked, keys, lead_seconds, mark, "large", F.lit(True))
    target = F.when(F.col("large.acct_id") == F.col("acct_id"), F.col("large.other")).otherwise(
        F.struct("large.ts", "large.order_no", "large.acct_id")
    )
    led = led.withColumn("large", target).where(F.col("large.ts") - F.col("ts") <= lead_seconds * SECOND)

    # The exit is looked for from the large order's place in time.
    order = F.struct("order_no", "side", "price").alias("entry")
    opposite = F.when(F.col("side") == "B", "S").otherwise("B")
    probes = led.select("acct_id", "sec_code", opposite.alias("side"), F.col("large.ts").alias("ts"), F.col("large.order_no").alias("order_no"), order)
    exits = orders.select("acct_id", "sec_code", "side", "ts", "order_no", F.lit(None).cast(probes.schema["entry"].dataType).alias("entry"), "price")
    both = probes.withColumn("price", F.lit(None).cast("bigint")).union(exits)
    exit_order = F.when(F.col("entry").isNull(), F.struct("ts", "order_no", "price"))
    out = next_in_time(both, ["acct_id", "sec_code", "side"], exit_seconds, exit_order, "exit", F.col("entry").isNotNull())
    gain = F.when(F.col("entry.side") == "B", F.col("exit.price") - F.col("entry.price")).otherwise(F.col("entry.price") - F.col("exit.price"))
    return out.where(F.col("exit.ts") - F.col("ts") <= exit_seconds * SECOND).select(
        F.col("entry.order_no").alias("order_no"), F.col("order_no").alias("large_order_no"), F.col("exit.order_no").alias("exit_order_no"),
        "acct_id", "sec_code", F.col("entry.side").alias("trade_dir"), gain.alias("gain"),
    )


FRONT_RUNNING_CANDIDATES_SQL = f"""
WITH o AS (
  SELECT order_no, acct_id, sec_code, upper(trade_dir) AS side, order_price AS price, order_vol AS vol, ts_long AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY msg_offset) AS k FROM stock_orders)
  WHERE k = 1 AND order_type = 0 AND order_status IS DISTINCT FROM '2' AND ts_long IS NOT NULL AND sec_code IS NOT NULL
    AND {not_blank_sql("acct_id")} AND upper(trade_dir) IN ('B', 'S')
), l AS (
  SELECT f.order_no, f.acct_id, f.sec_code, f.side, f.price, min((l.ts, l.order_no)) AS l
  FROM o f JOIN o l ON l.sec_code = f.sec_code AND l.side = f.side AND l.acct_id <> f.acct_id AND l.vol >= 5000000
    AND l.ts BETWEEN f.ts AND f.ts + 60000000 AND (l.ts, l.order_no) > (f.ts, f.order_no)
  GROUP BY ALL
), x AS (
  SELECT l.order_no, l.acct_id, l.sec_code, l.side, l.price, l.l, arg_min((x.order_no, x.price), (x.ts, x.order_no)) AS x
  FROM l JOIN o x ON x.sec_code = l.sec_code AND x.acct_id = l.acct_id AND x.side <> l.side
    AND x.ts BETWEEN l.l[1] AND l.l[1] + 600000000 AND (x.ts, x.order_no) > l.l
  GROUP BY ALL
)
SELECT order_no, l[2] AS large_order_no, x[1] AS exit_order_no, acct_id, sec_code, side AS trade_dir,
  CASE side WHEN 'B' THEN x[2] - price ELSE price - x[2] END AS gain
FROM x
"""
