"""Small jobs: the countdown feedback loop over part sizes, and a nested
inner / left / full outer join report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.iterate import countdown
from tidemark.sources.tables import once_per, read_table
from tidemark.plans.job import job


@job
def countdown_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each part size seeds a countdown: s, s-1, ..., 1 (a seed <= 0 emits
    only itself), one row per emitted value."""
    seeds = read_table(spark, data_dir, "part", "p_partkey", "p_size").select(
        F.col("p_partkey").cast("bigint").alias("p_partkey"), F.col("p_size").cast("bigint").alias("value")
    )
    return countdown(seeds, "value")


@job
def nested_outer_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined (inner) to a derived account-activity table.

    The derived table is the union (without duplicates) of
    * a filtered left join: buy-side confirmations left-joined to the trade
      reports whose buy account matches (accounts that bought), and
    * a full outer join of orders' and confirmations' per-account counts
      (accounts seen on either feed).
    Each source order row is matched to the derived rows of its account.
    """
    confirms = once_per(read_table(spark, data_dir, "trade_confirms", "msg_offset", "acct_id", "trade_dir"), "msg_offset")
    # The derived table has one row per account, so each side is reduced to that before the join.
    reports = read_table(spark, data_dir, "match_reports", "buy").select(
        F.try_element_at(F.col("buy"), F.lit("acct_id")).alias("acct_id")
    ).distinct()
    bought = (
        confirms.where(F.lower(F.col("trade_dir")) == "b")
        .select("acct_id")
        .distinct()
        .join(reports, "acct_id", "left")
        .select("acct_id", F.lit("confirmed_buy").alias("feed"))
    )
    order_accounts = read_table(spark, data_dir, "stock_orders", "acct_id").groupBy("acct_id").agg(F.count("*").alias("n_orders"))
    confirm_accounts = confirms.groupBy("acct_id").agg(F.count("*").alias("n_confirms"))
    either = order_accounts.join(confirm_accounts, "acct_id", "full").select(
        "acct_id",
        F.when(F.col("n_orders").isNull(), F.lit("confirms_only"))
        .when(F.col("n_confirms").isNull(), F.lit("orders_only"))
        .otherwise(F.lit("both"))
        .alias("feed"),
    )
    derived = bought.union(either).distinct()
    source = once_per(read_table(spark, data_dir, "stock_orders", "msg_offset", "order_no", "acct_id", "sec_code"), "msg_offset")
    return source.join(derived, "acct_id", "inner").select("msg_offset", "order_no", "acct_id", "sec_code", "feed")


COUNTDOWN_SQL = """
SELECT p_partkey, CASE WHEN p_size >= 1 THEN unnest(range(p_size, 0, -1)) END AS value FROM part WHERE p_size >= 1
UNION ALL
SELECT p_partkey, p_size FROM part WHERE p_size <= 0
"""

NESTED_OUTER_JOINS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_offset) AS _k FROM trade_confirms) WHERE _k = 1),
r AS (SELECT DISTINCT ON (report_id) buy['acct_id'] AS acct_id FROM match_reports),
bought AS (SELECT c.acct_id, 'confirmed_buy' AS feed FROM c LEFT JOIN r ON c.acct_id = r.acct_id WHERE lower(c.trade_dir) = 'b'),
oa AS (SELECT acct_id, count(*) AS n_orders FROM stock_orders GROUP BY acct_id),
ca AS (SELECT acct_id, count(*) AS n_confirms FROM c GROUP BY acct_id),
either AS (
  SELECT coalesce(oa.acct_id, ca.acct_id) AS acct_id,
         CASE WHEN oa.n_orders IS NULL THEN 'confirms_only' WHEN ca.n_confirms IS NULL THEN 'orders_only' ELSE 'both' END AS feed
  FROM oa FULL JOIN ca ON oa.acct_id = ca.acct_id
),
derived AS (SELECT * FROM bought UNION SELECT * FROM either),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_offset) AS _k FROM stock_orders) WHERE _k = 1)
SELECT s.msg_offset, s.order_no, s.acct_id, s.sec_code, d.feed FROM s JOIN derived d ON s.acct_id = d.acct_id
"""
