"""Grouping reports: accounts per security and day, per-account nested volume
totals, and per-security account volumes merged from trade reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.epochs import micros_to_timestamp
from tidemark.functions.text import DIGITS, parse_long
from tidemark.operators.grouping import group_set, map_entry, merge_maps, nested_sum_map
from tidemark.operators.windows import utc_date
from tidemark.sources.tables import once_per, read_table
from tidemark.plans.job import job


@job
def group_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct accounts that ordered each security on each UTC day."""
    rows = read_table(spark, data_dir, "stock_orders", "sec_code", "acct_id", "ts_long").where(
        F.col("sec_code").isNotNull() & F.col("acct_id").isNotNull() & F.col("ts_long").isNotNull()
    )
    dated = rows.select("sec_code", utc_date(micros_to_timestamp(F.col("ts_long"))).alias("day"), "acct_id")
    sets = group_set(dated, ["sec_code", "day"], "acct_id", "accounts")
    return sets.withColumn("n_accounts", F.size("accounts").cast("int"))


@job
def nested_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: security -> direction -> total ordered volume."""
    rows = once_per(
        read_table(spark, data_dir, "stock_orders", "msg_offset", "acct_id", "sec_code", "trade_dir", "order_vol"),
        "msg_offset",
    ).where(
        F.col("acct_id").isNotNull() & F.col("sec_code").isNotNull() & F.col("trade_dir").isNotNull()
        & F.col("order_vol").isNotNull()
    )
    return nested_sum_map(rows, ["acct_id"], ["sec_code", "trade_dir"], "order_vol", "totals")


@job
def merge_count_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security: account -> traded volume, merged from each report's
    per-side account-to-volume entries."""
    reports = once_per(read_table(spark, data_dir, "match_reports"), "report_id")
    sides = []
    for side in ("buy", "sell"):
        m = F.col(side)
        sec = F.try_element_at(m, F.lit("sec_code"))
        acct = F.try_element_at(m, F.lit("acct_id"))
        vol = parse_long(F.try_element_at(m, F.lit("trade_vol")), DIGITS)
        sides.append(
            reports.select(sec.alias("sec_code"), map_entry(acct, vol).alias("entry")).where(
                F.col("sec_code").isNotNull() & acct.isNotNull() & vol.isNotNull()
            )
        )
    entries = sides[0].unionByName(sides[1])
    return merge_maps(entries, ["sec_code"], "entry", "volumes")


# --- The same results stated in SQL (DuckDB) --------------------------------

GROUP_COLLECT_SQL = """
SELECT sec_code, CAST(make_timestamp(ts_long) AS DATE) AS day,
       list_sort(list(DISTINCT acct_id)) AS accounts, CAST(count(DISTINCT acct_id) AS INTEGER) AS n_accounts
FROM stock_orders WHERE sec_code IS NOT NULL AND acct_id IS NOT NULL AND ts_long IS NOT NULL GROUP BY ALL
"""
