"""Hot securities and large tables are spread over many tasks."""

from pyspark.sql import functions as F

from tidemark.operators.prefix import arrival_prior_max, prefix_aggregates
from tidemark.operators.selftrade import self_trade_partials, self_trade_ratio
from tidemark.plans.surveillance import quick_round_trips
from tidemark.plans.windows import volume_window_carry


def test_hot_security_spreads_over_tasks(spark):
    # Rows made up for the test: 3 000 orders, a third of them on one
    # security, traded by 300 accounts on both sides.
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("S"), (F.col("id") % 50).cast("string"))).alias("sec_code"),
        F.lit(0).cast("bigint").alias("order_type"),
        F.concat(F.lit("A"), (F.col("id") % 300).cast("string")).alias("acct_id"),
        F.when((F.col("id") / 300).cast("int") % 2 == 0, F.lit("B")).otherwise(F.lit("S")).alias("trade_dir"),
        F.lit(100).cast("bigint").alias("order_price"),
        F.lit(1000).cast("bigint").alias("order_vol"),
    )
    # Look at the shuffle's own partitioning: adaptive coalescing would merge
    # this small test's partitions.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partials = self_trade_partials(df, ["sec_code"]).where("sec_code = 'HOT'")
        tasks = partials.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert tasks > 1
    ratio = {r.sec_code: r.alert_percent for r in self_trade_ratio(df, ["sec_code"]).collect()}
    # Every account alternates sides every 300 ids, so all of HOT is two-sided.
    assert ratio["HOT"] == 1.0


def _most_rows_in_a_task(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def _orders(spark, n=40_000):
    """Orders made up for the test: 4 securities, 1,000 accounts, one order a second."""
    return spark.range(n).selectExpr(
        "id AS msg_offset", "id * 1000000 AS ts_long", "concat('s', id % 4) AS sec_code",
        "concat('a', id % 1000) AS acct_id", "if(id % 3 = 0, 'b', 's') AS trade_dir",
    )


def test_more_rows_of_a_rule_counter_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("tidemark.operators.prefix.TARGET_TASK_ROWS", 500)
    out = prefix_aggregates(
        _orders(spark), [("buys", F.expr("if(trade_dir = 'b', 1, 0)"), "sum")], ["ts_long", "msg_offset"],
        F.expr("ts_long div 60000000"), ["sec_code"], inclusive=True, dedup_key="msg_offset",
    )
    assert _most_rows_in_a_task(out) < 2500
    assert out.groupBy("sec_code").agg(F.max("buys")).agg(F.sum("max(buys)")).first()[0] == 13334


def test_more_rows_of_accounts_and_securities_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("tidemark.operators.prefix.TARGET_TASK_ROWS", 500)
    out = prefix_aggregates(
        _orders(spark), [("last", F.col("ts_long"), "max")], ["ts_long", "msg_offset"],
        F.expr("ts_long div 60000000"), ["acct_id", "sec_code"], dedup_key="msg_offset",
    )
    assert _most_rows_in_a_task(out) < 2500
    # Each account trades one security, every 1,000 seconds.
    assert out.where("ts_long - last = 1000000000").count() == 39_000


def test_more_rows_in_arrival_order_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("tidemark.operators.prefix.TARGET_TASK_ROWS", 500)
    monkeypatch.setattr("tidemark.operators.prefix.TARGET_CHUNK_ROWS", 60)
    out = arrival_prior_max(_orders(spark), "msg_offset", "ts_long", "high", dedup_key="msg_offset")
    assert _most_rows_in_a_task(out) < 2500
    assert out.where("high = ts_long - 1000000").count() == 39_999


def _order_table(spark, tmp_path):
    """A table of 40,000 orders made up for the test: each account sells, then
    buys the same security a second later."""
    spark.range(40_000).selectExpr(
        "id AS msg_offset", "id AS order_no", "id * 1000000 AS ts_long", "concat('s', id div 2 % 100) AS sec_code",
        "concat('a', id div 2) AS acct_id", "if(id % 2 = 0, 'S', 'B') AS trade_dir", "0L AS order_type",
        "10L AS order_price", "100L AS order_vol",
    ).write.parquet(f"{tmp_path}/stock_orders.parquet")
    return str(tmp_path)


def test_more_round_trips_take_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.operators.prefix.TARGET_TASK_ROWS", 500)
    out = quick_round_trips(spark, _order_table(spark, tmp_path))
    assert _most_rows_in_a_task(out) < 1250
    assert out.where("orders = 2 AND round_trips = 1").count() == 20_000


def test_more_volume_windows_take_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.operators.prefix.TARGET_TASK_ROWS", 500)
    out = volume_window_carry(spark, _order_table(spark, tmp_path))
    # Each task writes a file.
    assert out.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 1250
    assert out.where("order_vol = 200 AND trade_dir = 'S'").count() == 20_000
