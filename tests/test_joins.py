from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, rows_of
from tidemark.operators import joins as jn
from tidemark.plans import joins as pj


def test_order_confirm_join(spark, data_dir):
    assert_matches_sql(pj.order_confirm_join(spark, data_dir), data_dir, pj.ORDER_CONFIRM_JOIN_SQL)


def test_changelog_matches_sql_and_nets_to_left_join(spark, data_dir):
    log = pj.order_confirm_changelog(spark, data_dir)
    assert_matches_sql(log, data_dir, pj.ORDER_CONFIRM_CHANGELOG_SQL)
    cols = ["sec_code", "order_type", "acct_id", "trade_dir", "trade_price", "trade_vol", "ts_long"]
    ins = log.where("is_acc").select(*cols).exceptAll(log.where("not is_acc").select(*cols))
    left = pj.order_confirm_join(spark, data_dir).select(
        "sec_code", "order_type", F.lit(None).cast("string").alias("acct_id"), "trade_dir", "trade_price", "trade_vol", "ts_long"
    )
    # acct_id of the join comes from the confirmation: compare on the other columns.
    assert rows_of(ins.drop("acct_id")) == rows_of(left.drop("acct_id"))


def test_changelog_small_case(spark):
    o = spark.createDataFrame(
        [(1, 10, "P", 0, 100), (2, 11, "P", 0, 100), (3, 12, "P", 0, None), (4, 13, "P", 0, 100)],
        "msg_offset long, order_no long, sec_code string, order_type long, ts_long long",
    )
    c = spark.createDataFrame(
        [(7, 10, "A", "B", 1, 1000, 50), (8, 11, "A", "B", 1, 1000, 150), (9, 11, "A", "S", 1, 1000, 160), (10, 12, "A", "B", 1, 1000, 1)],
        "msg_offset long, order_no long, acct_id string, trade_dir string, trade_price long, trade_vol long, ts_long long",
    )
    rows = jn.changelog(o, c).collect()
    by = {}
    for r in rows:
        by.setdefault(r.ts_long, []).append((r.acct_id is None, r.is_acc))
    # order 10: confirmation earlier -> only the pair
    # order 11: two later confirmations -> padded insert, retraction, two pairs
    # order 12: null time -> none earlier -> padded insert, retraction, one pair
    # order 13: no confirmation -> padded insert only
    assert len(rows) == 1 + 4 + 3 + 1
    assert sum(1 for r in rows if not r.is_acc) == 2


def test_changelog_inserts(spark, data_dir):
    assert_matches_sql(pj.changelog_inserts(spark, data_dir), data_dir, pj.CHANGELOG_INSERTS_SQL)


def test_confirmed_self_trade_window(spark, data_dir):
    assert_matches_sql(pj.confirmed_self_trade_window(spark, data_dir), data_dir, pj.CONFIRMED_SELF_TRADE_WINDOW_SQL)


def test_confirmed_price_window_sum(spark, data_dir):
    assert_matches_sql(pj.confirmed_price_window_sum(spark, data_dir), data_dir, pj.CONFIRMED_PRICE_WINDOW_SUM_SQL)


def test_window_pairs_and_cogroup(spark, data_dir):
    assert_matches_sql(pj.order_confirm_window_pairs(spark, data_dir), data_dir, pj.ORDER_CONFIRM_WINDOW_PAIRS_SQL)
    assert_matches_sql(pj.order_confirm_cogroup(spark, data_dir), data_dir, pj.ORDER_CONFIRM_COGROUP_SQL)


def test_window_pairs_two_by_three(spark):
    o = spark.createDataFrame(
        [(1, 5, "A", "B", 10, 1000, 1_000_000), (2, 5, "A", "B", 10, 1000, 2_000_000)],
        "msg_offset long, order_no long, acct_id string, trade_dir string, order_price long, order_vol long, ts_long long",
    )
    c = spark.createDataFrame(
        [(3, 5, "C", "S", 10, 1000, 1_500_000), (4, 5, "C", "S", 10, 1000, 2_500_000), (6, 5, "C", "S", 10, 1000, 2_900_000),
         (7, 5, "C", "S", 10, 1000, 3_000_000)],
        "msg_offset long, order_no long, acct_id string, trade_dir string, trade_price long, trade_vol long, ts_long long",
    )
    out = jn.window_pairs(o, c, 3).collect()
    assert len(out) == 12 and sum(1 for r in out if r.tag == "order") == 6


def test_connect(spark, data_dir):
    assert_matches_sql(pj.order_confirm_connect(spark, data_dir), data_dir, pj.ORDER_CONFIRM_CONNECT_SQL)


def test_routing(spark, data_dir):
    assert_matches_sql(pj.sec_route_multi_sink(spark, data_dir), data_dir, pj.SEC_ROUTE_MULTI_SINK_SQL)
    assert_matches_sql(pj.sec_side_output(spark, data_dir), data_dir, pj.SEC_SIDE_OUTPUT_SQL)


def test_routing_replay_adds_nothing(spark, data_dir, tmp_path):
    target = str(tmp_path / "sinks")
    first = pj.sec_route_multi_sink(spark, data_dir, target=target, batch_id=3).count()
    again = pj.sec_route_multi_sink(spark, data_dir, target=target, batch_id=3).count()
    assert first == again > 0


def test_self_trade_running(spark, data_dir):
    assert_matches_sql(pj.self_trade_running(spark, data_dir), data_dir, pj.SELF_TRADE_RUNNING_SQL)


def test_reconciliation_reports(spark, data_dir):
    assert_matches_sql(pj.order_dedup(spark, data_dir), data_dir, pj.ORDER_DEDUP_SQL)
    assert_matches_sql(pj.unconfirmed_orders(spark, data_dir), data_dir, pj.UNCONFIRMED_ORDERS_SQL)
    assert_matches_sql(pj.orphan_confirms(spark, data_dir), data_dir, pj.ORPHAN_CONFIRMS_SQL)
    assert_matches_sql(pj.fill_ratio_by_account(spark, data_dir), data_dir, pj.FILL_RATIO_BY_ACCOUNT_SQL)
    assert_matches_sql(pj.union_distinct(spark, data_dir), data_dir, pj.UNION_DISTINCT_SQL)
