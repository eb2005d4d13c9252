from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tidemark.operators.selftrade import self_trade_ratio
from tidemark.plans import surveillance as sv

# Hand-derived cases: (order_type, account, direction, price, volume) rows of
# one security and one window, and the expected ratio (None: no row).
RATIO_CASES = [
    ([(0, "A", "B", 100, 2000), (0, "A", "S", 100, 1000), (0, "C", "B", 100, 7000)], 0.30),
    ([(0, "A", "B", 100, 1000), (1, "A", "B", 100, 1000), (0, "A", "S", 100, 1000), (0, "C", "B", 100, 3000)], 0.25),
    ([(0, "A", "b", 100, 1000), (0, "A", "S", 100, 1000), (0, "C", "X", 100, 2000)], 0.50),
    ([(0, "A", "B", 100, 1999), (0, "A", "S", 100, 999)], 0.00),
    ([(1, "A", "B", 100, 1000)], None),
    ([(0, "A", "B", 14, 1000), (0, "A", "S", 15, 1000), (0, "C", "B", 171, 1000)], 0.15),
    ([(0, "A", "B", 1449995, 1000), (0, "A", "S", 1, 1000), (0, "C", "B", 8550004, 1000)], 0.14),
    ([(0, "A", "B", 100, 1000), (0, "A", "S", 100, 1000), (1, "C", "B", 100, 1000)], 2.00),
    ([(1, "A", "B", 14, 1000), (1, "A", "S", 15, 1000), (0, "C", "B", 229, 1000)], -0.15),
    # Blank accounts and directions are skipped (a tab is blank).
    ([(0, "\t", "B", 100, 1000), (0, "A", " ", 100, 1000), (0, "A", "B", 100, 1000), (0, "A", "S", 100, 1000)], 1.0),
]


def _ratio(spark, rows, **kw):
    df = spark.createDataFrame(
        [(i, "P", *r) for i, case in enumerate(rows) for r in case],
        "case int, sec_code string, order_type bigint, acct_id string, trade_dir string, order_price bigint, order_vol bigint",
    )
    out = self_trade_ratio(df, ["case"], **kw)
    return {r["case"]: r["alert_percent"] for r in out.collect()}


def test_ratio_hand_cases(spark):
    got = _ratio(spark, [c for c, _ in RATIO_CASES])
    for i, (_, expected) in enumerate(RATIO_CASES):
        assert got.get(i) == expected, (i, got.get(i), expected)


def test_ratio_zero_mode_keeps_empty_groups(spark):
    got = _ratio(spark, [[(1, "A", "B", 100, 1000)], [(0, "A", "B", 100, 10)]], when_not_positive="zero")
    assert got == {0: 0.0, 1: 0.0}


def test_retraction_undoes_its_insert(spark):
    rows = [
        (1, 0, "A", "B", 100, 2000),
        (1, 0, "A", "S", 100, 1000),
        (1, 0, "C", "B", 100, 7000),
        (-1, 0, "C", "B", 100, 7000),
    ]
    df = spark.createDataFrame(
        [("P", *r) for r in rows],
        "sec_code string, sign int, order_type bigint, acct_id string, trade_dir string, order_price bigint, order_vol bigint",
    )
    out = self_trade_ratio(df, ["sec_code"], sign="sign").collect()
    assert out[0]["alert_percent"] == 1.0


def test_self_trade_alert_matches_sql(spark, data_dir):
    assert_matches_sql(sv.self_trade_alert(spark, data_dir), data_dir, sv.SELF_TRADE_ALERTS_SQL)


def test_self_trade_windowed_matches_sql(spark, data_dir):
    assert_matches_sql(sv.self_trade_windowed(spark, data_dir), data_dir, sv.SELF_TRADE_WINDOWED_SQL)


def test_daily_report_matches_sql(spark, data_dir):
    assert_matches_sql(sv.daily_self_trade_report(spark, data_dir), data_dir, sv.DAILY_SELF_TRADE_REPORT_SQL)


def test_account_ranking_matches_sql(spark, data_dir):
    assert_matches_sql(
        sv.self_trade_account_ranking(spark, data_dir), data_dir, sv.SELF_TRADE_ACCOUNT_RANKING_SQL
    )


def test_signed_turnover_and_blank_rows(spark, data_dir):
    assert_matches_sql(sv.signed_turnover(spark, data_dir), data_dir, sv.SIGNED_TURNOVER_SQL)
    assert_matches_sql(sv.drop_blank_rows(spark, data_dir), data_dir, sv.DROP_BLANK_ROWS_SQL)


def test_flagship_plan_has_no_python(spark, data_dir):
    plan = sv.self_trade_alert(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None


def test_quick_round_trips_matches_sql(spark, data_dir):
    out = sv.quick_round_trips(spark, data_dir)
    assert_matches_sql(out, data_dir, sv.QUICK_ROUND_TRIPS_SQL)
    assert out.count() > 0
