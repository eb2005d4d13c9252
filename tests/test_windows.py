import duckdb
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duck
from tidemark.plans import windows as wn


def test_tumble_sum(spark, data_dir):
    assert_matches_sql(wn.tumble_sum(spark, data_dir), data_dir, wn.TUMBLE_SUM_SQL)


def test_cancel_share(spark, data_dir):
    assert_matches_sql(wn.cancel_share_window(spark, data_dir), data_dir, wn.CANCEL_SHARE_WINDOW_SQL)


def test_volume_window_carry(spark, data_dir):
    assert_matches_sql(wn.volume_window_carry(spark, data_dir), data_dir, wn.VOLUME_WINDOW_CARRY_SQL)


def test_window_emit_all(spark, data_dir):
    assert_matches_sql(wn.window_emit_all(spark, data_dir), data_dir, wn.WINDOW_EMIT_ALL_SQL)


def test_late_order_audit(spark, data_dir):
    assert_matches_sql(wn.late_order_audit(spark, data_dir), data_dir, wn.LATE_ORDER_AUDIT_SQL)


def test_idname_window_tag(spark, data_dir):
    assert_matches_sql(wn.idname_window_tag(spark, data_dir), data_dir, wn.IDNAME_WINDOW_TAG_SQL)


def test_match_report_window_volume(spark, data_dir):
    assert_matches_sql(
        wn.match_report_window_volume(spark, data_dir), data_dir, wn.MATCH_REPORT_WINDOW_VOLUME_SQL
    )


def test_approx_distinct_within_five_percent(spark, data_dir):
    got = {
        (r["sec_code"], r["window_start"]): r["approx_accounts"]
        for r in wn.approx_distinct_accounts_window(spark, data_dir).collect()
    }
    exact = (
        spark.read.parquet(f"{data_dir}/stock_orders.parquet")
        .where("ts_long is not null and sec_code is not null and acct_id is not null")
        .groupBy("sec_code", F.window(F.timestamp_micros("ts_long"), "60 seconds").start.alias("ws"))
        .agg(F.countDistinct("acct_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        est = got[(r["sec_code"], r["ws"])]
        assert abs(est - r["n"]) <= 0.05 * r["n"]


def test_price_quantiles_rank_bounds(spark, data_dir):
    rows = wn.approx_price_quantiles_daily(spark, data_dir).collect()
    con = duck(data_dir)
    prices = {}
    for sec, day, p in con.execute(
        "SELECT sec_code, CAST(make_timestamp(ts_long) AS DATE), order_price FROM "
        "(SELECT DISTINCT ON (msg_offset) * FROM stock_orders) "
        "WHERE order_price IS NOT NULL AND sec_code IS NOT NULL AND ts_long IS NOT NULL"
    ).fetchall():
        prices.setdefault((sec, day), []).append(p)
    assert len(rows) == len(prices)
    for r in rows:
        vals = sorted(prices[(r["sec_code"], r["day"])])
        n = len(vals)
        assert r["n"] == n
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            target = -(-int(q * 100) * n // 100)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
    assert duckdb is not None


def test_window_price_sum_job_round_trip(spark, data_dir):
    direct = wn.window_price_sums_from_messages(
        spark.read.parquet(f"{data_dir}/order_messages.parquet").select("msg_offset", "value")
    )
    published = wn.window_price_sum_job(spark, data_dir)
    key = ["sec_code", "window_start"]
    a = sorted(map(tuple, direct.select(*key, "sum_order_price", "window_end").collect()), key=repr)
    b = sorted(map(tuple, published.select(*key, "sum_order_price", "window_end").collect()), key=repr)
    assert a == b and len(a) > 0


def test_hll_option_is_close_on_larger_groups(spark, data_dir):
    exact = {(r.sec_code, r.window_start): r.approx_accounts for r in wn.approx_distinct_accounts_window(spark, data_dir).collect()}
    sketch = {
        (r.sec_code, r.window_start): r.approx_accounts
        for r in wn.approx_distinct_accounts_window(spark, data_dir, method="hll").collect()
    }
    assert exact.keys() == sketch.keys()
    big = [k for k, n in exact.items() if n >= 10]
    assert big
    assert all(abs(sketch[k] - exact[k]) <= 0.05 * exact[k] for k in big)
