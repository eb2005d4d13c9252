from tests.conftest import assert_matches_sql, duck
from tidemark.plans import grouping as gp
from tidemark.plans import windows as wn


def test_group_collect(spark, data_dir):
    assert_matches_sql(gp.group_collect(spark, data_dir), data_dir, gp.GROUP_COLLECT_SQL)


def test_nested_totals_against_flat_sums(spark, data_dir):
    got = {}
    for r in gp.nested_totals(spark, data_dir).collect():
        for sec, dirs in r.totals.items():
            assert dirs
            for d, v in dirs.items():
                got[(r.acct_id, sec, d)] = v
    con = duck(data_dir)
    exp = {
        (a, s, d): v
        for a, s, d, v in con.execute(
            "SELECT acct_id, sec_code, trade_dir, sum(order_vol) FROM (SELECT DISTINCT ON (msg_offset) * FROM stock_orders) "
            "WHERE acct_id IS NOT NULL AND sec_code IS NOT NULL AND trade_dir IS NOT NULL AND order_vol IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    assert got == exp


def test_merge_count_maps_against_flat_sums(spark, data_dir):
    got = {}
    for r in gp.merge_count_maps(spark, data_dir).collect():
        for a, v in r.volumes.items():
            got[(r.sec_code, a)] = v
    con = duck(data_dir)
    exp = {}
    for side in ("buy", "sell"):
        for s, a, v in con.execute(
            f"SELECT {side}['sec_code'], {side}['acct_id'], CAST({side}['trade_vol'] AS BIGINT) FROM "
            f"(SELECT DISTINCT ON (report_id) * FROM match_reports) WHERE {side}['sec_code'] IS NOT NULL "
            f"AND {side}['acct_id'] IS NOT NULL AND regexp_full_match({side}['trade_vol'], '[0-9]+')"
        ).fetchall():
            exp[(s, a)] = exp.get((s, a), 0) + v
    assert got == exp


def test_match_report_self_trades(spark, data_dir):
    rows = {(r.sec_code, r.day): r for r in wn.match_report_self_trades(spark, data_dir).collect()}
    con = duck(data_dir)
    exp = con.execute(
        """
        WITH r AS (SELECT DISTINCT ON (report_id) * FROM match_reports),
        t AS (SELECT buy['sec_code'] AS s, buy['acct_id'] AS a, buy['trade_vol'] AS v, buy['ts_long'] AS t, sell['acct_id'] AS sa FROM r),
        k AS (SELECT s, CAST(make_timestamp(CASE WHEN length(t) = 10 THEN CAST(t AS BIGINT) * 1000000
                     WHEN length(t) = 13 THEN CAST(t AS BIGINT) * 1000
                     ELSE CAST(substr(t, 1, 13) AS BIGINT) * 1000 END) AS DATE) AS day, CAST(v AS BIGINT) AS v, a = sa AS same
              FROM t WHERE s IS NOT NULL AND a IS NOT NULL AND regexp_full_match(v, '[0-9]+')
                AND regexp_full_match(t, '[0-9]+') AND (length(t) = 10 OR length(t) >= 13))
        SELECT s, day, count(*), sum(v), coalesce(sum(CASE WHEN same THEN v END), 0) FROM k GROUP BY ALL
        """
    ).fetchall()
    assert len(rows) == len(exp)
    for s, d, n, vol, selfv in exp:
        r = rows[(s, d)]
        assert (r.reports, r.volume, r.self_volume) == (n, vol, selfv)
