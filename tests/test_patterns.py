"""Trading patterns and common raters, against SQL and against brute force."""

import os
import random

import duckdb
import pytest

from tests.conftest import assert_matches_sql, data_root
from tidemark.operators.graph import strong_components
from tidemark.plans import patterns, ratings, surveillance


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (patterns.circular_trading_rings, patterns.CIRCULAR_TRADING_RINGS_SQL),
        (patterns.front_running_candidates, patterns.FRONT_RUNNING_CANDIDATES_SQL),
        (patterns.layering_cancel_bursts, patterns.LAYERING_CANCEL_BURSTS_SQL),
        (ratings.related_goods, ratings.RELATED_GOODS_SQL),
    ],
)
def test_result_equals_sql(spark, folder, query, sql):
    folder = os.path.join(data_root(), folder)
    views = "order_flow", "match_reports", "stock_orders", "rating_lines"
    con = duckdb.connect()
    for name in views:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    assert_matches_sql(query(spark, folder), folder, sql, con)


def components_in_memory(edges):
    below = {}
    for a, b in edges:
        below.setdefault(a, set()).add(b)

    def reached(start):
        seen, open_nodes = set(), [start]
        while open_nodes:
            for b in below.get(open_nodes.pop(), ()):
                if b not in seen:
                    seen.add(b)
                    open_nodes.append(b)
        return seen

    paths = {n: reached(n) for e in edges for n in e}
    groups = {n: {m for m in paths[n] if n in paths[m]} | {n} for n in paths}
    return {(n, min(g)) for n, g in groups.items() if len(g) > 1}


def test_strong_components_of_random_graphs_chains_and_circles(spark):
    r = random.Random(1)
    edges = [(f"a{r.randrange(60):02}", f"a{r.randrange(60):02}") for _ in range(75)]
    edges += [(f"b{i:03}", f"b{i + 1:03}") for i in range(150)] + [(f"c{i:03}", f"c{(i * 7 + 7) % 154:03}") for i in range(0, 154)]
    edges += [("d1", "d2"), ("d2", "d1"), ("d2", "e1"), ("e1", "e2"), ("e2", "e1"), ("f", "f")]
    frame = spark.createDataFrame(edges, "a string, b string")
    assert {tuple(x) for x in strong_components(frame).collect()} == components_in_memory(edges)
    assert strong_components(frame.where("false")).count() == 0


def test_one_user_with_many_items_is_split(spark):
    rated = [(1, i) for i in range(40)] + [(u, i) for u in (2, 3) for i in range(u, 9)] + [(2, 2)]
    found = ratings.common_users(spark.createDataFrame(rated, "user long, item long"), block_items=7).collect()
    users = {i: {u for u, j in rated if j == i} for _, i in rated}
    assert {tuple(x) for x in found} == {(i, j, len(users[i] & users[j])) for i in users for j in users if i != j}


def test_restated_alerts_equal_both_runs(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/order_messages.parquet")
    runs = [
        {(r.sec_code, r.window_start): r.alert_percent for r in surveillance.alert_ratio_from_messages(messages, delay_seconds=d).collect()}
        for d in (5, 10**9)
    ]
    changed = {k: (runs[0].get(k), runs[1].get(k)) for k in runs[0] | runs[1] if runs[0].get(k) != runs[1].get(k)}
    found = surveillance.restated_alerts(messages).collect()
    assert {(r.sec_code, r.window_start): (r.live_percent, r.restated_percent) for r in found} == changed
    assert changed and all(r.late_records > 0 for r in found)


def test_one_oversized_price_leaves_other_alerts_alone(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/order_messages.parquet").select("msg_offset", "value")
    before = set(surveillance.alert_ratio_from_messages(messages).collect())
    # An invented message with the largest price.
    value = '{"order_type":0,"acct_id":"A","sec_code":"TOOMUCH","trade_dir":"B","order_price":%d,"order_vol":%d,"ts_long":1772415000}'
    bad = spark.createDataFrame([(-1, value % (2**63 - 1, 10**15)), (-2, value % (2**63 - 1, 10**15))], "msg_offset long, value string")
    after = set(surveillance.alert_ratio_from_messages(messages.union(bad)).collect())
    assert before == {r for r in after if r.sec_code != "TOOMUCH"} and len(after) == len(before) + 1
