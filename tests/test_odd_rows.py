"""Operators on small rows built here with nulls, repeats and blanks."""

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark.operators import joins as jn
from tidemark.operators.grouping import group_set, merge_maps, nested_sum_map
from tidemark.sinks.keyed_table import KeyedTable, latest_per_key


def test_changelog_with_resent_orders_and_repeated_confirmations(spark):
    # Two re-sends of order 5 (new offsets), one order without a time, and a
    # confirmation naming no order.
    orders = spark.createDataFrame(
        [(1, 5, "P", 0, 100), (2, 5, "P", 0, 100), (3, 6, None, 1, None)],
        "msg_offset long, order_no long, sec_code string, order_type long, ts_long long",
    )
    confirms = spark.createDataFrame(
        [(10, 5, "A", "B", 1, 1000, 150), (11, 5, "A", "S", 1, 1000, 90), (12, 6, None, None, None, None, 5),
         (13, 99, "Z", "B", 1, 1000, 1)],
        "msg_offset long, order_no long, acct_id string, trade_dir string, trade_price long, trade_vol long, ts_long long",
    )
    log = jn.changelog(orders, confirms)
    # Each order of 5 has an earlier confirmation (ts 90 < 100): pairs only.
    # Order 6 has no time, so nothing is earlier: padded insert, retraction, pair.
    assert log.where("ts_long = 100").count() == 4 and log.where("ts_long = 100 and not is_acc").count() == 0
    six = log.where("ts_long is null")
    assert six.count() == 3 and six.where("not is_acc").count() == 1
    net = jn.net_rows(log)
    assert net.count() == 5


def test_keyed_table_with_null_and_repeated_keys(spark, tmp_path):
    rows = spark.createDataFrame(
        [(None, 1, "a"), (None, 2, "b"), (7, 3, "c"), (7, 4, None), (8, 5, "e")],
        "k long, off long, v string",
    )
    plain = KeyedTable(spark, str(tmp_path / "plain"), ["k"], order="off")
    plain.upsert(rows, 0)
    assert rows_of(plain.read()) == [(7, 4, None), (8, 5, "e")]
    with_nulls = KeyedTable(spark, str(tmp_path / "nulls"), ["k"], order="off", null_keys=True)
    with_nulls.upsert(rows, 0)
    assert sorted(rows_of(with_nulls.read()), key=repr) == sorted([(None, 2, "b"), (7, 4, None), (8, 5, "e")], key=repr)
    assert rows_of(latest_per_key(rows.where("k is not null"), ["k"], "off")) == [(7, 4, None), (8, 5, "e")]


def test_grouping_keeps_blank_and_empty_text_as_values(spark):
    df = spark.createDataFrame(
        [("S", ""), ("S", " "), ("S", "a"), ("S", "a"), ("S", None), ("T", "B")], "k string, v string"
    )
    sets = {r.k: r.values for r in group_set(df, ["k"], "v").collect()}
    assert sets == {"S": ["", " ", "a"], "T": ["B"]}
    totals = nested_sum_map(
        spark.createDataFrame([("x", "B", 1), ("x", "b", 2), ("x", "B", 3)], "s string, d string, v long"), [], ["s", "d"], "v", "m"
    ).first().m
    assert totals == {"x": {"B": 4, "b": 2}}
    maps = spark.createDataFrame([("P", {"a": 1}), ("P", {"a": 2, "b": 5}), ("P", None)], "k string, m map<string,bigint>")
    merged = merge_maps(maps.where(F.col("m").isNotNull()), ["k"], "m", "out").first().out
    assert merged == {"a": 3, "b": 5}
