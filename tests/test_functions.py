import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.epochs import epoch_text_to_timestamp
from tidemark.functions.money import order_side, signed_amount, whole_shares
from tidemark.functions.text import is_blank, parse_double, parse_long
from tidemark.operators.routing import route_all, route_first
from tidemark.sinks.keyed_table import KeyedTable

FALLBACK = dt.datetime(2000, 1, 1)


def test_epoch_examples(spark):
    rows = ["1606566074", "1606566074148", "1606536044856123", "1606536044856123154", "16065660741", "5", None, "12a"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [
        r.ts
        for r in df.select(epoch_text_to_timestamp(F.col("t"), F.lit(FALLBACK).cast("timestamp")).alias("ts")).collect()
    ]
    assert got[0] == dt.datetime(2020, 11, 28, 12, 21, 14)
    assert got[1] == dt.datetime(2020, 11, 28, 12, 21, 14, 148000)
    assert got[2] == got[3] == dt.datetime(2020, 11, 28, 4, 0, 44, 856000)
    assert got[4] is None
    assert got[5] == got[6] == FALLBACK
    assert got[7] is None


def test_java_white_space_is_blank(spark):
    values = [None, "", " ", "\t", "\n\r\f", " ", " ", " ", " B", "A1 "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.b for r in df.select(is_blank(F.col("v")).alias("b")).collect()]
    # The no-break spaces are not white space; padded values are kept.
    assert got == [True, True, True, True, True, True, False, False, False, False]


def test_strict_number_parsing(spark):
    df = spark.createDataFrame([("12",), ("+12",), (" 12",), ("1e3",), (" 2.5 ",), ("x",), ("99999999999999999999",)], "v string")
    got = [(r.l, r.d) for r in df.select(parse_long(F.col("v")).alias("l"), parse_double(F.col("v")).alias("d")).collect()]
    assert got == [(12, 12.0), (12, 12.0), (None, 12.0), (None, 1000.0), (None, 2.5), (None, None), (None, 1e20)]


def test_signed_turnover_columns(spark):
    df = spark.createDataFrame(
        [(0, 100, 2500, "b"), (1, 100, 2500, "S"), (0, 100, 999, " B"), (None, 1, 1000, "x")],
        "t long, p long, v long, d string",
    )
    got = df.select(
        whole_shares(F.col("v")).alias("s"), signed_amount(F.col("t"), F.col("p"), F.col("v")).alias("a"),
        order_side(F.col("d")).alias("side"),
    ).collect()
    assert [tuple(r) for r in got] == [(2, 200, "buy"), (2, -200, "sell"), (0, 0, None), (1, None, None)]


def test_rule_expression_uses_exact_division(spark):
    # 1/2 is 0.5 in Spark SQL, so the expression is false; integer division
    # would make it true.
    assert spark.sql("SELECT 3+(5*(6-1/2)) > 31.49 OR 1/2 > 0.7 AS r").first().r is False


def test_values_upsert_written_twice_keeps_two_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"])
    rows = spark.createDataFrame([(1, "a", "b", 1.1), (2, "a", "b", 1.2)], "id int, first string, last string, score double")
    table.upsert(rows, 0)
    table.upsert(rows, 1)
    assert table.read().count() == 2


def test_routes_for_p1(spark):
    df = spark.createDataFrame([("P1", 0)], "sec_code string, order_type long")
    assert route_all(df, [("s1", F.col("sec_code") == "SEC00001")]).count() == 0
    routed = route_first(df, [("p1", F.lower("sec_code") == "p1"), ("p2", F.lower("sec_code") == "p1")])
    assert sorted(r.route for r in routed.collect()) == ["main", "p1"]


def test_coerce_columns(spark):
    from tidemark.functions.columns import coerce_columns

    df = spark.createDataFrame([(" 12 ", "TRUE", "x", "2.5", "\t"), ("", "yes", None, "n/a", "abc")], "a string, b string, c string, d string, e string")
    out = coerce_columns(df, {"a": "long", "b": "boolean", "c": "varchar", "d": "double", "e": "decimal"}).collect()
    assert tuple(out[0]) == (12, True, "x", 2.5, "\t")
    assert tuple(out[1]) == (None, False, None, None, "abc")


def test_unpack_and_render(spark):
    from tidemark.functions.columns import render, unpack

    df = spark.createDataFrame([([1, 2], "x", None)], "arr array<int>, s string, n long")
    row = df.select(*unpack(F.col("arr"), ["a", "b", "c"]), render("%s|%s", F.col("s"), F.col("n")).alias("line")).first()
    assert (row.a, row.b, row.c, row.line) == (1, 2, None, "x|null")


def test_merge_statement():
    from tidemark.sinks.keyed_table import merge_statement

    sql = merge_statement("scored_users", "scored_users_staging", ["id"], ["id", "first", "score"])
    assert sql == (
        "MERGE INTO scored_users t USING scored_users_staging s ON t.id = s.id "
        "WHEN MATCHED THEN UPDATE SET first = s.first, score = s.score "
        "WHEN NOT MATCHED THEN INSERT (id, first, score) VALUES (s.id, s.first, s.score)"
    )


def test_json_value_binds_columns_by_position(spark):
    import json

    from tidemark.sinks.json_sink import json_value

    df = spark.createDataFrame([(1, None)], "a long, b string")
    text = df.select(json_value(df, ["a", "b"], ["order_no", "acct_id"]).alias("j")).first().j
    assert json.loads(text) == {"order_no": 1, "acct_id": None}


def test_digits_followed_by_a_line_break_are_no_number(spark):
    # Made-up texts.
    df = spark.createDataFrame([("5",), ("5\n",), ("5\r",), ("-7",)], "t string")
    assert [r[0] for r in df.select(parse_long(F.col("t"))).collect()] == [5, None, None, -7]
