import json

from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, rows_of
from tidemark.plans import ingest as ing
from tidemark.sources.json_orders import decode_orders
from tidemark.sources.lines import decode_goods, decode_ratings, decode_user_csv


def test_decode_orders_field_kinds(spark):
    # Messages made up for the test: quoted integers, wrong kinds, non-objects.
    values = [
        (1, json.dumps({"order_type": "1", "acct_id": "A\tb", "order_price": 12.5, "pbu": 3, "order_vol": "+7", "ts_sql": "2026-03-02T01:30:01.693Z"})),
        (2, json.dumps({"acct_id": 5, "order_no": 99999999999999999999, "pbu": "3.5", "extra": "x" * 100})),
        (3, '{"order_type": 1,'),
        (4, "[1, 2]"),
        (5, ""),
        (6, json.dumps({"sec_code": "éé ", "order_type": None, "ts_iso": "2026-03-02 01:30:01.693"})),
    ]
    df = spark.createDataFrame(values, "msg_offset long, value string")
    rows = {r["msg_offset"]: r for r in decode_orders(df).collect()}
    assert sorted(rows) == [1, 2, 6]
    r1 = rows[1]
    assert (r1.order_type, r1.acct_id, r1.order_price, r1.pbu, r1.order_vol) == (1, "A\tb", None, 3.0, 7)
    assert str(r1.ts_sql) == "2026-03-02 01:30:01.693000"
    r2 = rows[2]
    assert (r2.acct_id, r2.order_no, r2.pbu) == (None, None, None)
    r6 = rows[6]
    assert r6.sec_code == "éé " and r6.order_type is None and str(r6.ts_iso) == "2026-03-02 01:30:01.693000"


def test_csv_quoted_commas_and_field_counts(spark):
    # Lines made up for the test.
    lines = [
        (1, '5,"Smith, J",Doe,7'),
        (2, "6,Ann,Lee,"),
        (3, "x,Ann,Lee,8"),
        (4, "1,2,3"),
        (5, "1,2,3,4,5"),
        (6, "   "),
        (7, "9,Ann,Lee, 8"),
    ]
    df = spark.createDataFrame(lines, "msg_offset long, line string")
    rows = {r["msg_offset"]: r for r in decode_user_csv(df).collect()}
    assert sorted(rows) == [1, 2, 3, 7]
    assert (rows[1].id, rows[1].first, rows[1].user_id, rows[1].valid) == (5, "Smith, J", 7, True)
    assert (rows[2].user_id, rows[2].valid) == (None, True)
    assert (rows[3].id, rows[3].valid) == (None, False)
    assert (rows[7].user_id, rows[7].valid) == (None, False)


def test_colon_lines(spark):
    goods = spark.createDataFrame(
        [(1, "1:pen:2.5"), (2, "1:pen:2.5::"), (3, "1:pen:"), (4, "x:pen:2.5"), (5, " 2:a:b:3"), (6, "")],
        "line_no long, line string",
    )
    rows = {r["line_no"]: tuple(r)[1:] for r in decode_goods(goods).collect()}
    assert rows[1] == rows[2] == (1.0, "pen", 2.5)
    assert rows[3] == rows[4] == rows[5] == rows[6] == (None, None, None)
    ratings = spark.createDataFrame(
        [(1, "75:5000356:4.0:5:3387:0:0:1772690881941"), (2, "75:5000356:four:5:3387:0:0:1"), (3, "1:2:3:4:5:6:7:8.5")],
        "line_no long, line string",
    )
    rr = {r["line_no"]: r for r in decode_ratings(ratings).collect()}
    assert rr[1].raiting == 4.0 and rr[1].ts == 1772690881941
    assert rr[2].goodsId is None and rr[3].ts is None


def test_normalize_epochs(spark, data_dir):
    assert_matches_sql(ing.normalize_epochs(spark, data_dir), data_dir, ing.NORMALIZE_EPOCHS_SQL)


def test_rating_and_goods_ingest(spark, data_dir):
    assert_matches_sql(ing.rating_ingest(spark, data_dir), data_dir, ing.RATING_INGEST_SQL)
    assert_matches_sql(ing.goods_ingest(spark, data_dir), data_dir, ing.GOODS_INGEST_SQL)


def test_flatten_map_fields(spark, data_dir):
    assert_matches_sql(ing.flatten_map_fields(spark, data_dir), data_dir, ing.FLATTEN_MAP_FIELDS_SQL)


def test_json_timestamps_round_trip(spark, data_dir):
    out = ing.json_timestamps(spark, data_dir)
    back = out.where("ts_iso is not null").select(
        (F.to_timestamp("ts_iso_text", "yyyy-MM-dd'T'HH:mm:ss.SSSX") == F.col("ts_iso")).alias("same")
    )
    assert back.where("not same").count() == 0 and back.count() > 0


def test_quarantine_counts(spark, data_dir):
    rows = {r["source"]: r for r in ing.ingest_quarantine_report(spark, data_dir).collect()}
    assert set(rows) == {"order_messages", "user_lines", "rating_lines", "goods_lines"}
    for r in rows.values():
        assert r.records == r.accepted + r.rejected and r.rejected > 0
    assert rows["goods_lines"].accepted == ing.goods_ingest(spark, data_dir).where("goodsId is not null").count()


def test_strict_csv_fails_on_a_bad_line(spark):
    import pytest

    # Lines made up for the test.
    good = spark.createDataFrame([(1, "5,Ann,Lee,7")], "msg_offset long, line string")
    assert decode_user_csv(good, strict=True).count() == 1
    bad = spark.createDataFrame([(1, "5,Ann,Lee,7"), (2, "x,y")], "msg_offset long, line string")
    with pytest.raises(Exception):
        decode_user_csv(bad, strict=True).collect()


def test_quarantine_keeps_rejects_with_their_text(spark, data_dir, tmp_path):
    target = str(tmp_path / "q")
    counts = {r.source: r.rejected for r in ing.ingest_quarantine_report(spark, data_dir, quarantine_path=target).collect()}
    rejects = ing.quarantined(spark, target)
    got = {r.source: r.n for r in rejects.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert got == {k: v for k, v in counts.items() if v}
    assert rejects.where("offset is null").count() == 0


def test_pruned_scan_reads_only_the_days_asked_for(spark, data_dir, tmp_path):
    from_file = ing.partition_pruned_scan(spark, data_dir)
    assert_matches_sql(from_file, data_dir, ing.PARTITION_PRUNED_SCAN_SQL)
    spark.read.parquet(f"{data_dir}/channel_dim.parquet").write.partitionBy("dt").parquet(str(tmp_path / "channel_dim.parquet"))
    from_folder = ing.partition_pruned_scan(spark, str(tmp_path))
    assert "PartitionFilters: [isnotnull(dt" in from_folder._jdf.queryExecution().executedPlan().toString()
    assert rows_of(from_folder) == rows_of(from_file)


def test_only_whole_json_objects_are_messages(spark, tmp_path):
    # Messages made up for the test, most of them damaged on purpose.
    texts = [
        '{"sec_code":"A","ts_long":1606566074.0}', '{"sec_code":"B","sec_code":"C","ts_long":"007"}', ' {} \n',
        '{"sec_code":"D"} trailing', '{"sec_code":"E"},{"sec_code":"F"}', '{"sec_code":"G"},"b":1', '{"sec_code":"H"}}',
        '{"sec_code":"I"', "[1]", "7", "", None, '{"x":{"ts_long":2.50},"ts_long":25e-1}',
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "msg_offset bigint, value string")
    rows.write.parquet(str(tmp_path / "order_messages.parquet"))
    decoded = ing.json_ingest(spark, str(tmp_path))
    assert rows_of(decoded.select("msg_offset", "sec_code")) == [(0, "A"), (1, "C"), (2, None), (12, None)]
    times = decode_orders(rows, with_raw_ts=True).select("msg_offset", "ts_raw")
    assert {r.msg_offset: r.ts_raw for r in times.collect()} == {0: "1606566074.0", 1: "007", 2: None, 12: "25e-1"}


def test_csv_quotes_count_only_around_a_whole_field(spark):
    lines = ['1,ab"c,x,5', '2,"a,b",x,5', '3,"say ""hi""",,', ',"",x,', '5,"a,b"c,x,5', '6,"open,x,5', "", "7,a,b,c,d"]
    rows = spark.createDataFrame(list(enumerate(lines)), "msg_offset bigint, line string")
    got = decode_user_csv(rows).select("msg_offset", "first", "last").collect()
    assert sorted(map(tuple, got)) == [
        (0, 'ab"c', "x"), (1, "a,b", "x"), (2, 'say "hi"', ""), (3, "", "x"), (5, '"open', "x")
    ]
