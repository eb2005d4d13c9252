import json
import os

from tests.conftest import assert_matches_sql, rows_of
from tidemark.plans import publishing as pb


def test_json_sink_members_and_nulls(spark, data_dir, tmp_path):
    target = str(tmp_path / "topic")
    out = pb.json_sink(spark, data_dir, target=target, batch_id=1)
    n = spark.read.parquet(f"{data_dir}/stock_orders.parquet").select("msg_offset").distinct().count()
    assert out.count() == n
    sample = [json.loads(r.json) for r in out.limit(200).collect()]
    # Re-publishing the same batch replaces it: still one row per offset.
    again = pb.json_sink(spark, data_dir, target=target, batch_id=1)
    assert again.count() == n
    assert all(len(obj) == 13 for obj in sample)
    assert any(v is None for obj in sample for v in obj.values())


def test_partition_commit(spark, data_dir, tmp_path):
    target = str(tmp_path / "views")
    status = pb.partition_commit(spark, data_dir, target=target)
    assert_matches_sql(status, data_dir, pb.PARTITION_COMMIT_SQL)
    for r in status.collect():
        folder = os.path.join(target, f"dt={r.dt}") if r.dt is not None else None
        if r.committed:
            assert os.path.exists(os.path.join(folder, "_SUCCESS"))


def test_static_partition_insert_law(spark, data_dir, tmp_path):
    loc = str(tmp_path / "archive")
    first = pb.static_partition_insert(spark, data_dir, table="archive_law", location=loc)
    assert_matches_sql(first, data_dir, pb.STATIC_PARTITION_INSERT_SQL)
    before = {d: c for d, c in first.groupBy("day").count().collect()}
    second = pb.static_partition_insert(spark, data_dir, table="archive_law", location=loc)
    after = {d: c for d, c in second.groupBy("day").count().collect()}
    assert after["2026-03-02"] == before["2026-03-02"]
    assert after["2026-03-03"] == 2 * before["2026-03-03"]


def test_nested_roundtrip_twice(spark, data_dir, tmp_path):
    target = str(tmp_path / "nested")
    a = pb.nested_parquet_roundtrip(spark, data_dir, target=target)
    first = rows_of(a)
    assert len(first) == spark.read.parquet(f"{data_dir}/user_scores.parquet").count()
    assert a.where("group1 is null").count() == 0
    b = pb.nested_parquet_roundtrip(spark, data_dir, target=target)
    assert rows_of(b) == first


def test_json_sink_round_trip_equals_source(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    src = spark.read.parquet(f"{data_dir}/stock_orders.parquet").distinct()
    out = pb.json_sink(spark, data_dir, target=str(tmp_path / "topic2"))
    back = out.select(F.from_json("json", src.schema).alias("r")).select("r.*")
    assert rows_of(back) == rows_of(src)


def test_nested_roundtrip_values_unchanged(spark, data_dir, tmp_path):
    src = spark.read.parquet(f"{data_dir}/user_scores.parquet").select("id", "name", "user_id", "score")
    out = pb.nested_parquet_roundtrip(spark, data_dir, target=str(tmp_path / "nested2"))
    flat = out.select("id", "name", "group1.user_id", "group1.score")
    assert rows_of(flat) == rows_of(src)


def test_repeated_runs_add_up_and_replays_do_not(spark, data_dir, small_dir, tmp_path):
    from tidemark.plans import enrichment, publishing

    target = str(tmp_path / "topic")
    first = publishing.json_sink(spark, small_dir, target).count()
    both = publishing.json_sink(spark, data_dir, target, batch_id=5).count()
    assert both > first
    assert publishing.json_sink(spark, data_dir, target, batch_id=5).count() == both

    table = str(tmp_path / "table")
    goods = {r.goods_id for r in enrichment.keyed_upsert(spark, small_dir, table).collect()}
    later = {r.goods_id for r in enrichment.keyed_upsert(spark, data_dir, table).collect()}
    own = {r.goods_id for r in enrichment.keyed_upsert(spark, data_dir).collect()}
    assert later == goods | own


def test_empty_and_null_days_are_partitions_of_their_own(spark, tmp_path):
    days = ["2026-03-01", "", None, "=", "__HIVE_DEFAULT_PARTITION__", "", "a/b c"]
    rows = spark.createDataFrame([(i, "c", i, day) for i, day in enumerate(days)],
                                 "msg_offset bigint, channel string, goods_id bigint, dt string")
    rows.selectExpr("*", "timestamp'2026-03-02 00:00:00' AS proc_ts").write.parquet(str(tmp_path / "channel_hits.parquet"))
    status = pb.partition_commit(spark, str(tmp_path))
    assert {r.dt: (r.n_rows, r.committed) for r in status.collect()} == {
        "2026-03-01": (1, True), "": (2, False), None: (1, False), "=": (1, False),
        "__HIVE_DEFAULT_PARTITION__": (1, False), "a/b c": (1, False),
    }
