import os

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark.plans import enrichment as en
from tidemark.plans import joins as pj
from tidemark.sinks.keyed_table import KeyedTable, latest_per_key
from tidemark.streaming.enrich import GrowingEnricher, RefreshingLookup, tag_streams
from tidemark.streaming.running import RunningRatio


def test_growing_dimension_corrects_late_partitions(spark, data_dir, tmp_path):
    hits = spark.read.parquet(f"{data_dir}/channel_hits.parquet")
    dims = spark.read.parquet(f"{data_dir}/channel_dim.parquet")
    enricher = GrowingEnricher(spark, str(tmp_path / "state"))
    cut = hits.agg(F.expr("percentile_approx(msg_offset, 0.5)")).first()[0]
    # Batch 0: the first half of the facts and the dimension's early days;
    # batch 1: the rest, including partitions that land after their facts.
    enricher.process(tag_streams(hits.where(F.col("msg_offset") < cut), dims.where("dt < '2026-03-04'")), 0)
    early = enricher.result().where("name is null").count()
    enricher.process(tag_streams(hits.where(F.col("msg_offset") >= cut), dims.where("dt >= '2026-03-04'")), 1)
    # Replaying batch 1 changes nothing.
    enricher.process(tag_streams(hits.where(F.col("msg_offset") >= cut), dims.where("dt >= '2026-03-04'")), 1)
    final = enricher.result()
    assert rows_of(final) == rows_of(en.channel_growing_enrich(spark, data_dir))
    assert final.where("name is null").count() <= early


def test_refreshing_lookup_upserts_as_of_rows(spark, data_dir, tmp_path):
    out = KeyedTable(spark, str(tmp_path / "out"), ["id"], order="msg_offset")
    lookup = RefreshingLookup(spark, f"{data_dir}/channel_dim.parquet", out, ttl_seconds=0)
    hits = spark.read.parquet(f"{data_dir}/channel_hits.parquet")
    lookup.process(hits, 0)
    rows = en.channel_lookup_enrich(spark, data_dir)
    expected = latest_per_key(rows.where("id is not null"), ["id"], "msg_offset")
    assert rows_of(out.read().select(*expected.columns)) == rows_of(expected)


def test_running_ratio_over_changelog_batches(spark, data_dir, tmp_path):
    log = pj.changelog_frame(spark, data_dir)
    ratio = RunningRatio(spark, str(tmp_path / "state"))
    a = log.where(F.hash("sec_code", "ts_long", "acct_id") % 2 == 0)
    b = log.where(F.hash("sec_code", "ts_long", "acct_id") % 2 != 0)
    ratio.process(a, 0)
    ratio.process(b, 1)
    ratio.process(b, 1)
    assert rows_of(ratio.result()) == rows_of(pj.self_trade_running(spark, data_dir))
    assert os.path.exists(str(tmp_path / "state"))


def test_growing_enrich_job_from_data_folder(spark, data_dir):
    from tidemark.streaming.enrich import channel_growing_enrich_stream

    assert rows_of(channel_growing_enrich_stream(spark, data_dir)) == rows_of(en.channel_growing_enrich(spark, data_dir))


def test_running_ratio_stream_job(spark, data_dir):
    from tidemark.streaming.running import self_trade_running_stream

    assert rows_of(self_trade_running_stream(spark, data_dir)) == rows_of(pj.self_trade_running(spark, data_dir))


def test_refreshing_lookup_sees_partitions_after_ttl(spark, data_dir, tmp_path):
    dims = spark.read.parquet(f"{data_dir}/channel_dim.parquet")
    folder = str(tmp_path / "dim")
    dims.where("dt < '2026-03-04'").write.partitionBy("dt").parquet(folder)
    out = KeyedTable(spark, str(tmp_path / "out"), ["id"], order="msg_offset")
    lookup = RefreshingLookup(spark, folder, out, ttl_seconds=0)
    hits = spark.read.parquet(f"{data_dir}/channel_hits.parquet").where("goods_id is not null and dt >= '2026-03-04'")
    lookup.process(hits, 0)
    before = out.read().where("name is not null").count()
    # A later partition lands; with an expired time-to-live the next batch sees it.
    dims.where("dt >= '2026-03-04'").write.mode("append").partitionBy("dt").parquet(folder)
    lookup.process(hits, 1)
    assert out.read().where("name is not null").count() > before
