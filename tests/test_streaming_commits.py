import os

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark.plans import publishing as pb
from tidemark.streaming.commits import PartitionCommitter


def test_streamed_commits_equal_the_batch_commits(spark, data_dir, tmp_path):
    hits = spark.read.parquet(f"{data_dir}/channel_hits.parquet")
    committer = PartitionCommitter(spark, "views_stream_" + tmp_path.name.replace("-", "_"), str(tmp_path / "views"))
    lo, hi = hits.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    step = (hi - lo) // 3 + 1
    for b in range(3):
        part = hits.where((F.col("msg_offset") >= lo + b * step) & (F.col("msg_offset") < lo + (b + 1) * step))
        committer.process(part, b)
        committer.publish()
    committer.process(hits.where(F.col("msg_offset") >= lo + 2 * step), 2)  # replayed batch: replaces itself
    status = committer.publish()
    batch = pb.partition_commit(spark, data_dir, target=str(tmp_path / "batch"))
    assert rows_of(status) == rows_of(batch)
    for r in status.where("committed").collect():
        assert os.path.exists(os.path.join(str(tmp_path / "views"), "_batches", f"dt={r.dt}", "_SUCCESS"))


def test_committed_days_are_in_the_catalog(spark, data_dir, tmp_path):
    hits = spark.read.parquet(f"{data_dir}/channel_hits.parquet")
    table = "views_catalog_" + tmp_path.name.replace("-", "_")
    committer = PartitionCommitter(spark, table, str(tmp_path / "views"))
    committer.process(hits, 0)
    status = committer.publish()
    days = {r.dt for r in status.where("committed").collect()}
    listed = {r[0].split("/")[0].split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert days and days == listed
    assert spark.table(table).where(F.col("dt").isin(*days)).count() == status.where("committed").agg(F.sum("n_rows")).first()[0]
