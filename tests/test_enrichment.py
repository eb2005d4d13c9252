from tests.conftest import assert_matches_sql, rows_of
from tidemark.plans import enrichment as en


def test_channel_daily_views(spark, data_dir):
    assert_matches_sql(en.channel_daily_views(spark, data_dir), data_dir, en.CHANNEL_DAILY_VIEWS_SQL)


def test_partition_and_growing_enrich(spark, data_dir):
    assert_matches_sql(en.channel_growing_enrich(spark, data_dir), data_dir, en.CHANNEL_GROWING_ENRICH_SQL)
    assert_matches_sql(en.channel_partition_enrich(spark, data_dir), data_dir, en.CHANNEL_PARTITION_ENRICH_SQL)


def test_lookup_enrich(spark, data_dir):
    assert_matches_sql(en.channel_lookup_enrich(spark, data_dir), data_dir, en.CHANNEL_LOOKUP_ENRICH_SQL)


def test_user_score_upsert(spark, data_dir):
    assert_matches_sql(en.user_score_upsert(spark, data_dir), data_dir, en.USER_SCORE_UPSERT_SQL)


def test_keyed_upsert_batches_and_replay(spark, data_dir, tmp_path):
    one = en.keyed_upsert(spark, data_dir, table_path_=str(tmp_path / "a"))
    assert_matches_sql(one, data_dir, en.KEYED_UPSERT_SQL)
    many = en.keyed_upsert(spark, data_dir, table_path_=str(tmp_path / "b"), batches=4)
    assert rows_of(many) == rows_of(one)
    # Replaying the already-applied batches changes nothing.
    again = en.keyed_upsert(spark, data_dir, table_path_=str(tmp_path / "b"), batches=4)
    assert rows_of(again) == rows_of(one)


def test_jdbc_scan_reads_every_row(spark, data_dir):
    assert en.jdbc_scan(spark, data_dir).count() == spark.read.parquet(f"{data_dir}/user_scores.parquet").count()
