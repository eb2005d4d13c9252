from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, rows_of
from tidemark.operators.iterate import countdown, feedback_iterate
from tidemark.plans import misc


def test_countdown_seeds_zero_to_ten(spark):
    seeds = spark.createDataFrame([(i, i) for i in range(11)] + [(99, None), (98, -3)], "k long, v long")
    out = countdown(seeds, "v")
    vals = [r.v for r in out.where("k <= 10").collect()]
    assert len(vals) == 56 and sum(vals) == 220
    assert [r.v for r in out.where("k = 98").collect()] == [-3]
    assert out.where("k = 99").count() == 0


def test_closed_form_equals_feedback_loop(spark):
    seeds = spark.createDataFrame([(i, s) for i, s in enumerate([0, 1, 2, 5, 7, -1, 3])], "k long, v long")
    loop = feedback_iterate(seeds, "v", lambda c: c - 1, lambda c: c > 0, checkpoint_every=3)
    assert rows_of(loop) == rows_of(countdown(seeds, "v"))


def test_countdown_job(spark, data_dir):
    assert_matches_sql(misc.countdown_iteration(spark, data_dir), data_dir, misc.COUNTDOWN_SQL)


def test_nested_outer_joins_covers_each_feed(spark, data_dir):
    out = misc.nested_outer_joins(spark, data_dir)
    feeds = {r.feed for r in out.select("feed").distinct().collect()}
    assert {"both", "confirmed_buy"} <= feeds
    # Every output row's order exists and its account is non-null (an inner join on the account).
    assert out.where(F.col("acct_id").isNull()).count() == 0
