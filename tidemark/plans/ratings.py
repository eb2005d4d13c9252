"""What users of the rating file have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.ingest import RATING_INGEST_SQL
from tidemark.plans.job import job
from tidemark.sources.lines import decode_ratings
from tidemark.sources.tables import read_table

BLOCK_ITEMS = 500


def common_users(ratings: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item``, ``other`` and how many ``users`` rated both, for every two items
    in ``ratings`` (user, item; repeated ones count once).

    A user's items are dealt into blocks of about ``block_items``, and each two
    blocks meet in a group of their own, so a user with very many items is many
    tasks. Pairs are counted before they are shuffled.
    """
    rated = ratings.select("user", "item").distinct()
    sizes = rated.groupBy("user").agg(F.ceil(F.count("*") / block_items).alias("blocks"))
    dealt = rated.join(sizes, "user").withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = dealt.select("user", F.col("block").alias("row"), every.alias("column"), "item")
    right = dealt.select("user", every.alias("row"), F.col("block").alias("column"), F.col("item").alias("other"))
    return left.join(right, ["user", "row", "column"]).where("item <> other").groupBy("item", "other").agg(
        F.count("*").alias("users")
    )


@job
def related_goods(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """For each goods item, the ``top`` other items that most of its raters also rated."""
    ratings = decode_ratings(read_table(spark, data_dir, "rating_lines")).where("ts IS NOT NULL")
    pairs = common_users(ratings.select(F.col("userId").alias("user"), F.col("goodsId").alias("item")))
    order = Window.partitionBy("item").orderBy(F.desc("users"), "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("item").alias("goods_id"), "rank", F.col("other").alias("other_goods_id"), F.col("users").alias("common_users")
    )


RELATED_GOODS_SQL = f"""
WITH r AS (SELECT DISTINCT userId, goodsId FROM ({RATING_INGEST_SQL}) WHERE ts IS NOT NULL),
p AS (SELECT a.goodsId AS goods_id, b.goodsId AS other_goods_id, count(*) AS common_users
      FROM r a JOIN r b ON a.userId = b.userId AND a.goodsId <> b.goodsId GROUP BY ALL)
SELECT goods_id, row_number() OVER (PARTITION BY goods_id ORDER BY common_users DESC, other_goods_id)::INT AS rank, other_goods_id, common_users
FROM p QUALIFY rank <= 10
"""
