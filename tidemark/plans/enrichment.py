"""Enrichment jobs: page views named from a day-partitioned channel dimension
(as of job start, as it grows, or as of each message's arrival), users scored
from a keyed dimension, and the keyed tables they upsert into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.enrich import as_of_lookup, best_per_key
from tidemark.session import fresh_work_path
from tidemark.sinks.keyed_table import KeyedTable, latest_per_key
from tidemark.sources.files import CHANNEL_DIM_SCHEMA, read_day_partitions, read_visible
from tidemark.sources.lines import decode_user_csv
from tidemark.sources.tables import read_table, table_path
from tidemark.plans.job import job

# The start time of the partition-enrich job: partitions landing later are
# never seen by it.
PARTITION_JOB_START = "2026-03-02 00:00:00"
DIM_KEYS = ["channel", "dt"]


def channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel dimension, read once with its explicit schema."""
    return read_day_partitions(spark, table_path(data_dir, "channel_dim"), CHANNEL_DIM_SCHEMA)


def _named(dim: DataFrame) -> DataFrame:
    """One name per (channel, dt): latest landing, then greatest name."""
    return best_per_key(dim, DIM_KEYS, ["landed_at"], "name")


def _latest_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = read_table(spark, data_dir, "channel_hits", "msg_offset", "channel", "goods_id", "dt").where(
        F.col("goods_id").isNotNull()
    )
    return latest_per_key(hits, ["goods_id"], "msg_offset")


def _enrich_and_upsert(spark: SparkSession, facts: DataFrame, dim: DataFrame, table_path_: str | None) -> DataFrame:
    enriched = facts.join(_named(dim), DIM_KEYS, "left").select(
        F.col("goods_id").alias("id"), "channel", F.col("dt").alias("pv"), "name", "msg_offset"
    )
    table = KeyedTable(spark, table_path_ or fresh_work_path(spark, "channel_enriched"), ["id"], order="msg_offset", merge="max")
    table.upsert(enriched)
    return table.read().select("id", "channel", "pv", "name")


@job
def channel_partition_enrich(spark: SparkSession, data_dir: str, start: str = PARTITION_JOB_START,
                             table_path_: str | None = None) -> DataFrame:
    """Page views named from the dimension as it stood at ``start``; upserted
    by goods id (one row per goods id, from its latest message)."""
    dim = read_visible(channel_dimension(spark, data_dir), start)
    return _enrich_and_upsert(spark, _latest_hits(spark, data_dir), dim, table_path_)


@job
def channel_growing_enrich(spark: SparkSession, data_dir: str, table_path_: str | None = None) -> DataFrame:
    """Page views named from the growing dimension; a late partition corrects
    earlier output, so the final table reflects every partition.

    ``tidemark.streaming.enrich`` runs the incremental form: each micro-batch
    re-publishes the keys whose dimension partition landed late.
    """
    return _enrich_and_upsert(spark, _latest_hits(spark, data_dir), channel_dimension(spark, data_dir), table_path_)


@job
def channel_lookup_enrich(spark: SparkSession, data_dir: str, table_path_: str | None = None) -> DataFrame:
    """Each message named from the dimension as it stood at its arrival
    (``proc_ts``); later partitions never change an earlier message's row.
    The rows are also upserted by goods id into the keyed table."""
    hits = read_table(spark, data_dir, "channel_hits", "msg_offset", "channel", "goods_id", "dt", "proc_ts")
    dim = channel_dimension(spark, data_dir)
    looked = as_of_lookup(hits, "proc_ts", dim, "landed_at", DIM_KEYS, "name", "name")
    rows = looked.select("msg_offset", F.col("goods_id").alias("id"), "channel", F.col("dt").alias("pv"), "name")
    # The per-message rows are written once; the keyed upsert and the result
    # both read them instead of repeating the lookup.
    written = fresh_work_path(spark, "channel_lookup_rows")
    rows.write.parquet(written)
    rows = spark.read.parquet(written)
    table = KeyedTable(spark, table_path_ or fresh_work_path(spark, "channel_lookup"), ["id"], order="msg_offset", merge="max")
    table.upsert(rows.where(F.col("id").isNotNull()))
    return rows


@job
def channel_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct goods per channel and day, with the channel's name."""
    hits = read_table(spark, data_dir, "channel_hits", "channel", "dt", "goods_id").where(
        F.col("channel").isNotNull() & F.col("dt").isNotNull()
    )
    counts = hits.groupBy("channel", "dt").agg(
        F.count("*").alias("views"), F.countDistinct("goods_id").alias("goods")
    )
    return counts.join(_named(channel_dimension(spark, data_dir)), DIM_KEYS, "left").select(
        "channel", "dt", "views", "goods", "name"
    )


@job
def keyed_upsert(spark: SparkSession, data_dir: str, table_path_: str | None = None, batches: int = 1) -> DataFrame:
    """Page-view rows upserted by goods id in message order (last write wins).

    With ``batches`` > 1 the input is applied as that many consecutive
    micro-batches of offsets, as a stream would deliver it.
    """
    hits = read_table(spark, data_dir, "channel_hits", "goods_id", "msg_offset", "channel", "dt", "proc_ts").where(
        F.col("goods_id").isNotNull()
    )
    table = KeyedTable(spark, table_path_ or fresh_work_path(spark, "keyed_upsert"), ["goods_id"], order="msg_offset", merge="max")
    if batches <= 1:
        table.upsert(hits)
    else:
        bounds = hits.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        lo, hi = bounds[0], bounds[1]
        step = (hi - lo) // batches + 1
        for b in range(batches):
            part = hits.where((F.col("msg_offset") >= lo + b * step) & (F.col("msg_offset") < lo + (b + 1) * step))
            table.upsert(part)
    return table.read().select("goods_id", "msg_offset", "channel", "dt", "proc_ts")


@job
def user_score_upsert(spark: SparkSession, data_dir: str, table_path_: str | None = None) -> DataFrame:
    """CSV user messages scored from the user dimension and upserted by id.

    Invalid lines are skipped. When a user id matches several dimension rows,
    the one with the highest dimension id wins. Both sides are reduced to one
    row per key before the join.
    """
    lines = read_table(spark, data_dir, "user_lines", "msg_offset", "line")
    users = decode_user_csv(lines).where(F.col("valid")).drop("valid")
    latest = latest_per_key(users, ["id"], "msg_offset")
    dim = read_table(spark, data_dir, "user_scores", "id", "user_id", "score").where(F.col("user_id").isNotNull())
    scores = dim.groupBy("user_id").agg(F.max_by("score", "id").alias("score"))
    scored = latest.join(scores, "user_id", "left").select("id", "first", "last", "score", "msg_offset")
    table = KeyedTable(spark, table_path_ or fresh_work_path(spark, "user_scores_upserted"), ["id"], order="msg_offset", merge="max")
    table.upsert(scored)
    return table.read().select("id", "first", "last", "score")


@job
def jdbc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed user dimension in full.

    Deployments read it from the database with
    ``tidemark.sources.jdbc.read_jdbc`` (parallel range reads on ``id``); the
    data folder carries the same table as Parquet.
    """
    return read_table(spark, data_dir, "user_scores", "id", "name", "user_id", "score")


# --- The same results stated in SQL (DuckDB) --------------------------------

_BEST_DIM = """(SELECT channel, dt, arg_max_null(name, (landed_at, name)) AS name FROM channel_dim GROUP BY channel, dt)"""

CHANNEL_DAILY_VIEWS_SQL = f"""
WITH h AS (SELECT channel, dt, count(*) AS views, count(DISTINCT goods_id) AS goods FROM channel_hits
           WHERE channel IS NOT NULL AND dt IS NOT NULL GROUP BY channel, dt)
SELECT h.channel, h.dt, h.views, h.goods, d.name FROM h LEFT JOIN {_BEST_DIM} d ON h.channel = d.channel AND h.dt = d.dt
"""

CHANNEL_GROWING_ENRICH_SQL = f"""
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY msg_offset DESC) AS _k
           FROM channel_hits WHERE goods_id IS NOT NULL) WHERE _k = 1)
SELECT h.goods_id AS id, h.channel, h.dt AS pv, d.name FROM h LEFT JOIN {_BEST_DIM} d ON h.channel = d.channel AND h.dt = d.dt
"""

CHANNEL_PARTITION_ENRICH_SQL = f"""
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY msg_offset DESC) AS _k
           FROM channel_hits WHERE goods_id IS NOT NULL) WHERE _k = 1),
d AS (SELECT channel, dt, arg_max_null(name, (landed_at, name)) AS name FROM channel_dim
      WHERE landed_at <= TIMESTAMPTZ '{PARTITION_JOB_START}+00' GROUP BY channel, dt)
SELECT h.goods_id AS id, h.channel, h.dt AS pv, d.name FROM h LEFT JOIN d ON h.channel = d.channel AND h.dt = d.dt
"""

CHANNEL_LOOKUP_ENRICH_SQL = """
SELECT h.msg_offset, h.goods_id AS id, h.channel, h.dt AS pv,
       (SELECT arg_max_null(d.name, (d.landed_at, d.name)) FROM channel_dim d
        WHERE d.channel = h.channel AND d.dt = h.dt AND d.landed_at <= h.proc_ts) AS name
FROM channel_hits h
"""

USER_SCORE_UPSERT_SQL = r"""
WITH v AS (
  SELECT msg_offset,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS p
  FROM user_lines
),
u AS (
  SELECT msg_offset, CAST(p[1] AS BIGINT) AS id, p[2] AS first, p[3] AS last,
         CASE WHEN p[4] = '' THEN NULL ELSE CAST(p[4] AS BIGINT) END AS user_id
  FROM v WHERE len(p) = 4 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
    AND (p[4] = '' OR (regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL))
),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS _k FROM u) WHERE _k = 1),
s AS (SELECT user_id, arg_max_null(score, id) AS score FROM user_scores WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT k.id, k.first, k.last, s.score FROM k LEFT JOIN s ON k.user_id = s.user_id
"""

KEYED_UPSERT_SQL = """
SELECT goods_id, msg_offset, channel, dt, proc_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY msg_offset DESC) AS _k FROM channel_hits WHERE goods_id IS NOT NULL
) WHERE _k = 1
"""

JDBC_SCAN_SQL = "SELECT id, name, user_id, score FROM user_scores"
