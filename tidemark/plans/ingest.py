"""Ingest jobs: typed rows from raw topic records and text files, with the
malformed input kept aside rather than failing the job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.epochs import epoch_text_to_timestamp
from tidemark.functions.text import SIGNED_DIGITS, parse_long
from tidemark.session import fresh_work_path
from tidemark.sources.files import CHANNEL_DIM_SCHEMA, read_day_partitions
from tidemark.sources.json_orders import (
    ORDER_FIELDS,
    decode_orders,
    iso_text,
    member_has,
    member_literal,
    member_timestamp,
    parse_objects,
)
from tidemark.sources.lines import (
    colon_fields,
    decode_goods,
    decode_rating_briefs,
    decode_ratings,
    decode_user_csv,
    goods_valid,
    rating_valid,
    user_csv_accepted,
)
from tidemark.sources.tables import once_per, read_table
from tidemark.plans.job import job


def _messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return once_per(read_table(spark, data_dir, "order_messages", "msg_offset", *columns), "msg_offset")


@job
def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows from JSON order messages, one per offset."""
    return decode_orders(_messages(spark, data_dir, "value"), fields=ORDER_FIELDS)


@job
def normalize_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ts_long`` as sent (``ts_raw``) and normalised to a timestamp, with the
    broker time as the fallback for short values."""
    objs = parse_objects(_messages(spark, data_dir, "kafka_ts", "value"))
    raw = member_literal("ts_long")
    return objs.select(
        "msg_offset",
        raw.alias("ts_raw"),
        epoch_text_to_timestamp(raw, fallback=F.col("kafka_ts")).alias("ts"),
    )


@job
def json_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-style and ISO-8601 text times read, and ``ts_iso`` written back as ISO text."""
    objs = parse_objects(_messages(spark, data_dir, "value"))
    with_ts = objs.where(member_has("ts_sql") | member_has("ts_iso"))
    out = with_ts.select(
        "msg_offset", member_timestamp("ts_sql").alias("ts_sql"), member_timestamp("ts_iso").alias("ts_iso")
    )
    return out.withColumn("ts_iso_text", iso_text(F.col("ts_iso")))


@job
def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user rows from CSV lines with exactly four fields."""
    lines = read_table(spark, data_dir, "user_lines", "msg_offset", "line")
    return decode_user_csv(lines).drop("valid")


@job
def rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_ratings(read_table(spark, data_dir, "rating_lines", "line_no", "line"))


@job
def rating_brief_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_rating_briefs(read_table(spark, data_dir, "rating_lines", "line_no", "line"))


@job
def goods_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_goods(read_table(spark, data_dir, "goods_lines", "line_no", "line"))


@job
def goods_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goods item: valid rating count, mean rating and purchases, with the
    latest goods line's description and price.

    Both sides are reduced to one row per goods id before the join.
    """
    ratings = rating_ingest(spark, data_dir).where(F.col("goodsId").isNotNull())
    per_goods = ratings.groupBy(F.col("goodsId").alias("goods_id")).agg(
        F.count("*").alias("ratings"),
        F.avg("raiting").alias("avg_raiting"),
        F.sum("buyCounts").alias("buys"),
    )
    goods = goods_ingest(spark, data_dir).where(F.col("goodsId").isNotNull())
    latest = goods.groupBy(F.col("goodsId").alias("goods_id")).agg(
        F.max_by(F.struct("description", "price"), "line_no").alias("_g")
    )
    return per_goods.join(latest, "goods_id", "left").select(
        "goods_id", "ratings", "avg_raiting", "buys", "_g.description", "_g.price"
    )


def _map_value(map_col: str, key: str):
    """A map's value for ``key``; null for a null map or a missing key."""
    return F.try_element_at(F.col(map_col), F.lit(key))


@job
def flatten_map_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade reports' buy and sell maps as typed columns."""
    reports = once_per(read_table(spark, data_dir, "match_reports"), "report_id")
    cols = [F.col("report_id")]
    for side in ("buy", "sell"):
        cols += [
            _map_value(side, "sec_code").alias(f"{side}_sec_code"),
            _map_value(side, "acct_id").alias(f"{side}_acct_id"),
            parse_long(_map_value(side, "trade_price"), SIGNED_DIGITS).alias(f"{side}_trade_price"),
            parse_long(_map_value(side, "trade_vol"), SIGNED_DIGITS).alias(f"{side}_trade_vol"),
            parse_long(_map_value(side, "ts_long"), SIGNED_DIGITS).alias(f"{side}_ts_long"),
        ]
    return reports.select(*cols)


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record of the four sources with ``source``, ``offset``,
    ``accepted`` and its raw text."""
    msgs = _messages(spark, data_dir, "value").select(
        F.lit("order_messages").alias("source"),
        F.col("msg_offset").alias("offset"),
        F.expr("coalesce(startswith(schema_of_variant(try_parse_json(value)), 'OBJECT'), false)").alias("accepted"),
        F.col("value").alias("raw"),
    )
    users = read_table(spark, data_dir, "user_lines", "msg_offset", "line").select(
        F.lit("user_lines").alias("source"),
        F.col("msg_offset").alias("offset"),
        F.coalesce(user_csv_accepted(F.col("line")), F.lit(False)).alias("accepted"),
        F.col("line").alias("raw"),
    )
    ratings = read_table(spark, data_dir, "rating_lines", "line_no", "line").select(
        F.lit("rating_lines").alias("source"),
        F.col("line_no").alias("offset"),
        rating_valid(colon_fields(F.col("line"))).alias("accepted"),
        F.col("line").alias("raw"),
    )
    goods = read_table(spark, data_dir, "goods_lines", "line_no", "line").select(
        F.lit("goods_lines").alias("source"),
        F.col("line_no").alias("offset"),
        goods_valid(colon_fields(F.col("line"))).alias("accepted"),
        F.col("line").alias("raw"),
    )
    return reduce(DataFrame.unionByName, [msgs, users, ratings, goods])


# The classified-records table (partition columns last, as they are read back).
QUARANTINE_SCHEMA = "offset BIGINT, raw STRING, source STRING, accepted BOOLEAN"


@job
def ingest_quarantine_report(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Per source: records, accepted and rejected counts.

    The sources are classified in one pass and written once, partitioned by
    source and acceptance, with the raw text kept only for rejected records:
    the ``accepted=false`` partitions are the quarantine table (source, offset
    or line number, raw text). The counts are read from what was written.
    """
    classified = classify_records(spark, data_dir).withColumn(
        "raw", F.when(~F.col("accepted"), F.col("raw"))
    )
    target = quarantine_path or fresh_work_path(spark, "quarantine")
    classified.write.mode("append").partitionBy("source", "accepted").parquet(target)
    written = spark.read.schema(QUARANTINE_SCHEMA).parquet(target)
    return written.groupBy("source").agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
    )


def quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected records kept aside by ``ingest_quarantine_report``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).where(~F.col("accepted")).select(
        "source", "offset", "raw"
    )


# --- The same results stated in SQL (DuckDB) --------------------------------

_OBJ = "json_valid(value) AND json_type(value) = 'OBJECT'"

NORMALIZE_EPOCHS_SQL = f"""
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_offset) AS _k FROM order_messages) WHERE _k = 1),
o AS (SELECT msg_offset, kafka_ts, CASE WHEN json_type(value, '$.ts_long') = 'NULL' THEN NULL ELSE value->>'$.ts_long' END AS ts_raw
      FROM m WHERE {_OBJ})
SELECT msg_offset, ts_raw,
  CASE WHEN ts_raw IS NULL THEN CAST(kafka_ts AS TIMESTAMP)
       WHEN NOT regexp_full_match(ts_raw, '-?[0-9]+') THEN NULL
       WHEN length(ts_raw) < 10 THEN CAST(kafka_ts AS TIMESTAMP)
       WHEN length(ts_raw) = 10 THEN make_timestamp(CAST(ts_raw AS BIGINT) * 1000000)
       WHEN length(ts_raw) = 13 THEN make_timestamp(CAST(ts_raw AS BIGINT) * 1000)
       WHEN length(ts_raw) > 13 THEN make_timestamp(CAST(substr(ts_raw, 1, 13) AS BIGINT) * 1000)
  END AS ts
FROM o
"""

_RATING_OK = (
    "len(f) = 8 AND "
    + " AND ".join(
        f"regexp_full_match(f[{i}], '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')"
        for i in range(1, 8)
    )
    + " AND regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL"
)

RATING_INGEST_SQL = f"""
WITH l AS (SELECT line_no, string_split(regexp_replace(line, ':+$', ''), ':') AS f FROM rating_lines)
SELECT line_no,
  {", ".join(f"CASE WHEN {_RATING_OK} THEN CAST(trim(f[{i + 1}]) AS DOUBLE) END AS {n}" for i, n in enumerate(["goodsId", "userId", "raiting", "viewCounts", "stayMs", "isStar", "buyCounts"]))},
  CASE WHEN {_RATING_OK} THEN CAST(f[8] AS BIGINT) END AS ts
FROM l
"""

_GOODS_OK = (
    "len(f) = 3 AND "
    + " AND ".join(
        f"regexp_full_match(f[{i}], '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')"
        for i in (1, 3)
    )
)

GOODS_INGEST_SQL = f"""
WITH l AS (SELECT line_no, string_split(regexp_replace(line, ':+$', ''), ':') AS f FROM goods_lines)
SELECT line_no, CASE WHEN {_GOODS_OK} THEN CAST(trim(f[1]) AS DOUBLE) END AS goodsId,
       CASE WHEN {_GOODS_OK} THEN f[2] END AS description,
       CASE WHEN {_GOODS_OK} THEN CAST(trim(f[3]) AS DOUBLE) END AS price
FROM l
"""

FLATTEN_MAP_FIELDS_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id) AS _k FROM match_reports) WHERE _k = 1)
SELECT report_id,
  buy['sec_code'] AS buy_sec_code, buy['acct_id'] AS buy_acct_id,
  CASE WHEN regexp_full_match(buy['trade_price'], '-?[0-9]+') THEN TRY_CAST(buy['trade_price'] AS BIGINT) END AS buy_trade_price,
  CASE WHEN regexp_full_match(buy['trade_vol'], '-?[0-9]+') THEN TRY_CAST(buy['trade_vol'] AS BIGINT) END AS buy_trade_vol,
  CASE WHEN regexp_full_match(buy['ts_long'], '-?[0-9]+') THEN TRY_CAST(buy['ts_long'] AS BIGINT) END AS buy_ts_long,
  sell['sec_code'] AS sell_sec_code, sell['acct_id'] AS sell_acct_id,
  CASE WHEN regexp_full_match(sell['trade_price'], '-?[0-9]+') THEN TRY_CAST(sell['trade_price'] AS BIGINT) END AS sell_trade_price,
  CASE WHEN regexp_full_match(sell['trade_vol'], '-?[0-9]+') THEN TRY_CAST(sell['trade_vol'] AS BIGINT) END AS sell_trade_vol,
  CASE WHEN regexp_full_match(sell['ts_long'], '-?[0-9]+') THEN TRY_CAST(sell['ts_long'] AS BIGINT) END AS sell_ts_long
FROM r
"""

# Records once per offset, with the text of values that are not valid JSON
# replaced by NULL (DuckDB evaluates JSON functions before filters apply).
_M = (
    "(SELECT msg_offset, kafka_ts, CASE WHEN json_valid(value) THEN value END AS value FROM "
    "(SELECT *, row_number() OVER (PARTITION BY msg_offset) AS _k FROM order_messages) WHERE _k = 1)"
)


def _jbig(f: str) -> str:
    return (
        f"CASE WHEN json_type(value, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.{f}' AS BIGINT) "
        f"WHEN json_type(value, '$.{f}') = 'VARCHAR' AND regexp_full_match(value->>'$.{f}', '[+-]?[0-9]+') "
        f"THEN TRY_CAST(value->>'$.{f}' AS BIGINT) END"
    )


def _jstr(f: str) -> str:
    return f"CASE WHEN json_type(value, '$.{f}') = 'VARCHAR' THEN value->>'$.{f}' END"


def _jts(f: str) -> str:
    return (
        f"CAST(coalesce(TRY_STRPTIME({_jstr(f)}, '%Y-%m-%d %H:%M:%S.%g'), "
        f"TRY_STRPTIME({_jstr(f)}, '%Y-%m-%dT%H:%M:%S.%gZ')) AS TIMESTAMP)"
    )


JSON_INGEST_SQL = f"""
SELECT msg_offset, {_jbig('order_type')} AS order_type, {_jstr('acct_id')} AS acct_id, {_jbig('order_no')} AS order_no,
       {_jstr('sec_code')} AS sec_code, {_jstr('trade_dir')} AS trade_dir, {_jbig('order_price')} AS order_price,
       {_jbig('order_vol')} AS order_vol,
       CASE WHEN json_type(value, '$.pbu') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(value->>'$.pbu' AS DOUBLE) END AS pbu,
       {_jstr('order_status')} AS order_status, {_jbig('ts_long')} AS ts_long, {_jts('ts_sql')} AS ts_sql, {_jts('ts_iso')} AS ts_iso
FROM {_M} WHERE {_OBJ}
"""

JSON_TIMESTAMPS_SQL = f"""
SELECT msg_offset, {_jts('ts_sql')} AS ts_sql, {_jts('ts_iso')} AS ts_iso,
       strftime({_jts('ts_iso')}, '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_iso_text
FROM {_M} WHERE {_OBJ} AND (json_type(value, '$.ts_sql') IS NOT NULL OR json_type(value, '$.ts_iso') IS NOT NULL)
"""

_CSV_FIELDS = r"""list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
       lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)"""

CSV_INGEST_SQL = f"""
WITH v AS (SELECT msg_offset, {_CSV_FIELDS} AS p FROM user_lines)
SELECT msg_offset,
       CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS id, p[2] AS first, p[3] AS last,
       CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS user_id
FROM v WHERE len(p) = 4
"""

_DEC = "'\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'"

RATING_BRIEF_INGEST_SQL = f"""
WITH l AS (SELECT line_no, string_split(regexp_replace(line, ':+$', ''), ':') AS f FROM rating_lines),
v AS (SELECT *, len(f) = 8 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                AND regexp_full_match(f[3], {_DEC}) AS ok FROM l)
SELECT line_no, CASE WHEN ok THEN CAST(f[1] AS BIGINT) END AS goods_id, CASE WHEN ok THEN f[2] END AS mid,
       CASE WHEN ok THEN CAST(trim(f[3]) AS DOUBLE) END AS raiting
FROM v
"""

GOODS_RATING_SUMMARY_SQL = f"""
WITH r AS ({RATING_INGEST_SQL}), g AS ({GOODS_INGEST_SQL}),
a AS (SELECT goodsId AS goods_id, count(*) AS ratings, avg(raiting) AS avg_raiting, sum(buyCounts) AS buys
      FROM r WHERE goodsId IS NOT NULL GROUP BY goodsId),
b AS (SELECT goodsId AS goods_id, arg_max_null(description, line_no) AS description, arg_max_null(price, line_no) AS price
      FROM g WHERE goodsId IS NOT NULL GROUP BY goodsId)
SELECT a.goods_id, a.ratings, a.avg_raiting, a.buys, b.description, b.price FROM a LEFT JOIN b ON a.goods_id = b.goods_id
"""

INGEST_QUARANTINE_REPORT_SQL = f"""
WITH u AS (SELECT {_CSV_FIELDS} AS p FROM user_lines),
rl AS (SELECT string_split(regexp_replace(line, ':+$', ''), ':') AS f FROM rating_lines),
gl AS (SELECT string_split(regexp_replace(line, ':+$', ''), ':') AS f FROM goods_lines),
c AS (
  SELECT 'order_messages' AS source, coalesce(json_type(value) = 'OBJECT', false) AS ok FROM {_M}
  UNION ALL
  SELECT 'user_lines', coalesce(len(p) = 4 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
         AND (p[4] = '' OR (regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL)), false) FROM u
  UNION ALL
  SELECT 'rating_lines', coalesce({_RATING_OK}, false) FROM rl
  UNION ALL
  SELECT 'goods_lines', coalesce({_GOODS_OK}, false) FROM gl
)
SELECT source, count(*) AS records, count(CASE WHEN ok THEN 1 END) AS accepted, count(CASE WHEN NOT ok THEN 1 END) AS rejected
FROM c GROUP BY source
"""


# The days that the pruned scan of the channel dimension reads.
FIRST_DAY, LAST_DAY = "2026-03-02", "2026-03-06"


@job
def partition_pruned_scan(
    spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    """The channel dimension of some days. Where the table is a folder of
    ``dt=<day>`` partitions only theirs are read; in one file the day filter is
    pushed to the scan."""
    rows = read_day_partitions(spark, f"{data_dir}/channel_dim.parquet", CHANNEL_DIM_SCHEMA, first_day, last_day)
    return rows.select("channel", "name", "dt", "landed_at")


PARTITION_PRUNED_SCAN_SQL = f"""
SELECT channel, name, dt, landed_at FROM channel_dim WHERE dt BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'
"""
