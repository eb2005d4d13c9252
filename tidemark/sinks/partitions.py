"""Partitioned writes: day partitions with delayed commits, and static
partition inserts into catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def day_start(dt_text: Column) -> Column:
    """Midnight UTC of a 'yyyy-MM-dd' text, or null when the text is not
    exactly such a date."""
    d = F.try_to_timestamp(dt_text, F.lit("yyyy-MM-dd"))
    return F.when(F.date_format(d, "yyyy-MM-dd") == dt_text, d)


def commit_status(rows: DataFrame, dt_col: str, time_col: str, delay_days: int = 1) -> DataFrame:
    """Per partition value: row count and whether it is committed.

    A partition is committed when its text reads as a day and the high mark
    (the largest ``time_col``) is at or after that day's midnight plus the
    delay. The high mark is one scalar aggregate.
    """
    high = rows.agg(F.max(time_col)).first()[0]
    counts = rows.groupBy(dt_col).agg(F.count("*").alias("n_rows"))
    start = day_start(F.col(dt_col))
    committed = F.coalesce(
        (start + F.expr(f"INTERVAL {int(delay_days)} DAY")) <= F.lit(high).cast("timestamp"), F.lit(False)
    ) if high is not None else F.lit(False)
    return counts.select(dt_col, "n_rows", committed.alias("committed"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create ``<folder>/_SUCCESS`` (an empty file), as a partition-done mark."""
    fs, p = _fs(spark, folder.rstrip("/") + "/" + SUCCESS_MARKER)
    fs.create(p, True).close()


def marker_exists(spark: SparkSession, folder: str) -> bool:
    fs, p = _fs(spark, folder.rstrip("/") + "/" + SUCCESS_MARKER)
    return bool(fs.exists(p))


# The folder name that stands for null, as Hive and Spark write it.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_name(text: Column) -> Column:
    """A partition value that keeps every text apart.

    Spark writes an empty text into the partition of null. That text, the
    name standing for null and texts starting with ``=`` get a leading ``=``;
    ``partition_text`` takes it off again.
    """
    marked = (text == "") | (text == NULL_PARTITION) | text.startswith("=")
    return F.when(marked, F.concat(F.lit("="), text)).otherwise(text)


def partition_text(name: Column) -> Column:
    """The text that ``partition_name`` turned into ``name``."""
    return F.when(name.startswith("="), F.substr(name, F.lit(2))).otherwise(name)


def partition_folder(table_path: str, col: str, value: str | None) -> str:
    v = NULL_PARTITION if value is None else value
    return f"{table_path.rstrip('/')}/{col}={v}"


def register_partitioned_table(spark: SparkSession, name: str, schema_ddl: str, part_col: str, location: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet PARTITIONED BY ({part_col}) "
        f"LOCATION '{location}'"
    )


def add_partition(spark: SparkSession, table: str, col: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({col} = '{value}')")
