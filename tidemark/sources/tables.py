"""Reading the named input tables of a data folder.

Every job takes the folder holding its input tables as an argument; a table
``name`` lives at ``<folder>/<name>.parquet``. Column lists are passed through
to the reader so that Catalyst prunes the scan to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def once_per(df: DataFrame, *keys: str, copies: bool = True, partition_by: str | None = None) -> DataFrame:
    """One row per value of ``keys``.

    Used for redelivered records. With ``copies`` (the default) rows sharing
    the key are promised to be identical copies, so removing duplicate rows
    is exact: Spark plans it as a hash aggregate on the projected columns,
    partial map-side, then one shuffle. Without the promise, one arbitrary
    row per key is kept (a sort-based aggregate when strings are carried).

    ``partition_by`` names the key of the join that follows: the rows are
    shuffled once by it, copies are removed inside that partitioning, and the
    join reuses it instead of shuffling again.
    """
    if partition_by is not None:
        df = df.repartition(partition_by)
    has_map = any("map<" in f.dataType.simpleString() for f in df.schema.fields)
    if copies and not has_map:
        return df.distinct()
    # Map columns cannot be compared for equality: keep one row per key.
    return df.dropDuplicates(list(keys))
