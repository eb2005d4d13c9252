"""Dimension tables in a database, read in parallel over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in full, split into ``num_partitions`` range queries on
    ``partition_column`` (a numeric key).

    The key's bounds come from one pushed-down ``min`` / ``max`` query; the
    ranges only split the work, every row is read exactly once.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
