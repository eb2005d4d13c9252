"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_work_path

# Words are runs of characters other than ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda that refers to an expression evaluates it again for every
    element; binding it to a lambda variable first avoids that.
    """
    return F.transform(F.array(value), body)[0]


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read
    it back, so that later steps (and retries after a lost executor) read
    files instead of repeating the work."""
    spark: SparkSession = df.sparkSession
    path = fresh_work_path(spark, "llm", name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
