"""Rows as JSON objects, for topics or folders of JSON lines.

Null fields are written explicitly (``ignoreNullFields=false``); Spark omits
them by default. Timestamps render as ISO-8601 text with milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def json_options(timestamp_format: str = ISO_MILLIS) -> dict:
    return {"ignoreNullFields": "false", "timestampFormat": timestamp_format}


def json_value(df: DataFrame, columns: list[str] | None = None, target_names: list[str] | None = None) -> Column:
    """A JSON object per row; ``target_names`` rename columns by position."""
    columns = columns or df.columns
    names = target_names or columns
    fields = [F.col(c).alias(n) for c, n in zip(columns, names)]
    return F.to_json(F.struct(*fields), json_options())


def write_json_lines(df: DataFrame, path: str, mode: str = "append", columns: list[str] | None = None) -> None:
    """Append (or overwrite) rows as JSON lines under ``path``."""
    df.select(json_value(df, columns).alias("value")).write.mode(mode).text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON lines written by ``write_json_lines`` with a fixed schema."""
    return spark.read.schema(schema).option("timestampFormat", ISO_MILLIS).json(path)
