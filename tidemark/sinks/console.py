"""Printing every row of a result, for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_work_path


def print_rows(rows: DataFrame) -> None:
    """Print each row as a JSON object, null fields kept, to the log of the
    executor that holds it. Nothing passes through Spark's driver."""

    def print_all(partition) -> None:
        for row in partition:
            print(row.line)

    line = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    rows.select(line.alias("line")).foreachPartition(print_all)


def printed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` after each was printed; a written copy saves computing them twice."""
    path = fresh_work_path(rows.sparkSession, "printed", name)
    rows.write.parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    print_rows(written)
    return written
