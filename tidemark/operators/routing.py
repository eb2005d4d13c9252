"""Routing one input to several outputs.

* ``route_all``: independent filters, one per sink; a row goes to every sink
  whose filter it passes (a multi-insert).
* ``route_first``: every row goes to a main output, and also to the first side
  output whose filter it passes.

Routes become a column, so one pass over the input feeds every sink and the
write partitions by route (``write_routes``): each route lands in its own
folder, and re-writing a batch id replaces that batch's files instead of adding
to them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_all(df: DataFrame, routes: Sequence[tuple[str, Column]], route_col: str = "sink") -> DataFrame:
    """One row per (row, matching route); unmatched rows go nowhere."""
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in routes])
    return df.select(F.explode(F.filter(names, lambda n: n.isNotNull())).alias(route_col), *df.columns)


def route_first(
    df: DataFrame, routes: Sequence[tuple[str, Column]], main: str = "main", route_col: str = "route"
) -> DataFrame:
    """Each row under ``main``, plus under the first matching side route."""
    side = None
    for name, cond in reversed(list(routes)):
        side = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(side if side is not None else F.lit(None))
    names = F.array(F.lit(main), side)
    return df.select(F.explode(F.filter(names, lambda n: n.isNotNull())).alias(route_col), *df.columns)


def new_batch_id() -> int:
    """An id that no earlier batch has."""
    return uuid.uuid4().int >> 65


def write_routes(df: DataFrame, path: str, route_col: str, batch_id: int | None = None) -> None:
    """Write each route to its own folder ``<path>/<route_col>=<route>``.

    Without a batch id the rows are added; with one they replace only that
    batch's files (dynamic partition overwrite), as a replay should."""
    batch_id = new_batch_id() if batch_id is None else batch_id
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(route_col, "batch_id")
        .parquet(path)
    )
