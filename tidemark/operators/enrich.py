"""Enriching facts from dimensions.

* ``best_per_key``: one dimension row per join key (latest landing, then
  greatest value) so that a join never multiplies facts.
* ``as_of_lookup``: each fact joined to the dimension as it stood at the
  fact's time: the latest dimension row that had landed by then. Facts and
  dimension rows are merged into one stream per join key and the latest
  landed row is carried forward with a running max, chunked by time, so there
  is no pairwise expansion and a busy key is split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.prefix import prefix_aggregates


def best_per_key(dim: DataFrame, keys: Sequence[str], rank: Sequence[str], value: str) -> DataFrame:
    """Per ``keys``: ``value`` of the row with the greatest ``rank`` columns
    (compared in order, then ``value`` itself breaks ties)."""
    best = F.max(F.struct(*[F.col(c) for c in rank], F.col(value).alias("_value")))
    return dim.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, F.col("_b._value").alias(value)
    )


def as_of_lookup(
    facts: DataFrame,
    fact_time: str,
    dim: DataFrame,
    dim_time: str,
    keys: Sequence[str],
    value: str,
    out: str,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Add ``out``: the dimension ``value`` of the latest dimension row with
    the same ``keys`` and ``dim_time`` at or before the fact's ``fact_time``
    (ties: greatest value). Null when none matches."""
    f = facts.withColumn("_t", F.col(fact_time)).withColumn("_kind", F.lit(1)).withColumn(
        "_cand", F.lit(None).cast(f"struct<t:timestamp,v:{_type(dim, value)}>")
    )
    d = dim.select(
        *keys,
        F.col(dim_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(F.col(dim_time).alias("t"), F.col(value).alias("v")).alias("_cand"),
    )
    merged = f.unionByName(d, allowMissingColumns=True)
    chunk = F.floor(F.unix_seconds("_t") / chunk_seconds)
    scanned = prefix_aggregates(
        merged,
        [("_best", F.col("_cand"), "max")],
        order_cols=["_t", "_kind"],
        chunk=chunk,
        partition_cols=list(keys),
        inclusive=True,
    )
    return scanned.where(F.col("_kind") == 1).withColumn(out, F.col("_best.v")).drop(
        "_t", "_kind", "_cand", "_best"
    )


def _type(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()
