"""Grouped collections and nested totals.

Each is built from built-in aggregates after reducing rows to distinct
(key, value) pairs, so a collected list holds at most one entry per distinct
value of its group and raw rows never travel to the collecting task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_set(df: DataFrame, keys: Sequence[str], value: str, out: str = "values") -> DataFrame:
    """Sorted distinct non-null ``value``s per group (byte order for text)."""
    pairs = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(out))


def nested_sum_map(df: DataFrame, keys: Sequence[str], levels: Sequence[str], value: str, out: str) -> DataFrame:
    """Per ``keys``: a map from ``levels[0]`` to ... to the sum of ``value``.

    Sums are taken at the deepest level first, then each level is folded into
    a map one aggregation at a time.
    """
    levels = list(levels)
    cur = df.groupBy(*keys, *levels).agg(F.sum(value).alias("_v"))
    for depth in range(len(levels) - 1, -1, -1):
        outer = list(keys) + levels[:depth]
        cur = cur.groupBy(*outer).agg(
            F.map_from_entries(F.collect_list(F.struct(F.col(levels[depth]), F.col("_v")))).alias("_v")
        )
    return cur.withColumnRenamed("_v", out)


def merge_maps(df: DataFrame, keys: Sequence[str], map_col: str, out: str) -> DataFrame:
    """Per ``keys``: the entry-wise sum of the maps in ``map_col``; a map key
    present in only some maps keeps its total."""
    entries = df.select(*keys, F.explode(F.col(map_col)).alias("_k", "_v"))
    return nested_sum_map(entries, keys, ["_k"], "_v", out)


def map_entry(key: Column, value: Column) -> Column:
    return F.map_from_arrays(F.array(key), F.array(value))
