"""Distributed prefix aggregates: running max / sum in a global or keyed order.

Arrival-order watermarks ("the largest event time among lower offsets") and
running keyed-state counters are prefix aggregates. A plain
``Window.orderBy(...)`` over a whole table moves every row into one task; these
operators instead cut the order into chunks, aggregate each chunk, take the
prefix over the (small) table of chunk totals, and add it to a running window
inside each chunk. The rows are shuffled once, by key and chunk (copies of
redelivered records are dropped inside that shuffle), and sorted once; the
chunk totals travel as map-side partial aggregates or reuse that exchange. No
task receives a key's whole history or the whole table, and a larger table is
dealt out to more tasks, so that a task's memory does not grow with it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.money import int_div

_AGGS = {"max": F.max, "sum": F.sum, "min": F.min}

# Rows per chunk aimed for when cutting a global order. Several chunks share a
# task, so that tasks come out about equally large.
TARGET_CHUNK_ROWS = 1 << 15

# Rows per task aimed for; a task sorts its rows, so this bounds its memory.
TARGET_TASK_ROWS = 1 << 18


def task_count(spark: SparkSession, rows: int) -> int | None:
    """Shuffle partitions that ``rows`` need beyond the session's own number,
    or None where that is enough."""
    tasks = math.ceil(rows / TARGET_TASK_ROWS)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions", "8")) else None


def _dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df.repartition(*[F.col(k) for k in keys])


def spread(df: DataFrame, sizing: DataFrame, *keys: str) -> DataFrame:
    """``df`` ready to be grouped by ``keys``, in as many tasks as the rows of
    ``sizing`` need. Unchanged where the session's own number is enough."""
    tasks = task_count(df.sparkSession, sizing.count())
    return _dealt(df, tasks, *keys) if tasks else df


def global_chunks(
    df: DataFrame, order_col: str, min_chunks: int | None = None, sizing: DataFrame | None = None
) -> Column:
    """A chunk id that cuts ``order_col``'s range into contiguous chunks.

    Runs one small aggregate (min, max, count of ``order_col``) to size the
    chunks: enough chunks for the cluster's parallelism, about
    ``TARGET_CHUNK_ROWS`` rows each.
    ``sizing`` may name a cheaper DataFrame with the same ``order_col`` values
    (e.g. the raw table before decoding) to size the chunks from.
    """
    spark = df.sparkSession
    row = (sizing if sizing is not None else df).agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(order_col).alias("n")
    ).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    if lo is None:
        return F.lit(0).cast("bigint")
    if min_chunks is None:
        min_chunks = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    chunks = max(1, min_chunks, math.ceil(n / TARGET_CHUNK_ROWS))
    width = max(1, math.ceil((hi - lo + 1) / chunks))
    return int_div(F.col(order_col) - F.lit(lo), width)


def prefix_aggregates(
    df: DataFrame,
    specs: Sequence[tuple[str, Column, str]],
    order_cols: Sequence[str],
    chunk: Column,
    partition_cols: Sequence[str] = (),
    inclusive: bool = False,
    dedup_key: str | None = None,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Add one running aggregate per ``(out, value, agg)`` spec.

    ``out`` is ``agg`` (max, min or sum) of ``value`` over the rows before
    each row (with ``inclusive``, up to and including it), in ``order_cols``
    order within ``partition_cols``. ``out`` is null where no non-null value
    precedes.

    ``chunk`` must be non-decreasing in that order (a range cut of an offset,
    or a time bucket).
    ``dedup_key`` names a key whose rows are identical copies; they are
    dropped inside the same shuffle, before anything is aggregated.
    One count of the rows sizes the tasks; ``sizing`` may name a cheaper
    DataFrame with about as many rows.
    """
    tasks = task_count(df.sparkSession, (df if sizing is None else sizing).count())
    pcols = list(partition_cols)
    rows = df.withColumn("_chunk", chunk)
    # The partition columns travel as one struct key: struct equality treats
    # null fields as equal, so null groups stay groups and the join below is
    # a plain equi-join on the same columns the rows are partitioned by.
    if pcols:
        rows = rows.withColumn("_pk", F.struct(*[F.col(c) for c in pcols]))
    group = ["_pk"] if pcols else []
    keys = [*group, "_chunk"]
    values = {f"_val{i}": value for i, (_, value, _) in enumerate(specs)}

    shuffled = _dealt(rows, tasks, *keys)
    if dedup_key:
        # Rows sharing ``dedup_key`` are copies: removing duplicate rows right
        # after the shuffle by key and chunk is exact.
        shuffled = shuffled.distinct()
    shuffled = shuffled.withColumns(values)
    # Sums must not see copies: take the chunk totals after the duplicate
    # removal. It keeps every column, so Spark reuses the rows' exchange.
    # So do large tables with many keys, whose chunks may be nearly as many as
    # their rows: the totals then take as many tasks as the rows.
    # Other maxima and minima ignore copies: take the chunk totals straight
    # from the input, a partial aggregate map-side whose shuffle carries one
    # row per chunk and task.
    summed = dedup_key and any(a == "sum" for _, _, a in specs)
    totals = (shuffled if summed or (tasks and group) else rows.withColumns(values)).groupBy(*keys).agg(
        *[_AGGS[a](f"_val{i}").alias(f"_ctot{i}") for i, (_, _, a) in enumerate(specs)]
    )
    if tasks and group:
        totals = _dealt(totals, tasks, *group)

    before_chunk = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *keys,
        *[_AGGS[a](f"_ctot{i}").over(before_chunk).alias(f"_cpre{i}") for i, (_, _, a) in enumerate(specs)],
    )

    # The running window comes before the join, which then finds the rows sorted.
    frame_end = 0 if inclusive else -1
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    running = shuffled.withColumns(
        {f"_cur{i}": _AGGS[a](f"_val{i}").over(within) for i, (_, _, a) in enumerate(specs)}
    ).drop(*values)
    added = {}
    for i, (name, _, a) in enumerate(specs):
        pre, cur = F.col(f"_cpre{i}"), F.col(f"_cur{i}")
        if a == "sum":
            added[name] = F.when(pre.isNull() & cur.isNull(), F.lit(None)).otherwise(
                F.coalesce(pre, F.lit(0)) + F.coalesce(cur, F.lit(0))
            )
        elif a == "max":
            added[name] = F.greatest(pre, cur)
        else:
            added[name] = F.least(pre, cur)
    drops = [*keys] + [f"_{kind}{i}" for i in range(len(specs)) for kind in ("cpre", "cur")]
    return running.join(prefix, keys, "left").withColumns(added).drop(*drops)


def prefix_aggregate(
    df: DataFrame,
    value: str | Column,
    out: str,
    order_cols: Sequence[str],
    chunk: Column,
    partition_cols: Sequence[str] = (),
    agg: str = "max",
    inclusive: bool = False,
    dedup_key: str | None = None,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: ``agg`` of ``value`` over the rows before each row.

    A single-value form of ``prefix_aggregates``.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    return prefix_aggregates(
        df, [(out, value_col, agg)], order_cols, chunk, partition_cols, inclusive, dedup_key, sizing
    )


def arrival_prior_max(
    df: DataFrame,
    order_col: str,
    value: str | Column,
    out: str,
    dedup_key: str | None = None,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a lower ``order_col``.

    This is the replay of a bounded-disorder watermark in arrival order: the
    event-time high mark seen before each record arrived.
    """
    chunk = global_chunks(df, order_col, sizing=sizing)
    return prefix_aggregate(
        df,
        value,
        out,
        order_cols=[order_col],
        chunk=chunk,
        agg="max",
        dedup_key=dedup_key,
        sizing=sizing,
    )
