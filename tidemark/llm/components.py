"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the ends of ``edges``.

    ``edges`` has long columns ``a`` and ``b``. Every round points each node to
    its smallest neighbour and contracts the graph along those pointers, which
    at least halves the nodes that still have edges; only counts reach the
    driver. Without edges the result is empty.
    """
    edges = staged(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to"))
        onward = lowest.select(F.col("node").alias("to"), F.col("to").alias("next"))
        parents = staged(lowest.join(onward, "to").select("node", F.col("next").alias("to")), "parents")
        if labels is None:
            labels = parents.withColumnRenamed("to", "component")
        else:
            moved = parents.select(F.col("node").alias("component"), "to")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        labels = staged(labels, "labels")
        for end in ("a", "b"):
            edges = edges.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        edges = staged(edges.select("a", "b").where("a <> b").distinct(), "edges")
    return labels
