"""Strongly connected components of directed graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_work_path


def _written(df: DataFrame) -> DataFrame:
    path = fresh_work_path(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lowest_sources(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the lowest node from which a path leads to it
    (itself included), for both ends of ``edges`` (``a`` to ``b``).

    Every step takes the lowest label of a node's neighbours, and that of the node
    its own label names. So labels jump along chains, and the steps grow with the
    logarithm of a chain's length, not with the length.
    """
    start = edges.select(F.col("b").alias("node"), F.col("a").alias("label"))
    start = start.union(edges.select("a", "a")).union(edges.select("b", "b"))
    labels = _written(start.groupBy("node").agg(F.min("label").alias("label")).withColumn("moved", F.lit(True)))
    while not labels.where("moved").isEmpty():
        known = labels.select("node", "label")
        near = edges.join(known.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        jump = known.withColumnRenamed("label", "via").join(known.toDF("via", "label"), "via").select("node", "label")
        lowest = near.union(jump).groupBy("node").agg(F.min("label").alias("lowest"))
        moved = F.coalesce(F.col("lowest") < F.col("label"), F.lit(False))
        labels = _written(
            known.join(lowest, "node", "left").select("node", F.least("label", "lowest").alias("label"), moved.alias("moved"))
        )
    return labels.select("node", "label")


def strong_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all nodes that lie on a directed cycle.

    ``edges`` has columns ``a`` and ``b`` of one type that can be ordered. Two
    nodes share a component if paths lead from each to the other; its name is its
    lowest node. Nodes on no cycle, and edges from a node to itself, are left out.

    A node reached from the same lowest node that it reaches itself shares that
    one's component. Components found are set aside, edges between nodes with
    different labels are on no cycle, and the rest is searched again.
    """
    edges = _written(edges.select("a", "b").where("a <> b").distinct())
    found = None
    while True:
        # Without a way in or out a node is on no cycle.
        edges = edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        edges = _written(edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b"))
        if found is not None and edges.isEmpty():
            return found
        reached = lowest_sources(edges)
        ends = [reached.toDF(end, f"from_{end}") for end in ("a", "b")]
        edges = _written(edges.join(ends[0], "a").join(ends[1], "b").where("from_a = from_b").select("a", "b"))
        reaches = lowest_sources(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        labels = _written(reached.toDF("node", "source").join(reaches.toDF("node", "target"), "node"))
        closed = labels.where("source = target").select("node", F.col("source").alias("component"))
        # The lowest node counts only with others.
        others = closed.where("node <> component")
        closed = others.union(others.select("component", "component").distinct())
        found = closed if found is None else found.union(closed)
        left = labels.where("source <> target").select("node", "target")
        edges = _written(
            edges.join(left.toDF("a", "to_a"), "a").join(left.toDF("b", "to_b"), "b").where("to_a = to_b").select("a", "b")
        )
