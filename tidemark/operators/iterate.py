"""Feedback iteration: each seed emits itself, then a step is applied to the
fed-back values and the results are emitted again while a condition holds.

``feedback_iterate`` runs the loop as Spark jobs, one round per iteration,
emitting each round's rows; the number of rounds is the only driver-side
state, and lineage is cut with ``checkpoint()`` every few rounds (into the
cluster's checkpoint folder) so that long loops neither grow their plans
without bound nor replay every round after a lost executor.

``countdown`` is the closed form of the countdown loop (subtract one while
positive): each seed s >= 1 yields s, s-1, ..., 1 and a seed s <= 0 yields
only s. It is a single projection and explode, with no rounds at all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feedback_iterate(
    seeds: DataFrame,
    value: str,
    step: Callable[[Column], Column],
    keep: Callable[[Column], Column],
    checkpoint_every: int = 10,
) -> DataFrame:
    """All emitted rows: the seeds, then ``step`` applied to each fed-back
    value for as long as ``keep`` holds."""
    emitted = [seeds]
    frontier = seeds
    for i in count(1):
        frontier = frontier.withColumn(value, step(F.col(value))).where(keep(F.col(value)))
        if i % checkpoint_every == 0:
            frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
        emitted.append(frontier)
    return reduce(DataFrame.unionByName, emitted)


def countdown(seeds: DataFrame, value: str) -> DataFrame:
    """Closed form of the countdown feedback loop (see module doc)."""
    v = F.col(value).cast("bigint")
    run = F.sequence(v, F.lit(1).cast("bigint"), F.lit(-1).cast("bigint"))
    values = F.when(v >= 1, run).otherwise(F.array(v))
    return seeds.where(F.col(value).isNotNull()).withColumn(value, F.explode(values))
