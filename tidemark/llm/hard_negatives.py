"""Hard negatives: for anchors and their positives, the closest vectors of other labels.

The inner product of two vectors is bounded by their lengths, so vectors are kept
in buckets of similar length, and an anchor visits only buckets that can reach the
score it needs. In a bucket, each coordinate has a sorted list. A vector that
scores enough points nearly the anchor's way, which leaves it a narrow range in
each of the anchor's largest coordinates, the focus: the ranges are cut out of the
sorted lists and intersected, and only what remains is multiplied out.

Buckets are split into blocks of bounded size, and anchors into parts, so no task
depends on how many vectors share a label, a length or all their values.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import staged

TOP = 5
MIN_PERCENT = 80
# The longest vector of a bucket is at most this many times as long as the shortest.
LENGTH_RATIO = 1.1
BLOCK_ROWS = 8192
PART_ANCHORS = 2048
FOCUS = 3
# Exact scores of so many vectors of a block give the first threshold.
FIRST_ROWS = 256
FOUND = "anchor_id long, positive_id long, other_id long, score double"


class Bucket:
    """Vectors of one block with a sorted list for each coordinate in use."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.longest = lengths.max()
        self.directions = vectors / np.where(lengths, lengths, 1)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = np.argsort(self.directions[:, coordinate])
            self.lists[coordinate] = order, self.directions[order, coordinate]
        return self.lists[coordinate]

    def candidates(self, anchor: np.ndarray, needed: float) -> np.ndarray:
        """Places of all vectors whose product with ``anchor`` can reach ``needed``."""
        length = math.sqrt(anchor @ anchor)
        if needed <= 0 or not length or not self.longest:
            return np.arange(len(self.ids) if needed <= 0 else 0)
        cosine = needed / (length * self.longest) - 1e-9
        if cosine > 1:
            return np.arange(0)
        direction, widest = anchor / length, math.acos(cosine)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        angles = np.arccos(np.clip(direction[focus], -1, 1))
        low = np.cos(np.minimum(angles + widest, math.pi)) - 1e-9
        high = np.cos(np.maximum(angles - widest, 0)) + 1e-9
        cuts = []
        for coordinate, a, b in zip(focus, low, high):
            order, values = self.sorted_list(int(coordinate))
            cuts.append(order[np.searchsorted(values, a, "left") : np.searchsorted(values, b, "right")])
        smallest = min(range(len(cuts)), key=lambda i: len(cuts[i]))
        found = cuts[smallest]
        for i, coordinate in enumerate(focus):
            if i != smallest:
                values = self.directions[found, coordinate]
                found = found[(values >= low[i]) & (values <= high[i])]
        return found

    def scores(self, anchor: np.ndarray, places: np.ndarray) -> np.ndarray:
        if 4 * len(places) > len(self.ids):
            return (self.vectors @ anchor)[places]
        return self.vectors[places] @ anchor


def columns_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of the rows of a block."""
    vectors = np.concatenate([np.asarray(chunk.flatten()) for chunk in table["vector"].chunks])
    return np.asarray(table["vec_id"]), np.asarray(table["label"]), vectors.reshape(table.num_rows, -1)


def best(ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores; of equal ones, the smallest ids."""
    return np.lexsort((ids, -scores))[:top]


def found_rows(rows: list[tuple]) -> pa.Table:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    names = [c.split()[0] for c in FOUND.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def in_blocks(rows: DataFrame, anchors: DataFrame, parts: int, reach: Column, *by: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with the keys of the groups in which they meet: every anchor
    with every block of equal ``by`` for which ``reach`` holds."""
    keys = [*by, "bucket"]
    sizes = rows.groupBy(*keys).count().select(*keys, F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    dealt = rows.join(sizes, keys).withColumn("block", block).drop("blocks")
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    sent = anchors.drop("bucket").join(sizes, list(by)).where(reach)
    sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    sent = sent.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    return dealt, sent.toDF(*sent.columns)  # both sides come from one table


def hard_negatives(vectors: DataFrame, anchors: Column, top: int = TOP, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    ``vectors`` has vec_id, label and vector (numbers); ``anchors`` tells which of
    its rows are anchors. A score is the inner product with the anchor; higher
    ones come first, and of equal ones the smaller vec_id. An anchor's positives
    are the first ``top`` other rows of its label. A positive's negatives are the
    first ``top`` rows of other labels that score at most as much as it, and at
    least ``min_percent`` of that. Products of whole numbers are exact.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part; neither do empty vectors. Only vectors of equally many
    components are compared. Of rows with the same vec_id one takes part.
    """
    value = F.transform("vector", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), value.alias("vector"), anchors.alias("anchor"))
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(finite).dropDuplicates(["vec_id"])
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    bucket = F.coalesce(F.floor(F.log("length") / math.log(LENGTH_RATIO)), F.lit(-(10**6)))
    rows = rows.withColumns({"dims": F.size("vector"), "length": length}).withColumn("bucket", bucket)
    rows = staged(rows, "vectors")
    asked = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor", "length")
    parts = max(1, -(-asked.count() // PART_ANCHORS))

    def positives(block: pa.Table, part: pa.Table) -> pa.Table:
        if not block.num_rows or not part.num_rows:
            return found_rows([])
        bucket, found = Bucket(*columns_of(block)), []
        for anchor_id, _, anchor in zip(*columns_of(part)):
            first = bucket.scores(anchor, np.arange(min(FIRST_ROWS, len(bucket.ids))))
            first = first[bucket.ids[: len(first)] != anchor_id]
            needed = np.partition(first, -top)[-top] if len(first) >= top else 0.0
            places = bucket.candidates(anchor, needed)
            places = places[bucket.ids[places] != anchor_id]
            scores = bucket.scores(anchor, places)
            for i in best(bucket.ids[places], scores, top):
                found.append((anchor_id, None, bucket.ids[places[i]], scores[i]))
        return found_rows(found)

    def negatives(block: pa.Table, part: pa.Table) -> pa.Table:
        if not block.num_rows or not part.num_rows:
            return found_rows([])
        bucket, found = Bucket(*columns_of(block)), []
        for anchor_id, label, anchor, wanted in zip(*columns_of(part), part["positives"].to_pylist()):
            lowest, highest = (f(p["score"] for p in wanted) for f in (min, max))
            places = bucket.candidates(anchor, lowest * min_percent / 100)
            places = places[bucket.labels[places] != label]
            scores = bucket.scores(anchor, places)
            near = (100 * scores >= min_percent * lowest) & (scores <= highest)
            places, scores = places[near], scores[near]
            order = best(bucket.ids[places], scores, len(places))
            places, scores = places[order], scores[order]
            for p in wanted:
                start = np.searchsorted(-scores, -p["score"], "left")
                for i in range(start, min(start + top, len(places))):
                    if 100 * scores[i] >= min_percent * p["score"]:
                        found.append((anchor_id, p["other_id"], bucket.ids[places[i]], scores[i]))
        return found_rows(found)

    def ranked(found: DataFrame, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    def met(dealt: DataFrame, sent: DataFrame, *keys: str) -> DataFrame:
        search = negatives if "positives" in sent.columns else positives
        return dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(search, FOUND)

    own = met(*in_blocks(rows, asked, parts, F.lit(True), "dims", "label"), "dims", "label", "bucket", "block", "part")
    own = ranked(own, "anchor_id").select("anchor_id", "other_id", "score")
    own = staged(own, "positives")
    wanted = own.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("other_id", "score")).alias("positives"), F.min("score").alias("lowest")
    )
    # The longest vector of the bucket, pointing the anchor's way, must score enough.
    longest = F.pow(F.lit(LENGTH_RATIO), F.col("bucket") + 1) * (1 + 1e-9)
    reach = F.col("lowest") * min_percent / 100 <= F.col("length") * longest
    others = met(*in_blocks(rows, asked.join(wanted, "vec_id"), parts, reach, "dims"), "dims", "bucket", "block", "part")
    positive = own.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return ranked(others, "anchor_id", "positive_id").join(positive, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
