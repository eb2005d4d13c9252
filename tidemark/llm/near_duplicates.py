"""Near-duplicate documents: all pairs whose shingle sets overlap enough.

A document's set is cut by hash into segments, and each segment keeps only the
XOR of its shingles. One changed shingle changes one segment, so the number of
differing segments is a lower bound of the sets' symmetric difference. Two
linked documents differ in few shingles; with more segments than that, one
segment must agree, and an equality join on segments finds every link. The
number of segments follows the documents' size, in bands; a document also
joins the next band if a larger partner could lie there.

A second parity sketch, in which every shingle flips one bit, filters the
candidates by its Hamming distance before the sets themselves are compared.

Members of a large group of copies are not paired with each other. Each document
is compared with the few it shares most segments with, which connects most groups;
only members of groups that are still apart then meet, under the sketch's bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import staged
from tidemark.llm.components import connected_components
from tidemark.llm.shingles import MULTIPLIER, mixed, shingle_set
from tidemark.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BAND_RATIO = 1.5
# Up to this many differences a set has more segments than differences. Beyond,
# it has fewer: differences fall on segments at random, and with this many
# segments expected to stay untouched, the chance that none does is below 1e-9.
COUNTED_DIFFERENCES = 110
UNTOUCHED = 24
# With how many members of its segments a document is compared first.
PIVOTS = 3
# Segments shared by more groups than this are common passages, not copies.
COMMON = 20


@lru_cache(maxsize=None)
def band_plan(band: int, percent: int) -> tuple[int, int]:
    """(most differences of a linked pair, segments) for sets of a size band."""
    largest = math.ceil(BAND_RATIO ** (band + 1)) - 1
    differences = 2 * largest * (100 - percent) // (100 + percent)
    segments = differences + differences // 4 + 4
    while differences > COUNTED_DIFFERENCES and (segments - 1) * math.exp(-differences / (segments - 1)) >= UNTOUCHED:
        segments -= 1
    return differences, segments


def band_of(size: int) -> int:
    band = int(math.log(size, BAND_RATIO))
    while math.ceil(BAND_RATIO ** (band + 1)) <= size:
        band += 1
    while math.ceil(BAND_RATIO**band) > size:
        band -= 1
    return band


def segment_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of a set and, for each, how many such keys the set can do
    without: a linked partner shares at least one more than that."""
    keys, spares = [], []
    values = mixed(shingles)
    for band in range(band_of(len(shingles)), band_of(len(shingles) * 100 // percent) + 1):
        differences, segments = band_plan(band, percent)
        if not differences:
            continue  # only equal sets are linked
        salt = mixed(np.array([band + 1], np.uint64))
        segment = (shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        keys.append(mixed(np.bitwise_xor.reduceat(values, starts) + segment[starts] * MULTIPLIER ^ salt))
        spare = len(starts) - differences - 1
        if spare < 0 and differences <= COUNTED_DIFFERENCES:
            # Too many empty segments: single shingles find partners of the same kind.
            keys.append(mixed(values ^ ~salt))
            spare = 0
        spares += [np.full(len(k), max(spare, 0), np.int32) for k in keys[len(spares) :]]
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    return np.concatenate(keys), np.concatenate(spares)


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bits, four to eight for each shingle, as 64-bit words."""
    bits = 1 << max(6, (4 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def sketch_distance(a: Column, b: Column) -> Column:
    """Hamming distance; the longer sketch is folded onto the shorter one."""

    def distance(x: Column, y: Column) -> Column:
        differing = F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseXOR(q)))
        return F.aggregate(differing, F.lit(0), lambda total, n: total + n)

    def folded(x: Column) -> Column:
        half = (F.size(x) / 2).cast("int")
        return F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))

    return (
        F.when(F.size(a) == F.size(b), distance(a, b))
        .when(F.size(a) > F.size(b), distance(folded(a), b))
        .otherwise(distance(a, folded(b)))
    )


def sign_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``n`` shingles, ``node`` (a digest of the set), and for the
    first document of each task that has a set, its sketch and join keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, sketches, keys, spares = [], [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                node = int((mixed(shingles ^ MULTIPLIER).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64))
                sizes.append(len(shingles))
                nodes.append(node)
                if node in seen or not len(shingles):
                    sketches.append(None), keys.append(None), spares.append(None)
                    continue
                seen.add(node)
                own, spare = segment_keys(shingles, percent)
                sketches.append(bit_sketch(shingles)), keys.append(own.view(np.int64)), spares.append(spare)
            yield pa.record_batch(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                    pa.array(sketches, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64())),
                    pa.array(spares, pa.list_(pa.int32())),
                ],
                names=["doc_id", "n", "node", "sketch", "keys", "spares"],
            )

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, n long, node long, sketch array<long>, keys array<long>, spares array<int>"
    return docs.mapInArrow(sign, schema)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``node`` as it came, and ``shingles`` of the document's text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words).view(np.int64) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["node", "shingles"])

    return docs.mapInArrow(sets, "node long, shingles array<long>")


def with_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with the group that each node belongs to so far."""
    return members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def both_ends(pairs: DataFrame, of_nodes: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with structs ``x`` and ``y`` of the two nodes' columns."""
    value = F.struct(*[c for c in of_nodes.columns if c != "node"])
    return pairs.join(of_nodes.select(F.col("node").alias("a"), value.alias("x")), "a").join(
        of_nodes.select(F.col("node").alias("b"), value.alias("y")), "b"
    )


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Every node with a few others, its pivots.

    Each segment names a few of its members: the one with the greatest
    ``weight``, which is close to most others of its group, and two more. Of
    those that its segments name, a node keeps the ones that come up most often,
    as they differ from it the least. So a node has a few partners, however many
    segments and copies it has."""
    central = F.max_by("node", "weight")
    named = members.groupBy("key").agg(F.array_distinct(F.array(central, F.min("node"), F.max("node"))).alias("pivots"))
    shared = members.join(named, "key").select("node", F.explode("pivots").alias("pivot")).where("node <> pivot")
    closest = Window.partitionBy("node").orderBy(F.desc("count"), "pivot")
    pairs = shared.groupBy("node", "pivot").count().withColumn("place", F.row_number().over(closest))
    pairs = pairs.where(F.col("place") <= PIVOTS)
    return pairs.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def pairs_across(
    members: DataFrame, sketches: DataFrame, labels: DataFrame, allowed: Callable[[Column, Column], Column]
) -> DataFrame:
    """Pairs that share a segment, belong to different groups, and whose
    sketches allow a link; ``to_a`` and ``to_b`` are their groups.

    A segment common to many groups is a shared passage. A document leaves it
    out as long as it keeps enough other segments to meet every partner.
    """
    grouped = staged(with_labels(members.drop("weight"), labels), "grouped")
    several = grouped.groupBy("key").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        (F.approx_count_distinct("component") > COMMON).alias("common"),
    ).where("low <> high")
    dropped = F.sum(F.col("common").cast("int")).over(Window.partitionBy("node"))
    kept = grouped.join(several, "key").withColumn("dropped", dropped).where("not common or dropped > spare")
    kept = staged(kept.select("key", "low", "node", "component").join(sketches.drop("doc_id"), "node"), "unsettled")
    x, y = (kept.select("key", "low", F.struct("node", "component", "n", "sketch").alias(c)) for c in "xy")
    # A large group nearly always has the lowest number, so its members are
    # compared with the others of the segment only, not among themselves.
    x = x.where("x.component > low")
    apart = (F.col("x.component") > F.col("y.component")) & allowed(F.col("x"), F.col("y"))
    return x.join(y, (x["key"] == y["key"]) & apart).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"),
        F.col("x.component").alias("to_a"), F.col("y.component").alias("to_b"),
    ).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` of their union; ``component_id`` is the smallest doc_id
    that links reach. Null and blank texts have no shingles and no links.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    signed = staged(sign_documents(docs, words, percent), "signatures")
    sketches = signed.where("sketch is not null").groupBy("node").agg(
        F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.min("doc_id").alias("doc_id")
    )
    sketches = staged(sketches, "sketches")

    # Segments that at least two different sets share.
    rows = signed.where("keys is not null").select(
        "node", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("spares").alias("spare")))
    ).toDF("node", "key", "spare")
    by_key = Window.partitionBy("key")
    members = rows.withColumns({
        "low": F.min("node").over(by_key), "high": F.max("node").over(by_key), "size": F.count("node").over(by_key)
    })
    members = members.where("low <> high").select("key", "node", "spare", "size").distinct()
    # A node's weight: with how many others it shares segments.
    weight = F.sum("size").over(Window.partitionBy("node"))
    members = staged(members.select("key", "node", "spare", weight.alias("weight")), "members")

    def allowed(x: Column, y: Column) -> Column:
        near = sketch_distance(x["sketch"], y["sketch"]) * (100 + percent) <= (x["n"] + y["n"]) * (100 - percent)
        sizes = F.least(x["n"], y["n"]) * 100 >= F.greatest(x["n"], y["n"]) * percent
        return sizes & near

    def sets_of(pairs: DataFrame, known: DataFrame | None) -> DataFrame:
        """The sets of all documents in ``pairs``, besides the ``known`` ones."""
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        if known is not None:
            nodes = nodes.join(known, "node", "left_anti")
        chosen = sketches.join(nodes, "node").select("node", "doc_id")
        sets = staged(shingle_sets(docs.join(chosen, "doc_id").select("node", "text"), words), "sets")
        return sets if known is None else known.union(sets)

    def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("x.shingles", "y.shingles"))
        union = F.size("x.shingles") + F.size("y.shingles") - common
        return both_ends(pairs, sets).where(100 * common >= percent * union).select(pairs.columns)

    # The sketches only bound the distance; the sets themselves decide.
    close = both_ends(pivot_pairs(members), sketches).where(allowed(F.col("x"), F.col("y"))).select("a", "b")
    close = staged(close, "close")
    sets = sets_of(close, None)
    groups = connected_components(linked(close, sets))

    rest = staged(pairs_across(members, sketches, groups, allowed), "rest")
    across = linked(rest, sets_of(rest, sets)).select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
    merged = connected_components(across)

    placed = with_labels(signed.where("n > 0").select("doc_id", "n", "node"), groups)
    placed = with_labels(placed.select("doc_id", "n", F.col("component").alias("node")), merged)
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = placed.join(smallest, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return placed.union(signed.where("n = 0").select("doc_id", "n", "doc_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group: the one with the smallest doc_id, where null
    is the smallest. Of repeated rows, and of documents that share both id and
    text, one stays; documents that share only their id are told apart."""
    named = F.struct("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text"))
    rows = docs.select(F.struct("*").alias("row"), named.alias("id"))
    groups = near_duplicates(rows.select(F.col("id").alias("doc_id"), "row.text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("id"))
    kept = rows.join(first, "id", "left_semi").withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    return kept.where("copy = 1").select("row.*")
