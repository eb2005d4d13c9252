"""Finds training documents that contain benchmark items, also edited ones.

A document contains an item if the two align well word by word (Smith-Waterman),
which tolerates replaced, missing and added words. An alignment of score s keeps
at least s - 1 of the item's word pairs, as every edit parts at most one pair
more than it costs. So an item can do without its s - 2 most common pairs: each
copy still holds one of the others, the seeds. Only documents with a seed, and
with s - 1 pairs of the item close together, are aligned.

The items are a query set: they are sent to the documents in blocks of bounded
size, so neither their number nor the corpus is limited.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.common import staged
from tidemark.llm.shingles import ngram_hashes, word_hashes
from tidemark.sources.tables import read_table

SEED_WORDS = 2
MIN_SCORE = 0.5
# Fewer matching words than this are no evidence, however short the item: unrelated
# texts share turns of phrase such as "what is the name of the".
MIN_WORDS = 8
BLOCK_BYTES = 16 << 20
PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def plain_words(text: str) -> np.ndarray:
    """Hashes of a text's words without case and ASCII punctuation."""
    return word_hashes(text.lower().encode().translate(PUNCTUATION))


def local_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score (match 1, mismatch and gap -1) of any part of
    ``item`` with any part of ``text``, and where in ``text`` it ends."""
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(text == word, 1, -1), row[1:] - 1)
        new = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + columns) - columns, 0)
        top = int(new.argmax())
        if new[top] > best:
            best, end = int(new[top]), top
        row = new
    return best, end


def needed_score(words: int, min_score: float) -> int:
    """The least alignment score that counts as a copy of an item of ``words`` words."""
    return max(math.ceil(min_score * words), min(words, MIN_WORDS))


def rarest_pairs(pairs: np.ndarray, frequency: np.ndarray, needed: int) -> np.ndarray:
    """The seeds of an item: its distinct ``pairs`` without the most common
    ones, which take up at most ``needed`` - 2 places in the item."""
    found, at, times = np.unique(pairs, return_index=True, return_counts=True)
    order = np.argsort(-frequency[at], kind="stable")
    return found[order[np.cumsum(times[order]) > needed - 2]]


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """(item_id, words) of all items that have words, in blocks of bounded size."""
    block, size = [], 0
    for item in items.select("item_id", "text").where("text is not null").toLocalIterator():
        words = plain_words(item["text"])
        if len(words):
            block.append((item["item_id"], words))
            size += words.nbytes
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_grams(docs: DataFrame, grams: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted ``grams`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(grams), np.int64)
        for batch in batches:
            for text in batch.column(1):
                own = np.unique(ngram_hashes(plain_words(text.as_py()), SEED_WORDS))
                at = np.searchsorted(grams, own).clip(max=len(grams) - 1)
                found[at[grams[at] == own]] += 1
        seen = np.flatnonzero(found)
        yield pa.record_batch([pa.array(seen), pa.array(found[seen])], names=["gram", "docs"])

    totals = np.zeros(len(grams), np.int64)
    for row in docs.mapInArrow(count, "gram long, docs long").groupBy("gram").agg(F.sum("docs")).collect():
        totals[row[0]] = row[1]
    return totals


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``end_word`` for every document
    that contains a benchmark item.

    ``score`` is the alignment's score divided by the item's words: 1 for a
    verbatim copy, whatever its case and punctuation. Every copy that scores at
    least ``min_score``, and ``MIN_WORDS`` words, is found; shorter items must
    occur verbatim. Null and blank texts match nothing.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_types = {c: t for c, t in [*docs.dtypes, *items.dtypes] if c in ("doc_id", "item_id")}
    schema = f"doc_id {id_types['doc_id']}, item_id {id_types['item_id']}, score double, end_word long"
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    found = [_leaks_of_block(docs, block, min_score, schema, item_type) for block in item_blocks(items)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def _leaks_of_block(
    docs: DataFrame, block: list[tuple[int, np.ndarray]], min_score: float, schema: str, item_type: pa.DataType
) -> DataFrame:
    own = [ngram_hashes(words, min(SEED_WORDS, len(words))) for _, words in block]
    needed = [needed_score(len(words), min_score) for _, words in block]
    grams = np.unique(np.concatenate(own))
    frequency = count_grams(docs, grams)
    seeds = defaultdict(list)
    for i, pairs in enumerate(own):
        for pair in rarest_pairs(pairs, frequency[np.searchsorted(grams, pairs)], needed[i]):
            seeds[int(pair)].append(i)
    keys = np.array(sorted(seeds), np.uint64)
    own = [np.unique(pairs) for pairs in own]
    sizes = sorted({min(SEED_WORDS, len(words)) for _, words in block})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = plain_words(text.as_py())
                places = defaultdict(list)
                for n in sizes:
                    pairs = ngram_hashes(words, n)
                    at = np.searchsorted(keys, pairs).clip(max=len(keys) - 1)
                    for place in np.flatnonzero(keys[at] == pairs):
                        for i in seeds[int(pairs[place])]:
                            places[i].append(place)
                for i, hits in places.items():
                    item_id, item = block[i]
                    score, end = best_alignment(item, own[i], words, hits, needed[i])
                    if score >= needed[i]:
                        rows.append((doc_id.as_py(), item_id, score / len(item), end))
            if rows:
                types = [batch.schema.field(0).type, item_type, pa.float64(), pa.int64()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.record_batch(columns, names=["doc_id", "item_id", "score", "end_word"])

    return docs.mapInArrow(align, schema)


def best_alignment(
    item: np.ndarray, pairs: np.ndarray, words: np.ndarray, hits: list[int], needed: int
) -> tuple[int, int]:
    """The best alignment near the seeds found at ``hits`` (rising), if any
    scores ``needed``. ``pairs`` are the item's distinct word pairs, sorted.

    Such an alignment spans at most ``reach`` words of the text: the item's, and
    as many added ones as its score can bear."""
    reach = 2 * len(item) - needed
    best, first = (0, 0), 0
    for k in range(1, len(hits) + 1):
        if k < len(hits) and hits[k] - hits[k - 1] <= reach:
            continue
        start = max(0, hits[first] - reach)
        near = words[start : hits[k - 1] + reach + 1]
        if len(item) < SEED_WORDS or holds_pairs(near, pairs, needed - 1, reach):
            score, end = local_alignment(item, near)
            best = max(best, (score, start + end))
        first = k
    return best


def holds_pairs(words: np.ndarray, pairs: np.ndarray, count: int, reach: int) -> bool:
    """Whether ``reach`` words in a row hold ``count`` of the sorted ``pairs``."""
    own = ngram_hashes(words, SEED_WORDS)
    found = np.flatnonzero(pairs[np.searchsorted(pairs, own).clip(max=len(pairs) - 1)] == own)
    return bool((found[count - 1 :] - found[: max(0, len(found) - count + 1)] < reach).any())


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without a benchmark item."""
    leaks = staged(find_leaks(docs, items).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(
        read_table(spark, data_dir, "documents", "doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
