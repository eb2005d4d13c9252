"""Removes passages that already occurred earlier in the corpus.

Every window of ``WINDOW`` words contains an anchor, the smallest of its shorter
word runs, and equal windows contain the same one. An anchor that occurs twice
is a seed. The windows around seeds are hashed, and those with equal hashes are
repeats; their words are removed wherever the window is not the first.

Matches are not extended pair by pair: a passage common to many documents would
have a match for each two of them. The repeated windows cover the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import staged
from tidemark.llm.shingles import ngram_hashes, word_hashes
from tidemark.sources.tables import read_table

WINDOW = 20
ANCHOR_WORDS = 8
BATCH_WINDOWS = 500_000


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the text: the place and value of its anchor, the
    leftmost smallest of its ``ANCHOR_WORDS``-word runs."""
    runs = ngram_hashes(words, ANCHOR_WORDS)
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.lib.stride_tricks.sliding_window_view(runs, window - ANCHOR_WORDS + 1)
    place = inside.argmin(axis=1) + np.arange(len(inside))
    return place, runs[place]


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``starts``: where windows begin whose words occurred
    before, in a document with a smaller doc_id or earlier in the same one.
    Documents without such windows are missing."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values, times = [], [], []
            for k, text in enumerate(batch.column(1)):
                place, value = window_anchors(word_hashes(text.as_py()), window)
                fresh = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else place
                found, found_times = np.unique(value[fresh], return_counts=True)
                rows.append(np.full(len(found), k))
                values.append(found.view(np.int64))
                times.append(found_times)
            if rows:
                ids = batch.column(0).take(pa.array(np.concatenate(rows), pa.int64()))
                columns = [ids, pa.array(np.concatenate(values)), pa.array(np.concatenate(times), pa.int64())]
                yield pa.record_batch(columns, names=["doc_id", "anchor", "times"])

    # An anchor or window of a common passage has very many rows. They are
    # counted before the shuffle and joined with one row for each value, a join
    # that Spark splits over tasks as both its sides come straight from files.
    anchored = docs.mapInArrow(anchors, f"doc_id {doc_type}, anchor long, times long")
    totals = anchored.groupBy("anchor").agg(F.sum("times").alias("total"))
    repeated = staged(totals.where("total > 1").select("anchor"), "anchors")
    seeds = anchored.select("doc_id", "anchor").join(repeated, "anchor")
    seeds = seeds.groupBy("doc_id").agg(F.collect_set("anchor").alias("seeds"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, hashes, held = [], [], [], 0
            for k, (text, seeds) in enumerate(zip(batch.column(1), batch.column(2))):
                words = word_hashes(text.as_py())
                _, value = window_anchors(words, window)
                start = np.flatnonzero(np.isin(value, np.array(seeds.values).view(np.uint64)))
                rows.append(np.full(len(start), k))
                starts.append(start)
                found = ngram_hashes(words, window)[start].view(np.int64)
                again = np.ones(len(found), bool)
                again[np.unique(found, return_index=True)[1]] = False
                hashes.append(np.ma.array(found, mask=again))
                held += len(start)
                if held > BATCH_WINDOWS or k + 1 == len(batch):
                    ids = batch.column(0).take(pa.array(np.concatenate(rows), pa.int64()))
                    found = np.ma.concatenate(hashes)
                    found = pa.array(found.data, mask=np.ma.getmaskarray(found))
                    columns = [ids, pa.array(np.concatenate(starts), pa.int32()), found]
                    yield pa.record_batch(columns, names=["doc_id", "start", "hash"])
                    rows, starts, hashes, held = [], [], [], 0

    # A window without a hash repeats an earlier one of its own document.
    seeded = docs.join(seeds, "doc_id").select("doc_id", "text", "seeds")
    windows = staged(seeded.mapInArrow(extend, f"doc_id {doc_type}, start int, hash long"), "windows")
    owners = windows.where("hash IS NOT NULL").groupBy("hash").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared = staged(owners.where("first < last").select("hash", "first"), "shared_windows")
    later = windows.join(shared, "hash").where("first < doc_id").select("doc_id", "start")
    later = later.union(windows.where("hash IS NULL").select("doc_id", "start"))
    return later.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined
    by one space. Windows are judged on the input, not on what is left. Null
    and blank texts have no words. A ``doc_id`` should name one text: rows that
    repeat it are not compared with each other."""
    starts = find_repeats(docs, window)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = text.as_py().split()
                edges = np.zeros(len(words) + 1, np.int64)
                if starts.is_valid:
                    at = np.array(starts.values)
                    at = at[at + window <= len(words)]
                    edges[at] += 1
                    edges[at + window] -= 1
                    covered = np.cumsum(edges[:-1]) > 0
                    words = [w for w, gone in zip(words, covered) if not gone]
                sizes.append(len(edges) - 1)
                removed.append(len(edges) - 1 - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column(0), pa.array(sizes), pa.array(removed), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "text"])

    cut_texts = texts.join(starts, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(
        cut, f"doc_id {doc_type}, n_words long, n_removed long, text binary"
    )
    return cut_texts.withColumn("text", F.col("text").cast("string"))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated, with a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
