"""Packing tokenized documents into training sequences of a fixed length.

The packing is decided on the histogram of piece lengths, which has at most
one entry per token count, so the driver's work does not grow with the corpus:

1. Pieces above one third of the capacity fit at most twice into a sequence;
   each is matched greedily with the longest such partner that still fits.
2. Shorter pieces go, longest first, into the smallest gap that holds them.

The result is a small table of layouts ("so many sequences hold these
lengths"). Pieces are numbered within their length in parallel groups and take
the slots of their length in order.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import staged
from tidemark.sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 2

# How byte-level BPE tokenizers split a text before merging bytes.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BATCH_BYTES = 16 << 20


@lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_json: str, plain: bool = False) -> Callable[[str], bytes]:
    """A function from text to token ids (little-endian 32-bit).

    Takes the ``tokenizers`` file of a byte-level BPE vocabulary, whose ids
    rise in merge order, and runs it on tiktoken, which gives the same ids in a
    fraction of the time. Names of special tokens in a text become those
    tokens, or with ``plain`` stay ordinary text.
    """
    import tiktoken

    # In the file a token is written with one printable character per byte:
    # printable Latin-1 bytes stand for themselves, the others follow from 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    tokenizer = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    ranks = {
        bytes(map(byte_of.__getitem__, token)): rank
        for token, rank in tokenizer["model"]["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        if plain or not any(name in text for name in special):
            ids = encoding.encode_ordinary(text)
        else:
            ids = encoding.encode(text, allowed_special="all")
        return np.array(ids, dtype="<u4").tobytes()

    return encode


def piece_cuts(total: int, capacity: int) -> list[int]:
    """Where ``total`` ids are cut: only above the capacity, the first piece
    takes the remainder and the others are full."""
    first = total % capacity or min(total, capacity)
    return [0, *range(first, total + 1, capacity)]


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end: int = END_OF_TEXT,
    key: str = "doc_id", text: str = "text", plain: bool = False,
) -> DataFrame:
    """Token ids of every document, in pieces of at most ``capacity``.

    A document's ids end with ``end``; a null text counts as empty. Returns the
    key, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). ``plain`` is that of ``byte_level_encoder``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_json, plain)
        closing = end.to_bytes(4, "little")

        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for k, t in zip(batch.column(0), batch.column(1)):
                ids = encoder(t.as_py()) + closing
                cuts = piece_cuts(len(ids) // 4, capacity)
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    yield k.as_py(), i, a, b - a, ids[4 * a : 4 * b]

        for batch in batches:
            yield from in_batches(rows(batch), pieces_schema(batch.schema.field(0).type))

    def pieces_schema(key_type: pa.DataType) -> pa.Schema:
        types = [key_type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return pa.schema(list(zip(["key", "piece", "start", "length", "ids"], types)))

    pieces = source.mapInArrow(encode, f"key {key_type}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("key", key)


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of at most about ``BATCH_BYTES``; a row's last value is its ids."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size > BATCH_BYTES:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


Layout = list[tuple[int, int]]


def plan_layouts(counts: dict[int, int], capacity: int) -> list[tuple[int, Layout]]:
    """Packs ``counts[length]`` pieces; returns every distinct layout as
    (number of sequences, [(length, copies in each sequence), ...])."""
    left = {n: c for n, c in counts.items() if c}
    open_groups: dict[int, list[tuple[int, Layout]]] = {}  # by the gap that is left
    gaps: list[int] = []

    def put(times: int, layout: Layout) -> None:
        gap = capacity - sum(n * copies for n, copies in layout)
        if times:
            if gap not in open_groups:
                open_groups[gap] = []
                insort(gaps, gap)
            open_groups[gap].append((times, layout))

    def take(gap: int) -> tuple[int, Layout]:
        group = open_groups[gap].pop()
        if not open_groups[gap]:
            del open_groups[gap]
            gaps.remove(gap)
        return group

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        partners = large[: bisect_right(large, capacity - longest)]
        if partners and partners[-1] == longest and left[longest] == 1:
            partners.pop()
        if not partners:
            times, layout = left[longest], [(longest, 1)]
        elif partners[-1] == longest:
            times, layout = left[longest] // 2, [(longest, 2)]
        else:
            times, layout = min(left[longest], left[partners[-1]]), [(longest, 1), (partners[-1], 1)]
        put(times, layout)
        for n, copies in layout:
            left[n] -= times * copies
            if not left[n]:
                large.remove(n)

    for n in sorted((n for n, c in left.items() if c), reverse=True):
        while left[n]:
            at = bisect_left(gaps, n)
            gap = gaps[at] if at < len(gaps) else capacity
            times, layout = take(gap) if at < len(gaps) else (-(-left[n] // (capacity // n)), [])
            copies = min(gap // n, left[n])
            filled = min(times, left[n] // copies)
            put(filled, [*layout, (n, copies)])
            left[n] -= filled * copies
            if layout:
                put(times - filled, layout)
    return [group for groups in open_groups.values() for group in groups]


def slots_of(layouts: list[tuple[int, Layout]]) -> list[tuple[int, int, int, int, int, int]]:
    """The slots of every length in the order its pieces take them: (length,
    first and last piece number, copies in a sequence, first sequence, offset)."""
    taken: dict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for times, layout in layouts:
        offset = 0
        for n, copies in layout:
            slots.append((n, taken[n], taken[n] + times * copies - 1, copies, sequence, offset))
            taken[n] += times * copies
            offset += n * copies
        sequence += times
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = 1000) -> DataFrame:
    """``pieces`` (any columns, with ``length`` between 1 and ``capacity``) with
    ``sequence_id`` and the piece's ``offset`` in that sequence.

    ``pieces`` must return the same rows each time it is read, as a written
    table does. Equal rows are packed separately. An empty table packs to none.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        slots_of(plan_layouts(counts, capacity)),
        "slot_length long, first long, last long, copies long, first_sequence long, slot_offset long",
    )
    # Number the pieces of each length: within groups of about group_rows, plus
    # what the groups before hold. The rows' own order numbers them, so a task
    # that is repeated after a lost executor gives every piece the same place.
    spread = max(1, -(-max(counts.values(), default=0) // group_rows))
    rows = pieces.select(
        F.struct("*").alias("row"), F.col("length").alias("n"),
        F.pmod(F.xxhash64(*[c for c in pieces.columns if c != "ids"]), F.lit(spread)).alias("part"),
    )
    before = Window.partitionBy("n").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("n", "part").count().select(
        "n", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    number = F.row_number().over(Window.partitionBy("n", "part").orderBy("row")) - 1
    numbered = rows.withColumn("number", number).join(groups, ["n", "part"])
    rank = F.col("before") + F.col("number")
    # One row per length and slot: bounded by the capacity, whatever the corpus.
    placed = numbered.join(
        F.broadcast(slots), (F.col("n") == F.col("slot_length")) & rank.between(F.col("first"), F.col("last"))
    )
    within = rank - F.col("first")
    return placed.select(
        "row.*",
        (F.col("first_sequence") + F.floor(within / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("slot_offset") + within % F.col("copies") * F.col("n")).cast("long").alias("offset"),
    )


def place_texts(texts: DataFrame, tokenizer_file: str, capacity: int, end: int) -> DataFrame:
    """The ids of ``texts`` (``doc_id``, ``text``, ``places``), a row for every
    place (``piece``, ``sequence_id``, ``offset``) that a piece of them takes."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    doc_type = texts.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_json, True)
        closing = end.to_bytes(4, "little")

        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc_id, text, places in zip(*batch.columns):
                ids = encoder(text.as_py()) + closing
                cuts = piece_cuts(len(ids) // 4, capacity)
                for place in places.as_py():
                    a, b = cuts[place["piece"]], cuts[place["piece"] + 1]
                    yield place["sequence_id"], place["offset"], doc_id.as_py(), b - a, ids[4 * a : 4 * b]

        for batch in batches:
            types = [pa.int64(), pa.int64(), batch.schema.field(0).type, pa.int64(), pa.binary()]
            names = ["sequence_id", "offset", "doc_id", "length", "ids"]
            yield from in_batches(rows(batch), pa.schema(list(zip(names, types))))

    return texts.select("doc_id", "text", "places").mapInArrow(
        encode, f"sequence_id long, offset long, doc_id {doc_type}, length long, ids binary"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Training sequences: ``sequence_id``, ``input_ids`` and, for masking
    attention and tracing, the ``doc_ids`` and ``lengths`` of their pieces.

    Texts are tokenized twice, first for their lengths, which decide the places,
    then to fill them: ids take more room than texts, and so are moved only once.
    Names of special tokens in a text are ordinary text. A null text is an empty
    document; a repeated row is packed as often as it comes.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(F.col("doc_id").isNotNull().cast("string"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    texts = docs.select("doc_id", text.alias("text"), F.md5(F.concat_ws("\n", known, text)).alias("key"))
    pieces = tokenize_documents(texts, tokenizer_file, capacity, end, key="key", plain=True)
    placed = pack_pieces(staged(pieces.select("key", "piece", "length"), "lengths"), capacity)
    places = placed.groupBy("key").agg(F.collect_list(F.struct("piece", "sequence_id", "offset")).alias("places"))
    # A repeated row is tokenized once, for the places of all its copies.
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    texts = texts.withColumn("copy", copy).where("copy = 1").join(places, "key")
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return place_texts(texts, tokenizer_file, capacity, end).groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id",
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.length").alias("lengths"),
        F.aggregate("p.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("input_ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    pieces = tokenize_documents(docs, tokenizer_file or default_tokenizer())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(staged(pieces, "piece_sums"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
