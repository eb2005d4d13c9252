"""Byte-pair encoding by a finite automaton.

The arcs of the automaton are tokens, and its paths are the token sequences that
byte-pair encoding can produce. It starts with one state and a loop for every
single character; each merge, in order, changes it by a small gadget
(``TokenAutomaton.add_merge``). For every word exactly one path spells it, so
encoding walks along the word and takes the only arc that fits, whatever the
word's length. Decoding writes down the arcs' labels.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

BATCH_CHARS = 16 << 20
# Words whose tokens a task remembers. It starts anew when there are more.
KNOWN_WORDS = 400_000
KNOWN_WORD_CHARS = 64


class TokenAutomaton:
    """The deterministic automaton of a merge list.

    A state is named by the token that leads to it. States are not written out
    arc by arc: each new one is a copy of an older state, and each new arc leaves
    wherever an older one does, so an arc is looked up by following the copies
    back to the merge that removed it.
    """

    def __init__(self, characters: list[int]) -> None:
        # (when it was made, the state it copies, the arc it goes along with)
        self.made: dict[int, tuple[int, int, int]] = {c: (0, c, c) for c in characters}
        self.removed: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}

    def add_merge(self, left: int, right: int, merged: int) -> None:
        """The gadget of one merge: ``right`` no longer follows ``left``;
        ``merged`` leaves wherever ``left`` does, and leads to a copy of the
        state after ``right``, as it was before."""
        time = len(self.removed) + 1
        self.removed[left, right] = time
        self.made[merged] = (time, right, left)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that leads to ``state``."""
        known = self.arcs.get((state, token))
        if known is None:
            known = self.arcs[state, token] = self._follow(state, token)
        return known

    def _follow(self, state: int, token: int) -> bool:
        before = len(self.removed) + 1
        while True:
            if self.removed.get((state, token), before) < before:
                return False
            state_made, copied, _ = self.made[state]
            token_made, _, beside = self.made[token]
            if not state_made and not token_made:
                return True
            # Back to when the newer of the two was made. An arc is made after
            # its merge's removal, a state copied before it.
            if state_made > token_made:
                before, state = state_made, copied
            else:
                before, token = token_made + 1, beside


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file of a byte-pair vocabulary that
    marks the ends of words, and decodes ids.

    Texts are split and normalized as the file says: composed characters, lower
    case, then contractions, runs of letters, single digits and runs of other
    signs, without white space. What is a letter follows Python's Unicode tables.
    """

    def __init__(self, tokenizer_json: str) -> None:
        import regex

        file = json.loads(tokenizer_json)
        model = file["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.labels = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made = {left + right for left, right in merges}
        self.automaton = TokenAutomaton([i for token, i in self.ids.items() if token not in made])
        for left, right in merges:
            self.automaton.add_merge(self.ids[left], self.ids[right], self.ids[left + right])
        # What the end of the text read so far can still become: all beginnings
        # of tokens. ``moves`` and ``endings`` of these are filled when needed.
        starts = {"": 0}
        for token in self.ids:
            for size in range(1, len(token.removesuffix(self.end))):
                starts.setdefault(token[:size], len(starts))
            starts.setdefault(token, len(starts))
        self.starts, self.texts = starts, list(starts)
        self.moves: list[dict[str, int]] = [{} for _ in starts]
        self.endings: list[list[tuple[int, int]] | None] = [None] * len(starts)

        splits = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(splits).findall
        self.parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        # In the file a token is written with one printable character per byte.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        self.written = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        # Special tokens are no words that a text can be split into.
        self.kept = {name: (np.array([i], np.int32).tobytes(), name) for name, i in self.special.items()}
        self.known: dict[str, tuple[bytes, str]] = dict(self.kept)

    def move(self, at: int, character: str) -> int:
        """The longest beginning of a token at the end of ``texts[at]`` and ``character``."""
        text = self.texts[at] + character
        while text not in self.starts:
            text = text[1:]
        to = self.moves[at][character] = self.starts[text]
        if self.endings[to] is None:
            size = len(text.removesuffix(self.end)) if text not in (self.end, "") else len(text)
            found = ((self.ids.get(text[i:]), size - i) for i in range(size))
            self.endings[to] = [(token, length) for token, length in found if token is not None]
        return to

    def encode_word(self, word: str) -> list[int]:
        """The labels of the only path that spells ``word``."""
        characters = list(word.encode().decode("latin-1").translate(self.written))
        characters[-1] += self.end
        moves, endings, has_arc = self.moves, self.endings, self.automaton.has_arc
        # The path to every place in the word: its last token, and where that began.
        last, begin, at = [-1], [0], 0
        for place, character in enumerate(characters, 1):
            to = moves[at].get(character)
            at = self.move(at, character) if to is None else to
            for token, size in endings[at]:
                if size == place or has_arc(last[place - size], token):
                    last.append(token)
                    begin.append(place - size)
                    break
        path, place = [], len(characters)
        while place:
            path.append(last[place])
            place = begin[place]
        return path[::-1]

    def spell(self, text: str) -> tuple[bytes, str]:
        """The token ids of a whole text (32-bit integers), and their labels with
        spaces between. Names of special tokens in it, written exactly so, become
        those tokens."""
        ids, labels, known = [], [], self.known.get
        for part in self.parts(text):
            if part in self.special:
                words = [part]
            else:
                words = self.words(lower_case(unicodedata.normalize("NFC", part)))
            for word in words:
                path, label = known(word) or self.learn(word)
                ids.append(path)
                labels.append(label)
        return b"".join(ids), " ".join(labels)

    def learn(self, word: str) -> tuple[bytes, str]:
        """Ids and labels of a word, remembered unless it is very long."""
        path = self.encode_word(word)
        spelled = np.array(path, np.int32).tobytes(), self.decode(path)
        if len(word) <= KNOWN_WORD_CHARS:
            if len(self.known) >= KNOWN_WORDS:
                self.known = dict(self.kept)
                self.automaton.arcs.clear()
            self.known[word] = spelled
        return spelled

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.spell(text)[0], np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        """The labels of ``ids``, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


def lower_case(text: str) -> str:
    """Each character in lower case by itself; ``str.lower`` writes a capital
    sigma differently at the end of a word."""
    return "σ".join(part.lower() for part in text.split("Σ"))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every document with its text's token ``ids``, and ``decoded``,
    the text that these ids stand for.

    Texts are encoded whole, repeated rows each time. A null text counts as
    empty and has no ids. The key may be null; other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in batches:
            start, held, ids, decoded = 0, 0, [], []
            for k, value in enumerate(batch.column(1), 1):
                spelled = encoder.spell(value.as_py())
                ids.append(spelled[0])
                decoded.append(spelled[1])
                held += len(decoded[-1])
                if held > BATCH_CHARS or k == len(batch):
                    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                    columns = [batch.column(0).slice(start, k - start), lists, pa.array(decoded, pa.string())]
                    yield pa.record_batch(columns, names=["key", "ids", "decoded"])
                    start, held, ids, decoded = k, 0, [], []

    key_type = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(encode, f"key {key_type}, ids array<int>, decoded string").withColumnRenamed("key", key)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of its ids and of the
    text that they decode to."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return encode_texts(docs, tokenizer_file or default_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
