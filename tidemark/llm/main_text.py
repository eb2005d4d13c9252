"""The main text of web pages, found by a linear-chain conditional random field.

A page is a sequence of leaf blocks (paragraphs, headings, list items, ...).
Each is described by its own tag, the tags and class names around it, and by
its text: length, links, punctuation. The model scores "article" against
"something else" for each block and for each pair of neighbours; Viterbi
decoding picks the best labels of the whole page.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled_pages import labelled_pages
from tidemark.sources.tables import read_table

BLOCK_TAGS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section "
    "select summary table tbody td textarea tfoot th thead tr ul".split()
)
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object"}
# Opening one of these ends an open paragraph, and an element of its own kind.
ENDS_ITSELF = {"li", "option", "tr", "td", "th", "dt", "dd"}
LABELLED_PAGES = 600
PASSES = 8


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # features of the elements around it, innermost tag first
    linked: int  # characters inside links
    main: bool  # the label, on labelled pages


class BlockParser(HTMLParser):
    """Splits a page into leaf blocks. Unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...], bool]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            own = next((tag for tag, _, _ in reversed(self.stack) if tag in BLOCK_TAGS), "body")
            around = dict.fromkeys(f for _, found, _ in self.stack for f in found)
            self.blocks.append(Block(text, ("own:" + own, *around), self.linked, any(m for _, _, m in self.stack)))
        self.parts, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def pop_to(self, depth: int) -> None:
        for tag, _, _ in self.stack[depth:]:
            self.links -= tag == "a"
            self.unseen -= tag in UNSEEN_TAGS
        del self.stack[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCK_TAGS or tag in UNSEEN_TAGS:
            self.end_block()
            if tag == "body" and self.unseen:
                self.pop_to(0)  # a head that was never closed
            if tag in BLOCK_TAGS and self.unseen == 1:
                for depth, (open_tag, _, _) in enumerate(self.stack):
                    if open_tag == "head":
                        self.pop_to(depth)
                        break
            for depth in range(len(self.stack) - 1, -1, -1):
                open_tag = self.stack[depth][0]
                if open_tag == "p" or (open_tag == tag and tag in ENDS_ITSELF):
                    self.pop_to(depth)
                    break
                if open_tag in BLOCK_TAGS:
                    break
        if tag in VOID_TAGS:
            return
        named = dict(attrs)
        names = " ".join(named.get(a) or "" for a in ("class", "id", "role")).lower()
        found = ["in:" + tag, *("name:" + n for n in re.findall("[a-z]+", names))]
        self.stack.append((tag, tuple(found), "data-main" in named))
        self.links += tag == "a"
        self.unseen += tag in UNSEEN_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in UNSEEN_TAGS:
            self.end_block()
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                self.pop_to(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def page_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def text_features(block: Block) -> list[str]:
    text = block.text
    return [
        f"length:{min(9, len(text).bit_length())}",
        f"links:{min(4, 4 * block.linked // len(text))}",
        f"ends:{text[-1] in '.!?:…”\"'}",
        f"mark:{text[:1] == '©'}",
    ]


class MainTextModel:
    """Weights for the features of an article block, and for neighbours' labels."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        self.moves = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, blocks: list[Block]) -> list[float]:
        get = self.weights.get
        around = {path: sum(get(f, 0.0) for f in path) for path in {b.path for b in blocks}}
        return [around[b.path] + sum(get(f, 0.0) for f in text_features(b)) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[int]:
        """Viterbi: the best sequence of labels (1: article)."""
        best, back = [0.0, 0.0], []
        for i, score in enumerate(self.scores(blocks)):
            came = [max((0, 1), key=lambda p: best[p] + self.moves[p][label]) if i else 0 for label in (0, 1)]
            best = [
                (best[came[label]] + self.moves[came[label]][label] if i else 0.0) + score * label for label in (0, 1)
            ]
            back.append(came)
        labels = [int(best[1] > best[0])] if blocks else []
        for came in reversed(back[1:]):
            labels.append(came[labels[-1]])
        return labels[::-1]

    def learn(self, blocks: list[Block], rate: float) -> None:
        """One step up the gradient of the labels' log-likelihood."""
        scores, n, moves = self.scores(blocks), len(blocks), self.moves
        forward, backward = [[0.0, scores[0]]], [[0.0, 0.0]]
        for score in scores[1:]:
            last = forward[-1]
            forward.append([log_sum(last[0] + moves[0][y], last[1] + moves[1][y]) + score * y for y in (0, 1)])
        for score in reversed(scores[1:]):
            after = backward[-1]
            backward.append([log_sum(moves[y][0] + after[0], moves[y][1] + score + after[1]) for y in (0, 1)])
        backward.reverse()
        total = log_sum(*forward[-1])
        steps = [[0.0, 0.0], [0.0, 0.0]]
        for i, block in enumerate(blocks):
            step = rate * (block.main - math.exp(forward[i][1] + backward[i][1] - total))
            for feature in (*block.path, *text_features(block)):
                self.weights[feature] += step
            if i + 1 < n:
                for a in (0, 1):
                    for b in (0, 1):
                        expected = math.exp(forward[i][a] + moves[a][b] + scores[i + 1] * b + backward[i + 1][b] - total)
                        seen = (block.main, blocks[i + 1].main) == (a, b)
                        steps[a][b] += rate * (seen - expected)
        self.moves = [[moves[a][b] + steps[a][b] for b in (0, 1)] for a in (0, 1)]


def log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def train_model(pages: Iterable[str], passes: int = PASSES) -> MainTextModel:
    """Fit the model to pages whose article elements carry ``data-main``."""
    model, sequences = MainTextModel(), [b for b in map(page_blocks, pages) if b]
    order = random.Random(0)
    for turn in range(passes):
        order.shuffle(sequences)
        for blocks in sequences:
            model.learn(blocks, 0.2 / (1 + turn))
    model.weights = dict(model.weights)
    return model


@lru_cache(maxsize=1)
def default_model() -> MainTextModel:
    return train_model(labelled_pages(LABELLED_PAGES))


def main_text(html: str, model: MainTextModel) -> str:
    """The article's blocks, one a line; empty if there are none."""
    blocks = page_blocks(html)
    return "\n".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label)


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; a null html has no text."""
    model = model or default_model()
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    id_type = dict(pages.dtypes)["page_id"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), model) for html in batch.column(2)], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return rows.mapInArrow(extract, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
