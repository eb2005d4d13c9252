"""Quality rules that clean a document line by line before judging it.

Each line is tested on its own (punctuation, navigation, boilerplate, noise);
failing lines are removed, and a document that loses too many of its words is
rejected. Everything is built-in SQL functions on one row at a time, so a
document never leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import WORD_GAP, bind, words_of
from tidemark.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"

# Short lines that open with one of these are notices about a page or a work, not its text.
BOILERPLATE_OPENINGS = [
    "licensed under", "copyright", "©", "(c)", "all rights reserved", "terms of use", "terms of service", "privacy policy",
    "cookie policy", "we use cookies", "this site uses cookies", "subscribe", "sign up", "sign in", "log in",
    "read more", "click here", "share this", "follow us", "skip to content", "back to top",
]
NOTICE_WORDS = 12

# Characters that separate the links of a navigation bar, and those rare in running text.
SEPARATORS = r"|»›•·"
NOISE = r"#*$%&|<>{}\\^~=_"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice.

    Each window becomes one long: its hash, with the low bits replaced by its
    position (as few bits as the text's length needs). After sorting, equal
    windows are neighbours; each repeated window then counts the words that
    the next repeated one does not cover.
    """

    def of(w: Column, size: Column) -> Column:
        keyed = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(-size).bitwiseOR(i.cast("long")),
        )
        return bind(F.sort_array(keyed), lambda s: bind(F.sort_array(starts(s, size)), covered))

    def starts(s: Column, size: Column) -> Column:
        def equal(e: Column, other: Column) -> Column:
            return F.coalesce(e.bitwiseXOR(other).between(F.lit(0), size - 1), F.lit(False))

        repeated = F.filter(s, lambda e, k: equal(e, F.get(s, k + 1)) | equal(e, F.get(s, k - 1)))
        return F.transform(repeated, lambda e: e.bitwiseAND(size - 1))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    position_range = F.pow(F.lit(2), F.length(F.bin(F.size(words)))).cast("long")
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(
        bind(position_range, lambda size: of(words, size))
    )


def line_passes(line: Column) -> Column:
    """Whether a line holds running text. Blank lines pass: they only separate."""
    gaps = F.regexp_count(line, F.lit(WORD_GAP))
    shouting = ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}") & (gaps >= 4)
    openings = "|".join(re.escape(x) for x in BOILERPLATE_OPENINGS)
    boilerplate = (gaps < NOTICE_WORDS) & line.rlike(rf"(?i)^\s*(?:{openings})(?![\p{{L}}\p{{N}}])")
    marked = line.rlike("[" + SEPARATORS + NOISE + "]")
    navigation = F.regexp_count(line, F.lit(f"[{SEPARATORS}]")) * 5 > gaps
    noise = F.regexp_count(line, F.lit(f"[{NOISE}]")) * 20 > F.length(line)
    unpunctuated = ~line.rlike(r"""[.!?…:;。！？]["'”’»)\]]*\s*$""") & (gaps < 7)
    return ~line.rlike(HAS_WORD) | ~(shouting | boilerplate | (marked & (navigation | noise)) | unpunctuated)


def judge_documents(docs: DataFrame, text: str = "text", max_lost_percent: int = 50) -> DataFrame:
    """Each input row as struct ``row``, with struct ``quality``.

    ``quality`` holds the text's measures, ``clean_text`` (the passing lines),
    ``base_failed`` (under 50 words, or over half of them in repeated
    three-word windows) and ``kept``: base passed, and the failing lines held
    at most ``max_lost_percent`` of the words. Null and blank texts have no
    words and are not kept. Input columns may have any names.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    t = F.col("t")
    lines = F.split(t, "\n", -1)
    worded = F.filter(lines, lambda line: line.rlike(HAS_WORD))
    failing = F.filter(lines, lambda line: ~line_passes(line))
    by_words = bind(
        words_of(t),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    measured = rows.select(
        "row",
        by_words.alias("w"),
        F.struct(
            F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bind(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            bind(
                failing,
                lambda x: F.struct(
                    F.size(words_of(F.array_join(x, " "))).alias("lost"),
                    F.when(F.size(x) == 0, t).otherwise(F.array_join(F.filter(lines, line_passes), "\n")).alias("text"),
                ),
            ).alias("clean"),
        ).alias("m"),
    )
    w, m = F.col("w"), F.col("m")
    base_failed = (w["n_words"] < MIN_WORDS) | (100 * w["n_repeat_words"] > MAX_REPEATED_PERCENT * w["n_words"])
    return measured.select(
        "row",
        F.struct(
            *[w[c].alias(c) for c in ("n_words", "word_chars")],
            *[m[c].alias(c) for c in ("n_symbols", "n_dup_lines")],
            w["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (100 * m["clean"]["lost"] <= max_lost_percent * w["n_words"])).alias("kept"),
            m["clean"]["text"].alias("clean_text"),
        ).alias("quality"),
    )


def clean_documents(docs: DataFrame, text: str = "text", **limits: int) -> DataFrame:
    """The documents that pass, with the columns they came with and their
    failing lines removed."""
    judged = judge_documents(docs, text, **limits).where("quality.kept")
    return judged.select(
        *[(F.col("quality.clean_text") if c == text else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge_documents(read_table(spark, data_dir, "documents", "doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("row.doc_id", *[f"quality.{c}" for c in names])
