"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before kept. All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import staged
from tidemark.llm.decontamination import drop_leaks
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.packing import default_tokenizer, pack_documents
from tidemark.llm.pii import pseudonymize
from tidemark.llm.quality import clean_documents
from tidemark.sources.tables import read_table


KEY_SETTING = "spark.tidemark.pseudonymKey"


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where documents have it, follows a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines, and documents that the quality rules reject."""
    return with_length(clean_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data.

    The session's setting ``spark.tidemark.pseudonymKey`` is the secret key.
    Without it every run draws its own, so that nobody can undo the pseudonyms;
    equal values are then linked within the run only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    return with_length(pseudonymize(docs, key))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; each result is written
    before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "pipeline/" + name.replace(" ", "_"))
    return docs
