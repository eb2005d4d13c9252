"""Chat training texts from logged conversations.

Chat services often log the whole conversation again after every turn. Such a
snapshot is a prefix of a longer logged conversation and is dropped. Every turn
gets a rolling hash of the turns up to it; a conversation whose last hash occurs
inside a longer one is a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import staged
from tidemark.sources.tables import read_table

ROLES = ["system", "user", "assistant", "tool"]
PART_CHARS = 1_000_000


def rolling_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role``, ``text`` and the hashes
    ``h1`` and ``h2`` of all turns up to this one. Repeated rows count once."""
    told = turns.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = told.withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    content = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return placed.select(
        "conv_id", "place", "role", "text",
        F.bit_xor(F.xxhash64(*content)).over(so_far).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(1), *content)).over(so_far).alias("h2"),
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no other one continues; of equal
    ones, the smallest conv_id."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "h1", "h2")).alias("last"))
    ends = last.select("conv_id", "last.*")
    whole = ends.groupBy("place", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    turns = last.select("conv_id", F.col("last.place").alias("turns"))
    inner = prefixes.select("conv_id", "place", "h1", "h2").join(turns, "conv_id").where("place < turns")
    continued = inner.select("place", "h1", "h2").distinct()
    return whole.join(continued, ["place", "h1", "h2"], "left_anti").select("conv_id")


def chat_texts(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` and ``text`` of the maximal conversations.

    Turns are written in ChatML. Unknown roles and null ones become ``user``, a
    null text is empty. A conversation is one part; only those longer than
    ``part_chars`` are continued in further ones, so no row grows without limit.
    Turns without a conv_id belong to no conversation and are left out.
    """
    prefixes = staged(rolling_prefixes(turns.where("conv_id IS NOT NULL")), "prefixes")
    role = F.when(F.lower("role").isin(ROLES), F.lower("role")).otherwise("user")
    line = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    lines = prefixes.join(maximal_conversations(prefixes), "conv_id").select("conv_id", "place", line.alias("line"))
    size = F.coalesce(F.sum(F.length("line")).over(before), F.lit(0))
    parts = lines.withColumn("part", F.floor(size / part_chars).cast("int")).groupBy("conv_id", "part")
    told = parts.agg(F.sort_array(F.collect_list(F.struct("place", "line"))).alias("lines"))
    return told.select("conv_id", "part", F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("text"))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal logged conversation as training text."""
    return chat_texts(read_table(spark, data_dir, "conversations"))
