"""Stream enrichment from day-partitioned dimensions.

* ``GrowingEnricher``: the dimension is itself a stream of partitions. Facts
  and dimension rows arrive in one tagged stream; each micro-batch stores the
  latest fact per output key and the best dimension row per join key, then
  re-joins the facts touched by the batch (new facts, and facts whose
  dimension key received rows) and upserts them. A partition that lands late
  therefore corrects output already written; after the last batch the keyed
  table equals the batch join with the whole dimension.
* ``RefreshingLookup``: each micro-batch of facts is joined to the dimension
  as it stood at each fact's arrival time; the dimension snapshot is re-read
  when its time-to-live expires, so new partitions become visible without a
  restart, and earlier output is never corrected.

All state is kept in keyed tables (``tidemark.sinks.keyed_table``), so every
step is idempotent per batch id and survives a restart from the checkpoint.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.enrich import as_of_lookup
from tidemark.plans.job import job
from tidemark.session import fresh_work_path
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.files import CHANNEL_DIM_SCHEMA
from tidemark.streaming.ingest import folder_stream
from tidemark.streaming.runner import run_with_restarts, start_foreach_batch, stream_session

FACT_SCHEMA = "msg_offset BIGINT, channel STRING, goods_id BIGINT, dt STRING, proc_ts TIMESTAMP"
DIM_KEYS = ["channel", "dt"]


def tag_streams(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """One stream of facts and dimension rows, tagged by ``kind``."""
    f = facts.select(F.lit("fact").alias("kind"), "msg_offset", "channel", "goods_id", "dt")
    d = dims.select(F.lit("dim").alias("kind"), "channel", "dt", "name", "landed_at")
    return f.unionByName(d, allowMissingColumns=True)


class GrowingEnricher:
    """Facts named from a growing dimension, corrected when partitions land late."""

    def __init__(self, spark: SparkSession, state_root: str):
        root = state_root.rstrip("/")
        self.spark = spark
        self.facts = KeyedTable(spark, root + "/facts", ["goods_id"], order="msg_offset", merge="max")
        self.dims = KeyedTable(spark, root + "/dims", DIM_KEYS, order="_rank", merge="max")
        self.output = KeyedTable(spark, root + "/output", ["id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_facts = batch.where((F.col("kind") == "fact") & F.col("goods_id").isNotNull()).select(
            "goods_id", "msg_offset", "channel", "dt"
        )
        new_dims = batch.where(F.col("kind") == "dim").select(
            *DIM_KEYS, "name", F.struct("landed_at", "name").alias("_rank")
        )
        self.facts.upsert(new_facts, batch_id)
        self.dims.upsert(new_dims, batch_id)
        facts = self.facts.read()
        dims = self.dims.read()
        touched_keys = new_dims.select(*DIM_KEYS).distinct()
        touched = facts.join(touched_keys, DIM_KEYS, "left_semi").unionByName(
            facts.join(new_facts.select("goods_id"), "goods_id", "left_semi")
        ).distinct()
        enriched = touched.join(dims.select(*DIM_KEYS, "name"), DIM_KEYS, "left").select(
            F.col("goods_id").alias("id"), "channel", F.col("dt").alias("pv"), "name"
        )
        self.output.upsert(enriched, batch_id)

    def result(self) -> DataFrame:
        out = self.output.read()
        if out is None:
            return self.spark.createDataFrame([], "id BIGINT, channel STRING, pv STRING, name STRING")
        return out.select("id", "channel", "pv", "name")


class RefreshingLookup:
    """Facts joined to the dimension as of their arrival; the dimension
    snapshot is re-read after ``ttl_seconds``."""

    def __init__(self, spark: SparkSession, dim_path: str, output: KeyedTable, ttl_seconds: float = 60.0,
                 schema: str = CHANNEL_DIM_SCHEMA):
        self.spark = spark
        self.dim_path = dim_path
        self.schema = schema
        self.ttl = ttl_seconds
        self.output = output
        self._dim: DataFrame | None = None
        self._loaded_at = 0.0

    def dimension(self) -> DataFrame:
        if self._dim is None or time.monotonic() - self._loaded_at > self.ttl:
            self._dim = self.spark.read.schema(self.schema).parquet(self.dim_path)
            self._loaded_at = time.monotonic()
        return self._dim

    def process(self, batch: DataFrame, batch_id: int) -> None:
        looked = as_of_lookup(batch, "proc_ts", self.dimension(), "landed_at", DIM_KEYS, "name", "name")
        rows = looked.select("msg_offset", F.col("goods_id").alias("id"), "channel", F.col("dt").alias("pv"), "name")
        self.output.upsert(rows.where(F.col("id").isNotNull()), batch_id)


@job
def channel_growing_enrich_stream(spark: SparkSession, data_dir: str, poll: str | None = None) -> DataFrame:
    """Page-view messages named from the growing channel dimension, read as
    streams: partitions that land late re-publish the keys they touch, so the
    order in which they are read does not change the result; every batch upserts
    into the keyed table by goods id. The result is the table's content."""
    session = stream_session(spark)
    facts = folder_stream(session, data_dir, FACT_SCHEMA, "channel_hits*.parquet")
    dims = folder_stream(session, data_dir, CHANNEL_DIM_SCHEMA, "channel_dim*.parquet")
    enricher = GrowingEnricher(spark, fresh_work_path(spark, "growing_enrich", "state"))
    checkpoint = fresh_work_path(spark, "growing_enrich", "checkpoint")
    run_with_restarts(lambda: start_foreach_batch(tag_streams(facts, dims), enricher.process, checkpoint, poll))
    return enricher.result()
