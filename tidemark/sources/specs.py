"""Declarative table specs.

A ``TableSpec`` names a table, where its records come from, the typed columns
decoded from them, computed columns (Spark SQL expressions, e.g. an event
time derived from an epoch field) and an optional event-time watermark. It
loads as a batch or streaming DataFrame and registers itself as a temporary
view, so jobs can be written as SQL over declared tables.

Sources:

* ``parquet``            Parquet files at ``path`` (``schema`` optional);
* ``json-records``       topic records (``msg_offset, value``...) stored as
                         Parquet at ``path``, ``value`` decoded as JSON objects;
* ``csv-records``        the same with ``value`` (or ``line``) as CSV text;
* ``kafka-json`` / ``kafka-csv``  a Kafka topic (``options``: servers, topic,
                         starting offsets and ``kafka.*`` settings);
* ``jdbc``               a database table read in parallel (``options``: url,
                         table, partition column).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.jdbc import read_jdbc
from tidemark.sources.json_orders import decode_orders
from tidemark.sources.topics import read_topic

_DECODABLE = {"bigint": "bigint", "int": "bigint", "string": "string", "double": "double", "timestamp": "timestamp"}


@dataclass
class TableSpec:
    name: str
    source: str
    path: str | None = None
    schema: str | None = None
    computed: dict[str, str] = field(default_factory=dict)
    watermark: tuple[str, str] | None = None
    options: dict[str, str] = field(default_factory=dict)
    keep: tuple[str, ...] = ("msg_offset",)
    lenient: bool = True

    def _struct(self, spark: SparkSession) -> StructType:
        return spark.createDataFrame([], self.schema).schema

    def _records(self, spark: SparkSession, streaming: bool) -> DataFrame:
        if self.source.startswith("kafka-"):
            o = dict(self.options)
            return read_topic(spark, o.pop("bootstrap_servers"), o.pop("topic"), o.pop("starting_offsets", "latest"), o)
        reader = spark.readStream if streaming else spark.read
        if streaming and self.source in ("json-records", "csv-records"):
            reader = reader.schema("msg_offset BIGINT, topic_partition INT, kafka_ts TIMESTAMP, value STRING")
        return reader.parquet(self.path)

    def load(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        if self.source == "parquet":
            reader = spark.readStream if streaming else spark.read
            if self.schema:
                reader = reader.schema(self.schema)
            df = reader.parquet(self.path)
        elif self.source == "jdbc":
            o = self.options
            df = read_jdbc(spark, o["url"], o["table"], o["partition_column"], int(o.get("partitions", 8)),
                           {k: v for k, v in o.items() if k not in ("url", "table", "partition_column", "partitions")})
        elif self.source in ("json-records", "kafka-json"):
            fields = [(f.name, _DECODABLE[f.dataType.simpleString()]) for f in self._struct(spark).fields]
            df = decode_orders(self._records(spark, streaming), keep=self.keep, fields=fields)
        elif self.source in ("csv-records", "kafka-csv"):
            records = self._records(spark, streaming)
            text = "value" if "value" in records.columns else "line"
            mode = "PERMISSIVE" if self.lenient else "FAILFAST"
            parsed = F.from_csv(F.col(text), self.schema, {"mode": mode})
            df = records.select(*self.keep, parsed.alias("_r")).select(*self.keep, "_r.*")
        else:
            raise ValueError(f"unknown source {self.source!r}")
        if self.computed:
            df = df.withColumns({name: F.expr(expr) for name, expr in self.computed.items()})
        if self.watermark and streaming:
            df = df.withWatermark(*self.watermark)
        df.createOrReplaceTempView(self.name)
        return df
