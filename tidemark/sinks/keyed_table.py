"""A keyed table with upserts: the last write per key wins, and a replayed
batch changes nothing.

Parquet has no MERGE, so the table is kept as copy-on-write snapshots under
one folder:

* ``<path>/v=<batch id>/``   the full table after that batch (Parquet);
* ``<path>/_commits/``        one marker file per committed batch id.

``upsert`` reduces the batch to its latest row per key (by an order column),
anti-joins the current snapshot with the batch's keys, appends the batch rows
and writes the next snapshot; only then is the batch id committed, and the
snapshot it replaces is removed if this object wrote it in this run. A batch id
already committed is skipped, which makes ``foreachBatch`` replays after a
failure idempotent. Readers always see the last committed snapshot.

The same behaviour holds for a database table through ``jdbc_upsert`` (stage,
then one ``MERGE``), for deployments that keep the keyed table in a database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.commit_log import CommitLog


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    A per-key ``max_by`` aggregate: map-side partial aggregation keeps the
    shuffle at one row per key and task.
    """
    cols = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in cols])
    latest = df.groupBy(*key).agg(F.max_by(packed, F.col(order)).alias("_row"))
    return latest.select(*key, *[F.col("_row." + c).alias(c) for c in cols]).select(*df.columns)


class KeyedTable:
    """A Parquet-backed keyed table at ``path`` (see module doc)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: str | None = None,
        null_keys: bool = False,
        merge: str = "replace",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.order = order
        # With ``null_keys`` a null key value is a key of its own; otherwise
        # rows with a null key are not written.
        self.null_keys = null_keys
        # How a batch row meets the stored row of its key: "replace" (the
        # batch wins), "max" (the greater ``order`` wins, stored or new), or
        # "sum" (numeric columns add up, e.g. running partial sums).
        if merge not in ("replace", "max", "sum"):
            raise ValueError(f"unknown merge mode {merge!r}")
        self.merge = merge
        # The last committed batch id, once known; this object is the table's
        # only writer, so it stays valid until the next commit.
        self._last: int | None = None
        # Versions this object wrote in this run; a version is removed once a
        # newer one is committed (never a version from another run).
        self._written: list[str] = []

    @property
    def _commits(self) -> str:
        return self.path + "/_commits"

    def _version(self, batch_id: int) -> str:
        return f"{self.path}/v={batch_id:020d}"

    def last_batch(self) -> int | None:
        if self._last is not None:
            return self._last
        last = CommitLog(self.spark, self._commits).last()
        self._last = None if last is None else last[0]
        return self._last

    def read(self) -> DataFrame | None:
        last = self.last_batch()
        if last is None:
            return None
        return self.spark.read.parquet(self._version(last))

    def upsert(self, batch: DataFrame, batch_id: int | None = None) -> bool:
        """Apply one batch; returns False when the batch was already applied.

        Without a batch id the batch is a new one; an id marks a possible replay."""
        last = self.last_batch()
        if batch_id is None:
            batch_id = 0 if last is None else last + 1
        if last is not None and batch_id <= last:
            return False
        rows = batch if self.null_keys else batch.where(" AND ".join(f"`{k}` IS NOT NULL" for k in self.key))
        if self.order and self.merge != "sum":
            rows = latest_per_key(rows, self.key, self.order)
        current = self.read()
        if current is not None:
            rows = rows.select(*current.columns)
            if self.merge == "replace":
                keys = rows.select(*self.key)
                cond = [current[k].eqNullSafe(keys[k]) for k in self.key]
                rows = current.join(keys, cond, "left_anti").unionByName(rows)
            elif self.merge == "max":
                # At equal order the batch wins over the stored row.
                both = current.withColumn("_new", F.lit(0)).unionByName(rows.withColumn("_new", F.lit(1)))
                both = both.withColumn("_turn", F.struct(self.order, "_new"))
                rows = latest_per_key(both, self.key, "_turn").drop("_turn", "_new")
            else:
                values = [c for c in current.columns if c not in self.key]
                rows = current.unionByName(rows).groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in values])
        elif self.merge == "sum":
            values = [c for c in rows.columns if c not in self.key]
            rows = rows.groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in values])
        rows.write.mode("overwrite").parquet(self._version(batch_id))
        CommitLog(self.spark, self._commits).commit(batch_id)
        self._last = batch_id
        self._retire()
        self._written.append(self._version(batch_id))
        return True

    def _retire(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._written:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self._written = []

    def foreach_batch(self):
        """A ``foreachBatch`` callback upserting each micro-batch."""

        def apply(batch: DataFrame, batch_id: int) -> None:
            self.upsert(batch, batch_id)

        return apply


def values_upsert(table: "KeyedTable", rows: list[tuple], schema: str, batch_id: int) -> bool:
    """Upsert literal rows (an ``INSERT ... VALUES``) into a keyed table."""
    return table.upsert(table.spark.createDataFrame(rows, schema), batch_id)


def merge_statement(table: str, staging: str, key: Sequence[str], columns: Sequence[str]) -> str:
    """The SQL ``MERGE`` that upserts a staging table into ``table`` by ``key``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in key)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join('s.' + c for c in columns)})"
    )


def jdbc_upsert(
    batch: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    order: str | None = None,
    properties: dict | None = None,
) -> None:
    """Upsert a batch into a database table: write the latest row per key to a
    staging table in parallel, then run one ``MERGE`` in the database."""
    props = dict(properties or {})
    rows = latest_per_key(batch, key, order) if order else batch
    staging = f"{table}_staging"
    rows.write.mode("overwrite").jdbc(url, staging, properties=props)
    merge = merge_statement(table, staging, key, rows.columns)
    jvm = batch.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.createStatement().executeUpdate(merge)
    finally:
        conn.close()
