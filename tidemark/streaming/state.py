"""Versioned state tables for ``foreachBatch`` jobs.

A job's state is a set of named tables under one folder, each written as a
snapshot per batch id (``<name>/v=<batch id>``), plus a commit log of
(batch id, event-time high mark) as marker files (``sinks.commit_log``). A batch writes its snapshots first and
commits last, so a batch re-run after a failure rewrites the same files, and a
batch id already committed is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tidemark.sinks.commit_log import CommitLog


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The last commit, once known (this object is the state's only writer).
        self._last: tuple[int, int | None] | None = None
        # Folders this object wrote in this run, by name: only these are ever
        # removed, once a later commit has superseded them.
        self._written: dict[str, list[str]] = {}

    def last(self) -> tuple[int, int | None] | None:
        """(batch id, high mark) of the last committed batch, if any."""
        if self._last is None:
            self._last = CommitLog(self.spark, self.root + "/meta").last()
        return self._last

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/v={batch_id:020d}"

    def read(self, name: str, batch_id: int | None, schema: str | None = None) -> DataFrame | None:
        if batch_id is None:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        try:
            return reader.parquet(self.path(name, batch_id))
        except AnalysisException:
            return None

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        path = self.path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        self._written.setdefault(name, []).append(path)

    def commit(self, batch_id: int, hi: int | None) -> None:
        CommitLog(self.spark, self.root + "/meta").commit(batch_id, hi)
        self._last = (batch_id, hi)
        self._retire(batch_id)

    def _retire(self, batch_id: int) -> None:
        """Remove the snapshots that this object wrote in this run and the
        commit of ``batch_id`` made obsolete."""
        current = {name: self.path(name, batch_id) for name in self._written}
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name, paths in self._written.items():
            keep = []
            for path in paths:
                if path == current[name]:
                    keep.append(path)
                    continue
                p = jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(conf).delete(p, True)
            self._written[name] = keep
