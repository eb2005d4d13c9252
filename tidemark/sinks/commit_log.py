"""A commit log of batch ids as empty marker files.

Each committed batch is one empty file in the log folder, its name holding
the batch id and an optional integer value (``<id>`` or ``<id>_<value>``).
Files are created and listed through the Hadoop ``FileSystem`` of the
folder's path, so the log works on any file system the cluster uses and
costs no Spark job. Creating an empty file is atomic, so a batch is either
committed or not.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class CommitLog:
    def __init__(self, spark: SparkSession, folder: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.folder = folder.rstrip("/")
        root = self._path_cls(self.folder)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._root = root

    def last(self) -> tuple[int, int | None] | None:
        """(batch id, value) of the highest committed batch, if any."""
        if not self._fs.exists(self._root):
            return None
        best = None
        for status in self._fs.listStatus(self._root):
            name = status.getPath().getName()
            if name.startswith(".") or name.startswith("_"):
                continue
            head, _, tail = name.partition("_")
            if not head.isdigit():
                continue
            entry = (int(head), int(tail) if tail.lstrip("-").isdigit() else None)
            if best is None or entry[0] > best[0]:
                best = entry
        return best

    def commit(self, batch_id: int, value: int | None = None) -> None:
        name = f"{batch_id:020d}" if value is None else f"{batch_id:020d}_{value}"
        self._fs.mkdirs(self._root)
        self._fs.create(self._path_cls(f"{self.folder}/{name}"), True).close()
