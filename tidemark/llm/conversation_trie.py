"""The trie of logged conversations: every distinct opening, with how often it
occurs and what storing it once would save.

It is built as a burst trie. Equal conversations become one path of turn ids.
Paths lie in containers below the trie's heads, all in one at first; a container
that is too large bursts by its paths' next turns, of which there are more each
time, so a long common opening takes few rounds. The containers that remain are
sorted, each within one task, and swept: the nodes of a sorted list of paths are
finished in order, with no more memory than one path and its open siblings. What
the sweeps found at the heads is then added up along the openings above them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import staged

CONTAINER_TURNS = 50_000
BATCH_ROWS = 20_000
# Conversation ids are joined to text in ranges of 2 to the power of this.
ID_RANGE_BITS = 12

NODE = "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long"
TOP = "line array<struct<node:binary,bytes:long>>, conv_id long, n_convs long, n_children long, n_leaves long, saved long"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, its turns' ids and text sizes in order.

    ``turns`` has conv_id, turn, role and text. A null turn comes first; turns
    with the same number are ordered by role and text. A null role or text is
    empty. ``conversations`` may list further conv_ids, which have no turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The role's length keeps its end apart from the text.
    known = F.unhex(F.md5(F.concat_ws(":", F.length(role), F.concat(role, text))))
    told = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), known.alias("id"), F.octet_length(text).cast("long").alias("bytes")).alias("t")
    )
    rows = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = rows.select("conv_id", F.transform("t", lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes"))).alias("path"))
    if conversations is None:
        return paths
    listed = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    return listed.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.array().cast(paths.schema["path"].dataType)).alias("path"))


def burst_containers(paths: DataFrame, container_turns: int) -> DataFrame:
    """``paths`` with ``head``, how many of its turns lie above its container,
    and the ``container``. Only a container of one path can stay too large."""

    def contained(df: DataFrame, head: Column) -> DataFrame:
        opening = F.slice("path.id", F.lit(1), F.col("head"))
        return df.withColumn("head", head).withColumn("container", F.xxhash64(F.col("head"), opening))

    size = F.size("path") + 1
    done, step = None, 1
    rest = contained(paths, F.lit(0))
    while True:
        rest = staged(rest, "contained")
        large = rest.groupBy("container").agg(F.sum(size - F.col("head")).alias("turns"), F.count("*").alias("n"))
        large = staged(large.where((F.col("turns") > container_turns) & (F.col("n") > 1)).select("container"), "large")
        small = rest.join(large, "container", "left_anti").select(rest.columns)
        done = small if done is None else done.union(small)
        if large.isEmpty():
            return done
        rest = contained(rest.join(large, "container", "left_semi").select(rest.columns), F.least(F.size("path"), F.col("head") + step))
        step *= 2


class Sweep:
    """Turns sorted paths into finished nodes. ``found`` gets the nodes below
    the heads, ``tops`` what stands at a head."""

    def __init__(self) -> None:
        self.open: list[dict] = []
        self.found: list[tuple] = []
        self.tops: list[tuple] = []

    def add(self, head: int, path: list[dict], conv_id: int, n_convs: int) -> None:
        shared = 0
        if self.open:
            ids = [node["id"] for node in self.open[1:]]
            while shared < min(len(ids), len(path)) and ids[shared] == path[shared]["id"]:
                shared += 1
            self.close(0 if shared < self.head or head != self.head else shared + 1)
        self.head = head
        if not self.open:
            self.open.append({"id": b"", "node": b"", "bytes": 0, "conv_id": conv_id, "n": 0, "below": [], "leaves": 0, "saved": 0})
            shared = 0
        for turn in path[shared:]:
            node = md5(self.open[-1]["node"] + turn["id"]).digest()
            self.open.append({"id": turn["id"], "node": node, "bytes": turn["bytes"], "conv_id": conv_id, "n": 0, "below": [], "leaves": 0, "saved": 0})
        self.open[-1]["n"] += n_convs
        self.open[-1]["conv_id"] = min(self.open[-1]["conv_id"], conv_id)

    def close(self, keep: int) -> None:
        """Finish the open nodes but for the first ``keep``."""
        while len(self.open) > keep:
            depth, node = len(self.open) - 1, self.open[-1]
            if depth < self.head:
                self.open.pop()
                continue
            # The children are known to be complete, and so is their parent now.
            for child in node["below"]:
                self.found.append((child[0], node["node"], depth + 1, child[1], node["conv_id"], *child[2:]))
            if depth == self.head:
                line = [{"node": x["node"], "bytes": x["bytes"]} for x in self.open]
                self.tops.append((line, node["conv_id"], node["n"], len(node["below"]), node["leaves"], node["saved"]))
                self.open.pop()
                continue
            self.open.pop()
            above = self.open[-1]
            leaves, saved = node["leaves"] or 1, node["saved"] + (node["n"] - 1) * node["bytes"]
            above["below"].append((node["node"], node["conv_id"], node["n"], len(node["below"]), leaves, saved))
            above["conv_id"] = min(above["conv_id"], node["conv_id"])
            above["n"] += node["n"]
            above["leaves"] += leaves
            above["saved"] += saved


def sweep_containers(contained: DataFrame) -> DataFrame:
    """The nodes below the heads as ``found``, and the heads' own figures as
    ``top``; one of the two is null in each row."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep, container = Sweep(), None

        def rows() -> pa.RecordBatch:
            found = [dict(zip(node_names, x)) for x in sweep.found] + [None] * len(sweep.tops)
            tops = [None] * len(sweep.found) + [dict(zip(top_names, x)) for x in sweep.tops]
            sweep.found, sweep.tops = [], []
            return pa.record_batch([pa.array(found, node_type), pa.array(tops, top_type)], names=["found", "top"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["container"] != container:
                    sweep.close(0)
                    container = row["container"]
                sweep.add(row["head"], row["path"], row["conv_id"], row["n_convs"])
                if len(sweep.found) > BATCH_ROWS:
                    yield rows()
        sweep.close(0)
        yield rows()

    long, binary = pa.int64(), pa.binary()
    node_names = [c.split()[0] for c in NODE.split(", ")]
    node_type = pa.struct([(c, binary if c in ("node", "parent") else long) for c in node_names])
    top_names = ["line", "conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    line = pa.list_(pa.struct([("node", binary), ("bytes", long)]))
    top_type = pa.struct([(c, line if c == "line" else long) for c in top_names])
    ordered = contained.repartition("container").sortWithinPartitions("container", "path")
    columns = ordered.select("container", "head", "path", "conv_id", "n_convs")
    schema = ", ".join(f"{name} struct<{', '.join(c.replace(' ', ':', 1) for c in fields)}>" for name, fields in (
        ("found", NODE.split(", ")), ("top", [TOP[: TOP.index(", conv")], *TOP[TOP.index("conv_id"):].split(", ")])
    ))
    return columns.mapInArrow(sweep, schema)


def head_nodes(tops: DataFrame) -> DataFrame:
    """The nodes at and above the containers' heads, from what stands at the heads."""
    depth = F.size("line") - 1
    # Every opening of a head is a node; the head's own figures count at its end.
    own = [F.when(F.col("depth") == depth, F.col(c)).otherwise(0).alias(c) for c in ("n_children", "n_leaves", "saved")]
    openings = tops.select("*", F.explode(F.sequence(F.lit(0), depth)).alias("depth")).select(
        F.slice("line", F.lit(1), F.col("depth") + 1).alias("line"), "depth", "conv_id", "n_convs", *own
    ).withColumn("node", F.element_at("line.node", -1))
    nodes = openings.groupBy("node").agg(
        F.first("line").alias("line"), F.first("depth").cast("long").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
    )
    nodes = staged(nodes, "heads")

    # Add up what lies below along the openings.
    parent = F.when(F.col("depth") > 0, F.element_at("line.node", -2))
    inner = nodes.where("depth > 0").select(parent.alias("node")).groupBy("node").agg(F.count("*").alias("heads"))
    counted = staged(nodes.join(inner, "node", "left").na.fill(0, ["heads"]), "counted_heads")
    leaves = F.when((F.col("n_leaves") == 0) & (F.col("heads") == 0), 1).otherwise(F.col("n_leaves"))
    saved = F.col("saved") + (F.col("n_convs") - 1) * F.when(F.col("depth") > 0, F.element_at("line.bytes", -1)).otherwise(0)
    sums = counted.select(F.explode("line.node").alias("node"), leaves.alias("n_leaves"), saved.alias("saved")).groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    )
    known = counted.select(
        "node", parent.alias("parent"), "depth", "conv_id", "n_convs", (F.col("n_children") + F.col("heads")).alias("n_children")
    )
    above = known.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return known.join(sums, "node").join(above, "parent", "left")


def conversation_trie(paths: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """A row for every distinct opening of the conversations in ``paths``
    (``conversation_paths``), the empty one included.

    ``node`` and ``parent`` name the openings, ``depth`` is its number of turns
    and ``conv_id`` the smallest conversation that starts so. ``n_convs`` counts
    those, ``n_children`` the different next turns and ``n_leaves`` the nodes
    without any below or at this one. ``saved`` is how many bytes of text its
    subtree repeats: what storing every node's last turn once would save. No
    conversations give no nodes.
    """
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    swept = staged(sweep_containers(burst_containers(distinct, container_turns)), "swept")
    found = swept.where("found IS NOT NULL").select("found.*")
    below_root = "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"
    return found.select(*below_root).union(head_nodes(swept.where("top IS NOT NULL").select("top.*")).select(*below_root))


def members_digest(paths: DataFrame) -> DataFrame:
    """``node`` and ``members_sha256`` of all openings at which conversations end:
    the digest of their conv_ids, rising and separated by commas.

    Ids are joined in ranges first, so that a node with very many of them is one
    pass over few rows.
    """
    node = F.aggregate("path.id", F.lit("").cast("binary"), lambda above, turn: F.unhex(F.md5(F.concat(above, turn))))
    ends = paths.select("conv_id", node.alias("node"), F.shiftright("conv_id", ID_RANGE_BITS).alias("range"))
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = ends.groupBy("node", "range").agg(joined.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["node"] == node:
                    state.update(b"," + row["ids"].encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = row["node"], sha256(row["ids"].encode())
            yield rows(done)
        if state:
            yield rows([(node, state.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        columns = [pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())]
        return pa.record_batch(columns, names=["node", "members_sha256"])

    ordered = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(digest, "node binary, members_sha256 string")
