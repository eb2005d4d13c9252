"""Web archives (WARC): writing pages as compressed records, and a reader that
splits archives between tasks.

Each record is a gzip member of its own. A task that gets a byte range looks
for gzip's magic bytes, decodes what follows each hit to see whether a record
really starts there, and reads all records that start inside its range, the
last one possibly beyond it. No index is needed and one large archive is read
by many tasks. Files are opened through pyarrow, which reaches local and shared
folders, HDFS and object stores alike.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import staged
from tidemark.session import fresh_work_path
from tidemark.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
GZIP = 31
BLOCK = 1 << 20
SPLIT_BYTES = 16 << 20
MIN_REVISIT_BYTES = 1000
# Records carry no capture time in the source tables.
RECORD_DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_of(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record. A revisit keeps the HTTP header, which tells the
    payload's length, and leaves the payload to the record it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{uuid.uuid4().urn if page_id is None else f'urn:page:{page_id}'}>",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; returns
    their ``path`` and ``size``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with
    the largest page_id is stored and the others refer to it. A null html is an
    empty payload; a page without an id gets a random record id. Every attempt of a task writes a file of its own, and only
    those that the result names count.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    long_enough = F.length("payload") >= MIN_REVISIT_BYTES
    copies = rows.where(long_enough).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    stored = F.when(long_enough & ~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored"))
    rows = rows.join(copies.where("n > 1").drop("n"), "digest", "left").select(
        "page_id", "url", "payload", "digest", stored.cast("long").alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(path, compression=None) as out:
            for batch in (b for part in ([first], batches) for b in part):
                for row in zip(*batch.columns):
                    out.write(record_of(*[x.as_py() for x in row]))
            size = out.tell()
        yield pa.record_batch([[path.rsplit("/", 1)[1]], pa.array([size])], names=["path", "size"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return staged(rows.mapInArrow(write, "path string, size long"), "archives").withColumn(
        "path", F.concat(F.lit(folder + "/"), "path")
    )


class Archive:
    """Random access to an archive's bytes through a moving buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, self.start, self.data = file, 0, b""

    def at(self, place: int, size: int = BLOCK) -> bytes:
        """Up to ``size`` bytes from ``place``; fewer only at the end."""
        if place < self.start or place + size > self.start + len(self.data):
            self.file.seek(place)
            self.start, self.data = place, self.file.read(max(size, 4 * BLOCK))
        return self.data[place - self.start : place - self.start + size]

    def record_at(self, place: int) -> tuple[bytes, int] | None:
        """The record that starts at ``place`` and where its member ends, or
        None if no valid member of a record starts there."""
        unpack, parts, step = zlib.decompressobj(GZIP), [], 4096
        try:
            while not unpack.eof:
                chunk = self.at(place, step)
                if not chunk:
                    return None
                parts.append(unpack.decompress(chunk))
                if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                    return None
                place, step = place + len(chunk) - len(unpack.unused_data), BLOCK
        except zlib.error:
            return None
        return b"".join(parts), place


def records_in(archive: Archive, start: int, end: int) -> Iterator[bytes]:
    """The records that start in [start, end)."""
    place = start
    while place < end:
        found = archive.record_at(place) if archive.at(place, 3) == MAGIC else None
        if found:
            record, place = found
            yield record
            continue
        block = archive.at(place + 1, min(BLOCK, end - place + 1))
        hit = block.find(MAGIC)
        place += 1 + (hit if hit >= 0 else max(1, len(block) - 2))


def parse_record(record: bytes) -> dict:
    """Headers (names in lower case) and ``payload`` of a record. Records that
    hold no HTTP message, such as ``warcinfo``, are payload as a whole."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    block = rest[: int(fields["content-length"])]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields | {"payload": block, "payload_length": len(block)}
    http, _, payload = block.partition(b"\r\n\r\n")
    lengths = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return fields | {"payload": payload, "payload_length": int(lengths[0]) if lengths else len(payload)}


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of ``archives`` (path, size), each file split between tasks.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``payload_digest`` (SHA-1, hex; null if the record has none),
    ``payload_bytes`` and ``payload``, which is null for revisits. Records of all
    types are returned, ``warcinfo``, ``request`` and ``metadata`` included.
    """
    ranges = archives.where("size > 0").select(
        "path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    )
    ranges = ranges.withColumn("end", F.least(F.col("start") + split_bytes, "size")).drop("size")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(part["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for record in records_in(Archive(file), part["start"], part["end"]):
                        rows.append(_row(parse_record(record)))
                        held += len(record)
                        if held > SPLIT_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    schema = (
        "record_type string, record_id string, refers_to string, url string, payload_digest string, "
        "payload_bytes long, payload binary"
    )
    return ranges.repartition(F.col("path"), F.col("start")).mapInArrow(read, schema)


RECORD_SCHEMA = pa.schema(
    [(c, pa.string()) for c in ("record_type", "record_id", "refers_to", "url", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def sha1_hex(digest: str) -> str | None:
    """A SHA-1 digest in hex, from the labelled base 32 or hex of a header."""
    label, _, value = digest.partition(":")
    if label.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _row(record: dict) -> dict:
    stored = record["warc-type"] != "revisit"
    return {
        "record_type": record["warc-type"],
        "record_id": record["warc-record-id"].strip("<>"),
        "refers_to": record.get("warc-refers-to", "").strip("<>") or None,
        "url": record.get("warc-target-uri"),
        "payload_digest": sha1_hex(record.get("warc-payload-digest", "")),
        "payload_bytes": record["payload_length"],
        "payload": record["payload"] if stored else None,
    }


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them.
    Stored payloads are measured and digested anew."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    records = read_archives(write_archives(pages, fresh_work_path(spark, "llm", "warc")))

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
