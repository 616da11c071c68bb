"""Web archives (WARC 1.1, one gzip member per record): a writer and a splittable reader.

The reader cuts archives into byte ranges. A task looks for gzip magic from the
start of its range, takes a candidate for a record if it decodes to a WARC header
and another member or the end of the file follows, and then reads record after
record until one starts beyond its range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.folders import keep, new_folder

MAGIC = b"\x1f\x8b\x08"
WINDOW = 4 << 20
# Archives of more parts than this are read by tasks of several parts.
MOST_TASKS = 50_000
RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                     ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("payload", pa.binary())])


def _store(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", path) if re.match("(file:)?/", path) else path)


def _record(page: dict, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = page["_first"] is not None and page["_first"] != page["page_id"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Date": date,
              "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
              "Content-Length": len(block)}
    if page["url"] is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['_first']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of (page_id, url, html); returns (path, length) of the archives.

    Of rows with equal html the one with the smallest page_id becomes a response,
    the others revisit it. Null html is an empty payload; a null url gives a record
    without target. Rows that repeat the smallest page_id are responses too. Other
    columns are ignored. An attempt of a task writes a file of its own, and only
    files of successful attempts are listed. An empty table gives no archive.
    """
    folder = new_folder(pages.sparkSession, "archives")
    rows = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("_sum"))
    firsts = rows.groupBy("_sum").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")) \
        .where("_n > 1").drop("_n")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        path, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{path}", compression=None)
            for row in range(batch.num_rows):
                out.write(_record({c: batch.column(c)[row].as_py() for c in batch.schema.names}, date))
        if out is not None:
            length = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "length": [length]})

    placed = rows.join(firsts, "_sum", "left").drop("_sum")
    return keep(placed.mapInArrow(write, "path string, length long"), "archive-list")


class _Archive:
    """Reads at any offset of a file through one window of its bytes."""

    def __init__(self, path: str):
        store, name = _store(path)
        self.file = store.open_input_file(name)
        self.size, self.base, self.data = self.file.size(), 0, b""

    def at(self, offset: int) -> memoryview:
        """The bytes from `offset` to the end of the window; at least 3 but at the end of the file."""
        if not self.base <= offset < self.base + len(self.data) - 2:
            self.base, self.data = offset, self.file.read_at(WINDOW, offset)
        return memoryview(self.data)[offset - self.base:]

    def member(self, offset: int, probe: bool = False) -> tuple[bytes, int] | None:
        """The gzip member at `offset` and where it ends; null if it isn't a WARC record."""
        unpack, parts, place = zlib.decompressobj(31), [], offset
        try:
            while not unpack.eof:
                if place >= self.size:
                    return None
                data = self.at(place)[:1 << 16]
                parts.append(unpack.decompress(data))
                head = b"".join(parts[:8])[:7]
                if head != b"WARC/1."[:len(head)]:
                    return None
                place += len(data) - len(unpack.unused_data)
        except zlib.error:
            return None
        if probe and place < self.size and bytes(self.at(place)[:3]) != MAGIC:
            return None
        return b"".join(parts), place

    def records(self, start: int, stop: int) -> Iterator[bytes]:
        """The records that start in [start, stop)."""
        place, aligned = start, start == 0
        while place < min(stop, self.size):
            found = self.member(place, not aligned) if bytes(self.at(place)[:3]) == MAGIC else None
            if found:
                yield found[0]
                place, aligned = found[1], True
                continue
            aligned = False
            view = bytes(self.at(place + 1)) if place + 1 < self.size else b""
            hit = view.find(MAGIC)
            place += 1 + (hit if hit >= 0 else max(1, len(view) - 2))


def _parsed(record: bytes, payloads: bool) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", 0))]
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http) if revisit else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else \
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_bytes": int(stated[1]) if stated else len(payload), "payload_digest": digest,
            "payload": payload if payloads and not revisit else None}


def read_archives(archives: DataFrame, split_bytes: int = 16 << 20, payloads: bool = True) -> DataFrame:
    """The records of the archives listed as (path, length).

    Returns record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest (SHA-1 in base32) and payload (null for revisits or if `payloads`
    is false). Length and digest are computed from the payload; a revisit states
    those of the payload it stands for. Bytes that are no record are skipped.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                for record in _Archive(part["path"]).records(part["start"], part["start"] + split_bytes):
                    rows.append(_parsed(record, payloads))
                    held += len(record) if payloads else 300
                    if held > WINDOW:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    parts = archives.where("length > 0") \
        .select("path", F.explode(F.expr(f"sequence(0L, length - 1, {split_bytes}L)")).alias("start"))
    # With a number of its own, Spark doesn't merge the short list into one task.
    return parts.repartition(min(max(parts.count(), 1), MOST_TASKS)).mapInArrow(
        read, "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long,"
              " payload_digest string, payload binary")
