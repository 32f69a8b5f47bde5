"""WARC archives: writing crawled pages as compressed records, and reading archives in byte ranges.

Every record is a gzip member of its own, so a reader can begin at any of
them. A reading task looks for the gzip magic in its byte range, accepts a
place only if a record header decompresses from there, and owns the records that begin
inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from tierwatch.llm.batches import map_batches
from tierwatch.sources.storage import materialize, new_work_dir
from tierwatch.sources.tables import read_table

#: Equal payloads of at least so many bytes are stored once.
MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 64_000_000
#: Bytes read from storage at once, unpacked at once, and looked at to tell a record.
READ_BYTES, PIECE_BYTES, HEAD_BYTES = 1 << 18, 1 << 13, 512

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PAGE = "urn:page:"
_RECORDS = (
    "record_id string, record_type string, target_uri string, record_date string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _record(headers: list[tuple[str, str]], body: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", str(len(body)))])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The compressed record of a page: a response, or a revisit of the page ``refers_to``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_PAGE}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return _record(headers, http + payload)
    headers += [
        ("WARC-Refers-To", f"<{_PAGE}{refers_to}>"),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    ]
    return _record(headers, http)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it. Spark's names for S3 are understood."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as WARC files under ``folder``; returns their (path, bytes).

    A payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of at least 1000 bytes the one with the largest page_id is a response and the others
    revisit it; all smaller ones, and pages without a page_id, are responses. ``folder`` must be
    one that all executors share. A task that runs again writes a new file, and
    only files in the result count.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"))
    payloads = payloads.withColumn("digest", F.when(F.octet_length("payload") >= MIN_REVISIT_BYTES, F.sha1("payload")))
    repeated = payloads.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
    # pages that are never joined spread over all tasks
    spread = F.coalesce("digest", F.concat(F.lit("page "), F.xxhash64("page_id", "url").cast("string")))
    linked = payloads.withColumn("digest", spread).join(repeated.where("copies > 1").drop("copies"), "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") < F.col("kept"), F.col("kept")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batch: pa.RecordBatch):
        if batch.num_rows == 0:
            return
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to"))):
                out.write(page_record(*(v.as_py() for v in row), date))
            size = out.tell()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder.rstrip('/')}/{name}"]), pa.array([size], pa.int64())], names=["path", "bytes"])

    return materialize(map_batches(linked, write, "path string, bytes long"))


class ArchiveReader:
    """Reads an archive onwards, a block at a time, and keeps what of a block isn't used yet."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.data = file, 0, b""

    def _offset(self, place: int, size: int) -> int:
        """Where ``place`` lies in the block at hand, which then holds ``size`` bytes from there unless the file ends."""
        offset = place - self.start
        if not 0 <= offset <= len(self.data) - size:
            kept = self.data[offset:] if 0 <= offset < len(self.data) else b""
            self.data = kept + self.file.read_at(READ_BYTES, place + len(kept))
            self.start, offset = place, 0
        return offset

    def is_record(self, place: int) -> bool:
        """Whether a gzip member with a WARC record header begins here."""
        offset = self._offset(place, HEAD_BYTES)
        try:
            return zlib.decompressobj(31).decompress(self.data[offset : offset + HEAD_BYTES], 7) == b"WARC/1."
        except zlib.error:
            return False

    def next_record(self, place: int, end: int) -> int | None:
        """The first record that begins in [place, end)."""
        while place < end:
            offset = self._offset(place, len(_GZIP_MAGIC))
            at = self.data.find(_GZIP_MAGIC, offset)
            if at < 0:
                if len(self.data) - offset < len(_GZIP_MAGIC):
                    return None
                place = self.start + len(self.data) - len(_GZIP_MAGIC) + 1
                continue
            place = self.start + at
            if place < end and self.is_record(place):
                return place
            place += 1
        return None

    def unpack(self, place: int) -> tuple[bytes, int]:
        """The content of the gzip member that begins at ``place``, and the place after it."""
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            offset = self._offset(place, 1)
            piece = self.data[offset : offset + PIECE_BYTES]
            if not piece:
                raise EOFError("the archive ends within a record")
            parts.append(unpacker.decompress(piece))
            place += len(piece) - len(unpacker.unused_data)
        return b"".join(parts), place


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of every record that begins in [start, end)."""
    reader = ArchiveReader(file)
    place = reader.next_record(start, end)
    while place is not None:
        record, after = reader.unpack(place)
        head, _, rest = record.partition(b"\r\n\r\n")
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        headers = {name.strip().lower(): value.strip() for name, _, value in lines}
        yield headers, rest[: int(headers.get("content-length", len(rest)))]
        place = reader.next_record(after, end)


def _row(headers: dict[str, str], content: bytes) -> tuple:
    kind = headers.get("warc-type")
    http, _, payload = content.partition(b"\r\n\r\n") if "http" in headers.get("content-type", "") else (b"", b"", content)
    stated = headers.get("warc-payload-digest", "").partition("sha1:")[2]
    if kind == "revisit":  # the payload lies in another record; its headers tell of it
        sizes = [line.partition(b":")[2] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
        size, digest, payload = int(sizes[0]) if sizes else None, base64.b32decode(stated).hex() if stated else None, None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    named = lambda key: headers[key].strip("<>") if key in headers else None
    return named("warc-record-id"), kind, headers.get("warc-target-uri"), headers.get("warc-date"), named("warc-refers-to"), size, digest, payload


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of the WARC files in ``files`` (path, bytes), read in ranges of ``split_bytes``.

    payload_bytes and payload_digest (SHA-1 in hexadecimal) are of the full
    payload, also for revisits, whose payload is null.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    splits = files.select("path", "bytes", starts.alias("start"))
    # a task for each range, whatever little the rows that name them weigh
    splits = splits.repartitionByRange(max(1, splits.count()), "path", "start")

    def read(batch: pa.RecordBatch):
        for row in batch.to_pylist():
            store, path = open_store(row["path"])
            with store.open_input_file(path) as file:
                for record in read_range(file, row["start"], min(row["start"] + split_bytes, row["bytes"])):
                    columns = [pa.array([v], t) for v, t in zip(_row(*record), _TYPES)]
                    yield pa.RecordBatch.from_arrays(columns, names=_NAMES)

    return map_batches(splits, read, _RECORDS)


_NAMES = [field.split()[0] for field in _RECORDS.split(", ")]
_TYPES = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in _RECORDS.split(", ")]


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ``pages`` table as WARC archives and reads every record back."""
    files = write_pages(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    number = lambda column: F.expr(f"try_cast(substring({column}, {len(_PAGE) + 1}) as bigint)")
    return read_archives(files).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
