"""WARC archives: a writer, and a reader that splits files.

The writer puts one gzip member per record into the files of each task. The
reader cuts every file into byte ranges. A task looks for the gzip magic from
the start of its range, accepts a place only if the bytes there decompress to
a WARC header, and from then on follows members end to end. A record belongs
to the range in which its member starts, however far it reaches, so any cut
gives every record exactly once.

Files are opened through Arrow's file systems, which cover local and mounted
paths, HDFS and object stores. A task writes files under names of its own,
and only those that a finished task reports are part of the archive: a task
that is run again leaves unlisted files behind, never doubled records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nbflow.plans.common import fresh_dir, materialize
from nbflow.sources.tables import read_table

MIN_REVISIT_BYTES = 0
FILE_BYTES = 256 << 20
RANGE_BYTES = 16 << 20

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _field(value: str) -> str:
    """A header value on one line."""
    return "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in value)


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One response or revisit record. A revisit keeps the HTTP header, which
    tells the payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD}{page_id}>",
        f"WARC-Target-URI: {_field(url or f'{_RECORD}{page_id}')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_RECORD}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def first_pages(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``(revisit_id, refers_to)`` for pages whose payload an earlier page has.

    Of equal payloads of at least ``min_bytes`` bytes, the smallest page_id
    stays a response."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("n")).where(
        F.col("n") >= min_bytes
    )
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    return (
        digests.join(first.where(F.col("copies") > 1), "digest")
        .where(F.col("page_id") != F.col("refers_to"))
        .select(F.col("page_id").alias("revisit_id"), "refers_to")
        .distinct()
    )


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as WARC files under ``folder``.

    Returns the list of files, ``(path, n_bytes, n_records)``, stored beside
    them. NULL html is an empty payload, a NULL url becomes the record's own
    name; repeated rows give repeated records."""
    revisits = first_pages(pages, min_revisit_bytes)
    rows = pages.join(revisits, F.col("page_id") == F.col("revisit_id"), "left").select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"), "refers_to"
    )
    target = f"{folder}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        store.create_dir(root, recursive=True)
        out, name, size, count = None, "", 0, 0

        def listed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"name": name, "n_bytes": size, "n_records": count}])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = _member(record_bytes(*row))
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= FILE_BYTES:
                    yield listed()
                    out = None
        if out is not None:
            yield listed()

    files = rows.mapInArrow(write, "name string, n_bytes long, n_records long")
    return materialize(files.select(F.concat(F.lit(f"{target}/"), "name").alias("path"), "n_bytes", "n_records"), f"{folder}/files")


def _starts_record(file: pa.NativeFile, at: int) -> bool:
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(512), 8).startswith(b"WARC/1.")
    except zlib.error:
        return False


def _find_record(file: pa.NativeFile, at: int, end: int) -> int | None:
    """Start of the first record in [at, end), or None."""
    while at < end:
        file.seek(at)
        chunk = file.read(min(_READ, end - at) + len(_MAGIC) - 1)
        hit = chunk.find(_MAGIC)
        while hit >= 0:
            if _starts_record(file, at + hit):
                return at + hit
            hit = chunk.find(_MAGIC, hit + 1)
        at += _READ
    return None


def _read_member(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """The record in the member at ``at``, and where the member ends."""
    file.seek(at)
    unpacker, parts, end = zlib.decompressobj(31), [], at
    while not unpacker.eof:
        data = file.read(1 << 16)
        if not data:
            raise EOFError(f"archive ends inside the record at byte {at}")
        parts.append(unpacker.decompress(data))
        end += len(data)
    return b"".join(parts), end - len(unpacker.unused_data)


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Every record whose member starts in [start, end)."""
    at = _find_record(file, start, end)
    while at is not None and at < end:
        record, after = _read_member(file, at)
        yield record
        at = after if after < end and _starts_record(file, after) else _find_record(file, after, end)


def parse_record(record: bytes) -> dict:
    """Headers and payload of a response or revisit record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(line for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    refers_to = fields.get("WARC-Refers-To")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": int(fields["WARC-Record-ID"][len(_RECORD) + 1 : -1]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers_to[len(_RECORD) + 1 : -1]) if refers_to else None,
        "payload_bytes": int(length.split(": ")[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


def read_archive(files: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """One row per record of the listed ``files`` (``path, n_bytes``).

    Returns ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest`` and, unless ``payloads`` is False, ``payload`` (NULL for
    revisits). Length and digest of a response are those of the bytes read."""
    ranges = files.where(F.col("n_bytes") > 0).select(
        "path", F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(range_bytes))).alias("start")
    )
    kinds = {
        "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
    }
    if not payloads:
        kinds.pop("payload")
    schema = pa.schema(list(kinds.items()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for record in records_in_range(file, start, min(start + range_bytes, file.size())):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 8 * _READ:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    return ranges.repartition("path", "start").mapInArrow(read, columns + (", payload binary" if payloads else ""))


def archive_pages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the ``pages`` table as WARC files and return what they hold."""
    files = write_archive(read_table(spark, warehouse, "pages"), fresh_dir(spark, "warc"))
    return read_archive(files, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
