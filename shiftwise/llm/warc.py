"""Write WARC 1.1 records and read directories of WARC archives into a DataFrame."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.archive_files import list_files, open_file, read_up_to
from shiftwise.llm.batches import Batches, map_batches

# WARC header fields exposed as columns.
_COLUMN_TO_WARC_FIELD = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "ip": "warc-ip-address",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}

_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n")
_MAX_LINE_BYTES = 1 << 24
_BATCH_BYTES = 4 << 20


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``data``, prefixed with ``sha1:``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the trailing blank line) and payload. Other input is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    match = _END_OF_HTTP_HEADERS.search(block)
    return (block[: match.end()], block[match.end() :]) if match else (block, b"")


def compress_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])
    return zlib.compress(record, level, wbits=zlib.MAX_WBITS + 16)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block. Skip bytes between records."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            continue
        fields, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")
        ).strip():
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        yield fields, read_up_to(stream, int(length) if length.isdecimal() else 0)


def to_column_batches(rows: Iterable[tuple[int, tuple]]) -> Iterator[list]:
    """Convert ``(size in bytes, row)`` pairs into size-bounded columnar batches."""
    buffer, buffered_bytes = [], 0
    for size, row in rows:
        buffer.append(row)
        buffered_bytes += size + 256
        if buffered_bytes >= _BATCH_BYTES:
            yield list(map(list, zip(*buffer)))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(map(list, zip(*buffer)))


def _rows(batches: Batches) -> Iterator[tuple[int, tuple]]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        with open_file(file) as stream:
            for fields, block in parse_records(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                headers, payload = split_http(block) if is_http else (b"", block)
                expected_digest = fields.get("warc-block-digest", "")
                digest_matches = (
                    expected_digest == digest(block)
                    if expected_digest.startswith("sha1:")
                    else None
                )
                field_values = map(fields.get, _COLUMN_TO_WARC_FIELD.values())
                yield len(block), (
                    file,
                    *field_values,
                    digest_matches,
                    headers.decode("latin-1"),
                    payload,
                )


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``directory``, one row per record. One task streams each file.

    The columns are ``file``, ``record_type``, ``record_id``, ``date``, ``url``, ``ip``, ``content_type``, the declared
    ``payload_digest``, ``refers_to``, ``truncated``, ``intact`` (whether the block matches its declared SHA-1 digest),
    ``http_headers`` and ``payload``. Missing fields are null, and a directory with no archives gives an empty result.
    """
    fields_ddl = ", ".join(f"{name} string" for name in _COLUMN_TO_WARC_FIELD)
    schema = f"file string, {fields_ddl}, intact boolean, http_headers string, payload binary"
    files = list_files(spark, directory, "*.{warc,warc.gz}")
    records = map_batches(
        files, lambda batches: to_column_batches(_rows(batches)), schema
    )
    return records.withColumn("date", F.try_to_timestamp("date"))
