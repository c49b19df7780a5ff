"""Convert a folder of legacy ARC files to WARC, deduplicating payloads.

The first pass indexes the records in each file. Spark selects the original record for each payload from that index,
and the second pass rewrites each file. Payloads are never shuffled, and a task holds one record in memory at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import runtime, storage
from shiftwise.llm import warc
from shiftwise.llm.arc import ArcReader, ArcRecord
from shiftwise.llm.archive_files import (
    create_file,
    repartition_files,
    list_files,
    open_file,
)
from shiftwise.llm.batches import Batches, map_batches
from shiftwise.llm.columns import aggregate_by_key

# Values defined by the WARC standard.
_HTTP_RESPONSE = "application/http;msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILE_INFO = b"format: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"

# ARC header placeholders for an unknown IP address or content type.
_NO_ADDRESS = ("-", "0", "0.0.0.0")
_NO_TYPE = ("", "-", "no-type")

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20<>]")


def _make_record_id(*parts: object) -> str:
    """Build a deterministic record ID that is stable across runs."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _build_warc_headers(
    archive_name: str, record: ArcRecord
) -> tuple[dict[str, str], bytes]:
    """Return the WARC header fields and the raw HTTP headers for an ARC record."""
    if record.describes_file:
        warc_type, content_type = "metadata", "text/plain"
    elif record.content.startswith(b"HTTP/") or record.url.lower().startswith(
        ("http:", "https:")
    ):
        warc_type = "response"
        content_type = _HTTP_RESPONSE
    else:
        has_type = record.content_type not in _NO_TYPE
        warc_type = "resource"
        content_type = (
            " ".join(record.content_type.split())
            if has_type
            else "application/octet-stream"
        )
    http_headers, payload = warc.split_http(record.content)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": _make_record_id(
            archive_name, record.offset, record.date, record.url
        ),
        "WARC-Date": record.date.isoformat().replace("+00:00", "Z"),
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), record.url
        ),
        "WARC-Payload-Digest": warc.digest(payload),
        "Content-Type": content_type,
    }
    if record.ip not in _NO_ADDRESS:
        fields["WARC-IP-Address"] = record.ip
    if record.truncated:
        fields["WARC-Truncated"] = "unspecified"
    return fields, http_headers


def _iter_index_rows(batches: Batches) -> Iterator[tuple[int, tuple]]:
    for archive in (row for batch in batches for row in batch.to_pylist()):
        with open_file(archive["file"]) as stream:
            for record in ArcReader(stream):
                fields, http_headers = _build_warc_headers(archive["name"], record)
                if fields["WARC-Type"] == "response" and not record.truncated:
                    warc_values = (
                        fields[f"WARC-{name}"]
                        for name in (
                            "Record-ID",
                            "Date",
                            "Target-URI",
                            "Payload-Digest",
                        )
                    )
                    http_values = len(record.content) - len(
                        http_headers
                    ), http_headers.decode("latin-1")
                    yield len(http_headers), (
                        archive["name"],
                        record.offset,
                        *warc_values,
                        *http_values,
                    )


def _find_revisits(
    archives: DataFrame, min_bytes: int, precedence: Column
) -> DataFrame:
    """Return ``revisits`` per archive ``name`` with duplicates: each offset and its original's ID, URL and date."""
    schema = (
        "name string, offset long, record_id string, date string, url string, "
        "payload_digest string, payload_bytes long, http_headers string"
    )
    index = map_batches(
        archives,
        lambda batches: warc.to_column_batches(_iter_index_rows(batches)),
        schema,
    )
    identity = F.struct(
        precedence.alias("precedence"), "record_id", "url", "date"
    ).alias("identity")
    candidates = index.where(F.col("payload_bytes") >= min_bytes).select(
        "name", "offset", "payload_digest", identity
    )
    candidates = runtime.checkpoint(candidates)
    originals = aggregate_by_key(
        candidates,
        ["payload_digest"],
        F.min("identity").alias("original"),
        F.count("*").alias("n"),
    )
    duplicates = candidates.join(originals.where("n > 1"), "payload_digest").where(
        "identity.record_id != original.record_id"
    )
    revisit = F.struct("offset", "original.record_id", "original.url", "original.date")
    return duplicates.groupBy("name").agg(F.collect_list(revisit).alias("revisits"))


def _convert_file(
    source: str, name: str, target: str, originals: Mapping[int, dict], level: int
) -> list[int]:
    """Write one WARC file and return the counts of records, revisits, truncated records and skipped bytes."""
    n_records = n_truncated = 0
    warcinfo_id = _make_record_id(name)
    with open_file(source) as stream, create_file(target) as out:
        reader = ArcReader(stream)
        for record in reader:
            fields, http_headers = _build_warc_headers(name, record)
            if not n_records:
                warcinfo = {
                    "WARC-Type": "warcinfo",
                    "WARC-Record-ID": warcinfo_id,
                    "WARC-Date": fields["WARC-Date"],
                }
                out.write(
                    warc.compress_record(
                        warcinfo | {"Content-Type": "application/warc-fields"},
                        _FILE_INFO,
                        level,
                    )
                )
            block = record.content
            if original := originals.get(record.offset):
                block = http_headers
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": original["record_id"],
                    "WARC-Refers-To-Target-URI": original["url"],
                    "WARC-Refers-To-Date": original["date"],
                }
            fields |= {
                "WARC-Warcinfo-ID": warcinfo_id,
                "WARC-Block-Digest": warc.digest(block),
            }
            out.write(warc.compress_record(fields, block, level))
            n_records, n_truncated = n_records + 1, n_truncated + record.truncated
    return [n_records, len(originals), n_truncated, reader.skipped_bytes]


def convert_archives(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write ``NAME.warc.gz`` to ``warc_dir`` for each ``NAME.arc`` or ``NAME.arc.gz`` under ``arc_dir``, recursively.

    After an initial ``warcinfo`` record, HTTP captures become ``response`` records, other captures ``resource``
    records, and version blocks ``metadata`` records. IDs are derived from archive name, offset, date and URL, so reruns
    and task retries are idempotent. Complete responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: one is kept as the original and the rest become ``revisit`` records that refer to it. The original has
    the lowest ``precedence``, an expression over ``name``, ``offset``, ``date``, ``url`` and ``http_headers``
    (``date`` by default). Ties are broken by lowest record ID.

    Returns one row per archive: ``arc_file``, ``warc_file``, ``n_records``, ``n_revisits``, ``n_truncated`` and
    ``skipped_bytes`` (bytes outside any record). An empty archive produces an empty file, and a folder with no archives
    an empty DataFrame. A truncated archive yields its readable records. Duplicate archive names raise ``ValueError``.
    """
    archive_name = F.regexp_extract("file", r"([^/]*)\.arc(\.gz)?$", 1)
    archives = list_files(spark, arc_dir, "*.{arc,arc.gz}").withColumn(
        "name", archive_name
    )
    if (
        duplicate_name := archives.groupBy("name")
        .count()
        .where("count > 1")
        .agg(F.min("name"))
        .first()[0]
    ):
        raise ValueError(f"Several archives are called {duplicate_name}")
    warc_uri = storage.make_folder(spark, warc_dir)

    def convert_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for file, stem, revisits in zip(
                batch["file"], batch["name"], batch["revisits"]
            ):
                originals = {
                    revisit["offset"]: revisit for revisit in revisits.as_py() or []
                }
                target = storage.join_path(warc_uri, f"{stem.as_py()}.warc.gz")
                counts = _convert_file(
                    file.as_py(), stem.as_py(), target, originals, compression_level
                )
                yield [[value] for value in (file.as_py(), target, *counts)]

    revisits = _find_revisits(
        archives, min_revisit_bytes, F.col("date") if precedence is None else precedence
    )
    schema = "arc_file string, warc_file string, n_records long, n_revisits long, n_truncated long, skipped_bytes long"
    return runtime.checkpoint(
        map_batches(
            repartition_files(archives.join(revisits, "name", "left")),
            convert_partition,
            schema,
        )
    )
