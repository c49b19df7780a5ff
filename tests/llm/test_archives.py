"""Test ARC parsing and WARC conversion on synthetic archives, including corrupt ones."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from shiftwise.llm import warc
from shiftwise.llm.arc import ArcReader
from shiftwise.llm.arc_to_warc import convert_archives
from shiftwise.llm.archive_files import create_file, open_file
from tests.llm import corpora

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
LARGE_HTML = b"<p>" + b"x" * 997


def make_arc_record(
    version, url, content, date="19961104142103", kind="text/html", length=None
):
    v2_fields = " 200 - - 0 made-up.arc" * (version == 2)
    declared_length = len(content) if length is None else length
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {declared_length}\n".encode()
        + content
        + b"\n"
    )


def make_arc_archive(version, *records):
    return make_arc_record(
        version, "filedesc://made-up.arc", b"%d 0 test\nURL IP-address\n" % version
    ) + b"".join(records)


@pytest.mark.parametrize("version", [1, 2])
def test_declared_length_delimits_header_like_content(version):
    contents = [
        b"",
        b"\n\n",
        make_arc_record(version, "http://inner.example/", b"inner"),
        bytes(range(256)) * 9_000,
    ]
    data = make_arc_archive(
        version,
        *(
            make_arc_record(
                version, "http://a.example/a b", content, kind="text/html; x=y"
            )
            for content in contents
        ),
    )
    reader = ArcReader(io.BytesIO(data))
    file_header, *records = reader
    assert file_header.describes_file and reader.skipped_bytes == 0
    assert [record.content for record in records] == contents
    for record in records:
        assert (record.url, record.ip, record.content_type) == (
            "http://a.example/a b",
            "192.0.2.7",
            "text/html; x=y",
        )
        assert record.date == datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC)
        assert data[record.offset :].startswith(b"http://a.example/a b")


def test_reads_concatenated_and_corrupt_archives():
    data = (
        make_arc_archive(
            2, make_arc_record(2, "http://a.example/", b"two", date="199611041421")
        )
        + b"junk\n"
    )
    data += make_arc_archive(
        1,
        make_arc_record(
            1, "http://b.example/", b"too long", length=3, date="99999999999999"
        ),
    )
    reader = ArcReader(
        io.BytesIO(
            data + make_arc_record(1, "http://c.example/", b"cut", length=10**17)
        )
    )
    actual = [
        (record.content, record.date.year, record.truncated)
        for record in reader
        if not record.describes_file
    ]
    assert actual == [
        (b"two", 1996, False),
        (b"too", 1970, False),
        (b"cut\n", 1996, True),
    ]
    assert reader.skipped_bytes == len(b"junk") + len(b"long")


def test_warc_round_trip_unfolds_header_fields():
    block = b"\r\n\r\nWARC/1.1\r\n"
    serialized = gzip.decompress(
        warc.compress_record({"WARC-Type": "resource", "Note": "a\r\n b"}, block, 1) * 2
    )
    fields = {"warc-type": "resource", "note": "a b", "content-length": str(len(block))}
    assert list(warc.parse_records(io.BytesIO(serialized))) == [(fields, block)] * 2


@pytest.fixture
def arc_dir(tmp_path):
    directory = tmp_path / "arc"
    (directory / "deeper").mkdir(parents=True)
    v1_records = [
        make_arc_record(
            1, "http://a.example/late", HTTP_HEADER + LARGE_HTML, date="19990101000000"
        ),
        make_arc_record(1, "http://a.example/small", HTTP_HEADER + LARGE_HTML[:-1]),
        make_arc_record(1, "http://a.example/empty", HTTP_HEADER),
        make_arc_record(1, "ftp://a.example/file", LARGE_HTML, kind="no-type"),
    ]
    v2_records = [
        make_arc_record(
            2,
            "http://b.example/early one",
            HTTP_HEADER.replace(b"\r", b"") + LARGE_HTML,
            date="19970101000000",
        ),
        make_arc_record(2, "http://b.example/small", HTTP_HEADER + LARGE_HTML[:-1]),
        *[
            make_arc_record(
                2,
                "http://b.example/twice",
                HTTP_HEADER + LARGE_HTML,
                date="19980101000000",
            )
        ]
        * 2,
    ]
    (directory / "old one.arc").write_bytes(make_arc_archive(1, *v1_records))
    (directory / "deeper" / "new.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [make_arc_archive(2), *v2_records]))
    )
    return directory


def test_conversion_preserves_captures_and_deduplicates_large_payloads(
    spark, arc_dir, tmp_path
):
    report_df = convert_archives(spark, str(arc_dir), str(tmp_path / "warc"))
    assert sorted(row[2:] for row in report_df.collect()) == [
        (5, 1, 0, 0),
        (5, 2, 0, 0),
    ]
    records = (
        warc.read_warc(spark, str(tmp_path / "warc"))
        .withColumn("year", F.year("date"))
        .collect()
    )
    assert len({row.record_id for row in records}) == len(records) == 12

    captures = [
        row for row in records if row.record_type not in ("warcinfo", "metadata")
    ]
    assert sorted(
        (row.url, row.year, row.record_type, bytes(row.payload)) for row in captures
    ) == [
        ("ftp://a.example/file", 1996, "resource", LARGE_HTML),
        ("http://a.example/empty", 1996, "response", b""),
        ("http://a.example/late", 1999, "revisit", b""),
        ("http://a.example/small", 1996, "response", LARGE_HTML[:-1]),
        ("http://b.example/early%20one", 1997, "response", LARGE_HTML),
        ("http://b.example/small", 1996, "response", LARGE_HTML[:-1]),
        *[("http://b.example/twice", 1998, "revisit", b"")] * 2,
    ]
    assert all(row.intact and row.ip == "192.0.2.7" for row in captures)
    (original,) = [row for row in captures if row.year == 1997]
    assert (
        base64.b32decode(original.payload_digest.removeprefix("sha1:"))
        == hashlib.sha1(LARGE_HTML).digest()
    )
    revisits = {
        (row.refers_to, row.payload_digest, row.http_headers)
        for row in captures
        if row.refers_to
    }
    assert revisits == {
        (original.record_id, original.payload_digest, HTTP_HEADER.decode())
    }


def test_conversion_is_deterministic_with_tied_precedence(spark, arc_dir, tmp_path):
    runs = []
    for name in ("first", "second"):
        convert_archives(
            spark,
            str(arc_dir),
            str(tmp_path / name),
            precedence=F.lit(None).cast("int"),
        )
        runs.append(
            {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        )
    assert runs[0] == runs[1] and set(runs[0]) == {"old one.warc.gz", "new.warc.gz"}


def test_recovers_records_from_truncated_gzip_archive(spark, tmp_path):
    page = corpora.random_chars(0, 20_000).encode()
    members = [
        make_arc_archive(1),
        make_arc_record(1, "http://a.example/", HTTP_HEADER + LARGE_HTML),
        make_arc_record(1, "http://b.example/", HTTP_HEADER + page),
    ]
    (tmp_path / "cut.arc.gz").write_bytes(b"".join(map(gzip.compress, members))[:-2000])
    (report,) = convert_archives(spark, str(tmp_path), str(tmp_path / "warc")).collect()
    assert (report.n_records, report.n_truncated) == (3, 1)
    complete_record, partial_record = (
        warc.read_warc(spark, str(tmp_path / "warc"))
        .where("record_type = 'response'")
        .sort("url")
        .collect()
    )
    assert (
        complete_record.payload,
        complete_record.truncated,
        partial_record.truncated,
    ) == (LARGE_HTML, None, "unspecified")
    assert 10_000 < len(partial_record.payload) < len(page) and page.startswith(
        partial_record.payload
    )


def test_open_file_tolerates_truncation_and_reports_corruption(tmp_path):
    path = tmp_path / "some.arc.gz"
    content = make_arc_archive(1)
    member = gzip.compress(content)
    for size in range(2, len(member)):
        path.write_bytes(member + member[:size])
        with open_file(path.as_uri()) as stream:
            assert (
                stream.read(len(content)) == content
                and content.startswith(stream.read())
                and not stream.read()
            )
    path.write_bytes(member[:-8] + bytes(8))
    with pytest.raises(OSError, match="some.arc.gz is damaged"), open_file(
        path.as_uri()
    ) as stream:
        stream.read()


def test_interrupted_write_leaves_no_partial_archive(spark, tmp_path):
    uri = (tmp_path / "a.warc.gz").as_uri()
    record = warc.compress_record({"WARC-Type": "resource"}, b"x", 1)
    with pytest.raises(InterruptedError), create_file(uri) as out:
        out.write(record * 2)
        raise InterruptedError
    assert warc.read_warc(spark, str(tmp_path)).count() == 0
    with create_file(uri) as out:
        out.write(record)
    assert warc.read_warc(spark, str(tmp_path)).count() == 1


def test_handles_empty_directory_and_rejects_name_collisions(spark, arc_dir, tmp_path):
    (tmp_path / "none").mkdir()
    assert (
        convert_archives(
            spark, str(tmp_path / "none"), str(tmp_path / "warc")
        ).collect()
        == []
    )
    assert warc.read_warc(spark, str(tmp_path / "warc")).collect() == []
    (arc_dir / "new.arc").write_bytes(make_arc_archive(1))
    with pytest.raises(ValueError, match="called new"):
        convert_archives(spark, str(arc_dir), str(tmp_path / "warc"))
