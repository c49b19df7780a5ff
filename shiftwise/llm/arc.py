"""Reader for the legacy ARC format (versions 1 and 2), where a header line declares the length of each record."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

from shiftwise.llm.archive_files import read_up_to

# Header line fields for each version. Old crawlers left spaces in URLs and content types, so the date
# and its adjacent fields anchor the match.
_HEADER_PREFIX = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_HEADER_V2_FIELDS = rb" (?P<status>-?\d*) (?P<checksum>\S+) (?P<location>\S.*?) (?P<offset>\d+|-) (?P<filename>\S+)"
_HEADER_SUFFIX = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
    2: re.compile(_HEADER_PREFIX + _HEADER_V2_FIELDS + _HEADER_SUFFIX),
}

_FILE_HEADER = "filedesc:"
_MAX_LINE_BYTES = 1 << 22
_UNKNOWN_DATE = datetime.fromtimestamp(0, UTC)


class ArcRecord(NamedTuple):
    """An ARC record and the byte ``offset`` of its header line in the decompressed file."""

    offset: int
    url: str
    ip: str
    date: datetime
    content_type: str
    content: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        """Whether this record is the version block at the start of a file."""
        return self.url.startswith(_FILE_HEADER) and self.content.lstrip()[:1].isdigit()


def _parse_date(digits: bytes) -> datetime:
    """Parse ``YYYYMMDDhhmmss`` as UTC. Missing time digits are zero-padded; invalid dates fall back to 1970-01-01."""
    padded = digits.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{padded[:8]}T{padded[8:14]}Z")
    except ValueError:
        return _UNKNOWN_DATE


class ArcReader:
    """Iterates over the records of a stream, which may contain concatenated ARC files of either version.

    Each version block sets the header format until the next one. Lines that do not parse as a header are skipped and
    counted in ``skipped_bytes``, which also resynchronizes the reader after an incorrect length. A record that is
    incomplete at the end of the stream is marked as ``truncated``.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version, position = 1, 0
        while line := self._stream.readline(_MAX_LINE_BYTES):
            offset, position = position, position + len(line)
            is_file_header = line.startswith(_FILE_HEADER.encode())
            header = (
                (_HEADER_PATTERNS[2].match(line) or _HEADER_PATTERNS[1].match(line))
                if is_file_header
                else _HEADER_PATTERNS[version].match(line)
            )
            if header is None:
                self.skipped_bytes += len(line.strip())
                continue
            length = int(header["length"])
            content = read_up_to(self._stream, length)
            position += len(content)
            url, ip, content_type = (
                header[name].decode(errors="replace")
                for name in ("url", "ip", "content_type")
            )
            record = ArcRecord(
                offset,
                url,
                ip,
                _parse_date(header["date"]),
                content_type,
                content,
                len(content) < length,
            )
            if record.describes_file:
                version = 2 if content.lstrip().startswith(b"2") else 1
            yield record
