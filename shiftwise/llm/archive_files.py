"""Archive file I/O on storage shared by all executors. Spark lists the files, and tasks stream them with PyArrow."""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import runtime

_BUFFER_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 16


def list_files(spark: SparkSession, root_dir: str, pattern: str) -> DataFrame:
    """Recursively list files in ``root_dir`` whose names match the glob ``pattern``, as URIs in a ``file`` column."""
    files = spark.read.load(
        root_dir, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(F.col("_metadata.file_path").alias("file"))


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition by ``file`` for parallelism. The rows are small, so Spark would otherwise use a single partition."""
    return files.repartition(runtime.shuffle_partitions(files.sparkSession), "file")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class _TolerantGzipReader(io.RawIOBase):
    """Gzip reader that treats truncation as EOF after returning all recoverable bytes."""

    def __init__(self, compressed: BinaryIO, uri: str):
        self._members = gzip.GzipFile(fileobj=compressed, mode="rb")
        self._uri = uri

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray | memoryview) -> int:
        try:
            return self._members.readinto1(memoryview(buffer)[:_INFLATE_BYTES])
        except EOFError:
            return 0
        except (gzip.BadGzipFile, zlib.error) as error:
            raise OSError(f"{self._uri} is damaged: {error}") from error


@contextmanager
def open_file(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if its name ends in ``.gz``.

    A truncated gzip file reaches EOF early, like an uncompressed one. Any other corruption raises an ``OSError`` that
    names the file, since the decompressed data cannot be trusted.
    """
    file_system, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as stream:
        yield (
            io.BufferedReader(_TolerantGzipReader(stream, uri), _BUFFER_BYTES)
            if path.endswith(".gz")
            else stream
        )


def read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes or until EOF, in chunks so that a corrupt declared size cannot force a huge allocation."""
    chunks = []
    while size and (chunk := stream.read(min(size, _BUFFER_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never publish partial output."""
    file_system, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    file_system.create_dir(parent_dir)
    temp_path = posixpath.join(parent_dir, f"_{uuid.uuid4().hex}.open")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
