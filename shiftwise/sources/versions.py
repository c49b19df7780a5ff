"""Versioned Parquet directories that provide atomic writes on any file system.

A version is committed once its marker file exists. An interrupted write leaves no marker and is ignored.
Versions are immutable, so readers can safely run concurrently with a single writer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftwise import storage

_COMMIT_MARKER = ".done"


def committed_versions(spark: SparkSession, base_dir: str) -> list[str]:
    """Return the paths of the committed versions, oldest first."""
    markers = [
        name
        for name in storage.list_names(spark, base_dir)
        if name.endswith(_COMMIT_MARKER)
    ]
    return [
        storage.join_path(base_dir, name.removesuffix(_COMMIT_MARKER))
        for name in markers
    ]


def commit_version(
    spark: SparkSession,
    base_dir: str,
    version_type: str,
    write_fn: Callable[[str], None],
) -> str:
    """Write a new version directory with ``write_fn``, then add its commit marker. Returns its path."""
    prefixes = [name.partition("-")[0] for name in storage.list_names(spark, base_dir)]
    next_version = (
        max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=0) + 1
    )
    path = storage.join_path(base_dir, f"{next_version:08d}-{version_type}")
    write_fn(path)
    storage.write_text(spark, path + _COMMIT_MARKER, "")
    return path


class KeyedTable:
    """A versioned table with one current row per key: the first by ``order`` descending, nulls last.

    A merge writes only the deduplicated updates as a delta, and reads deduplicate across versions. Merges
    are idempotent and order-independent. Every ``compact_after`` merges, the current rows are
    compacted into a snapshot to limit the number of versions a read must scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str],
        compact_after: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.order = order
        self.compact_after = compact_after
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current row for each key. The result is empty before the first merge."""
        return self._winners(self._stored(self._live_versions()))

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``: insert new keys and update those whose incoming row is greater by ``order``."""
        df = updates_df.select(*self.schema.names)
        versions = self._live_versions()
        version_type = "delta"
        if len(versions) >= self.compact_after:
            df = self._stored(versions).union(df)
            version_type = "snapshot"
        commit_version(
            self.spark, self.folder, version_type, self._winners(df).write.parquet
        )

    def _live_versions(self) -> list[str]:
        versions = committed_versions(self.spark, self.folder)
        return versions[
            max(
                (i for i, path in enumerate(versions) if path.endswith("-snapshot")),
                default=0,
            ) :
        ]

    def _stored(self, versions: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*versions)

    def _winners(self, df: DataFrame) -> DataFrame:
        # Spark keeps only each partition's first row per key before the shuffle, which limits the cost of key skew.
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*map(F.desc_nulls_last, self.order))
        )
        return df.withColumn("_place", row_number).where("_place = 1").drop("_place")
