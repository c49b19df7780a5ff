"""Session-level utilities: the shared directory, checkpoints, broadcasts, code distribution and concurrent jobs."""

from __future__ import annotations

import io
import pickle
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any, Self, TypeVar

import pyarrow as pa
from pyspark import SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftwise import storage

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MEMORY_THEN_DISK = StorageLevel.MEMORY_AND_DISK

# Fitted parameters are serialized in the task closure up to the first limit, and broadcast up to the second.
_TASK_STATE_BYTES = 256 << 10
MAX_BROADCAST_BYTES = 1 << 30

# Maximum size of an Arrow batch sent to a Python worker.
ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Minimum length of a wide array, and the Parquet reader batch size to use for it. Spark's default suits scalar columns.
_WIDE_ARRAY, _WIDE_BATCH_ROWS = 1024, 256
_PARQUET_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"

# Approximate number of feature values per Parquet row group, which also bounds the reader's batch size.
_ROW_GROUP_VALUES = 1 << 21

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)
_setup_lock = threading.RLock()
_applications_with_package: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="shiftwise-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return storage.join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_release(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and immediately clean up its upstream shuffle files."""
    checkpointed_df = checkpoint(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def checkpoint_to_parquet(frame: DataFrame, width: int) -> DataFrame:
    """Materialize rows of ``width`` features as Parquet, which is smaller than a checkpoint and allows column pruning.

    Inside a ``scratch`` block, the table is deleted when the block exits.
    """
    spark = frame.sparkSession
    if stack := _cleanup_stack.get():
        path = storage.join_path(
            stack.enter_context(storage.temporary_folder(spark, shared_folder(spark))),
            "rows",
        )
    else:
        path = new_folder(spark, "rows")
    options = {
        "compression": "zstd",
        "parquet.block.row.count.limit": max(1, _ROW_GROUP_VALUES // max(width, 1)),
    }
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch() -> Iterator[None]:
    """Clean up the temporary tables and broadcasts created in the block on exit. Checkpoint any results first."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def ensure_parallelism(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``frame`` by ``keys`` to the default parallelism if it has fewer partitions than that."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if partition_count(frame) >= parallelism
        else frame.repartition(parallelism, *keys)
    )


def partition_count(frame: DataFrame) -> int:
    """Return the number of partitions in ``frame``."""
    return frame.rdd.getNumPartitions()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for wide rows, unless already configured. A task holds several copies of each batch."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def limit_parquet_batch_size(spark: SparkSession, width: int) -> None:
    """Cap the Parquet reader batch size for wide arrays to limit heap usage per task, unless already configured."""
    if width >= _WIDE_ARRAY and spark.conf.get(_PARQUET_BATCH_SETTING, None) is None:
        spark.conf.set(_PARQUET_BATCH_SETTING, _WIDE_BATCH_ROWS)


def create_small_dataframe(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as one row per feature or per grid cell."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(columns), schema=to_arrow_schema(spark_schema)), spark_schema
    )


class SharedParams:
    """A size-limited, read-only mapping of fitted parameters. Each task deserializes only the entries it uses.

    When used as a context manager or inside ``scratch``, it destroys its broadcast on exit. Otherwise Spark
    cleans up the broadcast once no plan references it.
    """

    def __init__(self, sc: SparkContext, entries: Mapping[Hashable, Any]):
        pickled = {
            key: pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
            for key, value in entries.items()
        }
        size_bytes = sum(map(len, pickled.values()))
        if size_bytes > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"{size_bytes:,} bytes of parameters are too many to broadcast; use fewer features or folds"
            )
        self.keys = tuple(entries)
        self._unpacked = dict(entries)
        self._broadcast = (
            sc.broadcast(pickled) if size_bytes > _TASK_STATE_BYTES else None
        )
        self._pickled = None if self._broadcast else pickled
        if stack := _cleanup_stack.get():
            stack.push(self)

    def __getstate__(self) -> dict:
        return vars(self) | {"_unpacked": {}}

    def __getitem__(self, key: Hashable) -> Any:
        if key not in self._unpacked:
            self._unpacked[key] = pickle.loads(
                (self._broadcast.value if self._broadcast else self._pickled)[key]
            )
        return self._unpacked[key]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._broadcast:
            self._broadcast.destroy()
            self._broadcast = None


def run_concurrently(spark: SparkSession, calls: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent sequences of Spark jobs in separate threads to reduce executor idle time."""
    if len(calls) <= 1:
        return [call() for call in calls]
    with ThreadPoolExecutor(len(calls)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(call))
            for call in calls
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the application's Python workers."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _applications_with_package:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            archive_path = storage.join_path(
                new_folder(spark, "code"), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
            )
            storage.write_bytes(spark, archive_path, _zip_package(package_dir))
            sc.addPyFile(archive_path)
        _applications_with_package.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
