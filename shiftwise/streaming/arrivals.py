"""Read a table as a stream and process micro-batches without losing or duplicating rows on restart."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructField, StructType

from shiftwise import storage
from shiftwise.functions.columns import double_array, evaluate_once
from shiftwise.sources import sinks

SCORE_SCHEMA = "score_id bigint, run_id bigint, probability double, scored_at timestamp"
_SAMPLE_FIELDS = "sample_id bigint, batch_id bigint, measured_at timestamp"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped; without one, it processes the
    available data and terminates. ``max_files`` limits the number of files per micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None


def read_stream(
    spark: SparkSession, path: str, schema: StructType | str, trigger: TriggerConfig
) -> DataFrame:
    """Read a Parquet file or directory as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if trigger.max_files is not None:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files)
    # The file source accepts a single file only when given as a glob pattern.
    path = storage.require_exists(spark, path).rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_sample_stream(
    spark: SparkSession, path: str, features: Sequence[str], trigger: TriggerConfig
) -> DataFrame:
    """Stream samples, matching feature columns by name and packing them into an array in ``features`` order."""
    base_schema = StructType.fromDDL(_SAMPLE_FIELDS)
    schema = StructType(
        [*base_schema, *(StructField(name, DoubleType()) for name in features)]
    )
    feature_array = evaluate_once(double_array(features)).alias("features")
    return read_stream(spark, path, schema, trigger).select(
        *base_schema.names, feature_array
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    trigger: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, micro_batch_id)`` and checkpoints under ``out_dir``.

    After a restart, the last micro-batch may be replayed with the same ID, so ``process_batch`` must
    be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", storage.join_path(out_dir, "progress")
    )
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.foreachBatch(process_batch).trigger(**trigger_options).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def append(
    batch_df: DataFrame, out_dir: str, table_name: str, micro_batch_id: int
) -> DataFrame:
    """Write a micro-batch to its own table partition, which is overwritten if the micro-batch is replayed."""
    return sinks.write_table(
        batch_df, storage.join_path(out_dir, table_name), f"arrival_no={micro_batch_id}"
    )


def read_appended(spark: SparkSession, out_dir: str, table_name: str) -> DataFrame:
    """Read all rows written to a table by ``append``."""
    return spark.read.parquet(storage.join_path(out_dir, table_name)).drop("arrival_no")
