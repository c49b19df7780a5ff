"""Streaming jobs that score samples, quarantine invalid ones and update alignment statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftwise import runtime, storage
from shiftwise.functions.arrays import signed_log1p
from shiftwise.functions.columns import all_finite
from shiftwise.operators.blocks import DEFAULT_FIT_ID, Blocks
from shiftwise.operators.feature_stats import with_fault_counts
from shiftwise.operators.summaries import Moments
from shiftwise.plans.model import Model
from shiftwise.sources.samples import Samples
from shiftwise.sources.versions import KeyedTable
from shiftwise.streaming import arrivals
from shiftwise.streaming.arrivals import TriggerConfig

_INITIAL_ARRIVAL_NO = -1
_MOMENTS_SCHEMA = (
    "feature_idx int, feature string, arrival_no bigint, "
    "count bigint, mean double, squares double, low double, high double"
)


def score_stream(
    spark: SparkSession,
    path: str,
    model_dir: str,
    out_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score valid samples and append the results to ``predictions``. Append invalid samples to ``quarantine``."""
    model = Model.load(spark, model_dir)
    is_valid = all_finite(F.col("features"), len(model.feature_names))

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        scored_df = model.transform(
            batch_df.where(is_valid).drop("measured_at"), ["sample_id"]
        )
        arrivals.append(scored_df, out_dir, "predictions", micro_batch_id)
        arrivals.append(
            batch_df.where(~is_valid), out_dir, "quarantine", micro_batch_id
        )

    return arrivals.start(
        arrivals.read_sample_stream(spark, path, model.feature_names, trigger),
        process_batch,
        out_dir,
        trigger,
    )


def guard_stream(
    spark: SparkSession,
    path: str,
    features: Sequence[str],
    out_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append samples with all-finite features to ``accepted``, others to ``quarantine``, and counts to ``deliveries``."""
    is_valid = F.col("n_nan") + F.col("n_inf") == 0

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        batch_df.persist()
        try:
            arrivals.append(
                batch_df.where(is_valid).drop("n_nan", "n_inf"),
                out_dir,
                "accepted",
                micro_batch_id,
            )
            arrivals.append(
                batch_df.where(~is_valid), out_dir, "quarantine", micro_batch_id
            )
            counts_df = batch_df.withColumns(
                {
                    "n_accepted": is_valid.cast("int"),
                    "n_rejected": (~is_valid).cast("int"),
                    "last_measured_at": F.col("measured_at"),
                }
            )
            arrivals.append(
                _aggregate_by_batch(counts_df), out_dir, "deliveries", micro_batch_id
            )
        finally:
            batch_df.unpersist()

    stream_df = with_fault_counts(
        arrivals.read_sample_stream(spark, path, features, trigger), len(features)
    )
    return arrivals.start(stream_df, process_batch, out_dir, trigger)


def read_batch_error_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the cumulative validation counts recorded by ``guard_stream`` for each ``batch_id``."""
    return _aggregate_by_batch(arrivals.read_appended(spark, out_dir, "deliveries"))


def track_alignment(
    train: Samples, path: str, out_dir: str, trigger: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Initialize log-scale moments from the training rows and update them per micro-batch, reading each row once."""
    spark = train.rows.sparkSession
    feature_names = train.feature_names
    table = _get_moments_table(spark, out_dir)

    def compute_log_moments(df: DataFrame) -> Moments:
        blocks = Blocks.from_rows(df.select("features"), ()).map_features(signed_log1p)
        moments_by_fit = blocks.aggregate(
            lambda block, _: Moments.of(block.x),
            nbytes=Moments.nbytes(len(feature_names)),
        )
        return moments_by_fit.get(DEFAULT_FIT_ID) or Moments.empty(len(feature_names))

    def upsert_moments(moments: Moments, micro_batch_id: int) -> None:
        columns = {
            "feature_idx": range(len(feature_names)),
            "feature": feature_names,
            **vars(moments),
        }
        columns |= {
            "arrival_no": [micro_batch_id] * len(feature_names),
            "count": [moments.count] * len(feature_names),
        }
        table.merge(runtime.create_small_dataframe(spark, columns, _MOMENTS_SCHEMA))

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        state = table.read().toArrow().sort_by("feature_idx")
        if state["arrival_no"][0].as_py() < micro_batch_id:
            arrays = (
                state[name].to_numpy() for name in ("mean", "squares", "low", "high")
            )
            upsert_moments(
                Moments(state["count"][0].as_py(), *arrays)
                + compute_log_moments(batch_df),
                micro_batch_id,
            )

    if not table.exists():
        upsert_moments(compute_log_moments(train.usable()), _INITIAL_ARRIVAL_NO)
    stream_df = arrivals.read_sample_stream(spark, path, feature_names, trigger).where(
        all_finite(F.col("features"), len(feature_names))
    )
    return arrivals.start(stream_df, process_batch, out_dir, trigger)


def read_alignment_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the current pooled statistics for each feature, as maintained by ``track_alignment``."""
    return (
        _get_moments_table(spark, out_dir)
        .read()
        .select(
            "feature",
            F.col("count").alias("n_rows"),
            (F.col("high") > F.col("low")).alias("kept"),
            F.when(F.col("count") > 0, F.col("mean")).alias("log_mean"),
            F.sqrt(F.try_divide("squares", "count")).alias("log_std"),
        )
    )


def _get_moments_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        storage.join_path(out_dir, "moments"),
        _MOMENTS_SCHEMA,
        ["feature_idx"],
        ["arrival_no"],
    )


def _aggregate_by_batch(counts_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_accepted", "n_rejected", "n_nan", "n_inf")
    ]
    return counts_df.groupBy("batch_id").agg(
        *sum_exprs, F.max("last_measured_at").alias("last_measured_at")
    )
