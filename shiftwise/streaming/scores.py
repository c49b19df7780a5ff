"""Daily score statistics per run, computed from a stream with late and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftwise import storage
from shiftwise.functions.columns import is_probability
from shiftwise.operators.metrics import DEFAULT_THRESHOLD, summarize_predictions
from shiftwise.sources.versions import KeyedTable
from shiftwise.streaming import arrivals
from shiftwise.streaming.arrivals import TriggerConfig

_MICROS_PER_DAY = 86_400_000_000
_DAILY_SCHEMA = (
    "run_id bigint, score_day date, n_rows bigint, mean_probability double, std_probability double, "
    "n_positive bigint, n_negative bigint"
)


def track_daily_scores(
    spark: SparkSession,
    path: str,
    out_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Deduplicate score events and upsert one row of statistics per run and UTC day.

    By default, late events are never dropped, so the on-disk state store retains every ``score_id``.
    A ``watermark_delay`` such as ``"14 days"`` bounds the state and drops events older than the watermark.
    """
    events_df = arrivals.read_stream(spark, path, arrivals.SCORE_SCHEMA, trigger)
    events_df = events_df.where(
        F.col("scored_at").isNotNull() & is_probability(F.col("probability"))
    )
    if watermark_delay is not None:
        events_df = events_df.withWatermark("scored_at", watermark_delay)
    deduped_df = events_df.dropDuplicates(["score_id", "scored_at"])
    deduped_df = deduped_df.withColumn(
        "prediction", (F.col("probability") > DEFAULT_THRESHOLD).cast("int")
    )
    # Windows are aligned to the epoch, so they are UTC days regardless of the session time zone.
    daily_df = summarize_predictions(
        deduped_df, ["run_id", F.window("scored_at", "1 day")]
    )
    score_day = F.date_from_unix_date(
        (F.unix_micros("window.start") / _MICROS_PER_DAY).cast("int")
    )
    table = _get_daily_table(spark, out_dir)
    updates_df = daily_df.withColumn("score_day", score_day)
    return arrivals.start(
        updates_df,
        lambda batch_df, _: table.merge(batch_df),
        out_dir,
        trigger,
        "update",
    )


def read_daily_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the daily statistics written by ``track_daily_scores``."""
    return _get_daily_table(spark, out_dir).read()


def _get_daily_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the daily statistics table. Counts only increase, so the row with the highest count is the latest."""
    return KeyedTable(
        spark,
        storage.join_path(out_dir, "daily"),
        _DAILY_SCHEMA,
        ["run_id", "score_day"],
        ["n_rows"],
    )
