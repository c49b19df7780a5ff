"""Per-group aggregates and class weights for data with high-cardinality, heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise import runtime


def hashed_salt(df: DataFrame, *columns: str) -> Column:
    """Hash ``columns`` into as many salt values as there are shuffle partitions, to spread a hot key across them."""
    return F.pmod(
        F.xxhash64(*columns), F.lit(runtime.shuffle_partitions(df.sparkSession))
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt: Column,
    aggregations: Mapping[str, tuple[Callable, Column]],
    transform_totals: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add each group's aggregates to all of its rows, using salting to avoid sending a hot key to one task.

    ``aggregations`` maps each output name to a function (``F.sum``, ``F.min`` or ``F.max``) and a column. Rows are
    pre-aggregated by key and ``salt``, a window combines the few partial aggregates, and the totals are joined
    back on key and salt. ``transform_totals`` may add columns to or filter the totals before that join.
    """
    salted_df = df.withColumn("_salt", salt)
    partials_df = salted_df.groupBy(*keys, "_salt").agg(
        *[agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items()]
    )
    totals_df = partials_df.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(*keys))
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(
        transform_totals(totals_df) if transform_totals else totals_df, [*keys, "_salt"]
    ).drop("_salt")


def with_balanced_weights(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add a ``weight`` column that balances the classes within each group and averages 1 per group."""
    count_aggs = {"_rows": (F.sum, F.lit(1)), "_positives": (F.sum, F.col("label"))}
    n_rows = F.col("_rows")
    positives = F.col("_positives")
    class_size = F.when(F.col("label") == 1, positives).otherwise(n_rows - positives)
    weight = F.when(class_size == n_rows, 1.0).otherwise(n_rows / (2 * class_size))
    with_counts_df = with_group_aggregates(
        df, keys, hashed_salt(df, id_col), count_aggs
    )
    return with_counts_df.select(*df.columns, weight.alias("weight"))
