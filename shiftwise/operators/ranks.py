"""Exact ranks, prefix sums and order statistics, computed without forcing a whole group into one partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.operators.blocks import Block

LOWEST = int(np.iinfo(np.int64).min)
HIGHEST = int(np.iinfo(np.int64).max)

_N_PROBES = 1024


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``sum_exprs``, per group and ordered by ``order_cols``.

    ``group_cols`` must not be null and ``order_cols`` must be unique within a group. Range partitioning splits
    skewed groups across partitions. A window sum runs within each partition and is offset by the group's
    total from earlier partitions. Only the first group in a partition can have such an offset, so the
    broadcast holds at most one row per partition.
    """
    repartitioned_df = df.withColumns(dict(sum_exprs)).repartitionByRange(
        *group_cols, *order_cols
    )
    checkpointed_df = runtime.checkpoint(
        repartitioned_df.withColumn("_slice", F.spark_partition_id())
    )

    def preceding_window(partition_by: Sequence[str], order_by: Sequence[str]):
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    partition_totals_df = checkpointed_df.groupBy(*group_cols, "_slice").agg(
        *[F.sum(name).alias(name) for name in sum_exprs]
    )
    offsets_df = partition_totals_df.select(
        *group_cols,
        "_slice",
        *[
            F.sum(name).over(preceding_window(group_cols, ["_slice"])).alias(f"_{name}")
            for name in sum_exprs
        ],
    ).dropna()
    local_window = preceding_window([*group_cols, "_slice"], order_cols)
    prefix_sums = [
        (F.zeroifnull(F.sum(name).over(local_window)) + F.zeroifnull(f"_{name}")).alias(
            name
        )
        for name in sum_exprs
    ]
    return checkpointed_df.join(
        F.broadcast(offsets_df), [*group_cols, "_slice"], "left"
    ).select(*df.columns, *prefix_sums)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by ``order_cols``."""
    return with_prefix_sums(df, group_cols, order_cols, {output_col: F.lit(1)})


@dataclass(frozen=True)
class _ProbeCounts:
    """The count of values less than or equal to each probe, and the nearest value on either side of it."""

    at_most: np.ndarray
    below: np.ndarray
    above: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, probes: np.ndarray) -> _ProbeCounts:
        sorted_values = np.sort(values)
        counts = np.searchsorted(sorted_values, probes, side="right")
        padded = np.concatenate([[LOWEST], sorted_values, [HIGHEST]])
        return cls(counts, padded[counts], padded[counts + 1])

    def __add__(self, other: _ProbeCounts) -> _ProbeCounts:
        below = np.maximum(self.below, other.below)
        above = np.minimum(self.above, other.above)
        return _ProbeCounts(self.at_most + other.at_most, below, above)

    def narrowed(self, rank: int, low: int, high: int) -> tuple[int, int]:
        if low == high:
            return low, high
        probe_idx = np.searchsorted(self.at_most, rank, side="right")
        return max(low, int(self.above[probe_idx - 1])) if probe_idx else low, int(
            self.below[probe_idx]
        )


@dataclass(frozen=True)
class OrderStatistics:
    """Iteratively selects the 64-bit integers at the given zero-based ranks of ``values``, without a global sort.

    Each scan computes cumulative counts at about a thousand probe values, narrowing the interval that contains
    each rank until a single value remains.
    """

    values: Callable[[Block], np.ndarray]
    ranks: tuple[int, ...]
    brackets: tuple[tuple[int, int], ...]
    nbytes = 3 * 8 * _N_PROBES

    @classmethod
    def at(
        cls, ranks: Sequence[int], get_values: Callable[[Block], np.ndarray]
    ) -> OrderStatistics:
        return cls(get_values, tuple(ranks), ((LOWEST, HIGHEST),) * len(ranks))

    @property
    def done(self) -> bool:
        return all(low == high for low, high in self.brackets)

    @property
    def result(self) -> list[int]:
        return [low for low, _ in self.brackets]

    def measure(self, block: Block) -> _ProbeCounts:
        active_brackets = {(low, high) for low, high in self.brackets if low < high}
        probes = []
        for low, high in active_brackets:
            stride = (high - low) // max(2, _N_PROBES // len(active_brackets)) + 1
            # Offsets can overflow int64, so compute them as uint64; adding low wraps them back into range.
            offsets = np.arange(
                (high - low) // stride + 1, dtype=np.uint64
            ) * np.uint64(stride)
            probes += [offsets.view(np.int64) + low, [high]]
        return _ProbeCounts.of(self.values(block), np.unique(np.concatenate(probes)))

    def advance(self, counts: _ProbeCounts) -> OrderStatistics:
        brackets = tuple(
            counts.narrowed(rank, *bracket)
            for rank, bracket in zip(self.ranks, self.brackets)
        )
        return replace(self, brackets=brackets)
