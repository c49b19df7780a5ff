"""Repeated stratified k-fold splits. Each fold's training and held-out rows are exposed as fits over shared blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftwise import runtime
from shiftwise.errors import FitError
from shiftwise.operators.blocks import Block, Blocks, RowFunction
from shiftwise.operators.ranks import with_row_number

# Approximate maximum number of feature values per partition.
SHARD_CELLS = 1 << 24
# Maximum number of feature values per core across folds fitted concurrently, since each fold caches its own tree
# bins and reduced features.
CELLS_PER_CORE = 1 << 26


@dataclass(frozen=True)
class FoldConfig:
    """``n_repeats`` independent splits into ``n_folds`` folds. Fold f of repeat r has fit ID ``r * n_folds + f``."""

    n_folds: int = 5
    n_repeats: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_folds < 2 or self.n_repeats < 1:
            raise ValueError("Validation needs at least two folds and one repeat")

    @property
    def n_fits(self) -> int:
        return self.n_folds * self.n_repeats

    def of_fit(self, fit_col: str) -> dict[str, Column]:
        """Derive the ``repeat_no`` and ``fold`` columns from a fit ID column."""
        return {
            "repeat_no": F.expr(f"int({fit_col} div {self.n_folds})"),
            "fold": F.expr(f"int({fit_col} % {self.n_folds})"),
        }


@dataclass(frozen=True)
class FoldBatch:
    """The training and held-out rows for a batch of folds."""

    train: Blocks
    held_out: Blocks


def assign_folds(rows: DataFrame, folding: FoldConfig = FoldConfig()) -> DataFrame:
    """For each repeat, order each class by a hash of ``sample_id`` and assign its rows to folds round-robin."""
    repeat_col = F.explode(F.sequence(F.lit(0), F.lit(folding.n_repeats - 1))).alias(
        "repeat_no"
    )
    sort_key = F.md5(F.concat_ws(":", F.lit(folding.seed), "repeat_no", "sample_id"))
    hashed_df = rows.select(repeat_col, "sample_id", "label").withColumn(
        "draw", sort_key
    )
    fold_col = (F.col("position") % folding.n_folds).cast("int").alias("fold")
    return with_row_number(hashed_df, ["repeat_no", "label"], ["draw"]).select(
        "repeat_no", "sample_id", "label", fold_col
    )


@contextmanager
def fold_batches(
    rows: DataFrame, folding: FoldConfig, prepare: RowFunction, one_batch: bool = False
) -> Iterator[list[FoldBatch]]:
    """Apply the stateless ``prepare`` to labelled ``rows``, cache them once, and yield batches of fold views.

    The rows are repartitioned into at least one partition per core. Each fold is a mask applied to these partitions
    at scan time. Use ``one_batch`` for workloads that only aggregate over the folds and cache no per-fold rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    labels_df = runtime.checkpoint(
        rows.select("sample_id", "label", F.size("features").alias("width"))
    )
    n_rows, width = labels_df.agg(F.count("*"), F.max("width")).first()
    if not n_rows:
        raise FitError("There are no usable rows to validate on")
    n_partitions = max(cores, math.ceil(n_rows * width / SHARD_CELLS))

    fold_exprs = [
        F.max(F.when(F.col("repeat_no") == repeat, F.col("fold")))
        for repeat in range(folding.n_repeats)
    ]
    folds = assign_folds(
        runtime.ensure_parallelism(labels_df, "sample_id"), folding
    ).groupBy("sample_id")
    folds = folds.agg(F.array(fold_exprs).alias("folds"))
    joined_df = rows.select("sample_id", "label", "features").join(
        folds.hint("shuffle_hash"), "sample_id"
    )
    partitioned_df = joined_df.repartition(
        n_partitions, "sample_id"
    ).sortWithinPartitions("sample_id")
    if n_partitions <= cores:
        partitioned_df = runtime.checkpoint(partitioned_df)

    batch_size = (
        folding.n_fits
        if one_batch
        else max(1, cores * CELLS_PER_CORE // (n_rows * width))
    )
    batches = [
        range(start, min(start + batch_size, folding.n_fits))
        for start in range(0, folding.n_fits, batch_size)
    ]
    with Blocks.from_rows(partitioned_df, ["sample_id"]).map_features(
        prepare
    ).cached() as cached:

        def build_view(fits: Sequence[int], held_out: bool) -> Blocks:
            passthrough_schema = StructType(
                [field for field in cached.carried if field.name != "folds"]
            )
            fold_blocks = cached.flat_map(
                partial(_iter_fold_blocks, fits, folding.n_folds, held_out)
            )
            return replace(fold_blocks, carried=passthrough_schema, fits=tuple(fits))

        yield [
            FoldBatch(build_view(fits, held_out=False), build_view(fits, held_out=True))
            for fits in batches
        ]


def _iter_fold_blocks(
    fits: Sequence[int], n_folds: int, held_out: bool, block: Block
) -> Iterator[Block]:
    folds = block.rows.column("folds").flatten().to_numpy().reshape(len(block), -1)
    rows = block.rows.drop_columns(["folds"])
    for fit_id in fits:
        repeat, fold = divmod(fit_id, n_folds)
        yield Block(fit_id, rows, block.x).where((folds[:, repeat] == fold) == held_out)
