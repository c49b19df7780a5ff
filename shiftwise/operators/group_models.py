"""Fit one small logistic model per group, for any number of groups and any degree of skew.

The models are stored in a DataFrame. Each Newton step joins it to the rows, sums the loss, gradient and Hessian by
group with built-in aggregates, and updates every unconverged model. No task has to hold a whole group in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.errors import ConvergenceError
from shiftwise.functions.columns import quoted_col, population_stddev
from shiftwise.operators.committees import META_LEARNER_OBJECTIVE
from shiftwise.operators.newton import MAX_SCANS, Objective, NewtonSolver
from shiftwise.operators.summaries import Gram

# Use a broadcast join for up to this many unconverged models, and a shuffle join above that.
MAX_BROADCAST_MODELS = 200_000

_STATE_COLUMNS = ("point", "last_point", "last_value", "converged")


def calibrate_groups(rows: DataFrame, keys: Sequence[str], margin: str) -> DataFrame:
    """Fit each group's ``slope`` and ``intercept`` for the probability ``1 / (1 + exp(slope * margin + intercept))``.

    Targets are smoothed away from 0 and 1 (Platt, 1999). Margins are standardized so that convergence does not depend
    on their scale, or zeroed if they are uninformative (constant margins or a single class).
    """
    rows = rows.select(
        *keys, "label", quoted_col(margin).cast("double").alias("margin")
    )
    negatives, positives, centre, scale = map(
        F.col, ("n_negative", "n_positive", "centre", "scale")
    )
    inverse_stddev = F.when(
        F.min("label") < F.max("label"),
        F.try_divide(F.lit(1), population_stddev("margin")),
    )
    groups_df = _count_classes(
        rows,
        keys,
        F.avg("margin").alias("centre"),
        F.zeroifnull(inverse_stddev).alias("scale"),
    )
    groups_df = groups_df.withColumn(
        "point", F.array(F.lit(0.0), F.log((positives + 1) / (negatives + 1)))
    )
    target = F.when(F.col("label") == 1, (positives + 1) / (positives + 2)).otherwise(
        1 / (negatives + 2)
    )
    fitted_df = _fit_group_models(
        rows,
        groups_df,
        keys,
        Objective(),
        [(F.col("margin") - centre) * scale],
        target,
        F.lit(1.0),
    )
    slope = F.col("point")[0] * scale
    intercept = slope * centre - F.col("point")[1]
    return fitted_df.select(
        *keys,
        positives,
        negatives,
        (0.0 - slope).alias("slope"),
        intercept.alias("intercept"),
    )


def fit_group_meta_learners(
    rows: DataFrame, keys: Sequence[str], prediction_cols: Sequence[str]
) -> DataFrame:
    """Fit the stacking ``weights`` and ``intercept`` over ``prediction_cols`` for each group that has both classes."""
    negatives, positives, params = map(F.col, ("n_negative", "n_positive", "point"))
    groups_df = _count_classes(rows, keys).where((negatives > 0) & (positives > 0))
    groups_df = groups_df.withColumn(
        "point", F.array_repeat(F.lit(0.0), len(prediction_cols) + 1)
    )
    weight = (negatives + positives) / (
        2 * F.when(F.col("label") == 1, positives).otherwise(negatives)
    )
    features = [quoted_col(name) for name in prediction_cols]
    fitted_df = _fit_group_models(
        rows.select(*keys, "label", *features),
        groups_df,
        keys,
        META_LEARNER_OBJECTIVE,
        features,
        F.col("label"),
        weight,
    )
    coefficients = F.slice(params, 1, len(prediction_cols)).alias("weights"), params[
        len(prediction_cols)
    ].alias("intercept")
    return fitted_df.select(*keys, negatives, positives, *coefficients)


def _count_classes(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    count_aggs = (
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(("n_negative", "n_positive"))
    )
    return rows.groupBy(*keys).agg(*count_aggs, *extra_aggs)


def _fit_group_models(
    rows: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    objective: Objective,
    features: Sequence[Column],
    target: Column,
    weight: Column,
) -> DataFrame:
    """Optimize each group's ``point`` (the weights followed by the intercept). Groups with null keys are dropped."""
    runtime.ship_package(rows.sparkSession)
    initial_state = {
        "last_point": F.col("point"),
        "last_value": F.lit(np.inf),
        "converged": F.lit(False),
    }
    models_df = runtime.checkpoint(groups_df.withColumns(initial_state))
    converged_dfs = []
    schema = models_df.schema.toNullable()
    sums = _newton_sums([*features, F.lit(1.0)], target, weight)
    for _ in range(MAX_SCANS):
        converged_dfs.append(models_df.where("converged"))
        active_df = models_df.where("not converged")
        if not (n_active := active_df.count()):
            return reduce(DataFrame.union, converged_dfs)
        active_df = (
            F.broadcast(active_df) if n_active <= MAX_BROADCAST_MODELS else active_df
        )
        totals_df = (
            rows.join(active_df, list(keys))
            .groupBy(*keys)
            .agg(sums)
            .join(active_df, list(keys))
        )
        models_df = runtime.checkpoint(
            totals_df.mapInArrow(partial(_apply_newton_step, objective), schema)
        )
    raise ConvergenceError(
        f"Some groups' models had not converged after {MAX_SCANS} scans"
    )


def _newton_sums(x: Sequence[Column], target: Column, weight: Column) -> Column:
    """Build the ``sums`` aggregate: the log-loss, its gradient, and the upper triangle of its Hessian."""
    margin = sum(F.col("point")[i] * value for i, value in enumerate(x))
    probability = 1 / (1 + F.exp(-margin))
    loss = (
        F.greatest(margin, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(margin)))
        - target * margin
    )
    gradient = [(probability - target) * value for value in x]
    hessian = [
        probability * (1 - probability) * x[i] * x[j]
        for i, j in zip(*np.triu_indices(len(x)))
    ]
    return F.array(
        [F.sum(weight * term) for term in (loss, *gradient, *hessian)]
    ).alias("sums")


def _apply_newton_step(
    objective: Objective, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def update_model(model: dict) -> dict:
        params, (loss, *sums) = np.array(model["point"]), model["sums"]
        hessian = np.zeros((len(params), len(params)))
        upper_idx = np.triu_indices(len(params))
        hessian[upper_idx] = hessian.T[upper_idx] = sums[len(params) :]
        solver = NewtonSolver(
            objective,
            None,
            0,
            params,
            None,
            np.array(model["last_point"]),
            model["last_value"],
        )
        solver = solver.advance(
            (loss, np.array(sums[: len(params)]), Gram.of_dense(hessian))
        )
        return model | {name: getattr(solver, name) for name in _STATE_COLUMNS}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(update_model, batch.to_pylist())),
            batch.drop_columns("sums").schema,
        )
