"""Column expressions for numeric values, feature arrays, labels and probabilities."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "<NA>"


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference the column ``name``, escaping any special characters."""
    return F.col(quote_identifier(name))


def double_array(names: Sequence[str]) -> Column:
    """Combine the named columns into one ``array<double>``."""
    return F.expr(
        "array("
        + ", ".join(f"double({quote_identifier(name)})" for name in names)
        + ")"
    )


def double_literals(values: Iterable[float]) -> Column:
    """Build a literal ``array<double>`` in a single JVM call, regardless of its length."""
    return F.expr(
        "array(" + ", ".join(f"double('{float(value)!r}')" for value in values) + ")"
    )


def constant(values: Sequence, data_type: str) -> Column:
    """Build a constant array of strings or finite numbers as a single expression, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Return the element of ``names`` at a zero-based ``index``."""
    return F.get(constant(names, "array<string>"), index)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, so that Catalyst does not inline it into every filter and lambda."""
    return F.explode(F.array(value))


def is_missing(value: Column) -> Column:
    """Return true for null and NaN."""
    return value.isNull() | F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return true unless null, NaN or infinite. Spark orders NaN above infinity, so one comparison covers both."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing non-finite values with null."""
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def all_finite(values: Column, expected_size: int) -> Column:
    """Check that an array has ``expected_size`` elements, all finite. Unlike ``forall``, this supports codegen."""
    # NaN is greater than infinity, and array_contains never returns false for an array that contains a null.
    finite = (F.array_max(values) < math.inf) & ~F.array_contains(
        values, F.lit(-math.inf).cast("float")
    )
    return F.coalesce((F.size(values) == expected_size) & finite, F.lit(False))


def count_missing(values: Column) -> Column:
    """Count the null or NaN elements of an array."""
    return F.size(F.filter(values, is_missing))


def count_infinite(values: Column) -> Column:
    """Count the infinite elements of an array."""
    return F.size(F.filter(values, lambda value: F.abs(value) == math.inf))


def signed_log1p(value: Column) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)``, which compresses long tails while preserving sign and order."""
    return F.signum(value) * F.log1p(F.abs(value))


def is_binary(label: Column) -> Column:
    """Return true for the labels 0 and 1, and false for anything else, including null."""
    return F.coalesce(label.isin(0, 1), F.lit(False))


def is_probability(value: Column) -> Column:
    """Check that a value is in [0, 1]; NaN returns false."""
    return value.between(0.0, 1.0)


def apply_threshold(probability: Column, threshold: float) -> Column:
    """Return 1 if the probability is at or above the threshold, and 0 if it is below."""
    return (probability >= threshold).cast("int")


def category_to_string(value: Column) -> Column:
    """Cast a class label or category to string, replacing null with ``MISSING_TEXT``."""
    return F.coalesce(value.cast("string"), F.lit(MISSING_TEXT))


def population_stddev(name: str) -> Column:
    """Aggregate with ``stddev_pop``, returning exactly 0 (no rounding error) when all values are equal."""
    return F.when(F.min(name) == F.max(name), 0.0).otherwise(F.stddev_pop(name))


def soft_vote(
    votes: Sequence[Column], weights: Sequence[float] | None = None
) -> Column:
    """Return the weighted mean of probabilities, or null if any vote is not a valid probability."""
    weights = [1.0] * len(votes) if weights is None else weights
    if len(weights) != len(votes) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("Give one non-negative weight per vote, not all zero")
    valid_votes = [F.when(is_probability(vote), vote) for vote in votes]
    mean = sum(vote * weight for vote, weight in zip(valid_votes, weights)) / sum(
        weights
    )
    min_vote = F.array_min(F.array(*votes))
    max_vote = F.array_max(F.array(*votes))
    return F.when(mean.isNotNull(), F.least(F.greatest(mean, min_vote), max_vote))
