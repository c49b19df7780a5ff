"""Text column expressions and the composite key that identifies documents in corpus-wide operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_COLUMNS = ["doc_key", "text_key"]

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def words(text: Column) -> Column:
    """Split ``text`` into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def key_columns(docs: DataFrame) -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions for ``docs``. Keys are non-null and sort by ``doc_id``, null ids last.

    Rows with the same id but different text get different keys. Rows that match on both are duplicates of one document.
    """
    doc_key = F.coalesce(docs["doc_id"].cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), F.hash(docs["text"]).alias("text_key")]


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(docs), F.struct("*").alias("row"))


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` by ``keys`` so that the result can be joined back to skewed data.

    Adaptive query execution splits a skewed partition only if both sides of a join read directly from a shuffle. The
    keys are therefore returned as new expressions, which prevents Spark from running the join in the aggregation stage.
    """
    return (
        df.groupBy(*keys)
        .agg(*aggregates)
        .withColumns({key: F.greatest(key, key) for key in keys})
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 text size in bytes, plus a fixed per-row overhead so that empty texts also count."""
    return (
        docs.agg(F.sum(F.octet_length(text_or_empty()).cast("long") + 16)).first()[0]
        or 0
    )
