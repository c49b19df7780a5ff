"""Parse CSV files with varying schemas from a DataFrame of lines: ``file_id``, ``line_no``, ``line_text``.

A file's header is its first non-blank line. A line is malformed if quotes do not enclose an entire
cell, or if it has more cells than the header. Multiline records are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.functions import csv_text
from shiftwise.functions.columns import all_finite, constant, evaluate_once, is_binary
from shiftwise.operators.groups import with_group_aggregates
from shiftwise.sources import sinks

# Target column names, in priority order, and ID column names. Both are excluded from the features.
TARGET_NAMES = ("label", "y")
ID_NAMES = ("id", "ID")

# Headers are attached to large files in chunks of this many lines to avoid skew on file_id.
LINES_PER_CHUNK = 1 << 14


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its column ``names``."""
    non_blank_line = F.when(~csv_text.is_blank(F.col("line_text")), _numbered_line())
    headers_df = lines.groupBy("file_id").agg(F.min(non_blank_line).alias("header"))
    return headers_df.select(
        "file_id",
        evaluate_once(csv_text.header_names(F.col("header.line_text"))).alias("names"),
    )


def parse_data_lines(
    lines: DataFrame, header_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return each data line with its file's column ``names`` and its ``cells`` (null if the line is malformed).

    ``header_exprs`` adds columns that depend only on the header, which avoids evaluating them per line.
    """

    def parse_header(chunks_df: DataFrame) -> DataFrame:
        with_names_df = chunks_df.withColumn(
            "names", evaluate_once(csv_text.header_names(F.col("header.line_text")))
        )
        return with_names_df.withColumns(
            {"header": F.col("header.line_no"), **(header_exprs or {})}
        )

    non_blank_df = runtime.ensure_parallelism(
        lines.where(~csv_text.is_blank(F.col("line_text"))), "file_id", "line_no"
    )
    chunk_id = F.floor(F.col("line_no") / LINES_PER_CHUNK)
    with_header_df = with_group_aggregates(
        non_blank_df,
        ["file_id"],
        chunk_id,
        {"header": (F.min, _numbered_line())},
        parse_header,
    )
    data_df = with_header_df.where("line_no > header").drop("header")
    data_df = data_df.withColumn(
        "cells", evaluate_once(csv_text.split_cells(F.col("line_text")))
    )
    return data_df.withColumn(
        "cells", F.when(F.array_size("cells") <= F.array_size("names"), F.col("cells"))
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that ``parse_data_lines`` could not parse."""
    return parsed_df.where(F.col("cells").isNull()).select(
        "file_id", "line_no", "line_text"
    )


def typed_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode each well-formed ``parse_data_lines`` row by header column, with the cell's text and numeric value."""
    exploded_columns = F.posexplode("names").alias("column_no", "column_name")
    cells_df = parsed_df.where(F.col("cells").isNotNull()).select(
        "file_id", "line_no", "cells", exploded_columns
    )
    return with_parsed_values(cells_df, F.get("cells", "column_no")).drop("cells")


def with_parsed_values(cells_df: DataFrame, cell: Column) -> DataFrame:
    """Add ``cell_text`` (null if the cell is missing) and ``cell_value`` (null if it is not numeric)."""
    return cells_df.withColumns(
        {"cell_text": csv_text.present(cell), "cell_value": csv_text.as_number(cell)}
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Return the row count, missing count and narrowest compatible data type for each file and column."""
    inferred_df = column_types(
        typed_cells(parse_data_lines(lines)), ["file_id", "column_no"]
    )
    declared_df = parse_headers(lines).select(
        "file_id", F.posexplode("names").alias("column_no", "column_name")
    )
    empty_defaults = {"n_rows": 0, "n_missing": 0, "data_type": "string"}
    return declared_df.join(inferred_df, ["file_id", "column_no"], "left").fillna(
        empty_defaults
    )


def check_headers(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compare each file's header with ``features``, ignoring target and ID columns."""
    expected = _text_array(features)
    actual = F.col("kept")
    header_features = F.filter(
        "names", lambda name: ~name.isin(*TARGET_NAMES, *ID_NAMES)
    )
    missing = F.array_except(expected, actual)
    extra = F.filter(
        actual,
        lambda name, i: ~F.array_contains(expected, name)
        | (F.array_position(actual, name) <= i),
    )
    return (
        parse_headers(lines)
        .withColumn("kept", evaluate_once(header_features))
        .select(
            "file_id",
            F.size(actual).alias("n_columns"),
            (F.size(actual) == len(features)).alias("width_ok"),
            F.array_join(missing, ",").alias("missing_features"),
            F.array_join(extra, ",").alias("extra_columns"),
            (actual == expected).alias("in_order"),
            (F.size(missing) == 0).alias("usable"),
        )
    )


def parse_feature_lines(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse each data line's ``features``, matched by name, and ``target``. Non-numeric cells become null.

    ``complete_header`` indicates whether the file has all features, and ``target_name`` is its target column.
    """
    target_candidates = [
        F.when(F.array_contains("names", name), name) for name in TARGET_NAMES
    ]
    parsed_df = parse_data_lines(
        lines,
        {
            "positions": F.transform(_text_array(features), _header_index),
            "complete_header": F.size(F.array_except(_text_array(features), "names"))
            == 0,
            "target_name": F.coalesce(*target_candidates),
            "target_position": _header_index(F.coalesce(*target_candidates)),
        },
    )

    def parse_number_at(position: Column) -> Column:
        return csv_text.as_number(F.get("cells", position))

    return parsed_df.select(
        *("file_id", "line_no", "line_text", "complete_header", "target_name"),
        F.col("cells").isNull().alias("malformed"),
        parse_number_at(F.col("target_position")).alias("target"),
        evaluate_once(F.transform("positions", parse_number_at)).alias("features"),
    )


def line_status(n_features: int, labelled: bool = False) -> Column:
    """Return the first validation error for a ``parse_feature_lines`` row, or ``ok``."""
    return (
        F.when(~F.col("complete_header"), "bad_header")
        .when(F.col("malformed"), "malformed")
        .when(F.lit(labelled) & ~is_binary(F.col("target")), "bad_label")
        .when(~all_finite(F.col("features"), n_features), "bad_feature")
        .otherwise("ok")
    )


def load_labelled(lines: DataFrame, features: Sequence[str], out_dir: str) -> DataFrame:
    """Validate the data lines of files with a target column and write them to ``training`` or ``quarantine``.

    Returns the rows of both tables with their ``status``. Only ``ok`` rows have a label and features.
    """
    df = parse_feature_lines(lines, features).where(F.col("target_name").isNotNull())
    df = df.withColumn("status", line_status(len(features), labelled=True)).persist()
    common_cols = ["file_id", "line_no", "target_name", "status"]
    try:
        valid_df = df.where("status = 'ok'").select(
            *common_cols, F.col("target").cast("int").alias("label"), "features"
        )
        valid_df = sinks.write_table(valid_df, out_dir, "training")
        invalid_df = sinks.write_table(
            df.where("status != 'ok'").select(*common_cols, "line_text"),
            out_dir,
            "quarantine",
        )
    finally:
        df.unpersist()
    return valid_df.unionByName(
        invalid_df.select(*common_cols), allowMissingColumns=True
    )


def column_types(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``with_parsed_values`` output by key into ``n_rows``, ``n_missing`` and the narrowest ``data_type``."""
    text = F.col("cell_text")
    data_type = (
        F.when(F.bool_and(csv_text.as_integer(text).isNotNull()), "bigint")
        .when(F.bool_and(text.isNull() | F.col("cell_value").isNotNull()), "double")
        .when(F.bool_and(csv_text.as_boolean(text).isNotNull()), "boolean")
        .otherwise("string")
    )
    return cells_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(text.isNull()).alias("n_missing"),
        data_type.alias("data_type"),
    )


def _numbered_line() -> Column:
    return F.struct("line_no", "line_text")


def _header_index(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if not found."""
    return (F.array_position("names", name) - 1).cast("int")


def _text_array(values: Sequence[str]) -> Column:
    return constant(values, "array<string>")
