"""Exploratory analysis jobs: table profiling and a two-dimensional PCA view of the classes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shiftwise import runtime, storage
from shiftwise.errors import SchemaError
from shiftwise.operators import profile
from shiftwise.operators.alignment import fit_scaler
from shiftwise.operators.blocks import Blocks
from shiftwise.operators.profile import ROW_ID, Table
from shiftwise.operators.projection import fit_pca
from shiftwise.sources import sinks
from shiftwise.sources.csv_table import CsvTable
from shiftwise.sources.samples import with_stripped_names

log = logging.getLogger(__name__)

MISSINGNESS_COLUMNS = 50
# Maximum number of target values in the text summary; the target table contains all of them.
_MAX_LISTED_TARGETS = 100
_FEATURE_SCHEMA = "column_no int, median double, loading1 double, loading2 double"


@dataclass(frozen=True)
class PcaView:
    """Row coordinates on the first two principal components, each feature's ``median`` and loadings, and a summary."""

    points: DataFrame
    features: DataFrame
    ratios: tuple[float, float]
    summary: dict


def read_input(spark: SparkSession, path: str, sample_size: int = 0) -> Table:
    """Read a CSV or Parquet table, sampling exactly ``sample_size`` rows if it is positive."""
    if str(path).rstrip("/").endswith(".csv"):
        table = CsvTable.read(spark, path).typed()
    else:
        df = with_stripped_names(
            spark.read.parquet(storage.require_exists(spark, path))
        )
        if ROW_ID not in df.columns:
            df = runtime.checkpoint(
                df.withColumn(ROW_ID, F.monotonically_increasing_id())
            )
        table = Table.of(df)
    if sample_size > 0:
        table = replace(
            table,
            rows=runtime.checkpoint(
                profile.sample_rows(table.rows, sample_size, ROW_ID)
            ),
        )
    return table


def profile_table(
    table: Table,
    out_dir: str,
    target: str | None = "label",
    top_k: int = 20,
    max_columns: int = 30,
) -> DataFrame:
    """Profile a table, write ``summary.txt`` and one table per chart, and return one row per column.

    The charts cover the first ``max_columns`` numeric and categorical columns; the summary covers all columns.
    """
    spark = table.rows.sparkSession
    chart_indices = [
        table.of_kind(kind)[:max_columns] for kind in ("numeric", "categorical")
    ]
    numeric_cols, categorical_cols = (
        [table.label(idx) for idx in indices] for indices in chart_indices
    )
    required_indices = {
        *chart_indices[0],
        *chart_indices[1],
        *([table.names.index(target)] if target in table.names else []),
    }
    df = table.rows.select(
        [table.column(idx).alias(table.label(idx)) for idx in sorted(required_indices)]
    )
    charts = {
        "columns": (True, partial(profile.column_summary, table)),
        "target": (
            target in df.columns,
            partial(profile.class_distribution, df, target),
        ),
        "histograms": (
            bool(numeric_cols),
            partial(profile.histograms, df, numeric_cols),
        ),
        "correlations": (
            len(numeric_cols) > 1,
            partial(profile.correlations, df, numeric_cols),
        ),
        "top_categories": (
            True,
            partial(profile.top_categories, df, categorical_cols, top_k),
        ),
    }
    names = [name for name, (enabled, _) in charts.items() if enabled]

    def write_chart(name: str) -> DataFrame:
        return sinks.write_table(charts[name][1](), out_dir, name)

    outputs = dict(
        zip(
            names,
            runtime.run_concurrently(
                spark, [partial(write_chart, name) for name in names]
            ),
        )
    )
    missing_df = outputs["columns"].where("n_missing > 0")
    missing_df = missing_df.orderBy(F.desc("n_missing"), "column_no").limit(
        MISSINGNESS_COLUMNS
    )
    sinks.write_table(
        missing_df.select("column_name", "n_missing", "missing_pct"),
        out_dir,
        "missingness",
    )
    class_counts = []
    if "target" in outputs:
        class_counts = (
            outputs["target"]
            .orderBy(F.desc("n_rows"), "target")
            .take(_MAX_LISTED_TARGETS + 1)
        )
    columns = sorted(outputs["columns"].collect(), key=lambda column: column.column_no)
    _write_summary(spark, out_dir, _format_summary(columns, target, class_counts))
    return outputs["columns"]


def compute_fill_medians(table: Table, target: str) -> dict[int, float]:
    """Return the median of each numeric non-target column. Columns with no finite value are logged as dropped."""
    feature_indices = [
        idx for idx in table.of_kind("numeric") if table.names[idx] != target
    ]
    medians = profile.medians(table, feature_indices) if feature_indices else {}
    if dropped := [table.names[idx] for idx in feature_indices if idx not in medians]:
        log.warning("Dropped columns without any finite value: %s", ", ".join(dropped))
    return medians


def compute_pca_view(table: Table, target: str) -> PcaView:
    """Return each row's target and ``pc1`` and ``pc2`` coordinates, with the PCA loadings and variance ratios.

    Missing numeric values are imputed with medians, and the columns are standardized before PCA.
    """
    if target not in table.names:
        raise SchemaError(f"The table has no target column '{target}'")
    if not (medians := compute_fill_medians(table, target)):
        raise SchemaError("The table has no numeric feature to project")

    target_col = table.column(table.names.index(target)).alias("target")
    with profile.filled(table, medians, read=Blocks.for_many_scans).cached() as blocks:
        scaler = fit_scaler(blocks, drop_constants=False)
        projection = fit_pca(scaler.transform(blocks), 2)
    ratios = (*projection.only.variance_ratios.tolist(), 0.0)[:2]
    points = projection.transform(
        scaler.transform(profile.filled(table, medians, target_col))
    ).to_rows()
    coordinates = [
        F.zeroifnull(F.get("features", axis)).alias(f"pc{axis + 1}")
        for axis in range(2)
    ]
    ratio_cols = [
        F.lit(ratio).alias(f"ratio{axis + 1}") for axis, ratio in enumerate(ratios)
    ]

    pc1_loadings, pc2_loadings = (
        *projection.only.axes.T.tolist(),
        [0.0] * len(medians),
    )[:2]
    features = {
        "column_no": list(medians),
        "median": list(medians.values()),
        "loading1": pc1_loadings,
        "loading2": pc2_loadings,
    }
    dropped = [
        table.names[idx]
        for idx in table.of_kind("numeric")
        if idx not in medians and table.names[idx] != target
    ]
    return PcaView(
        points.select(ROW_ID, F.col("target").alias(target), *coordinates, *ratio_cols),
        runtime.create_small_dataframe(points.sparkSession, features, _FEATURE_SCHEMA),
        ratios,
        {
            "Rows": blocks.n_rows,
            "Features used": len(medians),
            "Dropped columns": ", ".join(dropped) or "none",
            "Variance ratios": f"{ratios[0]:.4f} and {ratios[1]:.4f}, together {sum(ratios):.4f}",
        },
    )


def write_pca_view(
    table: Table, out_dir: str, target: str = "label", ellipses: bool = False
) -> PcaView:
    """Compute the PCA view and write ``coordinates``, ``loadings``, ``summary.txt`` and optionally ``ellipses``."""
    view = compute_pca_view(table, target)
    points = sinks.write_table(view.points, out_dir, "coordinates")
    sinks.write_table(view.features, out_dir, "loadings")
    if ellipses:
        sinks.write_table(
            profile.class_ellipses(points, target, "pc1", "pc2"), out_dir, "ellipses"
        )
    _write_summary(
        points.sparkSession,
        out_dir,
        [f"{name}: {value}" for name, value in view.summary.items()],
    )
    return replace(view, points=points)


def _format_summary(
    columns: Sequence[Row], target: str | None, class_counts: Sequence[Row]
) -> list[str]:
    missing_stats = sorted(
        (column for column in columns if column.n_missing),
        key=lambda column: -column.n_missing,
    )
    truncation_note = (
        f" (only the {_MAX_LISTED_TARGETS} most frequent; see the target table)"
        * (len(class_counts) > _MAX_LISTED_TARGETS)
    )
    sections = {
        "Types": [(column.column_name, column.data_type) for column in columns],
        "Missing values": [
            (column.column_name, column.n_missing) for column in missing_stats
        ],
        f"Rows per {target}{truncation_note}": [
            (row.target, row.n_rows) for row in class_counts[:_MAX_LISTED_TARGETS]
        ],
    }
    lines = [
        f"Rows: {columns[0].n_rows}",
        f"Columns: {len(columns)}",
        f"Duplicate rows: {columns[0].n_duplicate_rows}",
    ]
    for title, entries in sections.items():
        lines += [
            "",
            f"{title}:",
            *([f"  {name}: {value}" for name, value in entries] or ["  none"]),
        ]
    return lines


def _write_summary(spark: SparkSession, out_dir: str, lines: Sequence[str]) -> None:
    text = "\n".join(lines) + "\n"
    log.info("%s", text)
    storage.write_text(spark, storage.join_path(out_dir, "summary.txt"), text)
