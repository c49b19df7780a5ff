"""Read sample tables from any of three layouts into a common schema.

Every source yields rows of ``split``, ``sample_id``, ``batch_id``, ``label`` and a ``features`` array.
Using an array keeps query plans small regardless of the feature count. Columns are always matched by name.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shiftwise import runtime, storage
from shiftwise.errors import SchemaError
from shiftwise.functions.columns import (
    all_finite,
    double_array,
    evaluate_once,
    is_binary,
    quoted_col,
)
from shiftwise.sources.csv_lines import ID_NAMES, TARGET_NAMES
from shiftwise.sources.csv_table import CsvTable

TRAIN = "train"
IN_DOMAIN = "in_domain"
CROSS_DOMAIN = "cross_domain"
ALL_SPLITS = (TRAIN, IN_DOMAIN, CROSS_DOMAIN)
TEST_SPLITS = (IN_DOMAIN, CROSS_DOMAIN)
# Splits used to fit a model: the labelled rows and the unlabelled rows of the shifted domain.
POOLED_SPLITS = (TRAIN, CROSS_DOMAIN)

CSV_NAMES = {
    TRAIN: "train.csv",
    IN_DOMAIN: "test_in_domain.csv",
    CROSS_DOMAIN: "test_cross_domain.csv",
}

SAMPLE_KEYS = ("split", "sample_id")
NON_FEATURE_COLUMNS = ("sample_id", "batch_id", *ID_NAMES, *TARGET_NAMES)


def table_path(data_dir: str, name: str) -> str:
    return storage.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``. Raises ``FileNotFoundError`` if it does not exist."""
    return spark.read.parquet(storage.require_exists(spark, table_path(data_dir, name)))


def with_stripped_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    names = [name.strip() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def find_target(columns: Sequence[str]) -> str:
    """Return the name of the target column in ``columns``."""
    for name in TARGET_NAMES:
        if name in columns:
            return name
    raise SchemaError(
        f"The labelled table has no column named {' or '.join(TARGET_NAMES)}"
    )


def require_features(
    columns: Sequence[str], features: Sequence[str], table_name: str
) -> None:
    """Raise a ``SchemaError`` listing any ``features`` missing from ``columns``."""
    available = set(columns)
    if missing := [name for name in features if name not in available]:
        raise SchemaError(
            f"The {table_name} table lacks the features {', '.join(missing)}"
        )


def feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names of a labelled table, excluding target and ID columns."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in NON_FEATURE_COLUMNS
    ]


def pack_columns(df: DataFrame, split: str, features: Sequence[str]) -> DataFrame:
    """Convert a table with one column per feature to the sample schema. Only the train split's target is read."""
    require_features(df.columns, features, split)
    label = (
        _try_cast_exact_int(quoted_col(find_target(df.columns)))
        if split == TRAIN
        else F.lit(None)
    )
    batch_id = F.col("batch_id") if "batch_id" in df.columns else F.lit(None)
    return df.select(
        _sample_columns(
            split,
            F.col("sample_id"),
            batch_id,
            label,
            evaluate_once(double_array(features)),
        )
    )


@dataclass(frozen=True)
class Samples:
    """Rows in the sample schema, including invalid ones, and their feature names."""

    rows: DataFrame
    feature_names: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.feature_names)

    def only(self, *splits: str) -> Samples:
        return Samples(
            self.rows.where(F.col("split").isin(*splits)), self.feature_names
        )

    def finite(self) -> DataFrame:
        """Return the rows whose features are all finite, regardless of label."""
        return self.rows.where(self._complete())

    def usable(self) -> DataFrame:
        """Return the ``finite`` rows, excluding training rows whose label is not 0 or 1."""
        return self.finite().where(self._well_labelled())

    def unusable(self) -> DataFrame:
        """Return the invalid rows, each with its rejection ``reason``."""
        reason = F.when(~self._complete(), "bad_feature").when(
            ~self._well_labelled(), "bad_label"
        )
        return self.rows.withColumn("reason", reason).where(F.col("reason").isNotNull())

    def _complete(self) -> Column:
        return all_finite(F.col("features"), self.width)

    @staticmethod
    def _well_labelled() -> Column:
        return (F.col("split") != TRAIN) | is_binary(F.col("label"))


class SampleSource(ABC):
    """Base class for reading train, in-domain and cross-domain samples from a data directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        feature_names: Sequence[str] | None = None,
    ):
        """If ``feature_names`` is omitted, the features are inferred from the training data."""
        self.spark = spark
        self.data_dir = data_dir
        self._given_names = feature_names

    @cached_property
    def feature_names(self) -> tuple[str, ...]:
        return tuple(self._given_names or self._discover_features())

    def load(self, *splits: str) -> Samples:
        """Read the given splits and union them in order."""
        feature_names = self.feature_names
        split_dfs = runtime.run_concurrently(
            self.spark, [partial(self._read, split) for split in splits]
        )
        return Samples(reduce(DataFrame.union, split_dfs), feature_names)

    @abstractmethod
    def _discover_features(self) -> Sequence[str]: ...

    @abstractmethod
    def _read(self, split: str) -> DataFrame: ...


class ColumnTables(SampleSource):
    """One Parquet table per split, ``<split>_samples``, with a column per feature."""

    def table(self, split: str) -> DataFrame:
        return with_stripped_names(
            read_table(self.spark, self.data_dir, f"{split}_samples")
        )

    def _discover_features(self) -> list[str]:
        return feature_columns(self.table(TRAIN))

    def _read(self, split: str) -> DataFrame:
        return pack_columns(self.table(split), split, self.feature_names)


class ArrayTable(SampleSource):
    """One Parquet table, ``wide_samples``, with a ``split`` column and the features in an array."""

    def table(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "wide_samples")

    def load(self, *splits: str) -> Samples:
        runtime.limit_parquet_batch_size(self.spark, len(self.feature_names))
        df = self.table().select("split", "sample_id", "batch_id", "label", "features")
        return Samples(df, self.feature_names).only(*splits)

    def _discover_features(self) -> tuple[str, ...]:
        """Return positional feature names, using the most common array length as the feature count."""
        (n_features,) = (
            self.table()
            .agg(F.mode(F.array_size("features"), deterministic=True))
            .first()
        )
        return positional_names(n_features or 0)

    def _read(self, split: str) -> DataFrame:
        return self.load(split).rows


class CsvFiles(SampleSource):
    """``train.csv``, ``test_in_domain.csv`` and ``test_cross_domain.csv``, each a file or a folder of parts.

    A row's ``sample_id`` is its line number, so output ordered by it answers the input line by line. Each
    file is parsed once, into a table in the shared folder. A header that names a feature twice is an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        feature_names: Sequence[str] | None = None,
    ):
        super().__init__(spark, data_dir, feature_names)
        self._tables: dict[str, CsvTable] = {}
        self._parsed: dict[str, DataFrame] = {}

    def parsed(self, split: str) -> DataFrame:
        """Return the split's rows in the sample schema, with a ``malformed`` flag for each line."""
        if split not in self._parsed:
            table = self._table(split)
            require_features(table.names, self.feature_names, split)
            name_counts = Counter(table.names)
            if duplicates := [
                name for name in self.feature_names if name_counts[name] > 1
            ]:
                raise SchemaError(
                    f"The {split} table repeats the features {', '.join(duplicates)}"
                )
            label = (
                _try_cast_exact_int(table.numbers([find_target(table.names)])[0])
                if split == TRAIN
                else F.lit(None)
            )
            columns = _sample_columns(
                split,
                F.col("line_no"),
                F.lit(None),
                label,
                table.numbers(self.feature_names),
            )
            df = table.lines.select(
                *columns, F.col("cells").isNull().alias("malformed")
            )
            self._parsed[split] = runtime.checkpoint_to_parquet(
                df, len(self.feature_names)
            )
        return self._parsed[split]

    def _table(self, split: str) -> CsvTable:
        if split not in self._tables:
            self._tables[split] = CsvTable.read(
                self.spark, storage.join_path(self.data_dir, CSV_NAMES[split])
            )
        return self._tables[split]

    def _discover_features(self) -> list[str]:
        return [
            name
            for name in dict.fromkeys(self._table(TRAIN).names)
            if name not in (*ID_NAMES, *TARGET_NAMES)
        ]

    def _read(self, split: str) -> DataFrame:
        return self.parsed(split).drop("malformed")


LAYOUTS: dict[str, type[SampleSource]] = {
    "columns": ColumnTables,
    "array": ArrayTable,
    "csv": CsvFiles,
}


def positional_names(n_features: int) -> tuple[str, ...]:
    """Generate index-based names for unnamed features."""
    return tuple(map(str, range(n_features)))


def _try_cast_exact_int(value: Column) -> Column:
    return F.when(
        value.try_cast("int") == value.try_cast("double"), value.try_cast("int")
    )


def _sample_columns(
    split: str, sample_id: Column, batch_id: Column, label: Column, features: Column
) -> list[Column]:
    return [
        F.lit(split).alias("split"),
        sample_id.cast("bigint").alias("sample_id"),
        batch_id.cast("bigint").alias("batch_id"),
        label.cast("int").alias("label"),
        features.alias("features"),
    ]
