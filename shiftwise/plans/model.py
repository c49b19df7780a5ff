"""The fitted pipeline from raw features to predictions, with methods to save and load it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.arrays import signed_log1p
from shiftwise.functions.columns import all_finite, apply_threshold, quoted_col
from shiftwise.operators.blocks import Blocks, PerFitTransform
from shiftwise.operators.subsets import Scorer
from shiftwise.plans.stages import Stage, apply_stages
from shiftwise.sources.artefacts import load_artefacts, save_artefacts
from shiftwise.sources.samples import SAMPLE_KEYS


def map_rows(
    df: DataFrame,
    features_col: str,
    n_features: int,
    keys: Sequence[str],
    transform: Callable[[Blocks], Blocks],
    keep_features: bool = False,
) -> DataFrame:
    """Apply a fitted ``transform`` to the array column ``features_col`` and append the columns it adds.

    The transformed array replaces the input column if ``keep_features`` is set; otherwise the column is dropped.
    Rows without ``n_features`` finite features get null outputs. Passthrough columns are temporarily aliased
    to avoid name collisions.
    """
    aliases = {
        name: f"_{idx}" for idx, name in enumerate(df.columns) if name != features_col
    }
    is_valid = all_finite(quoted_col(features_col), n_features)
    features_or_zeros = F.when(is_valid, quoted_col(features_col)).otherwise(
        F.array_repeat(F.lit(0).cast("float"), n_features)
    )
    passthrough_cols = [
        quoted_col(name).alias(alias) for name, alias in aliases.items()
    ]
    input_df = df.select(
        *passthrough_cols, is_valid.alias("usable"), features_or_zeros.alias("features")
    )
    blocks = transform(
        Blocks.from_rows(input_df, [aliases.get(key, key) for key in keys])
    )

    outputs = {features_col: "features"} if keep_features else {}
    outputs |= {
        name: name for name in blocks.carried.names if name not in input_df.columns
    }
    columns = {name: F.col(alias) for name, alias in aliases.items()}
    columns |= {
        name: F.when(F.col("usable"), F.col(source)) for name, source in outputs.items()
    }
    return blocks.to_rows(keep_features).select(
        [column.alias(name) for name, column in columns.items()]
    )


@dataclass(frozen=True)
class Preprocessor:
    """The preprocessing pipeline: signed log transform, scaling and dimensionality reduction."""

    feature_names: tuple[str, ...]
    scaler: PerFitTransform
    reducer: tuple[Stage, ...] = ()

    @property
    def kept_features(self) -> tuple[str, ...]:
        """The names of the non-constant features."""
        return tuple(self.feature_names[idx] for idx in self.scaler.only.kept)

    def apply(self, raw: Blocks) -> Blocks:
        return apply_stages(
            (self.scaler, *self.reducer), raw.map_features(signed_log1p)
        )

    def transform(self, df: DataFrame, keys: Sequence[str] = SAMPLE_KEYS) -> DataFrame:
        """Replace the raw ``features`` column, which must be finite, with the preprocessed features."""
        return self.apply(Blocks.from_rows(df, keys)).to_rows().drop("fit")

    def artefacts(self) -> dict:
        return {**vars(self), "kept_features": self.kept_features}

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_artefacts(spark, model_dir, self.artefacts())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Preprocessor:
        return cls(
            **load_artefacts(spark, model_dir, "feature_names", "scaler", "reducer")
        )


@dataclass(frozen=True)
class Model:
    """A preprocessor, a classifier and the probability threshold at or above which the prediction is 1."""

    preparation: Preprocessor
    classifier: Scorer
    threshold: float

    @property
    def feature_names(self) -> tuple[str, ...]:
        return self.preparation.feature_names

    def transform(
        self,
        df: DataFrame,
        keys: Sequence[str] = SAMPLE_KEYS,
        features_col: str = "features",
    ) -> DataFrame:
        """Replace the raw array column ``features_col`` with ``probability`` and ``prediction``, keeping other columns.

        Rows with non-finite features get null outputs. An ensemble adds ``probability_<voter>`` for each
        voter. Scoring needs no shuffle unless the model uses a neighbour search, which joins on ``keys``.
        """

        def score(blocks: Blocks) -> Blocks:
            return self.classifier.score(self.preparation.apply(blocks), "probability")

        scored_df = map_rows(df, features_col, len(self.feature_names), keys, score)
        return scored_df.withColumn(
            "prediction", apply_threshold(F.col("probability"), self.threshold)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save every stage and the threshold as named artefacts, overwriting any existing model."""
        save_artefacts(
            spark,
            model_dir,
            self.preparation.artefacts()
            | {"classifier": self.classifier, "threshold": self.threshold},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Model:
        """Load a model. Raises ``FileNotFoundError`` with the path if the model, a stage or the threshold is missing."""
        artefacts = load_artefacts(
            spark,
            model_dir,
            "feature_names",
            "scaler",
            "reducer",
            "classifier",
            "threshold",
        )
        classifier = artefacts.pop("classifier")
        threshold = artefacts.pop("threshold")
        return cls(Preprocessor(**artefacts), classifier, threshold)
