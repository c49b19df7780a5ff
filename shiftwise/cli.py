"""Command-line interface: ``python -m shiftwise <command>``, or ``spark-submit shiftwise/__main__.py <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from shiftwise.operators.folds import FoldConfig
from shiftwise.plans import profiling, scoring, search, training, tuning, validation
from shiftwise.plans.recipe import (
    ENSEMBLES,
    LEARNERS,
    REDUCERS,
    THRESHOLD_RULES,
    Recipe,
    comma_list,
)
from shiftwise.sources.samples import LAYOUTS, POOLED_SPLITS, TRAIN, Samples


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shiftwise").setLevel(
        logging.DEBUG if options.verbose else logging.INFO
    )
    builder = SparkSession.builder.appName(f"shiftwise {options.command}").config(
        "spark.ui.enabled", "false"
    )
    options.run(SparkSession.getActiveSession() or builder.getOrCreate(), options)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit a model on the labelled and the cross-domain rows, and save it."""
    recipe = _build_recipe(options)
    splits = (TRAIN,) if options.source_only else POOLED_SPLITS
    training.train(
        _samples(spark, options, *splits),
        options.model_dir,
        recipe,
        options.strict,
        options.validate,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one prediction file per test domain with a saved model."""
    dirs = options.data_dir, options.model_dir, options.out_dir
    scoring.score_domains(spark, *dirs, options.layout, single_file=options.single_file)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Estimate a recipe's accuracy and AUC without leakage."""
    validation.cross_validate(
        _load_labelled_rows(spark, options),
        _build_recipe(options),
        _build_fold_config(options),
    )


def _search_sizes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate a recipe at several feature and component counts."""
    n_components = [int(size) for size in options.component_counts]
    _run_grid_search(
        spark,
        options,
        search.size_grid(_build_recipe(options), options.feature_counts, n_components),
        exact_sizes=True,
    )


def _search_models(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate every pairing of some reducers with some classifiers."""
    _run_grid_search(
        spark,
        options,
        search.model_grid(
            _build_recipe(options), options.dim_methods, options.clf_methods
        ),
    )


def _tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the blended selector's settings, then train and save the best."""
    param_grid = {
        "ens_l1_c": list(map(float, options.l1_costs)),
        "ens_mi_k": list(map(int, options.mi_neighbours)),
    }
    candidates = search.settings_grid(_build_recipe(options), **param_grid)
    tuning.tune(
        _samples(spark, options, *POOLED_SPLITS),
        candidates,
        options.model_dir,
        _build_fold_config(options),
    )


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Summarize a table and write the data behind its charts."""
    df = profiling.read_input(spark, options.input, options.sample)
    profiling.profile_table(
        df, options.out_dir, options.target, options.top_k, options.max_columns
    )


def _project_pca(spark: SparkSession, options: argparse.Namespace) -> None:
    """Project a table on two principal components."""
    df = profiling.read_input(spark, options.input, options.sample)
    profiling.write_pca_view(df, options.out_dir, options.target, options.ellipses)


def _run_grid_search(
    spark: SparkSession,
    options: argparse.Namespace,
    candidates: list[Recipe],
    exact_sizes: bool = False,
) -> None:
    labelled_df = _load_labelled_rows(spark, options)
    search.grid_search(
        labelled_df,
        candidates,
        options.out_dir,
        _build_fold_config(options),
        options.stop_on_error,
        exact_sizes,
    )


def _samples(spark: SparkSession, options: argparse.Namespace, *splits: str) -> Samples:
    return LAYOUTS[options.layout](spark, options.data_dir).load(*splits)


def _load_labelled_rows(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _samples(spark, options, TRAIN).usable()


def _build_recipe(options: argparse.Namespace) -> Recipe:
    overrides = vars(options)
    return replace(
        Recipe(),
        **{
            field.name: overrides[field.name]
            for field in fields(Recipe)
            if field.name in overrides
        },
    )


def _build_fold_config(options: argparse.Namespace) -> FoldConfig:
    return FoldConfig(options.folds, options.repeats, options.seed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shiftwise")
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="also log how the scorers back each blended selection",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *option_groups) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    train = add_command(
        "train", _train, _add_data_options, _add_model_options, _add_recipe_options
    )
    train.add_argument(
        "--threshold",
        choices=THRESHOLD_RULES,
        default=Recipe().threshold,
        help="how to choose it",
    )
    train.add_argument(
        "--coral",
        action="store_true",
        help="give the train rows the cross domain's covariance",
    )
    train.add_argument(
        "--source-only",
        action="store_true",
        help="leave the cross domain out of training",
    )
    train.add_argument(
        "--strict",
        action="store_true",
        help="fail on unusable rows instead of setting them aside",
    )
    train.add_argument(
        "--validate",
        action="store_true",
        help="add a leak-free validation to the report",
    )

    score = add_command(
        "score", _score, _add_data_options, _add_model_options, _add_output_options
    )
    score.add_argument(
        "--single-file",
        action="store_true",
        help="write each domain's predictions as one part",
    )

    add_command(
        "validate", _validate, _add_data_options, _add_recipe_options, _add_fold_options
    )
    search_groups = (
        _add_data_options,
        _add_recipe_options,
        _add_fold_options,
        _add_output_options,
        _add_search_options,
    )
    sizes = add_command("search-sizes", _search_sizes, *search_groups)
    sizes.add_argument(
        "--feature-counts",
        type=comma_list,
        default=search.FEATURE_COUNTS,
        help="features to keep",
    )
    sizes.add_argument(
        "--component-counts",
        type=comma_list,
        default=search.COMPONENT_COUNTS,
        help="components",
    )
    models = add_command("search-models", _search_models, *search_groups)
    models.add_argument(
        "--dim-methods",
        type=comma_list,
        default=search.DIM_METHODS,
        help="reducers to try",
    )
    models.add_argument(
        "--clf-methods",
        type=comma_list,
        default=search.CLF_METHODS,
        help="classifiers to try",
    )
    models.set_defaults(spca_k=search.MODEL_GRID_BASE.spca_k)

    tune = add_command(
        "tune",
        _tune,
        _add_data_options,
        _add_model_options,
        _add_recipe_options,
        _add_fold_options,
    )
    tune.add_argument(
        "--l1-costs",
        type=comma_list,
        default=tuning.L1_COSTS,
        help="inverse L1 penalties to try",
    )
    tune.add_argument(
        "--mi-neighbours",
        type=comma_list,
        default=tuning.MI_NEIGHBOURS,
        help="neighbour counts to try",
    )

    profile = add_command("profile", _profile, _add_table_options, _add_output_options)
    profile.add_argument(
        "--top-k", type=int, default=20, help="categories listed per column"
    )
    profile.add_argument(
        "--max-columns",
        type=int,
        default=30,
        help="numeric and categorical columns charted",
    )
    view = add_command("view", _project_pca, _add_table_options, _add_output_options)
    view.add_argument(
        "--ellipses",
        action="store_true",
        help="also write each class's two-sigma ellipse",
    )
    return parser


def _add_data_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="folder with the sample tables"
    )
    parser.add_argument(
        "--layout", choices=LAYOUTS, default="csv", help="how the samples are stored"
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--model-dir", required=True, help="folder of the stored model")


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out-dir", required=True, help="folder for the results")


def _add_search_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--stop-on-error", action="store_true", help="end at the first failed cell"
    )


def _add_fold_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--folds", type=int, default=FoldConfig().n_folds, help="folds per repeat"
    )
    parser.add_argument(
        "--repeats",
        type=int,
        default=FoldConfig().n_repeats,
        help="independent shuffles",
    )


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="a .csv file or a Parquet table")
    parser.add_argument("--target", default="label", help="name of the class column")
    parser.add_argument(
        "--sample", type=int, default=0, help="use exactly this many rows; 0 uses all"
    )


def _add_recipe_options(parser: argparse.ArgumentParser) -> None:
    recipe = Recipe()
    parser.add_argument(
        "--dim-method", choices=REDUCERS, default=recipe.dim_method, help="reducer"
    )
    parser.add_argument(
        "--clf-method",
        choices=[*LEARNERS, *ENSEMBLES],
        default=recipe.clf_method,
        help="classifier",
    )
    parser.add_argument(
        "--voters",
        default=",".join(recipe.voters),
        help="classifiers that a committee combines",
    )
    parser.add_argument(
        "--voting-weights", help="one weight per voter, comma-separated"
    )
    parser.add_argument(
        "--spca-k", default=recipe.spca_k, help="features to select, or 'all'"
    )
    parser.add_argument(
        "--n-components",
        type=int,
        default=recipe.n_components,
        help="dimensions to project on",
    )
    parser.add_argument(
        "--ens-l1-c",
        type=float,
        default=recipe.ens_l1_c,
        help="inverse L1 penalty of the selector",
    )
    parser.add_argument(
        "--ens-mi-k",
        type=int,
        default=recipe.ens_mi_k,
        help="neighbours for mutual information",
    )
    parser.add_argument(
        "--seed", type=int, default=recipe.seed, help="seed of all random draws"
    )
