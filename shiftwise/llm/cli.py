"""Command-line interface for the text operators: ``python -m shiftwise.llm <command> --input PATH --output PATH``.

Each command writes its result to a new Parquet table and fails if the output path already exists.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shiftwise import storage
from shiftwise.llm import bpe
from shiftwise.llm.arc_to_warc import convert_archives
from shiftwise.llm.decontamination import drop_contaminated
from shiftwise.llm.jaccard_join import count_links, drop_near_duplicates
from shiftwise.llm.language_id import LanguageIdentifier
from shiftwise.llm.line_dedup import drop_repeated_lines
from shiftwise.llm.pitman_yor import PitmanYorModel
from shiftwise.llm.quality import QualityModel, QualityRules
from shiftwise.llm.substring_dedup import remove_repeats
from shiftwise.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"shiftwise {options.command}").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    if storage.exists(spark, options.output):
        raise FileExistsError(f"{options.output} exists already")
    options.run(spark, options).write.parquet(options.output)


def _filter_quality(spark: SparkSession, options: Options) -> DataFrame:
    """Keep the documents that pass the length and repetition rules and resemble the trusted ones."""
    docs = spark.read.parquet(options.input)
    rules = QualityRules(options.min_words, min_score=options.min_score)
    return QualityModel.fit(docs, spark.read.parquet(options.trusted)).keep(docs, rules)


def _dedup_lines(spark: SparkSession, options: Options) -> DataFrame:
    """Remove the lines that repeat an earlier line of the corpus, exactly or nearly."""
    return drop_repeated_lines(spark.read.parquet(options.input), options.max_edits)


def _dedup_documents(spark: SparkSession, options: Options) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(options.input), options.ngram, options.threshold
    )


def _count_links(spark: SparkSession, options: Options) -> DataFrame:
    """Report each document's group of near duplicates, and how many documents it is directly similar to."""
    return count_links(
        spark.read.parquet(options.input), options.ngram, options.threshold
    )


def _dedup_substrings(spark: SparkSession, options: Options) -> DataFrame:
    """Cut out every long byte string that occurs twice."""
    return remove_repeats(spark.read.parquet(options.input), options.min_bytes)


def _decontaminate(spark: SparkSession, options: Options) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    docs = spark.read.parquet(options.input)
    benchmark = spark.read.parquet(options.benchmark)
    return drop_contaminated(docs, benchmark, options.error_percent)


def _tokenize(spark: SparkSession, options: Options) -> DataFrame:
    """Encode the documents by byte-level BPE."""
    return bpe.encode(
        spark.read.parquet(options.input), bpe.Tokenizer.from_file(options.ranks)
    )


def _score_perplexity(spark: SparkSession, options: Options) -> DataFrame:
    """Score the documents with a language model of the training documents."""
    return PitmanYorModel.fit(spark.read.parquet(options.train)).score(
        spark.read.parquet(options.input)
    )


def _identify_languages(spark: SparkSession, options: Options) -> DataFrame:
    """Predict each document's language, among those of the training documents."""
    return LanguageIdentifier.fit(spark.read.parquet(options.train)).predict(
        spark.read.parquet(options.input)
    )


def _apply_url_rules(spark: SparkSession, options: Options) -> DataFrame:
    """Judge each page's URL by a list of allow and block rules."""
    lines = filter(
        str.strip, Path(options.rules).read_text(encoding="utf-8").splitlines()
    )
    return judge_urls(
        spark.read.parquet(options.input), map(Rule.parse, lines), options.default
    )


def _convert_arc(spark: SparkSession, options: Options) -> DataFrame:
    """Convert a folder of ARC files to WARC, and report on each file."""
    return convert_archives(spark, options.input, options.warc_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shiftwise.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], DataFrame]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="the Parquet table, or the folder of archives, to read",
        )
        subparser.add_argument(
            "--output", required=True, help="the Parquet table to create"
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("filter-quality", _filter_quality)
    add_arg(
        "--trusted",
        required=True,
        help="a Parquet table with the doc_id of each trusted document",
    )
    add_arg(
        "--min-words",
        type=int,
        default=QualityRules.min_words,
        help="words that a document needs",
    )
    add_arg(
        "--min-score",
        type=float,
        default=QualityRules.min_score,
        help="least likelihood ratio, in nats per n-gram",
    )
    add_arg = add_command("dedup-lines", _dedup_lines)
    add_arg(
        "--max-edits",
        type=int,
        default=1,
        help="character edits by which a repeat may differ",
    )
    for add_arg in add_command("dedup-documents", _dedup_documents), add_command(
        "count-links", _count_links
    ):
        add_arg("--ngram", type=int, default=5, help="words in a shingle")
        add_arg(
            "--threshold",
            type=float,
            default=0.8,
            help="Jaccard similarity that links two documents",
        )
    add_arg = add_command("dedup-substrings", _dedup_substrings)
    add_arg(
        "--min-bytes",
        type=int,
        default=200,
        help="length of the shortest repeat to remove",
    )
    add_arg = add_command("decontaminate", _decontaminate)
    add_arg("--benchmark", required=True, help="a Parquet table of item_id and text")
    add_arg(
        "--error-percent",
        type=int,
        default=20,
        help="share of an item's words that may be edited",
    )
    add_arg = add_command("tokenize", _tokenize)
    add_arg(
        "--ranks",
        required=True,
        help="a local file with a token in base64 and its rank on each line",
    )
    add_arg = add_command("perplexity", _score_perplexity)
    add_arg("--train", required=True, help="a Parquet table of texts to learn from")
    add_arg = add_command("languages", _identify_languages)
    add_arg(
        "--train", required=True, help="a Parquet table of text and lang to learn from"
    )
    add_arg = add_command("judge-urls", _apply_url_rules)
    add_arg(
        "--rules",
        required=True,
        help="a local file of lines like 'block example.com/en/'",
    )
    add_arg(
        "--default",
        choices=(ALLOW, BLOCK),
        default=ALLOW,
        help="the verdict where no rule fits",
    )
    add_arg = add_command("convert-arc", _convert_arc)
    add_arg("--warc-dir", required=True, help="the folder that receives the WARC files")
    return parser
