"""Test each CLI command end to end, from synthetic input on disk to its output table."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftwise.llm import cli, tables
from tests.llm import corpora

TEXTS = [
    corpora.random_words(0, 200),
    corpora.random_words(0, 200),
    corpora.random_words(2, 200),
    "too short",
]


@pytest.fixture
def run(spark, tmp_path):
    urls = [f"http://example.com/{index}" for index in range(4)]
    docs = {
        "doc_id": range(4),
        "page_id": range(4),
        "text": TEXTS,
        "lang": ["xx"] * 4,
        "url": urls,
    }
    pq.write_table(pa.table(docs), tmp_path / "docs")
    pq.write_table(
        pa.table({"item_id": [1], "text": [TEXTS[2][:150]]}), tmp_path / "items"
    )
    (tmp_path / "rules").write_text("allow example.com/1\n\n")
    (tmp_path / "one.arc").write_bytes(
        b"ftp://example.com/ 192.0.2.7 19961104142103 text/plain 2\nhi\n"
    )
    ranks_path = Path(os.environ["TOKENIZER_DIR"], tables.RANK_FILE)

    def run_command(command_line):
        command, *options = (
            arg.format(here=tmp_path, ranks=ranks_path) for arg in command_line.split()
        )
        cli.main(
            [
                command,
                "--input",
                str(tmp_path / "docs"),
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )
        output_table = pq.read_table(tmp_path / "out")
        return output_table.sort_by(output_table.column_names[0])

    return run_command


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("filter-quality --trusted {here}/docs", "doc_id", [0, 1, 2]),
        ("dedup-lines --max-edits 0", "doc_id", [0, 2, 3]),
        ("dedup-documents", "doc_id", [0, 2, 3]),
        ("count-links", "n_links", [1, 1, 0, 0]),
        (
            "dedup-substrings --min-bytes 100",
            "kept",
            [b"", b"", TEXTS[2].encode(), b"too short"],
        ),
        ("decontaminate --benchmark {here}/items", "doc_id", [0, 1, 3]),
        ("tokenize --ranks {ranks}", "doc_id", [0, 1, 2, 3]),
        ("perplexity --train {here}/docs", "n_known", [201, 201, 201, 3]),
        ("languages --train {here}/docs", "lang_pred", ["xx"] * 4),
        (
            "judge-urls --rules {here}/rules --default block",
            "verdict",
            ["block", "allow", "block", "block"],
        ),
        ("convert-arc --input {here} --warc-dir {here}/warc", "n_records", [1]),
    ],
)
def test_command_writes_expected_output(run, line, column, expected):
    assert run(line)[column].to_pylist() == expected


def test_does_not_overwrite_existing_output(run, tmp_path):
    with pytest.raises(FileExistsError):
        run("dedup-documents --output {here}/items")
    assert pq.read_table(tmp_path / "items").num_rows == 1
