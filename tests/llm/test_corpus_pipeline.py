"""Test the corpus pipeline end to end on a synthetic dataset that exercises every filtering stage."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from shiftwise import runtime
from shiftwise.llm import bpe, tables
from tests.llm import corpora

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "row": "string",
        "n_chars": "int64",
    }
)


def write_folder(data_dir, rows, benchmark_text):
    documents = [
        {"doc_id": doc_id, "text": text, "row": "clash", "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    labels = {"doc_id": range(20), "quality": [1] * 20, "toxic": [0, None] * 10}
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": [benchmark_text, None]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean_docs = {doc_id: corpora.random_words(doc_id, 300) for doc_id in range(30)}
    leaked_text = corpora.random_words("leak", 20)
    rows = [
        *clean_docs.items(),
        (0, clean_docs[0]),
        (40, " | ".join(corpora.random_words("menu", 900).split())),
        (41, f"{clean_docs[1][:-1]}\n{corpora.random_words(41, 100)}"),
        (42, clean_docs[2]),
        (43, clean_docs[3] + " and a few more words"),
        (44, f"{corpora.random_words(44, 100)} {leaked_text}"),
        (None, corpora.random_words(45, 100)),
        *corpora.EDGE_CASE_ROWS,
    ]
    data_dir = write_folder(
        tmp_path, rows, f"{leaked_text}\n{corpora.random_words('rest', 40)}"
    )
    monkeypatch.setattr(
        runtime, "new_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)

    stage_outputs = [
        pq.read_table(Path(data_dir, "corpus", name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    remaining_injected_ids = [
        set(output["doc_id"].to_pylist()) - {None, *clean_docs}
        for output in stage_outputs
    ]
    assert remaining_injected_ids == [{41, 42, 43, 44}, {41, 43, 44}, {41, 44}, {41}]
    for output in stage_outputs:
        assert output.schema.equals(DOCUMENTS_SCHEMA)
        assert all(row["n_chars"] == len(row["text"]) for row in output.to_pylist())
    decoded = [
        (doc_id, bytes(data).decode())
        for doc_id, data in bpe.decode(encoded_df, tables.load_tokenizer()).collect()
    ]
    expected = [
        *clean_docs.items(),
        (41, corpora.random_words(41, 100)),
        (None, corpora.random_words(45, 100)),
    ]
    assert corpora.sort_rows(decoded) == corpora.sort_rows(expected)


def test_detects_contamination_after_line_deduplication(spark, tmp_path):
    # The benchmark item is synthetic; each of its lines is too short to trigger a match on its own.
    lines = [
        " ".join(f"line{line_index}word{word_index}" for word_index in range(6))
        for line_index in range(5)
    ]
    item = "\n".join(lines)
    clean_row = (3, f"{corpora.random_words(3, 60)} {lines[0]}")
    rows = [
        (
            doc_id,
            f"{corpora.random_words(doc_id, 60)} {item} {corpora.random_words(10 + doc_id, 60)}",
        )
        for doc_id in (1, 2)
    ]
    data_dir = write_folder(tmp_path, [*rows, clean_row], f"{item}\n")
    deduped_df = corpus_pipeline.dedup_lines(
        spark, tables.documents(spark, data_dir), data_dir
    )
    assert f"{lines[0]}\n{lines[-1]}" in deduped_df.where("doc_id = 2").first().text
    assert corpus_pipeline.decontaminate(spark, deduped_df, data_dir).select(
        "doc_id", "text"
    ).collect() == [clean_row]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_folder(tmp_path, [], "an item that no document holds")
    )
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids"]
        and result_df.count() == 0
    )
