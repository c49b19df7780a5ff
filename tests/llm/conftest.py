"""Shared data fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def sample_dir(test_data):
    """Return the sample data directory with the smallest scale factor."""
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return the sample documents as (doc_id, text) tuples."""
    return list(
        zip(
            *pq.read_table(
                f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture
def no_docs(spark):
    return corpora.table(spark, [])
