"""Test the text queries against their reference SQL on the sample tables."""

import duckdb
import pytest

from shiftwise.llm import queries, sql
from tests.llm import corpora


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.url_verdicts, sql.URL_VERDICTS, id="URL verdicts"),
        pytest.param(
            queries.quality_verdicts, sql.QUALITY_MEASURES, id="quality measures"
        ),
        pytest.param(
            queries.near_duplicate_classes,
            sql.NEAR_DUPLICATE_CLASSES,
            id="near duplicates",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement)
        actual = query(spark, sample_dir).select(expected.columns).collect()
        assert corpora.sort_rows(actual) == corpora.sort_rows(expected.fetchall())


def test_documents_have_links_iff_component_has_multiple_members(spark, sample_dir):
    result = queries.near_duplicate_classes(spark, sample_dir).toPandas()
    has_near_duplicate = result["component_id"].duplicated(keep=False)
    assert (
        has_near_duplicate.any()
        and ((result["n_links"] > 0) == has_near_duplicate).all()
    )
