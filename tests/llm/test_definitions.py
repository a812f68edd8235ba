"""Tests that corpus queries match their SQL definitions, where one exists."""

from __future__ import annotations

import pytest

from tallyhouse.definitions import build_standalone_sql
from tallyhouse.llm import queries
from tests.comparing import assert_matches_sql
from tests.llm.corpora import documents, generate_corpus


@pytest.mark.parametrize(
    "query", [queries.similar_documents, queries.deduplicated_passages]
)
def test_query_matches_sql_definition(spark, tmp_path, query):
    documents(
        spark, generate_corpus(seed=8, longest=3000), clashing=False
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        query(spark, str(tmp_path)).toArrow(),
        build_standalone_sql(query.__name__),
        str(tmp_path),
    )
