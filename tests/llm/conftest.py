"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from tests.llm.corpora import LARGE_SCALE_CONF, Texts

# Disable Hypothesis deadlines: a test's first example is slow because it loads Arrow's kernels and the tokenizer.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture
def large_routes(configure) -> None:
    configure(LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def sample_texts(sample) -> Texts:
    table = pq.read_table(f"{sample}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
