"""Tests for the corpus pipeline, using synthetic documents designed to exercise each stage."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.storage.scratch import materialize
from tests.llm.brute_force import token_ids
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def corpus(spark, texts):
    source = F.when(F.col("doc_id") % 2 == 0, "even")
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("kept", "n_words", "removed", "slot", "document")
    }
    return documents(spark, texts).withColumns(
        {
            "source": source,
            "n_chars": F.expr("bigint(len(text))"),
            **conflicting_columns,
        }
    )


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(0)

    def make_clean_text(num_pairs: int) -> str:
        return " ".join(
            f"the {''.join(rng.choices('abcdefgh', k=7))}" for _ in range(num_pairs)
        )

    base = make_clean_text(150)
    passage = make_clean_text(30)
    unique_text = "Only here " + make_clean_text(100)
    texts = {
        1: base,
        2: base.replace(" ", "\n", 1),
        3: base + " more",
        4: f"{make_clean_text(99)} {passage}",
    }
    texts |= {5: f"{passage} {unique_text}", 6: passage, 7: "### junk " * 90, 8: None}
    texts |= {doc_id: make_clean_text(60) for doc_id in range(10, 30)}
    docs = corpus(spark, [*texts.items(), (1, base)])
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())

    filtered, doc_deduped, passage_deduped, mixed, packed = results
    assert {row.doc_id for row in filtered} == set(texts) - {7, 8}
    assert sorted(row.doc_id for row in doc_deduped) == [1, 4, 5, 6, *range(10, 30)]
    expected = {doc_id: texts[doc_id] for doc_id in (1, 4, *range(10, 30))} | {
        5: unique_text
    }
    assert {row.doc_id: row.text for row in passage_deduped} == expected
    assert all(
        (row.text, row.n_chars, row.slot)
        == (expected[row.doc_id], len(row.text), "mine")
        for row in mixed
    )
    copies = Counter(row.doc_id for row in mixed)
    token_counts = Counter()
    # The target is 1.5 * 3160 words. The even source is capped at 2 * 1458, leaving 1824 for the 1702-word odd source.
    odd_sizes = {
        doc_id: len(text.split()) for doc_id, text in expected.items() if doc_id % 2
    }
    assert {copies[doc_id] for doc_id in expected.keys() - odd_sizes} == {2} and min(
        copies[doc_id] for doc_id in odd_sizes
    ) == 1
    assert (
        sum(odd_sizes.values()) == 1702
        and abs(sum(copies[doc_id] * odd_sizes[doc_id] for doc_id in odd_sizes) - 1824)
        <= 60
    )
    for piece in packed:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: count * len(token_ids(expected[doc_id]))
        for doc_id, count in copies.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    docs = corpus(
        spark, [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, None)]
    )
    expected_counts = {
        "quality_rules": [0],
        "jaccard_join": [8],
        "substring_dedup": [10],
        "packing": [21],
    }
    assert len(stage(spark, docs, "unused").collect()) in expected_counts.get(
        name, range(6, 15)
    )


def test_pipeline_preserves_long_document_and_drops_its_duplicate(spark, tmp_path):
    rng = random.Random(1)
    text = " ".join(
        f"the {''.join(rng.choices('abcdefgh', k=7))}" for _ in range(100_000)
    )
    corpus(spark, [(1, text), (2, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "start", "length")
        .distinct()
        .collect()
    )
    assert {piece.doc_id for piece in pieces} == {1} and sum(
        piece.length for piece in pieces
    ) == len(token_ids(text))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
