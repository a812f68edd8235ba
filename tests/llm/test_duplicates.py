"""Tests for the Jaccard join and substring deduplication against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.frequent import find_frequent_shingles
from tallyhouse.llm.jaccard_join import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
)
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.super_kmers import WindowCounter
from tallyhouse.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_words,
    generate_corpus,
)

SAMPLE_TOKENS = [
    "a",
    "A",
    "é",
    "\x00",
    "eightlet",
    "longer-than-sixteen-bytes",
    " ",
    "\n",
]
WHITESPACE_SEPARATORS = [" ", "\n", " \t\r"]


def collect_by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(SAMPLE_TOKENS)).map("".join), min_size=1
    ),
    st.integers(1, 5),
)
def test_shingle_ids_are_equal_iff_words_are_equal(texts, width):
    word_lists = [brute_force.split_words(text) for text in texts]
    shingles = [
        ngram
        for words in word_lists
        if words
        for ngram in brute_force.word_ngrams(words, min(width, len(words)))
    ]
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:])
    for shingle_ids, _ in (words.shingle_hashes(width), words.shingle_ranks(width)):
        assert (
            len(set(zip(shingle_ids.tolist(), shingles, strict=True)))
            == len(set(shingles))
            == len(set(shingle_ids))
        )


@given(st.lists(st.none() | st.lists(st.sampled_from(SAMPLE_TOKENS)).map("".join)))
def test_whitespace_normalization_preserves_words(texts):
    words = Words.of(pa.array(texts, pa.string())).single_spaced()
    for text, (start, end) in zip(texts, pairwise(words.bounds), strict=True):
        text_bytes = (
            words.data[words.starts[start] : words.ends[end - 1]].tobytes()
            if start < end
            else b""
        )
        assert text_bytes.decode() == " ".join(brute_force.split_words(text))


@pytest.mark.parametrize(
    "width, percent, boundary", [(3, 90, None), (5, 80, 60), (2, 55, 10**6), (3, 80, 0)]
)
def test_components_match_brute_force_on_all_code_paths(
    spark, large_routes, width, percent, boundary
):
    texts = generate_corpus(seed=percent + width)
    docs = documents(spark, [*texts, *texts[:20], (None, "one")])
    components_df = JaccardJoin(
        docs, width, percent, boundary, block_bytes=12_000
    ).components()
    assert collect_by_id(components_df) == brute_force.jaccard_components(
        texts, width, percent
    )


def test_finds_all_links_between_distinct_shingle_sets(spark, large_routes):
    texts = generate_corpus(seed=5)
    expected = brute_force.jaccard_links(brute_force.shingle_sets(texts, 3), 80)
    join = JaccardJoin(documents(spark, texts), 3, 80, boundary=60, block_bytes=30_000)
    link_counts = collect_by_id(join.link_counts())
    degrees = Counter(doc_id for link in expected for doc_id in link[:2])
    duplicate_of = {
        right: left
        for left, right, intersection, union in reversed(expected)
        if intersection == union
    }
    assert link_counts == {
        doc_id: (duplicate_of.get(doc_id, doc_id), degrees[doc_id])
        for doc_id, _ in texts
    }
    assert sorted(join.links().collect()) == [
        link for link in expected if not duplicate_of.keys() & link[:2]
    ]


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_words(random.Random(1), 14)
    words_b = generate_words(random.Random(2), 18)
    texts = list(
        enumerate(map(" ".join, [words_a, words_a[:12], words_b, words_b[:15], [], []]))
    )
    docs = documents(spark, texts)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [0, 2, 3, 4, 5]


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(list_length: int) -> int:
        sets_df = spark.range(10, 2000).selectExpr(
            "id AS n_shingles", "sequence(0, id DIV 10 + 1) AS prefix"
        )
        return choose_size_boundary(
            sets_df.selectExpr("*", f"size(prefix) * {list_length}D AS list_entries"),
            90,
        )

    assert (
        compute_boundary(2)
        < 40
        < compute_boundary(10_000)
        < 1000
        < compute_boundary(10**7)
    )


def test_sample_components_match_brute_force(spark, sample, sample_texts):
    assert collect_by_id(
        queries.similar_documents(spark, sample)
    ) == brute_force.jaccard_components(sample_texts, 3, 90)


@pytest.mark.parametrize(
    "window, bucket_bytes", [(50, 2 << 20), (9, 2 << 20), (1, 2 << 20), (12, 200)]
)
def test_passage_dedup_matches_brute_force(spark, large_routes, window, bucket_bytes):
    texts = generate_corpus(seed=window)
    docs = documents(spark, [*texts, *texts[:20], (None, "one")])
    result_df = remove_repeated_passages(
        docs.withColumn("n_words", docs.text), window, bucket_bytes
    )
    assert result_df.columns == [*docs.columns, "n_words", "n_removed", "removed"]
    expected = brute_force.deduplicate_passages(texts, window)
    originals = dict(texts)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(originals)
    for row in rows:
        assert brute_force.split_words(row.text) == expected[row.doc_id]
        assert row.n_words == len(brute_force.split_words(originals[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed or row.text == originals[row.doc_id]
        assert {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def test_oversized_bucket_is_deferred_and_whitespace_variants_do_not_overflow(spark):
    rng = random.Random(3)
    counter = WindowCounter(
        20, 1, find_frequent_shingles(documents(spark, []), 1), b"", bucket_bytes=2000
    )

    def count_deferred(texts: list[str]) -> int:
        batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(
            max_chunksize=1
        )
        super_kmers = (
            pa.Table.from_batches(counter.cut(batches))
            .sort_by("minimiser")
            .to_batches(max_chunksize=10)
        )
        return sum(
            len(batch["packed"].drop_null()) for batch in counter.repeats(super_kmers)
        )

    assert (
        count_deferred(
            [
                " ".join(["w0", "w1", *generate_words(rng, 18, vocabulary=2)])
                for _ in range(100)
            ]
        )
        == 100
    )
    assert (
        count_deferred(
            [
                "".join(f"w{i}{rng.choice(WHITESPACE_SEPARATORS)}" for i in range(20))
                for _ in range(100)
            ]
        )
        == 0
    )


def test_passage_dedup_preserves_surrounding_whitespace(spark):
    texts = [(1, "p q r"), (2, "a\tb\np  q r c\n\nd"), (3, "x y z x y z")]
    deduped_df = remove_repeated_passages(documents(spark, texts), window=3).select(
        "doc_id", "text", "removed"
    )
    assert collect_by_id(deduped_df) == {
        1: ("p q r", []),
        2: ("a\tb\nc\n\nd", [(2, 5)]),
        3: ("x y z x y z", []),
    }


def test_sample_passage_dedup_matches_brute_force(spark, sample, sample_texts):
    deduped = brute_force.deduplicate_passages(sample_texts, 50)
    expected = {}
    for doc_id, text in sample_texts:
        n_words = len(brute_force.split_words(text))
        expected[doc_id] = (
            n_words,
            n_words - len(deduped[doc_id]),
            sha256(" ".join(deduped[doc_id]).encode()).hexdigest(),
        )
    assert collect_by_id(queries.deduplicated_passages(spark, sample)) == expected


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_empty_or_blank_input_passes_through(spark, texts):
    docs = documents(spark, texts, clashing=False)
    join = JaccardJoin(docs)
    assert collect_by_id(join.components()) == {
        doc_id: (0, doc_id) for doc_id, _ in texts
    }
    assert collect_by_id(join.link_counts()) == {
        doc_id: (doc_id, 0) for doc_id, _ in texts
    }
    assert collect_by_id(remove_repeated_passages(docs)) == {
        doc_id: (text, 0, 0, []) for doc_id, text in texts
    }
