"""Tests for encoding, counting, packing and writing tokens against the reference tokenizer."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.best_fit import best_fit_decreasing
from tallyhouse.llm.cutting_stock import (
    find_best_patterns,
    solve_cutting_stock,
    solve_lp_relaxation,
)
from tallyhouse.llm.packing import pack_documents, build_padded_sequences, place_pieces
from tallyhouse.llm.recipes import standard_encoding
from tallyhouse.llm.token_counts import LengthHistogram
from tallyhouse.llm.token_files import TokenFiles
from tallyhouse.llm.tokens import Encoding
from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_corpus

TEXTS = [
    *generate_corpus(1),
    (None, "a row without an id"),
    (7, "twice the same row"),
    (7, "twice the same row"),
]
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'sStl1é\u00a0\u2003\u3000\x1c\x85Я日𝄞",
    "  ",
    "the",
    "<|endoftext|>",
]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_pieces(texts, capacity: int) -> Counter:
    encoded = [(doc_id, token_ids(text)) for doc_id, text in texts]
    return Counter(
        (doc_id, start, as_bytes(ids[start : start + capacity]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )


def sequence_lengths(pieces, sequence_key=lambda piece: piece.sequence_id) -> dict:
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[sequence_key(piece)]
        lengths[sequence_key(piece)] += piece.length
    return lengths


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_path(request, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoding(path).encoder(spark), path


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder_and_path, texts):
    encoder, path = encoder_and_path
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer(path).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_new_encoder_matches_tokenizer_on_edge_case_combinations(spark):
    texts = ["".join(fragments) for fragments in product(EDGE_CASE_FRAGMENTS, repeat=3)]
    ids, lengths = standard_encoding().encoder(spark).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == list(
        map(token_ids, texts)
    )


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    text = pa.array(["a <|endoftext|> b"])
    path = standard_encoding().path
    assert 50256 in Encoding(path).encoder(spark).encode(text)[0]
    assert (
        50256
        not in Encoding(path, specials_as_text=True).encoder(spark).encode(text)[0]
    )


def test_length_histogram_statistics_match_brute_force(spark):
    lengths = sorted(len(token_ids(text)) - 1 for _, text in TEXTS)
    histogram = LengthHistogram.of(
        documents(spark, TEXTS), standard_encoding(end_id=None)
    )
    assert tuple(histogram.totals().first()) == (len(lengths), sum(lengths))
    profile = histogram.profile().collect()
    limits = histogram.at_limits([0, 7, 512, 10**9]).collect()
    assert {row.n_tokens: row.documents for row in profile} == Counter(lengths)
    assert len(limits) == 4
    for row in profile + limits:
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.quantile == sum(length <= row.n_tokens for length in lengths) / len(
            lengths
        )
    probabilities = [0.01, 0.5, 0.99, 1.0]
    expected = {p: lengths[ceil(p * len(lengths)) - 1] for p in probabilities}
    assert dict(histogram.quantiles(probabilities).collect()) == expected


def test_knapsack_finds_optimal_pattern_for_each_size():
    sizes = np.array([2, 3, 5, 7])
    prices = np.array([0.1, 0.26, -0.2, 0.63])
    feasible_patterns = [
        pattern
        for pattern in map(np.array, product(range(9), repeat=4))
        if pattern @ sizes <= 16
    ]
    optimal_values = [
        max(pattern @ prices for pattern in feasible_patterns if pattern[item])
        for item in range(4)
    ]
    assert find_best_patterns(sizes, prices, 16) @ prices == pytest.approx(
        optimal_values
    )


def test_column_generation_beats_greedy_packing_on_known_worst_case():
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    assert best_fit_decreasing(np.repeat(sizes, demand), 100)[0].max() + 1 == 1100
    assert solve_lp_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(
        900, abs=0.01
    )
    assert sum(count for _, count in solve_cutting_stock(sizes, demand, 100)) == 900


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**10)))
def test_cutting_stock_plan_meets_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = solve_cutting_stock(sizes, demand, 40)
    assert all(pattern @ sizes <= 40 and count > 0 for pattern, count in plan)
    assert np.all(sum(pattern * count for pattern, count in plan) == demand)
    assert sum(count for _, count in plan) <= solve_lp_relaxation(sizes, demand, 40)[
        1
    ].sum() + len(sizes)


def test_packed_sequences_contain_each_token_once(spark, large_routes):
    packed_df = pack_documents(documents(spark, TEXTS), standard_encoding(), 300)
    pieces = packed_df.collect()
    assert Counter(
        (piece.doc_id, piece.start, bytes(piece.ids)) for piece in pieces
    ) == expected_pieces(TEXTS, 300)
    lengths = sequence_lengths(pieces)
    assert sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= 300
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in build_padded_sequences(packed_df, 300, pad_id=9).collect()
    }
    assert all(
        sequences[piece.sequence_id].startswith(piece.ids, 4 * piece.offset)
        for piece in pieces
    )
    assert all(
        sequences[sequence_id][4 * length :] == as_bytes([9] * (300 - length))
        for sequence_id, length in lengths.items()
    )


def test_place_pieces_preserves_other_columns_and_is_partition_independent(spark):
    pieces_df = spark.range(400).selectExpr(
        "id", "if(id < 200, 700, id * 2) AS length", "'mine' AS rank", "-1 AS offset"
    )
    placed = sorted(place_pieces(pieces_df, 1001).collect())
    assert placed == sorted(place_pieces(pieces_df.repartition(3), 1001).collect())
    assert {piece.rank for piece in placed} == {"mine"} and max(
        sequence_lengths(placed).values()
    ) <= 1001


def test_sample_packing_has_low_padding_ratio(spark, sample, sample_texts):
    expected = {
        (doc_id, start, zlib.crc32(ids))
        for doc_id, start, ids in expected_pieces(sample_texts, 2048)
    }
    packed_df = queries.packed_pieces(spark, sample)
    matrices_df = queries.token_matrices(spark, sample)
    for pieces, sequence_key, max_padding_ratio in [
        (packed_df.collect(), lambda piece: piece.sequence_id, 0.01),
        (matrices_df.collect(), lambda piece: (piece.matrix, piece.matrix_row), 0.04),
    ]:
        assert sorted(
            (piece.doc_id, piece.start, piece.ids_crc32) for piece in pieces
        ) == sorted(expected)
        lengths = sequence_lengths(pieces, sequence_key).values()
        assert max(lengths) <= 2048 and sum(lengths) >= (
            1 - max_padding_ratio
        ) * 2048 * len(lengths)


@given(st.lists(st.integers(1, 16)))
def test_segment_tree_selects_best_fit_bin(lengths):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=16,
        )
        if best_fit < 16:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    bins, _ = best_fit_decreasing(np.array(lengths, np.int64), 16)
    assert sorted(16 - np.bincount(bins, lengths)) == sorted(remaining_capacities)


@pytest.mark.parametrize("pad_id, id_type", [(0, np.uint16), (70_000, np.uint32)])
def test_token_files_round_trip(spark, folder, large_routes, pad_id, id_type):
    files = TokenFiles(folder)
    files.write(
        documents(spark, TEXTS),
        standard_encoding(),
        capacity=100,
        pad_id=pad_id,
        pool_tokens=2000,
    )
    segments = files.segments().collect()
    assert Counter(
        (row.doc_id, row.start, bytes(row.ids)) for row in segments
    ) == expected_pieces(TEXTS, 100)
    lengths = sequence_lengths(segments, lambda row: (row.matrix, row.matrix_row))
    for entry in files.manifest().collect():
        matrix = files.load(entry.matrix)
        mmap_ids = np.load(
            Path(
                str(folder).removeprefix("file:"), "matrices", f"{entry.matrix}.ids.npy"
            ),
            mmap_mode="r",
        )
        assert (mmap_ids.shape, mmap_ids.dtype) == ((entry.sequences, 100), id_type)
        assert all(
            (ids[lengths[entry.matrix, row] :] == pad_id).all()
            for row, ids in enumerate(mmap_ids)
        )
        positions = [
            position
            for length in np.diff(matrix.cu_seqlens)
            for position in range(length)
        ]
        assert matrix.position_ids().ravel().tolist() == positions
    with pytest.raises(FileExistsError):
        files.write(documents(spark, TEXTS), standard_encoding(), capacity=100)


def test_input_without_tokens_yields_empty_results(spark, folder):
    empty_df = documents(spark, [])
    encoding = standard_encoding()
    assert pack_documents(empty_df, encoding, 64).count() == 0
    assert tuple(LengthHistogram.of(empty_df, encoding).totals().first()) == (0, 0)
    for name, docs in {
        "empty": empty_df,
        "blank": documents(spark, list(enumerate(EDGE_CASE_TEXTS[:2]))),
    }.items():
        files = TokenFiles(folder / name)
        files.write(docs, standard_encoding(end_id=None), 64)
        assert files.segments().count() == 0
