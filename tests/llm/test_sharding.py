"""Tests that sharding produces exact shard sizes, preserves all rows and shuffles uniformly."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    CommunicationMatrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import documents, generate_corpus


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


@pytest.mark.parametrize("scale", [1, 10**9])
def test_communication_matrix_has_exact_marginals_and_hypergeometric_moments(scale):
    sent = np.array([30, 0, 50, 20]) * scale
    received = np.array([60, 40]) * scale
    samples = np.array(
        [
            list(map(CommunicationMatrix(sent, received, seed).row, range(4)))
            for seed in range(3000)
        ]
    )
    assert (samples.sum(axis=2) == sent).all() and (
        samples.sum(axis=1) == received
    ).all()
    variance = 50 * scale * 0.6 * 0.4 * 50 * scale / (100 * scale - 1)
    assert samples[:, 2, 0].mean() == pytest.approx(30 * scale, abs=0.1 * variance**0.5)
    assert samples[:, 2, 0].var() == pytest.approx(variance, rel=0.1)


@pytest.mark.parametrize("count, shards", [(0, 4), (3, 16), (250, 1), (250, 7)])
def test_assigns_each_row_a_unique_shard_position(spark, large_routes, count, shards):
    docs = documents(
        spark, [(None, None), *[(1, "the same row")] * 80, *generate_corpus(2)][:count]
    )
    rows = shuffle_into_shards(docs.withColumn("SHARD", docs.text), shards).collect()
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        count, shards
    )
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, docs.collect()))


def test_shuffle_is_reproducible_and_uncorrelated_with_input_order(spark):
    def get_shuffled_ids(seed: int) -> list[int]:
        sharded_df = shuffle_into_shards(spark.range(0, 20_000, 1, 5), 4, seed)
        return (
            sharded_df.toArrow()
            .sort_by([("shard", "ascending"), ("slot", "ascending")])["id"]
            .to_pylist()
        )

    order = get_shuffled_ids(1)
    assert order == get_shuffled_ids(1) != get_shuffled_ids(2)
    for before, after in [(range(20_000), order), (order[:-1], order[1:])]:
        bin_counts = np.histogram2d(before, after, bins=10)[0]
        assert 45 < ((bin_counts - 200) ** 2 / 200).sum() < 130


def test_rows_are_shuffled_once_with_broadcast_disabled(spark, large_routes, capsys):
    shuffle_into_shards(documents(spark, generate_corpus(2)), 7).explain("formatted")
    exchanges = re.findall(r"\d\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("row#" in exchange for exchange in exchanges) == 1


def test_written_shards_are_sorted_by_slot(spark, folder):
    write_shards(shuffle_into_shards(spark.range(1000), 3), folder, "shards")
    files = sorted(
        Path(str(folder).removeprefix("file:"), "shards", "shard=0").glob("*.parquet")
    )
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(334))


def test_sample_sharding_preserves_all_documents(spark, sample, sample_texts):
    rows = queries.shuffled_shards(spark, sample).collect()
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(sample_texts), 16
    )
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 1 for doc_id, text in sample_texts
    }
