"""Tests for nearest neighbour search against a brute-force implementation."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.collision_index import CollisionIndex, LshParams
from tallyhouse.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(vectors: dict, query_id: int, k: int) -> list[tuple[float, int]]:
    query = np.array(vectors[query_id], float)
    return sorted(
        (np.linalg.norm(vector - query), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )[:k]


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_index_has_high_recall_and_verifies_few_candidates(spread):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((5000, 32))
        + np.repeat(rng.standard_normal((50, 32)), 100, 0) * spread
    )
    ids = np.arange(5000)
    results = list(
        CollisionIndex(ids, vectors, LshParams()).search(ids[::100], vectors[::100], 10)
    )
    expected = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]
        for query in vectors[::100]
    ]
    assert (
        sum(
            len(set(result.ids) & set(expected_ids))
            for result, expected_ids in zip(results, expected)
        )
        >= 0.97 * 500
    )
    assert np.mean([result.verified for result in results]) < 0.15 * 5000


def test_recall_on_sample(spark, large_sample):
    table = pq.read_table(f"{large_sample}/embeddings.parquet")
    vectors = dict(
        zip(table["vec_id"].to_pylist(), np.array(table["embedding"].to_pylist()))
    )
    expected = {
        (query_id, vec_id): score
        for query_id in vectors
        if query_id % 100 == 0
        for score, vec_id in brute_force_knn(vectors, query_id, 10)
    }
    rows = queries.nearest_embeddings(spark, large_sample).collect()
    hits = [row for row in rows if (row.query_id, row.vec_id) in expected]
    assert len(rows) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], rel=1e-14)
        for row in hits
    )


def test_breaks_ties_by_lowest_id_across_shards(spark):
    vectors = {
        vec_id: [1.0, 2.0] if vec_id % 3 else [float(vec_id), 0.5]
        for vec_id in range(120)
    }
    df = spark.createDataFrame(list(vectors.items()) * 2, SCHEMA).withColumn(
        "shard", F.lit("mine")
    )
    neighbours_df = nearest_neighbours(
        df,
        df.where("vec_id < 9"),
        5,
        LshParams(miss_rate=1e-6),
        shard_rows=50,
        block_rows=8,
    )
    expected = [
        (query_id, rank, vec_id, pytest.approx(score))
        for query_id in range(9)
        for rank, (score, vec_id) in enumerate(brute_force_knn(vectors, query_id, 5), 1)
    ]
    assert sorted(map(tuple, neighbours_df.collect())) == expected


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (10, [3.0, 0.0]),
        (11, [0.0, 4.0]),
        (12, [1.0, 1.0, 1.0]),
        (None, [3.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_vector_rows], SCHEMA
    )
    assert sorted(nearest_neighbours(df, df, 10).collect()) == [
        (10, 1, 11, 5.0),
        (11, 1, 10, 5.0),
    ]
    assert nearest_neighbours(df.limit(0), df, 10).count() == 0
    assert nearest_neighbours(df, df.limit(0), 10).count() == 0
