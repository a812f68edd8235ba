"""Approximate nearest neighbour search by Euclidean distance, using an index sharded across the cluster.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors don't cause
skew. Each task searches one shard for one block of queries, and the per-shard results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.collision_index import CollisionIndex, LshParams

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    lsh_params: LshParams = LshParams(),
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return each query's approximate k nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and distance `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact in double
    precision, ties go to the lower id, and a query never matches its own id. If there are fewer than k
    candidates, all are returned. Only vectors of the same dimension are compared. Rows are dropped if the id
    is null, or the vector is null, zero or has a null or non-finite component. Rows are deduplicated by id
    deterministically. If either input is empty, the result is empty.
    """
    n_shards = vectors.count() // shard_rows + 1
    n_blocks = queries.count() // block_rows + 1

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _NEIGHBOURS_SCHEMA.empty_table()
        results = CollisionIndex(*_to_ids_and_matrix(shard), lsh_params).search(
            *_to_ids_and_matrix(query_block), k
        )
        result_arrays = [
            (np.full(len(result.ids), result.query_id), result.ids, result.distances)
            for result in results
        ]
        return pa.table(
            list(map(np.concatenate, zip(*result_arrays))), schema=_NEIGHBOURS_SCHEMA
        )

    tile_keys = ("dimensions", "shard", "block")
    grouped_vectors = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy(*tile_keys)
    grouped_queries = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy(*tile_keys)
    candidates = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_shard, from_arrow_schema(_NEIGHBOURS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition the valid rows by id and replicate each once per partition of the other input."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    return df.where(is_valid).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").alias("embedding"),
        F.size("embedding").alias("dimensions"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).alias(partition_col),
        F.explode(F.expr(f"sequence(0L, {n_replicas - 1}L)")).alias(replica_col),
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids and their embedding matrix, keeping the first vector in byte order for duplicate ids."""
    ids = table["vec_id"].to_numpy()
    matrix = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    order = np.argsort(matrix.view(f"V{matrix[0].nbytes}").ravel())
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, matrix[order[first_indices]]
