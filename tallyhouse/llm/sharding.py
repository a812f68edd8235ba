"""A uniform shuffle into shards of exact sizes (Gustedt, "Randomized permutations in parallel", 2003).

Each input partition is permuted locally. The number of rows it sends to each shard is sampled from the
hypergeometric distribution implied by a uniform permutation of all rows, so shard sizes are fixed
before the shuffle. Rows are exchanged once and permuted again within their shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.frames import (
    pack_row_struct,
    random_sort_columns,
    with_exclusive_prefix_sum,
)
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import materialize

# NumPy's hypergeometric sampler requires a population below this limit.
_MAX_POPULATION = 10**9
_ROWS_PER_PARTITION = 2**33


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random `shard` and a `slot` within it, both numbered consecutively from 0.

    Shard sizes differ by at most one, with extra rows going to the lowest-numbered shards. Assignment ignores
    row contents, so nulls, long texts, duplicates and column names have no effect. Empty input produces empty output.
    The result is deterministic for a given seed and input partitioning.
    """
    if num_shards < 1 or seed < 0:
        raise ValueError(
            "there must be at least one shard, and the seed can't be negative"
        )
    permuted_df = pack_row_struct(df, "shard", "slot").sortWithinPartitions(
        F.rand(seed)
    )
    # Materialize the permutation to pin each row to its partition, even if executor loss changes the input splits.
    indexed_df = materialize(
        permuted_df.select(
            "row",
            F.spark_partition_id().alias("sender"),
            (F.monotonically_increasing_id() % _ROWS_PER_PARTITION).alias("position"),
        )
    )
    # Only one count per input partition and one per shard are collected or broadcast.
    partition_ids, counts = (
        column.to_numpy()
        for column in indexed_df.groupBy("sender").count().toArrow().columns
    )
    partition_sizes = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    partition_sizes[partition_ids] = counts
    base_size, remainder = divmod(int(counts.sum()), num_shards)
    marginals = df.sparkSession.sparkContext.broadcast(
        (partition_sizes, base_size + (np.arange(num_shards) < remainder))
    )

    @F.arrow_udf("int")
    def assign_shard(partition_id: pa.Array, position: pa.Array) -> pa.Array:
        return pa.array(
            CommunicationMatrix(*marginals.value, seed).receivers(
                partition_id.to_numpy(), position.to_numpy()
            )
        )

    sort_columns = random_sort_columns(
        df.sparkSession, "sender", "position", F.lit(seed)
    )
    assigned_df = indexed_df.withColumns(
        {"shard": assign_shard("sender", "position"), **sort_columns}
    )
    return with_exclusive_prefix_sum(
        assigned_df, "slot", ["shard"], ["draw", "sender", "position"]
    ).select("row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, parent: Folder, name: str) -> None:
    """Publish a new folder partitioned by shard. Reading a shard's files in name order yields rows sorted by slot."""
    sorted_df = (
        materialize(sharded_df)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    with parent.publish(name) as staging_dir:
        sorted_df.write.mode("append").partitionBy("shard").parquet(str(staging_dir))


class CommunicationMatrix:
    """Row counts from each input partition to each shard under a uniform permutation with the given marginals.

    The full matrix is never materialized. Shard capacity is split recursively between the two halves of the
    partition range by sampling. Each split has its own seed, so a task computes a partition's row by replaying
    the few splits on its path from the root, and all tasks agree without coordination.
    """

    def __init__(self, partition_sizes: np.ndarray, shard_sizes: np.ndarray, seed: int):
        self._sent_before = lengths_to_offsets(partition_sizes)
        self._received = shard_sizes
        self._seed = seed

    def row(self, partition_id: int) -> np.ndarray:
        low = 0
        high = len(self._sent_before) - 1
        capacity = self._received
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self._seed, low, high])
            left_counts = _sample_without_replacement(
                capacity, int(self._sent_before[middle] - self._sent_before[low]), rng
            )
            low, high, capacity = (
                (low, middle, left_counts)
                if partition_id < middle
                else (middle, high, capacity - left_counts)
            )
        return capacity

    def receivers(self, partition_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the shard for each (partition, position) pair. A partition's first rows go to shard 0, and so on."""
        shard_ids = np.zeros(len(partition_ids), np.int32)
        for partition_id in np.unique(partition_ids).tolist():
            mask = partition_ids == partition_id
            shard_ids[mask] = np.searchsorted(
                self.row(partition_id).cumsum(), positions[mask], side="right"
            )
        return shard_ids


def _sample_without_replacement(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from a population of any size.

    A binomial draw with p = 0.5 splits a large population into the head and tail of a random permutation.
    Sampling continues in whichever part contains the cutoff at `sample_size`.
    """
    sampled = np.zeros_like(population)
    while population.sum() >= _MAX_POPULATION:
        head = rng.binomial(population, 0.5)
        if head.sum() >= sample_size:
            population = head
        else:
            sampled = sampled + head
            population = population - head
            sample_size = sample_size - int(head.sum())
    return sampled + rng.multivariate_hypergeometric(population, sample_size)
