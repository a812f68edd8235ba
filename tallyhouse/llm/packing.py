"""Pack documents into training sequences with little padding by solving a cutting-stock problem.

A document is split only if it is longer than a sequence. Spark aggregates the pieces into a histogram of at
most 512 length classes, a linear program chooses which classes share a sequence and how often, and each piece
is assigned to a sequence by its rank in its class. Ranking uses range buckets, so no task has to sort a large class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.cutting_stock import Plan, solve_cutting_stock
from tallyhouse.llm.frames import (
    pack_row_struct,
    random_sort_columns,
    with_exclusive_prefix_sum,
)
from tallyhouse.llm.tokens import ID_TYPE, Encoding, tokenize_into_pieces
from tallyhouse.storage.scratch import materialize

_LENGTH_CLASSES = 512
_RANGES_PER_TASK = 8
_ALLOCATIONS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("size", "first_rank", "end_rank", "per_sequence", "first_sequence"), pa.int64()
    )
)


def pack_documents(docs: DataFrame, encoding: Encoding, capacity: int) -> DataFrame:
    """Return the pieces from `tokenize_into_pieces`, each with its `sequence_id` and `offset` in that sequence.

    Every row is packed independently, including duplicates and rows with a null `doc_id`. Null text is
    treated as empty, other columns are ignored, and empty input produces no pieces.
    """
    return place_pieces(tokenize_into_pieces(docs, encoding, capacity), capacity)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`. Both start at 0 and leave no gaps.

    Other columns are passed through and determine the order of pieces within a length class, so the result
    depends only on the input rows, not on their partitioning.
    """
    spark = pieces.sparkSession
    class_width = -(-capacity // _LENGTH_CLASSES)
    scaled_capacity = capacity // class_width
    size = F.when(
        F.col("row.length").between(1, capacity),
        F.expr(
            f"least((row.length + {class_width - 1}) DIV {class_width}, {scaled_capacity})"
        ),
    ).otherwise(
        F.raise_error(F.lit(f"a piece must have a length from 1 to {capacity}"))
    )
    rows = pack_row_struct(pieces, "sequence_id", "offset")
    sized_pieces = materialize(
        rows.withColumns({"size": size, **random_sort_columns(spark, "row")})
    )

    sizes, demand = (
        np.array(sorted(sized_pieces.groupBy("size").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    # Safe to broadcast: the plan has only a few patterns per length class, regardless of corpus size.
    allocations = F.broadcast(
        spark.createDataFrame(
            _build_allocations(
                sizes, solve_cutting_stock(sizes, demand, scaled_capacity)
            )
        )
    )

    # Scale each class's range bucket count by its share of the pieces, so there are few bucket totals to combine.
    bucket_scale = np.zeros(scaled_capacity + 1)
    bucket_scale[sizes] = np.minimum(_RANGES_PER_TASK * demand / demand.sum(), 1)
    range_bucket = F.floor(F.col("stretch") * F.lit(bucket_scale)[F.col("size")])
    ranked = with_exclusive_prefix_sum(
        sized_pieces.withColumn("stretch", range_bucket),
        "rank",
        ["size"],
        ["draw", "row"],
    )
    matched = ranked.join(allocations, "size").where(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned = matched.selectExpr(
        "row",
        "rank",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("row.length"), "rank"
    )
    offset = F.sum("row.length").over(sequence_window) - F.col("row.length")
    return assigned.select("row.*", "sequence_id", offset.alias("offset"))


def build_padded_sequences(
    placed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `capacity` and its ordered `pieces` (doc_id, start, length)."""
    piece = F.struct("doc_id", "start", "length").alias("piece")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", piece)))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("parts.piece").alias("pieces")
    )


def _build_allocations(sizes: np.ndarray, plan: Plan) -> pa.Table:
    """Return one row per pattern and size, with the allocated rank range and the pattern's first sequence id."""
    rows = []
    next_rank = np.zeros(len(sizes), np.int64)
    next_sequence = 0
    for pattern, n_sequences in plan:
        for size_idx in np.flatnonzero(pattern):
            end_rank = next_rank[size_idx] + pattern[size_idx] * n_sequences
            rows.append(
                (
                    sizes[size_idx],
                    next_rank[size_idx],
                    end_rank,
                    pattern[size_idx],
                    next_sequence,
                )
            )
            next_rank[size_idx] = end_rank
        next_sequence += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_ALLOCATIONS_SCHEMA)).T),
        schema=_ALLOCATIONS_SCHEMA,
    )
