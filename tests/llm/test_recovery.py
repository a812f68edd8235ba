"""Tests that randomized operators are deterministic on recomputation and file writes are idempotent."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.recipes import standard_encoding, standard_mix
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.token_files import PackedMatrix
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_corpus

OPERATORS = {
    "sharding": lambda docs: shuffle_into_shards(docs, 5),
    "packing": lambda docs: pack_documents(docs, standard_encoding(), 128).drop("ids"),
    "mixing": lambda docs: standard_mix(
        docs.withColumn("source", F.expr("string(doc_id % 3)"))
    ).spans,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_output_loss(spark, large_routes, name):
    result_df = OPERATORS[name](
        documents(spark, generate_corpus(seed=6, longest=3000)).repartition(4)
    )
    baseline = Counter(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(result_df.collect()) == baseline


def test_matrix_save_is_idempotent(spark, tmp_path):
    batch = pa.record_batch(
        {"doc_id": range(len(EDGE_CASE_TEXTS)), "text": EDGE_CASE_TEXTS}
    )
    (pieces,) = standard_encoding().encoder(spark).pieces([batch], 16)
    (name,) = {
        PackedMatrix.pack(pieces, 16, np.uint16(0)).save(tmp_path.as_uri(), "part")
        for _ in range(2)
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"{name}.ids.npy",
        f"{name}.index.npz",
    ]
