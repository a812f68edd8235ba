"""Tests for source mixing: per-source targets, block layout and even interleaving."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import Corpus, golden_stride
from tallyhouse.llm.recipes import standard_mix
from tests.llm.brute_force import split_words
from tests.llm.corpora import LARGE_SCALE_CONF, documents, generate_corpus

SOURCE_EXPR = "IF(coalesce(text, '') = '', 'blank', array('a', 'B', 'é', NULL, 'z')[pmod(doc_id, 5)])"


def compute_expected_targets(
    sizes: dict, weights: dict, volume: float, epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        scale = (volume * sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        newly_capped = {
            source: epochs * sizes[source]
            for source in uncapped
            if uncapped[source] * scale > epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(usage, weights: dict, volume: float, epochs: int) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(sizes, weights, volume, epochs)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= 0.5
            and row.taken <= epochs * row.size
        )


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30_030, 2**17])
def test_golden_stride_yields_low_discrepancy_permutation(slots):
    points = np.arange(slots) * golden_stride(slots) % slots
    assert len(set(points)) == slots
    in_interval = (points >= slots // 5) & (points < slots // 2)
    assert np.abs(np.cumsum(in_interval - in_interval.mean())).max() < 5


@pytest.mark.parametrize("volume", [0.3, 1.2, 9])
def test_mix_meets_targets_with_fixed_size_blocks(spark, configure, volume):
    texts = generate_corpus(3)
    docs = documents(spark, [*texts, *texts[:9], (None, "no id")]).withColumn(
        "source", F.expr(SOURCE_EXPR)
    )
    weights = {"a": 3.0, "B": 1.0, None: 2.5, "blank": 1.0, "z": 0.0, "absent": 5.0}
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    mix = Corpus.measure(docs).mix(weights_df, volume, max_epochs=3, block=64)
    usage = mix.usage().collect()
    spans = sorted(mix.spans.collect(), key=lambda span: (span.slot, span.offset))
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text in texts
    )
    assert_meets_targets(usage, weights, volume, 3)

    size_by_slot = defaultdict(int)
    source_by_slot = {}
    for span in spans:
        assert (
            span.offset == size_by_slot[span.slot]
            and source_by_slot.setdefault(span.slot, span.source) == span.source
        )
        size_by_slot[span.slot] += span.length
    assert list(size_by_slot) == list(range(len(size_by_slot)))
    assert sum(size != 64 for size in size_by_slot.values()) <= len(
        set(source_by_slot.values())
    )
    is_first_source = np.array([source == "a" for source in source_by_slot.values()])
    assert np.abs(np.cumsum(is_first_source - is_first_source.mean())).max() < 4

    configure(LARGE_SCALE_CONF)
    assert set(
        Corpus.measure(docs.repartition(3))
        .mix(weights_df, volume, 3, block=64)
        .spans.collect()
    ) == set(spans)


def test_sample_mix_uses_standard_weights(spark, sample):
    usage = queries.source_mix(spark, sample).collect()
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted({row.source for row in usage}))
    }
    assert_meets_targets(usage, weights, 1.5, 2)


@pytest.mark.parametrize("texts", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_yields_empty_mix(spark, texts):
    mix = standard_mix(
        documents(spark, texts).withColumn("source", F.lit(None).cast("string"))
    )
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [
        (0.0, 0)
    ] * len(texts)
    assert mix.whole_documents().count() == 0
