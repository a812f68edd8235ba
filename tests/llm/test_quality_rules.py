"""Tests for quality metrics against brute force, and for quality rules on synthetic and labelled documents."""

from __future__ import annotations

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.brute_force import compute_base_metrics
from tests.llm.corpora import documents, generate_corpus

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_metrics_match_brute_force(spark):
    extra_texts = [
        "x y z " * 70_000,
        "a b a b a",
        "l\n \nl\nl\r\n \n#<&>\nl",
        "a b c a b",
        "ab c d x a bc d",
    ]
    texts = [*generate_corpus(4), *((None, text) for text in extra_texts * 2)]
    docs = documents(spark, texts)
    rows = (
        apply_quality_rules(docs.withColumn("KEPT", docs.text))
        .select("text", *BASE_METRIC_COLUMNS, "kept", "row")
        .collect()
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row[1:6] == compute_base_metrics(row.text)
            and row.kept in (True, False)
            and row.row == "mine"
        )


def test_each_rule_flags_only_the_violating_document(spark):
    rng = random.Random(0)
    words = [
        word
        for _ in range(40)
        for word in ("the", "".join(rng.choices("abcdefgh", k=7)))
    ]
    lines = [" ".join(words[start : start + 10]) for start in range(0, 80, 10)]
    text_by_rule = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words * 2),
        "word_length": " ".join(words) + " " + "z" * 900,
        "symbols": " | ".join(lines) + " <> <>",
        "few_letters": " ".join(f"{line} {'7' * 40}" for line in lines),
        "shouting": " ".join(word if word == "the" else word.upper() for word in words),
        "few_stop_words": " ".join(words).replace("the ", "thy "),
        "repeated_lines": "\n".join(lines) + "\nmore" * 12,
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "… \n".join(lines),
    }
    rows = (
        apply_quality_rules(documents(spark, list(enumerate(text_by_rule.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.broken_rules, row.kept) for row in rows] == [
        ([rule] if rule else [], not rule) for rule in text_by_rule
    ]


def test_custom_rule_threshold_is_exact_and_inclusive(spark):
    docs = documents(
        spark, [(0, "#" * 7 + "a" * 93), (1, "#" * 8 + "a" * 92), (2, None)]
    )
    result_df = apply_quality_rules(
        docs, [Rule("symbols", "n_symbols", per="word_chars", most=0.07)]
    ).orderBy("doc_id")
    assert [row.kept for row in result_df.collect()] == [True, False, True]
    assert (
        apply_quality_rules(docs, []).where("kept").count() == 3
        and apply_quality_rules(docs.limit(0)).count() == 0
    )
    with pytest.raises(ValueError):
        Rule("typo", "n_wrods")


def test_quality_results_match_labels(spark, sample):
    result_df = queries.quality_verdicts(spark, sample)
    labelled_df = result_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    ).where("NOT base_failed")
    rows = labelled_df.select("kept", "quality").collect()
    assert sum(kept == bool(quality) for kept, quality in rows) >= 0.99 * len(rows)
    assert result_df.where(
        "base_failed <> (n_words < 50 OR 2 * n_repeat_words > n_words)"
    ).isEmpty()
    assert result_df.where("base_failed AND kept").isEmpty()


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(
    spark, sample, capsys
):
    queries.quality_verdicts(spark, sample).where("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        not any(node in plan for node in ("Exchange", "Python", "Arrow"))
        and plan.count("xxhash64") == 1
    )
