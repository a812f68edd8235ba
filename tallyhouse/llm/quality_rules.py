"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

The default rules follow the published heuristics for web text (Rae et al., "Scaling language models",
2021), with stop words for four languages. Nothing is shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import WORD_PATTERN

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at have from or not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas sur au avec
    el y los se las del por con no una para su es al lo
    """.split())

METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words inside a run of three that occurs more than once",
    "n_lines": "lines that hold a word",
    "n_bullet_lines": "lines that open with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_stop_words": "stop words, in lower case or capitalised",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on the metric `measure`, or on the ratio `measure / per` if `per` is set."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def __post_init__(self):
        if unknown := {self.measure, self.per} - {None, *METRICS}:
            raise ValueError(
                f"rule {self.name} names unknown measures: {sorted(unknown)}"
            )

    def is_broken(self, metrics: Column) -> Column:
        """Return whether the rule is violated. Integer arithmetic keeps boundary cases exact and lets 0/0 pass."""

        def compare_to(bound: float) -> Column:
            ratio = Fraction(str(bound))
            base = metrics[self.per] if self.per else F.lit(1)
            return metrics[self.measure] * ratio.denominator - base * ratio.numerator

        too_low = F.lit(False) if self.least is None else compare_to(self.least) < 0
        return too_low if self.most is None else too_low | (compare_to(self.most) > 0)


DEFAULT_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
    Rule("word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_letters", "n_letters", per="word_chars", least=0.6),
    Rule("shouting", "n_capitals", per="n_letters", most=0.4),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def apply_quality_rules(
    docs_df: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return all rows with the `METRICS` of their full `text`, the names of their `broken_rules`, and a `kept` flag.

    Null text is treated as empty, so all its metrics are 0. Each row, including duplicates, is evaluated
    independently in O(n log n) time for n words. Empty input produces empty output.
    """

    def evaluate_rules(metrics: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.is_broken(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        violations = F.array_compact(rule_names)
        metric_columns = (metrics[name].alias(name) for name in METRICS)
        return F.struct(
            *metric_columns,
            violations.alias("broken_rules"),
            (F.size(violations) == 0).alias("kept"),
        )

    metrics = _compute_metrics(F.coalesce(F.col("text"), F.lit("")), stop_words)
    # The generator blocks predicate pushdown on the result columns, which would recompute the metrics for every row.
    return docs_df.drop(*METRICS, "broken_rules", "kept").select(
        "*", F.inline(F.transform(F.array(metrics), evaluate_rules))
    )


def _compute_metrics(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )

    def count_chars(char_class: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{char_class}+"), 0), "")
        )

    def build_metrics(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        word_chars = F.length(F.array_join(words, ""))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.substring(F.ltrim(line), 1, 1).isin(*"-*•")
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_letters": word_chars - count_chars(r"[^\p{L}\x20\x09-\x0D]"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return F.struct(*(counts[name].cast("bigint").alias(name) for name in METRICS))

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(F.struct(words.alias("words"), lines.alias("lines")), build_metrics)


def _ends_in_ellipsis(line: Column) -> Column:
    return F.substring(F.rtrim(line, F.lit(" \t\r")), -3, 3).rlike(r"(\.\.\.|…)\z")


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sort by hash to find candidates cheaply, then by text to verify them."""

    def get_trigram(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def pack_hash_and_position(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(position)), 32) + position

    def decode_candidate(candidate: Column) -> Column:
        position = candidate.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(position)).alias("run"),
            position.alias("position"),
        )

    def count_covered_words(positions: Column) -> Column:
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(positions, lambda i: F.array(i, i + 1, i + 2)))
            )
        )

    sorted_hashes = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_position)
    )
    candidates = _filter_adjacent_duplicates(
        sorted_hashes, lambda entry: F.shiftright(entry, 32)
    )
    duplicates = _filter_adjacent_duplicates(
        F.sort_array(F.transform(candidates, decode_candidate)),
        lambda entry: entry["run"],
    )
    return F.when(
        F.size(words) > 3, count_covered_words(duplicates["position"])
    ).otherwise(0)


def _filter_adjacent_duplicates(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    def keep_duplicates(array: Column) -> Column:
        return F.filter(
            array,
            lambda x, i: key(x).isin(
                key(F.get(array, i - 1)), key(F.get(array, i + 1))
            ),
        )

    return _let(entries, keep_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which may reference it repeatedly or in nested lambdas."""
    return F.transform(F.array(value), body)[0]
