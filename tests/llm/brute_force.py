"""Brute-force, single-process reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from tallyhouse.llm.recipes import standard_encoding
from tests.llm.corpora import Texts


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def word_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


@cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None) -> list[int]:
    """Tokenize the text and append the end-of-document token (id 1)."""
    return [
        *tokenizer(standard_encoding().path)
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


def shingle_sets(texts: Texts, ngram_size: int) -> dict[int, set]:
    shingles = {}
    for doc_id, text in texts:
        words = [word.encode().lower().decode() for word in split_words(text)]
        shingles[doc_id] = (
            set(word_ngrams(words, min(ngram_size, len(words)))) if words else set()
        )
    return shingles


def jaccard_links(
    shingles: dict[int, set], threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    """Return (lower id, higher id, intersection size, union size) for each pair meeting the Jaccard threshold."""
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    pairs = (
        (a, b, overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in overlaps
    )
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in pairs
        if 100 * overlap >= threshold_pct * union > 0
    ]


def jaccard_components(
    texts: Texts, ngram_size: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    shingles = shingle_sets(texts, ngram_size)
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b, _, _ in jaccard_links(shingles, threshold_pct):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


def deduplicate_passages(texts: Texts, ngram_size: int) -> dict[int, list[str]]:
    seen, deduped = set(), {}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        words = split_words(text)
        ngrams = word_ngrams(words, ngram_size)
        dup_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(ngram_size)
        }
        deduped[doc_id] = [
            word for position, word in enumerate(words) if position not in dup_positions
        ]
        seen.update(ngrams)
    return deduped


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    dup_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(dup_positions),
    )
