"""Find exact Jaccard matches within a bounded block of texts by scanning the posting lists of their shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from tallyhouse.llm.words import Words


def find_components(texts: pa.Array, width: int, percent: int) -> np.ndarray:
    """Label each text with the lowest index in its connected component of the similarity graph."""
    labels = np.arange(len(texts))
    for matches, _, _ in iter_similar_texts(texts, width, percent):
        matched_labels = labels[matches]
        is_matched = np.bincount(matched_labels, minlength=len(texts)) > 0
        labels[is_matched[labels]] = matched_labels.min()
    return labels


def iter_similar_texts(
    texts: pa.Array, width: int, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text, yield the indices of its matches (including itself) and their intersection and union sizes.

    Every text must contain at least one word.
    """
    ranks, counts = Words.of(texts, fold_case=True).shingle_ranks(width)
    postings = np.sort(ranks * len(texts) + np.repeat(np.arange(len(texts)), counts))
    shingles, text_indices = np.divmod(postings[find_runs(postings)[0]], len(texts))
    set_sizes = np.bincount(text_indices)

    lengths, text_indices = _complement_dense_postings(
        find_runs(shingles)[1], text_indices, len(texts)
    )
    offsets = lengths_to_offsets(lengths)
    posting_counts = np.bincount(text_indices, minlength=len(texts))
    lists_by_text = np.repeat(np.arange(len(lengths)), lengths)[
        np.argsort(text_indices)
    ]

    for text_idx, list_ids in enumerate(
        np.split(lists_by_text, lengths_to_offsets(posting_counts)[1:-1])
    ):
        cooccurrences = np.bincount(
            text_indices[concat_ranges(offsets[list_ids], lengths[list_ids])],
            minlength=len(texts),
        )
        n_differing = posting_counts[text_idx] + posting_counts - 2 * cooccurrences
        n_shared = (set_sizes[text_idx] + set_sizes - n_differing) >> 1
        matches = np.flatnonzero(100 * n_shared >= percent * (n_shared + n_differing))
        yield matches, n_shared[matches], n_shared[matches] + n_differing[matches]


def _complement_dense_postings(
    lengths: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each posting list that contains more than half of the texts with its complement.

    This preserves symmetric differences: two texts differ on a shingle if exactly one is in its list,
    complemented or not. Near duplicates share almost all shingles, so few postings are left to scan.
    """
    is_dense = 2 * lengths > n_texts
    in_dense_list = np.repeat(is_dense, lengths)
    complement = np.ones((is_dense.sum(), n_texts), bool)
    complement[
        np.repeat(np.arange(len(complement)), lengths[is_dense]),
        text_indices[in_dense_list],
    ] = False
    return np.append(lengths[~is_dense], complement.sum(axis=1)), np.append(
        text_indices[~in_dense_list], np.nonzero(complement)[1]
    )
