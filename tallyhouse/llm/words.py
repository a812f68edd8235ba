"""Vectorized word splitting and shingling for batches of texts.

A word is a maximal run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    mix,
    concat_ranges,
    find_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a shared byte buffer.

    Word i is `data[starts[i]:ends[i]]`, and text t contains the words in the range `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> Words:
        """Split UTF-8 texts into words. Null text has no words. `fold_case` lowercases ASCII letters only."""
        data, text_offsets = to_byte_buffer(texts)
        if fold_case:
            data = data | (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        is_word_byte = ~_is_whitespace(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(is_word_byte > continues_word[1:]) + 1,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def single_spaced(self) -> Words:
        """Collapse whitespace between words to single spaces, so equal word sequences have identical bytes."""
        keep_mask = ~_is_whitespace(self.data)
        keep_mask[self.ends[self.ends < len(self.data)]] = True
        follows_whitespace = self.starts[1:] > self.ends[:-1]
        ends = np.cumsum(self.ends - self.starts)
        ends[1:] += np.cumsum(follows_whitespace)
        data = self.data[keep_mask]
        data[ends[:-1][follows_whitespace]] = ord(" ")
        return Words(data, ends - (self.ends - self.starts), ends, self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        hashes = mix(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * _HASH_STEP
        )

        long_words = np.flatnonzero(sizes > 8)
        tail_block_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        block_offsets = concat_ranges(1, tail_block_counts) * 8
        tail_blocks = (
            blocks[self.starts[word_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - block_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix(tail_blocks - block_offsets.view(np.uint64) * _HASH_STEP),
            lengths_to_offsets(tail_block_counts)[:-1],
        )
        return hashes

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of each shingle, in order, and the shingle count of each text.

        A shingle is a sliding window of `width` words. A shorter text yields one shingle containing all its
        words, or none if it has no words.
        """
        padded, shingle_starts, counts = self._spaced(self.hashes(), width)
        hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
        for shift in range(width):
            hashes *= _HASH_STEP
            hashes += padded[shift : shift + len(hashes)]
        return mix(hashes[shingle_starts]), counts

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the text index of each hash."""
        hashes, counts = self.shingle_hashes(width)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        text_indices = np.repeat(np.arange(len(counts)), counts)
        run_starts, _ = find_runs(hashes, text_indices)
        return hashes[run_starts], text_indices[run_starts]

    def shingle_ranks(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `shingle_hashes`, but return collision-free ranks that are comparable only within this batch.

        Uses prefix doubling: sorting the rank pairs of two overlapping windows ranks windows up to twice as wide.
        """
        codes = (
            self.strings().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )
        ranks, shingle_starts, counts = self._spaced(codes, width)
        ranked_width = 1
        while ranked_width < width:
            step = min(ranked_width, width - ranked_width)
            ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[
                1
            ]
            ranked_width += step
        return ranks[shingle_starts], counts

    def _spaced(
        self, values: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad the per-word values of non-empty texts shorter than `width`.

        Return the padded values, the start index of each shingle and the shingle count of each text.
        """
        pad_counts = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        padded = np.insert(values, np.repeat(self.bounds[1:], pad_counts), 0)
        padded_lengths = self.counts + pad_counts
        counts = np.maximum(padded_lengths - width + 1, 0)
        return (
            padded,
            concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts),
            counts,
        )


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) <= 4)
