"""Encode text with a pretrained tokenizer from the `tokenizers` library.

Words repeat often in natural text, and merging bytes into tokens is the expensive step. When the tokenizer
is known to split at word boundaries, each task therefore encodes a distinct word once and caches the result.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
    split_batches,
)
from tallyhouse.llm.frames import select_id_and_text
from tallyhouse.operators.frames import map_in_arrow, ensure_min_partitions

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

_CACHED_BYTES = 8 << 20
_WORDS_PER_RUN = 64
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > 32 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)


@dataclass(frozen=True)
class Encoding:
    """Tokenization settings: encode each document with the tokenizer at `path`, then append `end_id` if set.

    The tokenizer adds no special tokens. Special tokens that appear in the text map to their own ids unless
    `specials_as_text` is set. The tokenizer file only needs to exist on the driver.
    """

    path: str
    end_id: int | None = None
    specials_as_text: bool = False

    def encoder(self, spark: SparkSession) -> Encoder:
        return Encoder(
            spark.sparkContext.broadcast(Path(self.path).read_text(encoding="utf-8")),
            self,
        )

    def highest_id(self) -> int:
        return max(
            *Tokenizer.from_file(self.path).get_vocab().values(), self.end_id or 0
        )


class Encoder:
    """Encodes batches of texts within a task, producing the same ids as tokenizing each text in full."""

    def __init__(self, tokenizer_json: Broadcast, encoding: Encoding):
        self._definition = tokenizer_json
        self._encoding = encoding
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null text is treated as empty."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._breaks_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        id_bytes, id_byte_offsets = to_byte_buffer(
            self._encode_distinct(chunks.dictionary).take(chunks.indices)
        )
        ids = id_bytes.view(ID_TYPE)
        offsets = (
            id_byte_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        if self._encoding.end_id is None:
            return ids, np.diff(offsets)
        return np.insert(ids, offsets[1:], self._encoding.end_id), np.diff(offsets) + 1

    def pieces(
        self, batches: Iterable[pa.RecordBatch], capacity: int
    ) -> Iterator[pa.RecordBatch]:
        """Encode (doc_id, text) batches into `PIECES_SCHEMA` batches with at most `capacity` tokens per piece."""
        for batch in split_batches(batches, "text"):
            ids, doc_lengths = self.encode(batch["text"])
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(0, piece_counts) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            packed_ids = to_binary_array(ids, lengths_to_offsets(lengths)).cast(
                pa.binary()
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_indices),
                    starts,
                    lengths,
                    doc_lengths[doc_indices],
                    packed_ids,
                ],
                schema=PIECES_SCHEMA,
            )

    def _encode_distinct(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._known_bytes > _CACHED_BYTES:
            self._known, self._known_bytes = {}, 0
        cached_ids = pa.array(
            list(map(self._known.get, _values(distinct_chunks))), pa.large_binary()
        )
        cache_misses = distinct_chunks.filter(cached_ids.is_null())
        new_ids = (
            self._encode_in_runs(cache_misses)
            if self._breaks_at_words
            else self._encode_each(cache_misses)
        )
        self._known.update(zip(_values(cache_misses), _values(new_ids)))
        self._known_bytes += len(to_byte_buffer(cache_misses)[0])
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _encode_in_runs(self, words: pa.Array) -> pa.Array:
        """Encode runs of concatenated words, then split the ids by each word's byte length.

        This amortizes the overhead of a tokenizer call, which costs as much as encoding one word.
        """
        data, offsets = to_byte_buffer(words)
        continues_run = _find_word_boundaries(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        continues_run[::_WORDS_PER_RUN] = False
        ids = to_byte_buffer(
            self._encode_each(to_binary_array(data, offsets[~continues_run]))
        )[0].view(ID_TYPE)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text.decode()], add_special_tokens=False)[0].ids
            for text in _values(texts)
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            lengths_to_offsets(list(map(len, ids))),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self._encoding.specials_as_text
        return tokenizer

    @cached_property
    def _breaks_at_words(self) -> bool:
        """Whether this is a plain byte-level BPE tokenizer whose tokens never span a word boundary."""
        tokenizer = self._tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and isinstance(model, BPE)
            and pre_tokenizer.use_regex
            and not (
                pre_tokenizer.add_prefix_space
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            and not any(
                map(
                    _is_context_sensitive, tokenizer.get_added_tokens_decoder().values()
                )
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token of a byte-level tokenizer, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths


def tokenize_into_pieces(
    docs: DataFrame, encoding: Encoding, capacity: int
) -> DataFrame:
    """Encode every row and split it into pieces of at most `capacity` tokens, without truncation.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids`
    (packed as little-endian uint32). Rows with no tokens produce no pieces.
    """
    encoder = encoding.encoder(docs.sparkSession)
    return map_in_arrow(
        ensure_min_partitions(select_id_and_text(docs)),
        lambda batches: encoder.pieces(batches, capacity),
        PIECES_SCHEMA,
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark guaranteed byte-level token boundaries: a space before a word, or a period or comma after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    spaces = np.flatnonzero(before == ord(" "))
    punctuation = np.flatnonzero((after == ord(".")) | (after == ord(",")))
    is_boundary[spaces[_IS_VISIBLE_LEAD_BYTE[after[spaces]]]] = True
    is_boundary[
        punctuation[(before[punctuation] | np.uint8(32)) - np.uint8(ord("a")) < 26] + 1
    ] = True
    return is_boundary


def _is_context_sensitive(token: AddedToken) -> bool:
    return (
        any(char in token.content for char in " .,")
        or token.lstrip
        or token.rstrip
        or token.single_word
    )


def _values(strings: pa.Array) -> list[bytes]:
    """Convert to a list via NumPy. Much faster than `to_pylist`, which creates an Arrow scalar per element."""
    return strings.to_numpy(zero_copy_only=False).tolist()
