"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import Corpus, Mix
from tallyhouse.llm.packing import place_pieces
from tallyhouse.llm.tokens import Encoding, tokenize_into_pieces

CONTEXT_TOKENS = 2048
END_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)


def standard_encoding(
    tokenizer_dir: str | None = None, end_id: int | None = END_ID
) -> Encoding:
    """Return the 50k byte-level BPE encoding in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return Encoding(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id,
    )


def standard_mix(docs_df: DataFrame) -> Mix:
    """Build a mix of 1.5 times the corpus size, with at most two epochs per source.

    Weights cycle through 3, 1, 2 over the sources sorted by name, nulls last.
    """
    corpus = Corpus.measure(docs_df)
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    weights_df = corpus.sources().select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )
    return corpus.mix(weights_df, volume=1.5, max_epochs=2)


def build_packing_layout(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces_df = tokenize_into_pieces(
        docs_df, standard_encoding(tokenizer_dir), CONTEXT_TOKENS
    )
    checksummed_df = pieces_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return place_pieces(checksummed_df, CONTEXT_TOKENS)
