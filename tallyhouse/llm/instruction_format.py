"""Built-in `[INST]`-style chat template and round-trip validation of its output."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import iter_rows
from tallyhouse.llm.chat import ChatFormat
from tallyhouse.operators.frames import map_in_arrow

INSTRUCTION_FORMAT = ChatFormat(
    source="""
        {{- bos_token }}
        {%- for message in messages %}
            {%- set content = message.content | escape %}
            {%- if message.role == "user" -%}
                [INST]{{ content }}[/INST]
            {%- elif message.role == "assistant" -%}
                [REPLY]{% generation %}{{ content }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                [ROLE]{{ message.role | escape }}[SAYS]{{ content }}[/ROLE]
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[REPLY]{% endif -%}
    """,
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)

_CONTROL_PATTERN = re.compile(
    f"({'|'.join(map(re.escape, INSTRUCTION_FORMAT.controls))})"
)
_ROLE_BY_MARKER = {"[INST]": "user", "[REPLY]": "assistant"}
_DIGESTS_PER_BATCH = 4096
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn, parsed using only the control strings."""
    pieces = _CONTROL_PATTERN.split(text)
    text_segments = [INSTRUCTION_FORMAT.unescape(piece) for piece in pieces[::2]]
    for before, control, after in zip(text_segments, pieces[1::2], text_segments[1:]):
        if control in _ROLE_BY_MARKER or control == "[SAYS]":
            yield _ROLE_BY_MARKER.get(control, before), after


def compute_round_trip_digests(parts: DataFrame) -> DataFrame:
    """Compute digests and counts of each conversation's formatted parts for comparison with the source.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_sha256` and
    `loss_chars` cover the unescaped text in the loss spans. Hashing is sequential, so the parts of a long
    conversation are streamed through a single task in order. Unsplit conversations need no extra shuffle.
    """
    split_parts = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    unsplit_digests = map_in_arrow(
        parts.where("is_whole"), _digest_batches, _DIGESTS_SCHEMA
    )
    return unsplit_digests.union(
        map_in_arrow(split_parts, _digest_batches, _DIGESTS_SCHEMA)
    )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digests = (
        _digest_conversation(conv_id, parts)
        for conv_id, parts in groupby(iter_rows(batches), lambda part: part["conv_id"])
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_DIGESTS_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = INSTRUCTION_FORMAT.unescape(
                part["text"][span["start"] : span["end"]]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
