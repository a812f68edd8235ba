"""Render conversations as training text, with the spans that the loss applies to."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import iter_rows, batch_text_rows
from tallyhouse.llm.template_compiler import Template
from tallyhouse.operators.frames import map_in_arrow

PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings escaped by its `escape` filter."""

    source: str
    controls: tuple[str, ...]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters and can't hold a backslash"
            )

    def compile(self) -> Template:
        return Template(self.source, self.constants, {"escape": self.escape})

    def escape(self, text: str) -> str:
        """Double every backslash and insert a backslash after the first character of each control string."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *control_patterns]))


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, turns_per_part: int = 1024
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as `text`, with `loss_spans` as code point offsets into it.

    Each conversation produces one row, marked `is_whole`, unless its turn numbers cross a multiple of
    `turns_per_part` or it exceeds about a million characters. In that case it is rendered in parts across
    tasks, so the full conversation never has to fit in memory. Concatenating the parts in `first_turn`
    order gives the full text.

    The template receives each row's `role` and `content`, with nulls replaced by empty strings. Rows are
    ordered by turn (nulls last), then role and text, and are not deduplicated. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    chat_format.compile()
    numeric_cols = [
        F.col(name).cast("bigint").alias(name) for name in ("conv_id", "turn")
    ]
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    chunk_id = F.coalesce(F.expr(f"turn DIV {turns_per_part}"), F.lit(2**63 - 1))
    chunked_turns = turns.select(*numeric_cols, *string_cols).withColumn(
        "stretch", chunk_id
    )

    conversation_window = Window.partitionBy("conv_id")
    headers = (
        chunked_turns.groupBy("conv_id", "stretch")
        .count()
        .withColumns(
            {
                "first_turn": F.sum("count").over(
                    conversation_window.orderBy("stretch")
                )
                - F.col("count"),
                "total": F.sum("count").over(conversation_window),
            }
        )
    )
    partitioned = chunked_turns.unionByName(
        headers.drop("count"), allowMissingColumns=True
    ).repartition("conv_id", "stretch")
    sort_cols = (
        "conv_id",
        "stretch",
        F.col("total").isNull(),
        F.asc_nulls_last("turn"),
        "role",
        "text",
    )

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in batch_text_rows(
            _render_parts(iter_rows(batches), chat_format.compile())
        ):
            yield pa.RecordBatch.from_pylist(parts, PARTS_SCHEMA)

    return map_in_arrow(
        partitioned.sortWithinPartitions(*sort_cols), render_partition, PARTS_SCHEMA
    )


def _render_parts(rows: Iterable[dict], template: Template) -> Iterator[dict]:
    """Render chunks of turns. Each starts with a header row giving its offset and the conversation's turn count."""
    for (conv_id, _), chunk in groupby(
        rows, lambda row: (row["conv_id"], row["stretch"])
    ):
        header = next(chunk)
        first_turn = header["first_turn"]
        total_turns = header["total"]
        for part in batch_text_rows(chunk):
            rendered = template.render(
                [{"role": row["role"], "content": row["text"]} for row in part],
                first_turn,
                total_turns,
            )
            yield dict(
                zip(
                    PARTS_SCHEMA.names,
                    (
                        conv_id,
                        first_turn,
                        len(part) == total_turns,
                        rendered.text,
                        rendered.spans,
                    ),
                )
            )
            first_turn += len(part)
