"""Tests for the template language and conversation formatting. All conversations are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.chat import ChatFormat, format_conversations
from tallyhouse.llm.instruction_format import (
    INSTRUCTION_FORMAT,
    compute_round_trip_digests,
    parse_turns,
)
from tallyhouse.llm.template_compiler import Template
from tallyhouse.llm.template_syntax import For, Literal, Name, Output, TemplateError

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "𝄞 Yes"},
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*INSTRUCTION_FORMAT.controls, *"\\[]</s>\n", "INST", "𝄞"])
).map("".join)


def make_message_loop_template(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ '<' + m['role'] | upper ~ loop.index }}", "<USER1<ASSISTANT2"),
        (
            "{{ m.content | trim | replace('i', 'o') }}{{ ',' if not loop.last }}",
            "Ho,𝄞 Yes",
        ),
        (
            "{% if loop.index0 % 2 == 1 %}odd{% elif m.role in ['user'] and true %}user{% else %}x{% endif %}",
            "userodd",
        ),
        (
            "{{ m.name or m.role[-1] }}{{ m.name | default('}}') }}{{ 'a' not in m.role }}",
            "r}}Truet}}False",
        ),
        (
            "{% set n = 7 - 2 - loop.length %} {#- note -#} {% for x in [1, n] %}{{ x }}{% endfor %}",
            "1313",
        ),
        (
            "  {{- m.__class__ }}{{ m.role.upper }}{{ m.role[99] -}}\n{{ '\\n' }}",
            "\n\n",
        ),
    ],
)
def test_templates_render(body, expected):
    assert Template(make_message_loop_template(body)).render(MESSAGES).text == expected


def test_folds_constants_and_eliminates_dead_branches():
    source = (
        "a{{ bos | upper ~ (1 + 2) }}{% if loud and unknown %}!{% else %}.{% endif %}"
        + make_message_loop_template("{{ m }}")
    )
    assert Template(source, {"bos": "b", "loud": False}).tree == (
        Output(Literal("aB3.")),
        For("m", Name("messages"), (Output(Name("m")),)),
    )


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        make_message_loop_template("") * 2,
        "{% for m in messages %}",
        make_message_loop_template("{{ m.role"),
        make_message_loop_template("{# open"),
        make_message_loop_template("{{ open('file') }}"),
        make_message_loop_template("{{ m.role.upper() }}"),
        make_message_loop_template("{{ __builtins__ }}"),
        make_message_loop_template("{{ messages[0] }}"),
        make_message_loop_template("{{ 'a' * 9 }}"),
        make_message_loop_template("{% include 'other' %}"),
        make_message_loop_template("{% set bos = 1 %}"),
        make_message_loop_template(
            "{% if m.role == 'user' %}{{ raise_exception('no users') }}{% endif %}"
        ),
    ],
)
def test_rejects_invalid_or_unsupported_templates(source):
    with pytest.raises(TemplateError):
        Template(source, {"bos": "<s>"}).render(MESSAGES)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_turns_round_trip_and_loss_spans_cover_only_assistant_replies(turns):
    rendered = INSTRUCTION_FORMAT.compile().render(
        [{"role": role, "content": text} for role, text in turns]
    )
    assert list(parse_turns(rendered.text)) == turns
    loss_texts = [
        INSTRUCTION_FORMAT.unescape(rendered.text[start:end])
        for start, end in rendered.spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_long_conversation_parts_concatenate_to_full_text(spark, large_routes):
    body = "{{ mark }}{{ loop.index }}/{{ loop.length }}{{ m.content }}{{ ';' if not loop.last }}"
    chat_format = ChatFormat(
        "{% set mark = '#' %}<" + make_message_loop_template(body) + ">", controls=()
    )
    turns = [(1, turn * 3, "user", f"t{turn}") for turn in range(-20, 80)]
    parts = format_conversations(
        spark.createDataFrame(turns[::-1], SCHEMA), chat_format, turns_per_part=16
    ).collect()
    full_text = (
        chat_format.compile().render([{"content": text} for *_, text in turns]).text
    )
    assert len(parts) > 10 and "".join(part.text for part in sorted(parts)) == full_text


def test_edge_case_conversations_round_trip(spark, large_routes):
    turns = [
        (1, turn, ("user", "assistant")[turn % 2], f"</s>[INST] {turn} \\")
        for turn in range(3000)
    ]
    turns += [
        (2, 0, "assistant", "é" * 2_500_000),
        (2, 1, "assistant", ""),
        (2, 2, None, None),
        (2, None, "user", "z"),
    ]
    turns += [
        (3, 5, "assistant", "b"),
        (3, 5, "user", "a"),
        (3, 5, "user", "a"),
        (None, 0, "tool", "no id"),
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in turns:
        conversations[conv_id].append((role or "", text or ""))

    turns_df = spark.createDataFrame(turns[::-1], SCHEMA).withColumns(
        {"stretch": F.lit("x"), "total": F.lit("x")}
    )
    digests = compute_round_trip_digests(
        format_conversations(turns_df, INSTRUCTION_FORMAT)
    ).collect()
    assert len(digests) == len(conversations)
    for conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, _ in digests:
        expected_turns = conversations[conv_id]
        replies = "".join(text for role, text in expected_turns if role == "assistant")
        assert (
            turns_sha256
            == sha256(
                "".join(f"{role}\n{text}\n" for role, text in expected_turns).encode()
            ).hexdigest()
        )
        assert (n_turns, loss_chars, loss_sha256) == (
            len(expected_turns),
            len(replies),
            sha256(replies.encode()).hexdigest(),
        )
    assert (
        compute_round_trip_digests(
            format_conversations(turns_df.limit(0), INSTRUCTION_FORMAT)
        ).count()
        == 0
    )
