"""Tests for chat layout detection and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json
import random
from dataclasses import astuple

import pytest
from pyspark.sql.functions import col

from adoptgauge.errors import InvalidSettingError
from adoptgauge.frames import create_small_df
from adoptgauge.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    explode_turns,
    detect_layouts,
)
from adoptgauge.llm.chat_template import ChatTemplate, format_chats
from adoptgauge.schemas import INT, LONG, TEXT, build_schema
from tests.llm.texts import with_extra_columns

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
SAME_EXCHANGE = {
    "content_blocks": {
        "messages": [
            {"role": "user", "content": "Hi"},
            {
                "role": "assistant",
                "content": [{"type": "text", "text": "Hel"}, {"text": "lo"}],
            },
        ]
    },
    "authored_parts": {
        "messages": [
            {"author": {"role": r}, "content": {"parts": list(t)}} for r, t in EXCHANGE
        ]
    },
    "messages": {
        "system": None,
        "messages": [{"role": role, "content": text} for role, text in EXCHANGE],
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ]
    },
    "contents": {
        "contents": [
            {"role": r, "parts": [{"text": t}]}
            for r, t in (("user", "Hi"), ("model", "Hello"))
        ]
    },
    "instruction_output": {"instruction": "Hi", "input": "", "output": "Hello"},
    "instruction_response": {
        "instruction": "Hi",
        "response": "Hello",
        "meta": {"tags": ["a"]},
    },
    "prompt_completion": {"prompt": "Hi", "completion": "Hello"},
    "prompt_response": {"prompt": "Hi", "response": "Hello"},
    "question_answer": {"question": "Hi", "answer": "Hello"},
    "query_response": {"query": "Hi", "response": "Hello", "history": None},
    "chosen_messages": {
        "prompt": "Hi",
        "chosen": [{"role": role, "content": text} for role, text in EXCHANGE],
    },
    "prompt_chosen": {"prompt": "Hi", "chosen": "Hello", "rejected": "Go away"},
}


def records(spark, texts):
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    return create_small_df(
        spark, rows, build_schema(conv_id=LONG, position=LONG, record=TEXT)
    )


def make_turns_df(spark, rows):
    return create_small_df(
        spark,
        rows,
        build_schema(conv_id=LONG, position=LONG, step=INT, role=TEXT, text=TEXT),
    )


def test_all_layouts_parse_to_same_turns(spark):
    records_df = with_extra_columns(
        records(spark, map(json.dumps, SAME_EXCHANGE.values())),
        "layout",
        "turns",
        "step",
        "unread",
    )
    parsed_df = detect_layouts(records_df)
    assert {row.layout: row.turns for row in parsed_df.collect()} == dict.fromkeys(
        SAME_EXCHANGE, EXCHANGE
    )
    assert {
        (row.formatted, *row.loss_spans)
        for row in format_chats(explode_turns(parsed_df)).collect()
    } == {("<turn>user<says>Hi</turn>\n<turn>assistant<says>Hello</turn>\n", (47, 52))}


def test_parses_request_and_response_from_separate_records(spark):
    payloads = {
        "prompt": {"prompt": "Hi"},
        "completion": {"completion": "Hello"},
        "instruction": {"instruction": "Hi"},
        "choices": {
            "choices": [{"message": {"role": "assistant", "content": "Hello"}}]
        },
    }
    parsed_rows = detect_layouts(
        records(spark, map(json.dumps, payloads.values()))
    ).collect()
    assert [(row.layout, *row.turns) for row in parsed_rows] == list(
        zip(payloads, EXCHANGE * 2, strict=True)
    )
    assert {*payloads, *SAME_EXCHANGE} == {layout.name for layout in LAYOUTS}


def test_fingerprint_depends_on_field_paths_not_order_values_or_array_length(spark):
    texts = [
        '{"a": [{"b": 1}], "c": 2}',
        '{"c": null, "a": [{"b": "x"}, {"b": 3}]}',
        '{"a": {"b": 1}, "c": 2}',
    ]
    baseline, same_paths, different_paths = (
        row.fingerprint for row in detect_layouts(records(spark, texts)).collect()
    )
    assert baseline == same_paths != different_paths


def test_preserves_unknown_and_malformed_records_and_supports_custom_layouts(spark):
    records_df = records(
        spark,
        [
            '{"q": {"body": "Hi"}, "a": "Hello"}',
            "{broken",
            "",
            None,
            "[" * 100_000,
            "7",
        ],
    )
    assert [
        (row.layout, row.turns) for row in detect_layouts(records_df).collect()
    ] == [(None, None)] * 6
    forum_layout = Layout("forum", (Turn("user", "q.body"), Turn("assistant", "a")))
    assert (
        explode_turns(detect_layouts(records_df, [forum_layout]))
        .select("role", "text")
        .collect()
        == EXCHANGE
    )


def test_parses_history_and_tool_calls_into_turns(spark):
    tool_call = {
        "role": "assistant",
        "content": None,
        "tool_calls": [{"function": {"name": "clock"}}],
    }
    payloads = [
        {"history": [["Hi", "Hello"], ["Sum?"]], "instruction": "Add", "output": "2"},
        {"messages": [tool_call]},
    ]
    history_row, tool_call_row = detect_layouts(
        records(spark, map(json.dumps, payloads))
    ).collect()
    assert history_row.turns == [
        *EXCHANGE,
        ("user", "Sum?"),
        ("assistant", ""),
        ("user", "Add"),
        ("assistant", "2"),
    ]
    assert tool_call_row.turns == [("assistant", '[{"function":{"name":"clock"}}]')]
    assert history_row.unread == tool_call_row.unread == []


def test_reports_unmapped_fields(spark):
    payloads = [
        {"prompt": "Hi", "reply": {"body": "Hello"}},
        SAME_EXCHANGE["content_blocks"],
        {"b": 1, "a": [2]},
    ]
    assert [
        (row.layout, row.unread)
        for row in detect_layouts(records(spark, map(json.dumps, payloads))).collect()
    ] == [
        ("prompt", ["reply.body"]),
        ("content_blocks", ["messages[].content[].type"]),
        (None, ["a[]", "b"]),
    ]


def test_handles_optional_fields_and_nulls(spark):
    record = {
        "system": "Be brief",
        "instruction": "Add",
        "input": "1 + 1",
        "output": None,
    }
    turns = detect_layouts(records(spark, [json.dumps(record)])).first().turns
    assert turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 + 1"),
        ("assistant", ""),
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_adversarial_texts_round_trip_and_loss_spans_cover_only_assistant_text(
    spark, template
):
    delimiters = astuple(template)
    rng = random.Random(1)
    fragments = [
        *delimiters,
        *(delimiter[1:] for delimiter in delimiters),
        "\\",
        "<",
        "\n",
        "\r",
        "$1",
        "\U0001f600",
        "ok",
    ]
    turns = [
        (
            rng.choice(["assistant", *fragments[:4]]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(400)
    ]
    turns.append(("assistant", "long " * 200_000))
    formatted_df = format_chats(
        make_turns_df(spark, [(1, n, 0, *turn) for n, turn in enumerate(turns)][::-1]),
        template,
    )
    text = col("formatted")
    spans = col("loss_spans")
    rows = (
        formatted_df.orderBy("piece")
        .select(text, template.read_turns(text), template.read_loss(text, spans))
        .collect()
    )
    formatted_texts, parsed_turns, loss_texts = zip(*rows, strict=True)
    assert len(rows) == 4 and sum(parsed_turns, []) == turns
    assert "".join(loss_texts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert ["".join(formatted_texts).count(delimiter) for delimiter in delimiters] == [
        len(turns)
    ] * 3


def test_formatting_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        *((None, 0, 0, "user", text) for text in "baa"),
        (None, None, 0, None, None),
    ]
    formatted_df = format_chats(
        with_extra_columns(make_turns_df(spark, rows), "piece", "turns")
    )
    assert dict(
        formatted_df.select(
            "piece", ChatTemplate().read_turns(col("formatted"))
        ).collect()
    ) == {
        0: [("user", "a"), ("user", "a"), ("user", "b")],
        None: [("", "")],
    }
    assert format_chats(explode_turns(detect_layouts(records(spark, [])))).isEmpty()


@pytest.mark.parametrize("opening", ["<", "<a\\b>", "<<turn>", "<says", "</turn>"])
def test_rejects_delimiters_that_cannot_be_escaped(opening):
    with pytest.raises(InvalidSettingError):
        ChatTemplate(opening)
