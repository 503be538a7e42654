"""Test chat layout parsing and turn formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from payout_directory.llm.chat_layouts import (
    LAYOUTS,
    FieldTurn,
    Layout,
    field_paths,
    gather_turn_rows,
    layout_census,
    with_canonical_turns,
)
from payout_directory.llm.chat_template import ChatTemplate, format_chats
from tests.llm.support import (
    preserves_colliding_columns,
    uses_python_udf,
    table,
    with_colliding_columns,
)
from tests.support import evaluate_expression

ASKED, ANSWERED = 'Say "{é}": [🏦]', "a\\b\n"
EXCHANGE = [("user", ASKED), ("assistant", ANSWERED)]
TEMPLATE = ChatTemplate()


def records(spark, values):
    texts = (
        json.dumps(value) if isinstance(value, dict) else value for value in values
    )
    return table(spark, "record STRING", zip(texts))


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_field_paths_finds_nested_keys_and_ignores_string_contents(spark):
    record = json.dumps(
        {"a": [{"b": {"c": 1}}, {"d": [[{"e": '{"f": ['}]]}], "g": None}
    )
    expected = ["a", "a[].b", "a[].b.c", "a[].d", "a[].d[][].e", "g"]
    assert evaluate_expression(
        spark, field_paths(F.col("value")), [record, "[1]", '{"a": ', None]
    ) == [expected, [], None, None]


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [
        {"type": "text", "text": ASKED[:4]},
        {"type": "image"},
        {"text": ASKED[4:]},
    ]
    records_by_layout = {
        "messages": {
            "meta": {"instruction": "elsewhere"},
            **messages(EXCHANGE),
            "prompt": "repeated",
            "system": None,
        },
        "message_parts": messages([("user", parts), EXCHANGE[1]]),
        "contents": {
            "contents": [
                {"role": "user", "parts": parts},
                {"parts": [{"text": ANSWERED}], "role": "model"},
            ]
        },
        "speakers": {
            "id": 7,
            "conversations": [
                {"from": "human", "value": ASKED},
                {"from": "gpt", "value": ANSWERED},
            ],
        },
        "instruction": {"output": ANSWERED, "input": "", "instruction": ASKED},
        "context": {"instruction": ASKED, "response": ANSWERED},
        "prompt": {"prompt": ASKED, "completion": ANSWERED},
        "question": {"question": ASKED, "answer": ANSWERED},
        "ticket": {"ticket": {"body": ASKED}, "reply": {"body": ANSWERED}},
    }
    ticket_layout = Layout(
        "ticket",
        [FieldTurn("user", "ticket.body"), FieldTurn("assistant", "reply.body")],
    )
    actual = with_canonical_turns(
        records(spark, records_by_layout.values()), [*LAYOUTS, ticket_layout]
    ).collect()
    assert [(row.layout, row.turns) for row in actual] == [
        (name, EXCHANGE) for name in records_by_layout
    ]


def test_handles_optional_fields_nulls_and_unknown_records(spark):
    values = [
        {"system": "Be brief.", "instruction": "Add.", "input": "1 2", "output": None},
        messages([(None, None), ("tool", "42")]),
        {"title": "no chat"},
        {"title": "no chat"},
        '{"prompt": "cut", "completion": "off',
        None,
    ]
    formatted_df = format_chats(
        with_colliding_columns(records(spark, values), "turns", "formatted")
    )
    expected = [
        [("system", "Be brief."), ("user", "Add.\n\n1 2"), ("assistant", "")],
        [("", ""), ("tool", "42")],
    ]
    actual = formatted_df.collect()
    assert [row.turns for row in actual] == [*expected, None, None, None, None]
    assert [row.formatted for row in actual[1:]] == [
        "<s><|text|></s><s>tool<|text|>42</s>",
        None,
        None,
        None,
        None,
    ]
    assert preserves_colliding_columns(formatted_df) and not uses_python_udf(
        formatted_df
    )
    assert (None, ["title"], 2) in layout_census(records(spark, values)).collect()
    assert format_chats(records(spark, [])).isEmpty()


def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark):
    rng = random.Random(1)
    fragments = [
        *TEMPLATE.control_strings,
        "\\",
        "\\",
        "<",
        "/s>",
        "s>",
        "[",
        "<\\/s>",
        "$1",
        "\n",
        " ",
        "🏦",
        "ok",
    ]

    def make_turn():
        role = rng.choice(["user", "assistant", "assistant", "</s>"])
        return role, "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [[make_turn() for _ in range(rng.randint(1, 6))] for _ in range(150)] + [
        [("assistant", "<s>é\\" * 100_000)]
    ]
    formatted_df = format_chats(records(spark, map(messages, chats)))
    text = F.col("formatted")
    spans = F.col("loss_spans")
    actual = formatted_df.select(
        text, TEMPLATE.read_turns(text), TEMPLATE.loss_text(text, spans)
    ).collect()
    for turns, (formatted_text, parsed_turns, loss_text) in zip(
        chats, actual, strict=True
    ):
        assert parsed_turns == turns
        assert loss_text == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert [
            formatted_text.count(control) for control in TEMPLATE.control_strings
        ] == [len(turns)] * 3 + [0] * 6


def test_turn_rows_are_sorted_and_split_into_parts(spark):
    rows = [
        (1, 2, "user", "c"),
        (1, 1, "user", "b"),
        (1, 1, "assistant"),
        (1, None, None, "z"),
        (1, 0, "user", "a"),
    ]
    rows += [(None, 0, "user", "twice")] * 2
    turns_df = with_colliding_columns(
        table(spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows),
        "part",
    )
    parts_df = gather_turn_rows(turns_df, 2)
    assert {
        (row.conv_id, row.part): row.turns
        for row in with_canonical_turns(parts_df).collect()
    } == {
        (1, 0): [("user", "a"), ("assistant", ""), ("user", "b")],
        (1, 1): [("user", "c")],
        (1, None): [("", "z")],
        (None, 0): [("user", "twice")] * 2,
    }


def test_rejects_ambiguous_templates_and_layouts(spark):
    with pytest.raises(ValueError, match="could be read into"):
        ChatTemplate(turn_end="##")
    with pytest.raises(ValueError, match="cannot be told apart"):
        with_canonical_turns(
            records(spark, []),
            [Layout(name, [FieldTurn("user", "text")]) for name in "ab"],
        )
