"""Test tool call linking, ordering and validation. All chats are synthetic."""

import json

import pyarrow as pa
import pytest

from pricetide.llm.json_values import (
    canonical,
    check_schema_supported,
    matches_schema,
    parse_strict_json,
)
from pricetide.llm.tool_calls import format_chats, plan_calls
from tests.support.tables import rows

MESSAGE_SCHEMA = {"conv_id": pa.int64(), "turn": pa.int64()} | dict.fromkeys(
    ("role", "text", "tool_calls", "tool_call_id"), pa.string()
)
TOOLS = {
    "add": {
        "type": "object",
        "required": ["n"],
        "properties": {"n": {"type": "integer"}},
    }
}


def call(call_id: str, *dependencies: str, **overrides) -> dict:
    return {
        "id": call_id,
        "name": "add",
        "arguments": {"n": 1},
        "depends_on": dependencies,
    } | overrides


def tool_call_message(*calls: dict) -> tuple:
    return ("assistant", None, json.dumps(calls))


def tool_result_message(call_id: str, text: str = "done") -> tuple:
    return ("tool", text, None, call_id)


def test_results_follow_their_calls_in_dependency_order(table):
    conversation = [
        ("user", 'Add "é"\n'),
        tool_call_message(call("a", "z"), call("z", arguments='{"n": 2.0, "by": "é"}')),
        tool_result_message("a"),
        ("user", "Well?"),
        tool_result_message("z"),
    ]
    messages_df = table(
        [(1, turn, *message) for turn, message in enumerate(conversation)] * 2,
        MESSAGE_SCHEMA,
    )

    (actual,) = format_chats(messages_df, TOOLS).collect()

    expected_calls = [
        {"id": "z", "name": "add", "arguments": '{"by":"é","n":2}'},
        {"id": "a", "name": "add", "arguments": '{"n":1}', "depends_on": ["z"]},
    ]
    assert actual.chat == canonical(
        [
            {"role": "user", "content": 'Add "é"\n'},
            {"role": "assistant", "content": "", "tool_calls": expected_calls},
            {"role": "tool", "content": "done", "tool_call_id": "z"},
            {"role": "tool", "content": "done", "tool_call_id": "a"},
            {"role": "user", "content": "Well?"},
        ]
    )
    assert (actual.n_messages, actual.n_calls, actual.faults) == (5, 2, [])


def test_reports_each_validation_error_without_dropping_messages(table):
    conversations_by_error = {
        None: [
            tool_call_message(call("a")),
            tool_result_message("a"),
            tool_call_message(call("b", "a")),
            tool_result_message("b"),
        ],
        "malformed_calls": [("assistant", "", '[{"id": ')],
        "unknown_tool": [
            tool_call_message(call("a", name="sub")),
            tool_result_message("a"),
        ],
        "invalid_arguments": [
            tool_call_message(call("a", arguments={"n": True})),
            tool_result_message("a"),
        ],
        "cyclic_dependency": [
            tool_call_message(call("a", "b"), call("b", "a")),
            tool_result_message("a"),
            tool_result_message("b"),
        ],
        "unknown_dependency": [
            tool_call_message(call("a", "b")),
            tool_result_message("a"),
        ],
        "later_dependency": [
            tool_call_message(call("a", "b")),
            tool_result_message("a"),
            tool_call_message(call("b")),
            tool_result_message("b"),
        ],
        "duplicate_call_id": [
            tool_call_message(call("a")),
            tool_result_message("a"),
            tool_call_message(call("a")),
        ],
        "missing_result": [tool_call_message(call("a"))],
        "orphan_result": [tool_result_message("a")],
        "duplicate_result": [
            tool_call_message(call("a")),
            tool_result_message("a"),
            tool_result_message("a"),
        ],
        "early_result": [tool_result_message("a"), tool_call_message(call("a"))],
    }
    messages = [
        (n, turn, *message)
        for n, conversation in enumerate(conversations_by_error.values())
        for turn, message in enumerate(conversation)
    ]

    actual = rows(
        format_chats(table(messages, MESSAGE_SCHEMA), TOOLS),
        "conv_id",
        "n_messages",
        "faults",
    )

    assert actual == [
        (n, len(conversation), (error,) if error else ())
        for n, (error, conversation) in enumerate(conversations_by_error.items())
    ]


def test_deduplicates_messages_in_oversized_and_regular_chats(table):
    conversation = [
        ("user", "Hello"),
        tool_call_message(call("a"), call("b")),
        tool_result_message("a"),
        ("user", "Thanks"),
    ]
    copy_counts = {1: 1, 2: 2, 3: 500}
    messages = [
        (n, turn, *message)
        for n in copy_counts
        for turn, message in [*enumerate(conversation)] * copy_counts[n]
    ]

    chats_df = format_chats(table(messages, MESSAGE_SCHEMA), TOOLS, messages_per_row=8)

    actual = rows(chats_df, "n_messages", "n_calls", "faults", "chat")
    assert actual == [(4, 2, ("missing_result",), actual[0][-1])] * 3


def test_reports_errors_on_row_containing_the_invalid_message(table):
    conversation = [
        ("user", "Hello"),
        tool_call_message(call("a", "b")),
        ("user", "Well?"),
    ]
    messages_df = table(
        [(1, turn, *message) for turn, message in enumerate(conversation)],
        MESSAGE_SCHEMA,
    )

    result_df = format_chats(messages_df, TOOLS, messages_per_row=2)

    assert rows(result_df, "overflow", "n_messages", "faults") == [
        (0, 2, ("missing_result", "unknown_dependency")),
        (1, 1, ()),
    ]


def test_splits_long_chat_preserving_message_order(table):
    messages = [(1, turn, "user", str(turn)) for turn in range(25)]
    messages += [
        (1, None, None, None),
        (1, None, "user", "x" * 99_999),
        (None, 0, "user", "lost"),
    ]
    text_only_df = table(messages, MESSAGE_SCHEMA).drop("tool_calls", "tool_call_id")

    parts = rows(format_chats(text_only_df, {}, 10, 6), "part", "overflow", "chat")

    chats = [json.loads(chat) for *_, chat in parts]
    assert [len(chat) for chat in chats] == [6, 4, 6, 4, 5, 2]
    assert [message["content"] for chat in chats[:-1] for message in chat] == [
        str(n) for n in range(25)
    ]
    assert {"content": "", "role": "unknown"} in chats[-1]
    assert rows(format_chats(table([], MESSAGE_SCHEMA), TOOLS)) == []


@pytest.mark.parametrize(
    "text", ["", "{}", "[1]", "[" * 99_999, "[NaN]", r'[{"id": "\ud800"}]']
)
def test_reports_malformed_calls(text):
    assert plan_calls(text, TOOLS) == (None, ["malformed_calls"])


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        ({"type": "integer", "minimum": 1}, ["1", "2.0"], ["0", "1.5", "true", '"1"']),
        ({"type": ["string", "null"], "maxLength": 1}, ['"😀"', "null"], ['"ab"', "1"]),
        ({"enum": [1, "a"]}, ["1.0", '"a"'], ["true", '"b"']),
        (
            {"items": {"type": "number"}, "minItems": 1},
            ["[1, 0.5]", "7"],
            ["[]", "[null]"],
        ),
        (
            {"properties": {"a": True}, "additionalProperties": False},
            ['{"a": 1}'],
            ['{"b": 1}'],
        ),
        ({"anyOf": [{"type": "null"}, {"type": "boolean"}]}, ["null", "false"], ["0"]),
    ],
)
def test_validates_values_against_schema(schema, valid, invalid):
    check_schema_supported(schema)
    assert [
        text
        for text in valid + invalid
        if matches_schema(parse_strict_json(text), schema)
    ] == valid


def test_rejects_unsupported_schema():
    with pytest.raises(ValueError, match="pattern"):
        check_schema_supported({"properties": {"a": {"pattern": "x"}}})
