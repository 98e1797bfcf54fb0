"""Tests for chat formatting. The conversations and tools are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, from_json, parse_json

from roadledger.llm.chat import MESSAGES_SCHEMA, format_chats, link_tool_calls
from roadledger.llm.json_schema import find_violations
from tests.support import table

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    },
    "any": {},
}
SCHEMA = {
    "type": "object",
    "required": ["id"],
    "additionalProperties": False,
    "properties": {
        "id": {"type": "integer", "minimum": 1, "maximum": 9},
        "unit": {"enum": ["m", 1.5, None]},
        "name": {"type": ["string", "null"], "minLength": 2, "pattern": "^[a-z]+$"},
        "rows": {
            "type": "array",
            "maxItems": 2,
            "items": {"additionalProperties": {"type": "boolean"}},
        },
    },
}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_turn(conv_id, turn, *calls):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "assistant",
        "tool_calls": list(calls),
    }


def result(conv_id, turn, call_id):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "tool",
        "tool_call_id": call_id,
        "text": "done",
    }


def log(spark, messages):
    lines_df = table(
        spark, "line string", [(json.dumps(message),) for message in messages]
    ).repartition(3)
    parsed_df = lines_df.select(from_json("line", MESSAGES_SCHEMA).alias("message"))
    return parsed_df.selectExpr("message.*", "1 AS place", "2 AS json")


def test_transcript_is_canonical_json_in_dependency_order(spark):
    messages = [
        result(1, 3, "x"),
        result(1, 2, "y"),
        make_tool_call_turn(
            1,
            1,
            make_tool_call("y", "x"),
            make_tool_call(
                "x",
                name="add",
                arguments=' {"z": {"b": "\\u00e9", "a": []}, "a": 1.50}',
            ),
        ),
        {"conv_id": 1, "turn": 0, "role": "user", "text": 'Say "hi"\n'},
    ]
    arguments = {"z": {"b": "é", "a": []}, "a": 1.5}
    events = [
        {"role": "user", "content": 'Say "hi"\n'},
        {
            "role": "assistant",
            "tool_call": {"id": "x", "name": "add", "arguments": arguments},
        },
        {"role": "tool", "tool_call_id": "x", "content": "done"},
        {"role": "assistant", "tool_call": {"id": "y", "name": "any", "arguments": {}}},
        {"role": "tool", "tool_call_id": "y", "content": "done"},
    ]
    expected_json = json.dumps(
        events, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert list(map(tuple, format_chats(log(spark, messages), TOOLS).collect())) == [
        (1, 0, 5, 2, [], expected_json)
    ]


def test_calls_in_random_dags_are_topologically_sorted(spark):
    rng, graphs = random.Random(5), {}
    for conv_id in range(40):
        names = rng.sample("abcdefghij", 10)
        graphs[conv_id] = {
            name: rng.sample(names[:n], min(n, rng.randint(0, 2)))
            for n, name in enumerate(names)
        }
    messages = [
        make_tool_call_turn(
            n, 0, *(make_tool_call(name, *graph[name]) for name in sorted(graph))
        )
        for n, graph in graphs.items()
    ]
    for row in format_chats(log(spark, messages), TOOLS).collect():
        order = [event["tool_call"]["id"] for event in json.loads(row.transcript)]
        assert row.problems == ["missing_result"] and sorted(order) == sorted(
            graphs[row.conv_id]
        )
        assert all(
            set(graphs[row.conv_id][name]) <= set(order[:n])
            for n, name in enumerate(order)
        )


def test_reports_problems_without_dropping_events(spark):
    cases = {
        "unknown_tool": [
            make_tool_call_turn(0, 0, make_tool_call("x", name=None)),
            result(0, 1, "x"),
        ],
        "malformed_arguments": [
            make_tool_call_turn(1, 0, make_tool_call("x", arguments="{")),
            result(1, 1, "x"),
        ],
        "invalid_arguments $: required a": [
            make_tool_call_turn(2, 0, make_tool_call("x", name="add")),
            result(2, 1, "x"),
        ],
        "repeated_call_id": [
            make_tool_call_turn(3, 0, make_tool_call("x")),
            make_tool_call_turn(3, 0, make_tool_call("x")),
            result(3, 1, "x"),
        ],
        "repeated_result": [
            make_tool_call_turn(4, 0, make_tool_call("x")),
            result(4, 1, "x"),
            result(4, 1, "x"),
        ],
        "missing_result": [make_tool_call_turn(5, 0, make_tool_call(None))],
        "orphan_result": [result(6, 0, "x"), result(6, None, None)],
        "unmet_dependency": [
            *[
                make_tool_call_turn(7, 0, make_tool_call("x", "y")),
                make_tool_call_turn(7, 1, make_tool_call("y", "y")),
                make_tool_call_turn(7, 2, make_tool_call("z", "unknown")),
            ],
            *(result(7, 3, name) for name in "xyz"),
        ],
    }
    valid_messages = [
        make_tool_call_turn(None, 0, make_tool_call("x")),
        make_tool_call_turn(None, None, make_tool_call("y", "x")),
    ]
    valid_messages += [result(None, 0, "y"), result(None, 5, "x"), {}]
    transcripts_df = format_chats(
        log(
            spark,
            [
                *valid_messages,
                *(message for case in cases.values() for message in case),
            ],
        ),
        TOOLS,
    )
    assert {
        row.conv_id: (row.problems, row.n_events) for row in transcripts_df.collect()
    } == {
        None: ([], len(valid_messages)),
        **{
            n: ([problem], len(case)) for n, (problem, case) in enumerate(cases.items())
        },
    }


def test_calls_in_dependency_cycle_sort_last(spark):
    events_df = link_tool_calls(
        log(
            spark,
            [
                make_tool_call_turn(
                    1,
                    0,
                    make_tool_call("x", "y"),
                    None,
                    make_tool_call("y", "x"),
                    make_tool_call("z"),
                )
            ],
        ),
        TOOLS,
    )
    sorted_events = sorted(events_df.collect())
    actual = [
        (json.loads(row.json)["tool_call"]["id"], "unmet_dependency" in row.problems)
        for row in sorted_events
    ]
    assert actual == [("z", False), ("x", True), ("y", False)]


def test_splits_long_conversation_into_parts(tight_spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(250)] + [
        (2, 0, "user", "x" * 1_000_000)
    ]
    messages_df = table(
        tight_spark, "conv_id bigint, turn bigint, role string, text string", rows[::-1]
    )
    parts = sorted(format_chats(messages_df, {}, part_size=100).collect())
    assert [row[:3] for row in parts] == [
        (1, 0, 100),
        (1, 1, 100),
        (1, 2, 50),
        (2, 0, 1),
    ]
    assert [
        event["content"] for row in parts for event in json.loads(row.transcript)
    ] == [row[3] for row in rows]


def test_empty_log_produces_no_transcripts(spark):
    assert format_chats(log(spark, []), TOOLS).collect() == []


def test_validates_schema_keywords_at_any_depth(spark):
    cases = {
        '{"id": 2.0, "unit": null, "name": null, "rows": [{"a": true}, 7]}': [],
        '{"id": 9, "unit": 1.50, "name": "ab"}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$: required id", "$: additionalProperties"],
        '{"id": "1", "unit": "M"}': ["$.id: type", "$.unit: enum"],
        '{"id": 9.5, "name": "A"}': [
            "$.id: type",
            "$.id: maximum",
            "$.name: minLength",
            "$.name: pattern",
        ],
        '{"id": null, "rows": [{"a": 1}, {"b": 0}, {}]}': [
            "$.id: type",
            "$.rows: maxItems",
            "$.rows[].*: type",
        ],
    }
    values_df = table(spark, "value string", [(value,) for value in cases])
    assert (
        dict(
            values_df.select(
                "value", find_violations(parse_json("value"), SCHEMA)
            ).collect()
        )
        == cases
    )


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match=r"\$\.a: oneOf"):
        find_violations(col("value"), {"properties": {"a": {"oneOf": []}}})
