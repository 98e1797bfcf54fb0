"""Convert chat logs with tool calls to canonical JSON transcripts, using only built-in Spark functions.

A log has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, the message's ``tool_calls`` and, for the
``tool`` role, the ``tool_call_id`` it responds to. Results may be logged in any order. In a transcript, each call
comes after its dependencies and is immediately followed by its result.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    equal_null,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadledger.functions.arrays import bind_once
from roadledger.llm.expressions import text_or_empty
from roadledger.llm.json_schema import find_violations
from roadledger.llm.tables import materialize
from roadledger.operators.columns import conform_to_schema, union_all
from roadledger.operators.ordering import with_row_number_per_key

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>, "
    "tool_call_id string"
)
_CALL_KEY = ["conv_id", "call_id"]


def format_chats(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]], part_size: int = 1000
) -> DataFrame:
    """Build one transcript per conversation. ``tools`` maps each tool name to the JSON Schema of its arguments.

    Returns ``conv_id``, ``part``, ``n_events``, ``n_calls``, the sorted ``problems`` from :func:`link_tool_calls`, and
    the ``transcript``: a JSON array of events with no whitespace and sorted keys, so equivalent logs serialize to
    identical bytes. A conversation with more than ``part_size`` events is split across rows, numbered by ``part``
    from 0, which keeps each row small enough for a task without dropping events. An empty log returns no rows.
    """
    events = link_tool_calls(messages, tools)
    parts = events.groupBy(
        "conv_id", floor((col("position") - 1) / part_size).alias("part")
    )
    sorted_events = sort_array(collect_list(struct("position", "json")))["json"]
    return parts.agg(
        count("*").alias("n_events"),
        count_if(col("kind") == "call").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit("["), array_join(sorted_events, ","), lit("]")).alias("transcript"),
    )


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Link tool calls to their results and return one row per message, call and result.

    The output columns are ``conv_id``, the 1-based ``position``, ``kind``, ``json`` and ``problems``.

    Invalid events are flagged, never dropped. A call can be flagged with ``unknown_tool``, ``malformed_arguments``
    (the arguments are kept as text), ``invalid_arguments``, ``repeated_call_id``, ``missing_result`` or
    ``repeated_result``. It gets ``unmet_dependency`` if a dependency is unknown or cannot precede it, as in a cycle.
    An ``orphan_result`` stays at its own turn, and results for a duplicate call id follow the first such call.

    A null ``conv_id`` is treated as a regular conversation, but a null call id never matches. Null turns sort last,
    and ties are broken by a content hash. Duplicate rows are preserved. Null text is treated as empty, and a null role
    is serialized as null. The two tool columns are optional, and extra columns are ignored.
    """
    messages = conform_to_schema(messages, StructType.fromDDL(MESSAGES_SCHEMA))
    is_result = equal_null("role", lit("tool"))
    chat_messages = messages.filter(~is_result)
    results = messages.filter(is_result).withColumnRenamed("tool_call_id", "call_id")
    calls = materialize(_extract_tool_calls(chat_messages, tools))
    call_stats = materialize(
        calls.groupBy(*_CALL_KEY).agg(
            F.min("place").alias("first"), count("*").alias("n_issued")
        )
    )

    # A message with tool calls but no text needs no event of its own.
    needs_event = (text_or_empty() != "") | (
        coalesce(array_size("tool_calls"), lit(0)) == 0
    )
    message_json = _to_json_object(content=text_or_empty(), role=col("role"))
    events = union_all(
        [
            chat_messages.filter(needs_event).select(
                "conv_id",
                _message_sort_key(),
                *_build_event_columns("message", message_json, array())
            ),
            _build_call_events(calls, call_stats, results),
            _build_result_events(results, call_stats),
        ]
    )
    order_by = ["place", col("kind") == "result", "json"]
    return with_row_number_per_key(events, ["conv_id"], order_by, "position").select(
        "conv_id", "position", "kind", "json", "problems"
    )


def _extract_tool_calls(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return one row per tool call, with its sort key (``place``), ``json`` and validation errors (``faults``)."""
    exploded = messages.select(
        "conv_id",
        _message_sort_key(),
        posexplode(_sort_topologically(col("tool_calls"))).alias("rank", "call"),
    )
    call = col("call")

    def validate_arguments(arguments: Column) -> Column:
        errors = when(arguments.isNull(), array(lit("malformed_arguments")))
        for name, schema in tools.items():
            errors = errors.when(
                call["name"] == name,
                find_violations(arguments, schema, path="invalid_arguments $"),
            )
        return errors.otherwise(array(lit("unknown_tool")))

    # Parsing to a variant sorts object keys and normalizes number formatting.
    arguments = coalesce(
        try_parse_json(call["arguments"]), call["arguments"].cast("variant")
    )
    tool_call = struct(
        arguments.alias("arguments"), call["id"].alias("id"), call["name"].alias("name")
    )
    return exploded.select(
        "conv_id",
        call["id"].alias("call_id"),
        col("place").withField("step", col("rank") + 1).alias("place"),
        call["depends_on"].alias("depends_on"),
        _to_json_object(role=lit("assistant"), tool_call=tool_call).alias("json"),
        bind_once(try_parse_json(call["arguments"]), validate_arguments).alias(
            "faults"
        ),
    )


def _sort_topologically(calls: Column) -> Column:
    """Sort a message's calls topologically, layer by layer (Kahn's algorithm). Calls blocked by a cycle come last."""

    def process_layer(state: Column, _: Column) -> Column:
        def move_ready_calls(waiting_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return equal_null(
                    arrays_overlap(call["depends_on"], waiting_ids), lit(True)
                )

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            return _build_sort_state(
                concat(state["placed"], ready), F.filter(state["waiting"], is_blocked)
            )

        return bind_once(state["waiting"]["id"], move_ready_calls)

    non_null_calls = F.filter(calls, lambda call: call.isNotNull())
    initial_state = _build_sort_state(F.slice(non_null_calls, 1, 0), non_null_calls)
    return aggregate(
        calls,
        initial_state,
        process_layer,
        lambda state: concat(state["placed"], state["waiting"]),
    )


def _build_sort_state(placed: Column, waiting: Column) -> Column:
    return struct(placed.alias("placed"), waiting.alias("waiting"))


def _build_call_events(
    calls: DataFrame, call_stats: DataFrame, results: DataFrame
) -> DataFrame:
    dependencies = calls.select(
        "conv_id", "place", explode("depends_on").alias("call_id")
    )
    unmet_deps = _join_lookup(dependencies, call_stats, _CALL_KEY).filter(
        "first IS NULL OR first >= place"
    )
    unmet_deps = materialize(
        unmet_deps.select("conv_id", "place", lit(True).alias("unmet")).distinct()
    )
    result_counts = materialize(
        results.groupBy(*_CALL_KEY).agg(count("*").alias("n_results"))
    )
    joined = _join_lookup(
        _join_lookup(
            _join_lookup(calls, call_stats, _CALL_KEY), result_counts, _CALL_KEY
        ),
        unmet_deps,
        ["conv_id", "place"],
    )
    problems = _build_flag_array(
        repeated_call_id=col("n_issued") > 1,
        missing_result=col("n_results").isNull(),
        repeated_result=col("n_results") > 1,
        unmet_dependency=col("unmet"),
    )
    return joined.select(
        "conv_id",
        "place",
        *_build_event_columns("call", col("json"), concat("faults", problems))
    )


def _build_result_events(results: DataFrame, call_stats: DataFrame) -> DataFrame:
    result_json = _to_json_object(
        content=text_or_empty(), role=col("role"), tool_call_id=col("call_id")
    )
    joined = _join_lookup(
        results.select(*_CALL_KEY, _message_sort_key(), result_json.alias("json")),
        call_stats,
        _CALL_KEY,
    )
    event_columns = _build_event_columns(
        "result", col("json"), _build_flag_array(orphan_result=col("first").isNull())
    )
    return joined.select(
        "conv_id", coalesce("first", "place").alias("place"), *event_columns
    )


def _join_lookup(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Left hash-join a lookup table that is unique on both ``keys``. Only the first (conversation) key is null-safe."""
    conversation_key, secondary_key = keys
    renamed = lookup.withColumnsRenamed(
        {conversation_key: "_conversation", secondary_key: "_other"}
    ).hint("shuffle_hash")
    join_condition = equal_null(conversation_key, "_conversation") & (
        col(secondary_key) == col("_other")
    )
    return df.join(renamed, join_condition, "left").drop("_conversation", "_other")


def _message_sort_key() -> Column:
    """Return a message's sort key within its conversation. The message is step 0, and its calls start at step 1."""
    content_hash = xxhash64("role", "text", "tool_calls")
    fields = (
        isnull("turn").alias("unnumbered"),
        "turn",
        content_hash.alias("content"),
        lit(0).alias("step"),
    )
    return struct(*fields).alias("place")


def _build_event_columns(kind: str, json: Column, problems: Column) -> list[Column]:
    return [
        lit(kind).alias("kind"),
        json.alias("json"),
        problems.cast("array<string>").alias("problems"),
    ]


def _build_flag_array(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _to_json_object(**fields: Column) -> Column:
    sorted_struct = struct(*(fields[key].alias(key) for key in sorted(fields)))
    return to_json(sorted_struct, {"ignoreNullFields": "false"})
