"""Format chats with tool use: link calls to their results, then order, validate and serialise them.

Logs record calls in arbitrary order and results in arrival order. In the formatted chat, each
message's calls are topologically sorted, and their results directly follow it in the same order.
Messages without tool use bypass the call/result joins and are shuffled once, for serialisation.
"""

import sys
from collections.abc import Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.frames import join_with_auto_broadcast
from pricetide.llm.json_values import (
    Schema,
    canonical,
    check_schema_supported,
    matches_schema,
    parse_strict_json,
)
from pricetide.operators.joins import lookup
from pricetide.session import pickle_modules_by_value
from pricetide.stores.folder import checkpoint_result

pickle_modules_by_value(sys.modules[__name__])

_CALL_LIST_JSON_SCHEMA = {
    "type": "array",
    "items": {
        "type": "object",
        "required": ["id", "name"],
        "properties": {
            "id": {"type": "string"},
            "name": {"type": "string"},
            "depends_on": {"type": "array", "items": {"type": "string"}},
        },
    },
}
_CALL_TYPE = (
    "struct<arguments: string, depends_on: array<string>, id: string, name: string>"
)
_PLAN_SCHEMA = f"calls array<{_CALL_TYPE}>, faults array<string>"
_CALL_KEY = ["conv_id", "call_id"]
_MAX_TURN = 2**63 - 1


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    turns_per_part: int = 4096,
    messages_per_row: int = 8192,
) -> DataFrame:
    """Convert message rows to canonical JSON chats and report tool use validation errors.

    Rows with a null `conv_id` and duplicate rows are dropped. Messages in the same turn are ordered
    by content hash, and null turns sort last. Null text becomes empty and a null role "unknown".
    Nothing else is dropped: an orphan result keeps its position, a result matching several calls
    is linked to the first, and calls in a dependency cycle sort after the others.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    Args:
        messages: `conv_id`, `turn`, `role` and `text`. A result also has a `tool_call_id`, and a
            message with calls has `tool_calls`: a JSON list of objects with `id`, `name`,
            `arguments` (an object or JSON string) and an optional `depends_on` list of call ids.
        tools: The JSON Schema of each tool's arguments.
        turns_per_part: Longer chats are split into parts by turn, so they are never held in memory
            in full. A result stays in the same part as its call.
        messages_per_row: Maximum messages per output row. Larger parts, which occur when messages
            share a turn, overflow into additional rows.

    Returns:
        `conv_id`, `part`, `overflow`, the `chat` as a JSON list of messages with sorted keys,
        `n_messages`, `n_calls`, and the sorted error codes in `faults`.
    """
    tools = parse_strict_json(canonical(dict(tools)))
    for schema in tools.values():
        check_schema_supported(schema)

    @F.pandas_udf(_PLAN_SCHEMA)
    def plan_calls_udf(payloads: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [plan_calls(payload, tools) for payload in payloads],
            columns=["calls", "faults"],
        )

    prepared = _deduplicate_large_chats(_with_log_position(messages), messages_per_row)
    has_calls = F.isnotnull("tool_calls")
    is_result = F.isnotnull("call_id")
    call_messages = prepared.where(has_calls).withColumn(
        "plan", plan_calls_udf("tool_calls")
    )
    call_messages = checkpoint_result(
        call_messages.select("conv_id", "place", "role", "content", "plan.*")
    )
    results = prepared.where(is_result & ~has_calls).drop("tool_calls")
    calls = call_messages.select(
        "conv_id", "place", F.posexplode("calls").alias("step", "call")
    )
    chat_messages = prepared.where(~is_result & ~has_calls).drop("tool_calls")
    for df in (call_messages, _validate_call_references(calls, results)):
        chat_messages = chat_messages.unionByName(df, allowMissingColumns=True)
    return _serialise(chat_messages, turns_per_part, messages_per_row)


def plan_calls(
    calls_json: str, tools: Mapping[str, Schema]
) -> tuple[list[dict] | None, list[str]]:
    """Return a message's calls in dependency order with canonical arguments, plus error codes."""
    try:
        calls = parse_strict_json(calls_json)
    except ValueError:
        calls = None
    if not matches_schema(calls, _CALL_LIST_JSON_SCHEMA):
        return None, ["malformed_calls"]
    depths = _compute_dependency_depths(calls)
    errors = set()
    ordered_calls = []
    for call in sorted(
        calls, key=lambda call: (depths.get(call["id"], len(calls)), call["id"])
    ):
        arguments = call.get("arguments", {})
        if isinstance(arguments, str):
            with suppress(ValueError):
                arguments = parse_strict_json(arguments)
        if call["name"] not in tools:
            errors.add("unknown_tool")
        elif not (
            isinstance(arguments, dict)
            and matches_schema(arguments, tools[call["name"]])
        ):
            errors.add("invalid_arguments")
        if call["id"] not in depths:
            errors.add("cyclic_dependency")
        dependencies = sorted(set(call.get("depends_on", ()))) or None
        ordered_calls.append(
            dict(
                arguments=canonical(arguments),
                depends_on=dependencies,
                id=call["id"],
                name=call["name"],
            )
        )
    return ordered_calls or None, sorted(errors)


def _compute_dependency_depths(calls: list[dict]) -> dict[str, int]:
    """Return each call's dependency depth within its message, omitting calls blocked by a cycle."""
    sorter = TopologicalSorter()
    call_ids = {call["id"] for call in calls}
    for call in calls:
        sorter.add(call["id"], *call_ids.intersection(call.get("depends_on", ())))
    with suppress(CycleError):
        sorter.prepare()
    depths = {}
    for depth, ready in enumerate(iter(sorter.get_ready, ())):
        depths |= dict.fromkeys(ready, depth)
        sorter.done(*ready)
    return depths


def _with_log_position(messages: DataFrame) -> DataFrame:
    """Normalise the message columns and add the `place` sort key, which duplicate rows share."""

    def get_string_col(name: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast("string")

    fields = {
        "role": F.ifnull(get_string_col("role"), F.lit("unknown")),
        "content": F.ifnull(get_string_col("text"), F.lit("")),
        "tool_calls": get_string_col("tool_calls"),
        "call_id": get_string_col("tool_call_id"),
    }
    turn = F.ifnull(F.col("turn").cast("bigint"), F.lit(_MAX_TURN))
    log_position = F.struct(
        turn.alias("turn"), F.xxhash64(*fields.values()).alias("tiebreak")
    )
    return messages.where(F.isnotnull("conv_id")).select(
        "conv_id",
        log_position.alias("place"),
        *(value.alias(name) for name, value in fields.items()),
    )


def _deduplicate_large_chats(messages: DataFrame, row_threshold: int) -> DataFrame:
    """Deduplicate chats with over `row_threshold` rows before they are shuffled to a single task.

    Smaller chats have too few duplicates to justify a shuffle and are deduplicated in `_serialise`.
    """
    large_chat_ids = (
        messages.groupBy("conv_id").count().where(F.col("count") > row_threshold)
    )
    large_chat_ids = checkpoint_result(large_chat_ids.select("conv_id"))
    small_chats, large_chats = (
        join_with_auto_broadcast(
            messages, large_chat_ids, ["conv_id"], how, spread_by=["place"]
        )
        for how in ("left_anti", "left_semi")
    )
    return small_chats.unionByName(large_chats.distinct())


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Join each call id's first call (`caller`) one-to-one with its first result (`answer`)."""
    first_calls = calls.groupBy("conv_id", F.col("call.id").alias("call_id")).agg(
        F.min(F.struct("place", "step")).alias("caller")
    )
    first_results = results.groupBy(*_CALL_KEY).agg(F.min("place").alias("answer"))
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")


def _validate_call_references(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Check every call id reference against its linked call and result for cross-message errors.

    Returns the results, each with the `caller` it should follow, and error rows for invalid calls.
    An error row has no role; it carries the `place` of the calling message and its `faults`.
    """
    referenced_ids = F.concat(
        F.array("call.id"), F.ifnull("call.depends_on", F.array())
    )
    call_refs = calls.select(
        "conv_id",
        "place",
        "step",
        F.posexplode(referenced_ids).alias("mention", "call_id"),
    )
    all_refs = results.unionByName(call_refs, allowMissingColumns=True)
    errors = _collect_errors(
        orphan_result="mention is null and caller is null",
        duplicate_result="mention is null and place != answer",
        early_result="mention is null and place.turn < caller.place.turn",
        duplicate_call_id="mention = 0 and caller != struct(place, step)",
        missing_result="mention = 0 and answer is null",
        unknown_dependency="mention > 0 and caller is null",
        later_dependency="mention > 0 and caller.place > place",
    )
    is_result = F.isnull("mention")
    return (
        lookup(
            all_refs,
            _link_calls_to_results(calls, results),
            _CALL_KEY,
            "left",
            spread_by=["place"],
        )
        .withColumn("faults", errors)
        .where(is_result | (F.size("faults") > 0))
        .withColumn("caller", F.when(is_result, F.col("caller")))
        .select(*results.columns, "caller", "faults")
    )


def _serialise(
    messages: DataFrame, turns_per_part: int, messages_per_row: int
) -> DataFrame:
    """Serialise messages into JSON chats.

    One sort places duplicates and error rows directly after their message. They contribute only
    their `faults` to the output.
    """
    anchor = F.ifnull("caller.place", "place")
    part = F.call_function("div", anchor["turn"], F.lit(turns_per_part))
    window = Window.partitionBy("conv_id", "part").orderBy(
        "anchor", "step", "place", F.desc("role")
    )
    is_first = F.col("is_first")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    message = F.expr(
        "struct(content, role, call_id as tool_call_id, calls as tool_calls)"
    )
    indexed_message = F.when(is_first, F.struct("position", message.alias("message")))
    sorted_messages = F.sort_array(F.collect_list(indexed_message))
    return (
        messages.withColumns(
            {"part": part, "anchor": anchor, "step": F.col("caller.step")}
        )
        .drop("caller")
        .withColumn("is_first", ~F.col("place").eqNullSafe(F.lag("place").over(window)))
        .withColumn("position", F.count_if(is_first).over(running_window) - 1)
        .groupBy(
            "conv_id",
            "part",
            F.expr(f"position div {messages_per_row}").alias("overflow"),
        )
        .agg(
            F.to_json(sorted_messages["message"], {"ignoreNullFields": "true"}).alias(
                "chat"
            ),
            F.count_if(is_first).alias("n_messages"),
            F.zeroifnull(F.sum(F.when(is_first, F.array_size("calls")))).alias(
                "n_calls"
            ),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("faults")))).alias(
                "faults"
            ),
        )
    )


def _collect_errors(**conditions: str) -> Column:
    errors = (F.when(F.expr(condition), name) for name, condition in conditions.items())
    return F.array_compact(F.array(*errors))
