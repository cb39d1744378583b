"""Link tool calls of chats to their results, order them, check their arguments and write canonical JSON.

A call may use results of other calls: a string value ``$call:ID`` in its arguments
stands for the result of call ID in the same conversation. A call's step is 0 if it
uses none, else one more than the greatest step among the calls it uses.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REFERENCE = r"\$call:([A-Za-z0-9_-]+)"
KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def _is_kind(value: object, kind: str) -> bool:
    if kind in ("integer", "number"):
        whole = isinstance(value, int) or isinstance(value, float) and value.is_integer()
        return not isinstance(value, bool) and (whole if kind == "integer" else isinstance(value, (int, float)))
    return isinstance(value, KINDS[kind])


def schema_fault(value: object, schema: dict, at: str = "arguments") -> str | None:
    """First way in which a value breaks a JSON schema, or None.

    Reads ``type``, ``enum``, ``minimum``, ``maximum``, ``required``, ``properties``,
    ``additionalProperties: false`` and ``items``.
    """
    if "type" in schema and not _is_kind(value, schema["type"]):
        return f"{at} is not of type {schema['type']}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if _is_kind(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name} is unknown"
            if fault := schema_fault(value[name], known.get(name, {}), f"{at}.{name}"):
                return fault
    if isinstance(value, list):
        return next((f for i, v in enumerate(value) if (f := schema_fault(v, schema.get("items", {}), f"{at}[{i}]"))), None)
    return None


def canonical_json(value: object) -> str:
    """JSON with sorted keys and no white space; halves of surrogate pairs, which no text can hold, stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _checked(name: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """Canonical arguments and the first fault, NULL if there is none."""

    def check(tool: str | None, text: str | None) -> tuple[str | None, str | None]:
        try:
            value = json.loads(text or "")
        except (ValueError, RecursionError):
            return None, "arguments are not JSON"
        if tool not in schemas:
            return canonical_json(value), "unknown tool"
        return canonical_json(value), schema_fault(value, schemas[tool])

    @F.pandas_udf("struct<arguments: string, fault: string>")
    def checked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for names, texts in batches:
            yield pd.DataFrame([check(*pair) for pair in zip(names, texts)], columns=["arguments", "fault"], dtype=object)

    return checked(name, arguments)


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of calls that use others.

    Each round settles the calls whose uses are all settled; the rounds are as many as
    the longest chain of uses. Calls in a circle, and those that use them, have no step.
    """
    uses = calls.select("conv_id", "call_id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE)))).alias("used"))
    used = calls.select("conv_id", F.col("call_id").alias("used"))
    waiting = uses.join(used, ["conv_id", "used"], "left_semi").distinct().checkpoint()
    settled, left, step = None, waiting.count(), 0
    while left:
        step += 1
        open_calls = waiting.select("conv_id", F.col("call_id").alias("used")).distinct()
        still = waiting.join(open_calls, ["conv_id", "used"], "left_semi").checkpoint()
        remaining = still.count()
        done = waiting.select("conv_id", "call_id").distinct()
        if remaining < left:
            done = done.join(still, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(step))
        else:
            done, remaining = done.withColumn("step", F.lit(None).cast("int")), 0
        settled = done if settled is None else settled.unionByName(done)
        waiting, left = still, remaining
    return settled if settled is not None else waiting.select("conv_id", "call_id", F.lit(0).alias("step"))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call, and for each result that no call asked for.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (array of
    structs with ``id``, ``name`` and ``arguments`` as JSON text) and ``tool_call_id``.
    The rows have ``conv_id``, ``call_id``, ``turn``, ``step``, ``name``, ``fault`` and
    ``message``, the canonical JSON of the call with its result. Sorting by step, turn
    and call_id puts every call after those it uses.

    Calls without an id or conversation are left out, as nothing can refer to them. Of
    calls, or results, with the same id the earliest in the conversation counts.
    ``fault`` names broken arguments, a missing result, a result without a call or a
    circle of calls.
    """
    called = messages.select("conv_id", "turn", F.explode("tool_calls").alias("call")).where("conv_id is not null and call.id is not null")
    calls = called.groupBy("conv_id", F.col("call.id").alias("call_id")).agg(F.min(F.struct("turn", "call.name", "call.arguments")).alias("call")).select("conv_id", "call_id", "call.*")
    calls = calls.withColumn("called", F.lit(True)).checkpoint()
    results = messages.where("role = 'tool' and conv_id is not null and tool_call_id is not null")
    results = results.groupBy("conv_id", F.col("tool_call_id").alias("call_id")).agg(F.min(F.struct("turn", "text")).alias("answer"))
    linked = calls.join(results, ["conv_id", "call_id"], "full").join(call_steps(calls).withColumn("uses", F.lit(True)), ["conv_id", "call_id"], "left")
    linked = linked.withColumn("step", F.when(F.col("uses"), F.col("step")).otherwise(0)).withColumn("checked", _checked(F.col("name"), F.col("arguments"), schemas))
    fault = (
        F.when(F.col("called").isNull(), "result without a call")
        .when(F.col("checked.fault").isNotNull(), F.col("checked.fault"))
        .when(F.col("step").isNull(), "circle of calls")
        .when(F.col("answer").isNull(), "no result")
    )

    @F.pandas_udf("string")
    def message(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for ids, names, arguments, texts in batches:
            rows = ({"id": i, "name": n, "arguments": json.loads(a) if a else None, "result": t} for i, n, a, t in zip(ids, names, arguments, texts))
            yield pd.Series([canonical_json({k: v for k, v in row.items() if v is not None}) for row in rows], dtype=object)

    return linked.select(
        "conv_id",
        "call_id",
        F.coalesce("turn", "answer.turn").alias("turn"),
        "step",
        "name",
        fault.alias("fault"),
        message("call_id", "name", "checked.arguments", "answer.text").alias("message"),
    )
