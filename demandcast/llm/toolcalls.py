"""Tool calls of chats, linked to their results and written as canonical JSON.

Calls and results are joined by conversation and call id, never gathered by
conversation, so one endless conversation spreads over all tasks. A call may
name the call that it waits for; its place in the order is found by pointer
doubling, which takes as many rounds as the logarithm of the longest chain.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import run_dir

KINDS = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
    "integer": int, "number": (int, float),
}

#: Characters beyond U+FFFF are pairs of these; one alone is half a character.
HALF = re.compile("[\ud800-\udfff]")


def is_kind(value, kind: str) -> bool:
    """Whether a JSON value has a schema type; 1.0 is an integer, true is no number."""
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, KINDS[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def problems(value, schema, at: str = "arguments") -> list[str]:
    """What in ``value`` breaks a JSON schema.

    Checked are type, enum, const, minimum, maximum, pattern, anyOf, required, properties,
    additionalProperties and items. A part of the schema that makes no sense is reported
    and holds for every value.
    """
    if isinstance(schema, bool):
        return [] if schema else [f"{at}: not allowed"]
    if not isinstance(schema, dict):
        return [f"{at}: broken schema"]
    found = []

    def part(key: str, kind: type | tuple[type, ...]):
        """The schema's value for a key; None if it is missing or broken."""
        if key in schema and (not isinstance(schema[key], kind) or isinstance(schema[key], bool) and kind == (int, float)):
            found.append(f"{at}: broken schema ({key})")
            return None
        return schema.get(key)

    kinds = part("type", (str, list))
    kinds = [kinds] if isinstance(kinds, str) else kinds or []
    if any(not isinstance(k, str) or k not in KINDS for k in kinds):
        found.append(f"{at}: broken schema (type)")
    elif kinds and not any(is_kind(value, k) for k in kinds):
        return [*found, f"{at}: not {' or '.join(kinds)}"]
    if value not in (part("enum", list) or [value]) or "const" in schema and value != schema["const"]:
        found.append(f"{at}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        least, most = part("minimum", (int, float)), part("maximum", (int, float))
        if least is not None and value < least or most is not None and value > most:
            found.append(f"{at}: out of range")
    if isinstance(value, str) and (pattern := part("pattern", str)) is not None:
        try:
            found += [] if re.search(pattern, value) else [f"{at}: does not match"]
        except re.error:
            found.append(f"{at}: broken schema (pattern)")
    choices = part("anyOf", list)
    if choices and all(problems(value, choice, at) for choice in choices):
        found.append(f"{at}: fits no choice")
    if isinstance(value, dict):
        known = part("properties", dict) or {}
        found += [f"{at}.{k}: missing" for k in part("required", list) or [] if not isinstance(k, str) or k not in value]
        others = schema.get("additionalProperties", True)
        for k, v in value.items():
            if k in known:
                found += problems(v, known[k], f"{at}.{k}")
            elif others is False:
                found.append(f"{at}.{k}: unknown")
            elif others is not True:
                found += problems(v, others, f"{at}.{k}")
    if isinstance(value, list) and "items" in schema:
        found += [p for k, v in enumerate(value) for p in problems(v, schema["items"], f"{at}[{k}]")]
    return found


def escaped(text: str) -> str:
    """Text with halves of characters written as in JSON, as they have no other form."""
    return HALF.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and characters as they are."""
    return escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def finite(text: str) -> float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is no finite number")
    return number


def formatted(
    call_id: str, called: bool | None, name: str | None, arguments: str | None, schema: str | None, result: str | None
) -> tuple[str, list[str]]:
    """Canonical JSON of a call, or of a result that nothing ``called`` for, and what is wrong with it.

    Arguments that are no JSON, or hold a number beyond all bounds, stay text.
    """
    if not called:
        return canonical({"id": call_id, "name": None, "arguments": None, "result": result}), ["no call"]
    found = [] if result is not None else ["no result"]
    call = lambda value: canonical({"id": call_id, "name": name, "arguments": value, "result": result})
    try:
        value = json.loads(arguments or "", parse_constant=finite, parse_float=finite)
        text = call(value)
    except (ValueError, RecursionError):
        return call(arguments), [*found, "arguments: not JSON"]
    if HALF.search(json.dumps(value, ensure_ascii=False)):
        found.append("arguments: half a character")
    if schema is None:
        return text, [*found, "unknown tool"]
    try:
        found += problems(value, json.loads(schema))
    except (ValueError, RecursionError):
        found.append("schema: not JSON")
    return text, [escaped(p) for p in found]


def call_order(calls: DataFrame) -> DataFrame:
    """Adds ``position``: how many calls must come before; null for calls in or behind a circle.

    A call whose ``after`` names no call of its conversation waits for none.
    """
    spark = calls.sparkSession
    folder = run_dir(spark, "call_order")

    def stored(df: DataFrame, k: int) -> DataFrame:
        df.write.parquet(f"{folder}/{k}")
        return spark.read.parquet(f"{folder}/{k}")

    ids = calls.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"))
    known = calls.join(ids, (F.col("conv_id") == F.col("c")) & (F.col("after") == F.col("i")), "left")
    now = stored(known.select("conv_id", "call_id", F.col("i").alias("jump"), F.col("i").isNotNull().cast("long").alias("position")), 0)
    for k in range(1, max(1, now.count()).bit_length() + 1):
        if now.where("jump is not null").isEmpty():
            break
        ahead = now.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"), F.col("jump").alias("next"), F.col("position").alias("more"))
        joined = now.join(ahead, (F.col("conv_id") == F.col("c")) & (F.col("jump") == F.col("i")), "left")
        now = stored(joined.select(
            "conv_id", "call_id", F.col("next").alias("jump"), (F.col("position") + F.coalesce("more", F.lit(0))).alias("position")
        ), k)
    order = now.select("conv_id", "call_id", F.when(F.col("jump").isNull(), F.col("position")).alias("position"))
    return calls.join(order, ["conv_id", "call_id"])


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call with its result, its place in the order, and its problems; one per result without a call.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON), after (call id or
    null). ``results``: conv_id, turn, call_id, content. ``tools``: name, parameters
    (a JSON schema). Other columns are ignored. Rows without conv_id or call_id are
    left out; of calls or results that repeat an id in one conversation, the first
    by turn, then content, counts. Returns conv_id, call_id, turn, position, problems
    (empty if the call is sound) and json. A result whose id matches no call has its
    own turn, no position and the problem "no call".
    """
    keys = ["conv_id", "call_id"]
    first = lambda df, *columns: (
        df.where("conv_id is not null and call_id is not null").groupBy(*keys)
        .agg(F.min(F.struct(*columns)).alias("first")).select(*keys, "first.*")
    )
    ordered = call_order(first(calls, "turn", "name", "arguments", "after")).withColumn("called", F.lit(True))
    answers = first(results, "turn", "content").select(*keys, F.col("turn").alias("answered"), F.col("content").alias("result"))
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("schema"))
    conv = calls.schema["conv_id"].dataType.simpleString()
    turn = calls.schema["turn"].dataType.simpleString()
    linked = (
        ordered.join(answers, keys, "full").join(schemas, "name", "left")
        .withColumn("conv_id", F.col("conv_id").cast(conv))
        .withColumn("turn", F.when(F.col("called"), F.col("turn")).otherwise(F.col("answered").cast(turn)))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = zip(*(batch.column(c).to_pylist() for c in ("call_id", "called", "name", "arguments", "schema", "result")))
            done = [formatted(*x) for x in text]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "call_id", "turn", "position")),
                 pa.array([p for _, p in done], pa.list_(pa.string())), pa.array([j for j, _ in done], pa.string())],
                names=["conv_id", "call_id", "turn", "position", "problems", "json"],
            )

    return linked.mapInArrow(
        write, f"conv_id {conv}, call_id string, turn {turn}, position long, problems array<string>, json string"
    )
