"""Link the tool calls of conversations with their results and write them as training records.

Calls and results meet in a hash join on their identifier. A call may build on an earlier one, which
it names; calls are ordered so that each follows the one it builds on. Arguments are checked against
the tool's schema, and every call becomes one canonical JSON text: keys sorted, no spare white
space, so that equal records are equal texts.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstally.session import snapshot

KEY = ["conv_id", "call_id"]

# JSON schema types and the Python types that json.loads gives for them.
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def _parsed(text: str | None) -> object:
    """The value of a JSON text; None if it is not JSON or too deeply nested to read."""
    try:
        return json.loads(text or "")
    except (ValueError, RecursionError):
        return None


def _writable(text: str) -> str:
    """The text with half surrogate pairs, which UTF-8 cannot hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _has_type(value: object, kind: object) -> bool:
    """Whether a value has a schema's type, or one of several; unknown types accept anything."""
    kinds = [k for k in (kind if isinstance(kind, list) else [kind]) if isinstance(k, str) and k in TYPES]
    if isinstance(value, bool):
        return "boolean" in kinds or not kinds
    return not kinds or any(isinstance(value, TYPES[k]) for k in kinds)


def argument_errors(arguments: str | None, schema: str | None) -> list[str]:
    """What is wrong with a call's arguments; an unknown tool has no schema."""
    if schema is None:
        return ["unknown tool"]
    values, rules = _parsed(arguments), _parsed(schema)
    if not isinstance(values, dict):
        return ["arguments are not a JSON object"]
    if not isinstance(rules, dict):
        return ["schema is not a JSON object"]
    properties, required = rules.get("properties"), rules.get("required")
    properties = properties if isinstance(properties, dict) else {}
    errors = [f"missing {name}" for name in (required if isinstance(required, list) else []) if str(name) not in values]
    for name, value in sorted(values.items()):
        rule = properties.get(name)
        kind = rule.get("type") if isinstance(rule, dict) else None
        if name not in properties:
            errors.append(f"unexpected {name}")
        elif not _has_type(value, kind):
            errors.append(f"{name} is not of type {' or '.join(map(str, kind)) if isinstance(kind, list) else kind}")
    return [_writable(error) for error in errors]


def canonical_record(call_id: str | None, name: str | None, arguments: str | None, result: str | None) -> str:
    """The call as JSON; arguments that do not parse stay a string."""
    values = _parsed(arguments)
    record = {"id": call_id, "name": name, "result": result}
    if values is None and (arguments or "").strip() != "null":
        values = arguments
    try:
        text = json.dumps(record | {"arguments": values}, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    except RecursionError:
        text = json.dumps(record | {"arguments": arguments}, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return _writable(text)


def _records(calls: pa.Array) -> pa.Array:
    rows = calls.to_pylist()
    return pa.array(
        [
            {
                "errors": argument_errors(r["arguments"], r["schema"]) if r["is_call"] else [],
                "record": canonical_record(r["call_id"], r["name"], r["arguments"], r["result"]),
            }
            for r in rows
        ],
        pa.struct([("errors", pa.list_(pa.string())), ("record", pa.string())]),
    )


def call_depths(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and depth: how many calls come before each one on the way to its first.

    `calls` has distinct identifiers and `after`, the call that each builds on. Every round doubles
    the steps that are known, so a chain of n calls takes about log2(n) rounds. Calls in a circle
    have no depth. A call after one that does not exist is a first call.
    """
    known = calls.select(*KEY, F.col("call_id").alias("_before"))
    ways = snapshot(
        calls.select(*KEY, F.col("after").alias("_before"))
        .join(known, ["conv_id", "_before"], "left_semi")
        .select("conv_id", "call_id", "_before", F.lit(1).cast("long").alias("depth"))
        .unionByName(
            calls.select(*KEY, F.col("after").alias("_before"))
            .join(known, ["conv_id", "_before"], "left_anti")
            .select("conv_id", "call_id", F.lit(None).cast("string").alias("_before"), F.lit(0).cast("long").alias("depth"))
        )
    )
    for _ in range(ways.count().bit_length()):
        if ways.where("_before IS NOT NULL").isEmpty():
            break
        further = ways.select("conv_id", F.col("call_id").alias("_before"), F.col("_before").alias("_next"), F.col("depth").alias("_more"))
        ways = snapshot(
            ways.join(further, ["conv_id", "_before"], "left").select(
                "conv_id", "call_id", F.col("_next").alias("_before"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth")
            )
        )
    return ways.select(*KEY, F.when(F.col("_before").isNull(), F.col("depth")).alias("depth"))


def _unlinked(rows: DataFrame, unclear: DataFrame) -> DataFrame:
    """The different rows whose identifier is in `unclear`, or that have none."""
    without = rows.where(F.col("conv_id").isNull() | F.col("call_id").isNull())
    return rows.join(unclear, KEY, "left_semi").unionByName(without).distinct()


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Every call with its result: conv_id, call_id, number, depth, valid, errors and record.

    `calls` has conv_id, call_id, name, arguments (JSON) and after; `results` conv_id, call_id and
    content; `tools` name and schema (JSON). Sorting a conversation's calls by depth, then call_id,
    puts each after the one it builds on; calls in a circle have no depth and an error. Rows that are
    equal in all these columns count once; other columns are ignored.

    An identifier links a call with a result if it has one of each. If it has several different
    calls or results, nothing tells which belong together: each is a row of its own with an error
    and a number, made from its content, that tells it from the others. So is each call or result
    without a conversation or an identifier. A result without a call is a row with an error. A call
    that builds on an identifier of several calls follows the smallest of them.
    """
    calls = calls.select(*KEY, F.struct("name", "arguments", "after").alias("call"))
    results = results.select(*KEY, F.struct(F.col("content").alias("result")).alias("answer"))
    asked = calls.dropna(subset=KEY).groupBy(*KEY).agg(F.min("call").alias("call"), (~F.min("call").eqNullSafe(F.max("call"))).alias("_calls"))
    answered = (
        results.dropna(subset=KEY).groupBy(*KEY).agg(F.min("answer").alias("answer"), (~F.min("answer").eqNullSafe(F.max("answer"))).alias("_answers"))
    )
    several = F.coalesce("_calls", F.lit(False)) | F.coalesce("_answers", F.lit(False))
    ids = snapshot(asked.join(answered, KEY, "full").select(*KEY, "call", "answer", several.alias("several")))
    depths = call_depths(ids.where("call IS NOT NULL").select(*KEY, "call.after"))
    linked = ids.where("NOT several").join(depths, KEY, "left").select(*KEY, F.lit(None).cast("long").alias("number"), "depth", "call", "answer")

    unclear = ids.where("several").select(*KEY)
    before = depths.select("conv_id", F.col("call_id").alias("_after"), F.col("depth").alias("_depth"), F.lit(True).alias("_known"))
    loose_calls = (
        _unlinked(calls, unclear)
        .withColumn("_after", F.col("call.after"))
        .join(before, ["conv_id", "_after"], "left")
        .select(
            *KEY,
            F.xxhash64("call").alias("number"),
            F.when(F.col("_known"), F.col("_depth") + 1).otherwise(F.lit(0)).alias("depth"),
            "call",
            F.lit(None).cast(results.schema["answer"].dataType).alias("answer"),
        )
    )
    loose_results = _unlinked(results, unclear).select(
        *KEY,
        F.xxhash64("answer").alias("number"),
        F.lit(None).cast("long").alias("depth"),
        F.lit(None).cast(calls.schema["call"].dataType).alias("call"),
        "answer",
    )
    rows = linked.unionByName(loose_calls).unionByName(loose_results)
    rows = rows.select(*KEY, "number", "depth", F.col("call").isNotNull().alias("is_call"), "call.name", "call.arguments", "answer.result")

    tools = tools.dropna().groupBy("name").agg(F.min("schema").alias("schema"))
    write = F.arrow_udf(_records, "struct<errors:array<string>,record:string>")
    written = rows.join(tools, "name", "left").withColumn("w", write(F.struct("is_call", "call_id", "name", "arguments", "schema", "result")))
    alone = F.col("number").isNotNull()
    problems = F.array(
        F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no identifier").when(alone, "identifier is not unique"),
        F.when(~alone & ~F.col("is_call"), "no call"),
        F.when(~alone & F.col("is_call") & F.col("result").isNull(), "no result"),
        F.when(F.col("is_call") & F.col("depth").isNull(), "builds on itself"),
    )
    errors = F.concat("w.errors", F.array_compact(problems))
    return written.select(*KEY, "number", "depth", (F.size(errors) == 0).alias("valid"), errors.alias("errors"), "w.record")
