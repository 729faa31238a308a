"""Tool calls of chats linked with their results, ordered, checked and written as JSON.

Logs store a call in an assistant's message and its result in a later message, tied by an
identifier only. Results can be missing, repeated, or logged before their call. Training text
needs each result right after its call, and every call to be one that the tool accepts.

:func:`link_tool_calls` gives each message, call and result its own row. Calls and results meet in
hash joins on (conversation, identifier); no step gathers a conversation, so one of any length is
spread over the cluster. Sorting a conversation's rows by ``at`` gives a topological order: what a
row refers to comes before it, and all else stays in the order of the turns.

Defined cases, by ``status``:

* ``ok``: a plain message, or a call and its result in good order;
* ``invalid``: a call of an unknown tool, or with arguments that break the tool's schema, and its
  results;
* ``unanswered``: a valid call without a result;
* ``orphan``: a result without a call. It keeps its own turn.

Where an identifier is used by several calls of a conversation, results belong to the first,
and the others have none.
Several results of a call follow it in the order of their turns.
Rows without a conversation or identifier link with nothing. Null texts become JSON nulls. Arguments
that are no JSON, or hold numbers that JSON has not (``NaN``), are invalid and kept as a text. Half
a surrogate pair, which no text may hold, is written as its escape sequence.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "integer": int,
    "number": (int, float), "null": type(None),
}
_HALF_PAIRS = re.compile("[\ud800-\udfff]")


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and plain Unicode: one text for equal values."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return _HALF_PAIRS.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def parse(text: str | None) -> object:
    """A JSON value; raises ValueError for what is none, ``NaN`` and infinities included."""

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no JSON")

    return json.loads(text or "", parse_constant=refuse)


def is_of_type(value: object, kind: str) -> bool:
    """Whether a JSON value has a type of JSON Schema. No value has an unknown type."""
    if isinstance(value, bool):
        return kind == "boolean"
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, _TYPES.get(kind, ()))


def fits(value: object, schema: dict) -> bool:
    """Whether a JSON value fits a schema of types (one or a list), enums, properties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_of_type(value, kind) for kind in kinds):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if any(name not in value for name in schema.get("required", ())):
            return False
        if schema.get("additionalProperties") is False and value.keys() - known.keys():
            return False
        return all(fits(value[name], rule) for name, rule in known.items() if name in value)
    if isinstance(value, list) and "items" in schema:
        return all(fits(item, schema["items"]) for item in value)
    return True


def _checked_calls(tools: dict[str, dict]):
    @F.arrow_udf("struct<valid: boolean, json: string>")
    def check(ids: pa.Array, names: pa.Array, arguments: pa.Array) -> pa.Array:
        valid, out = [], []
        for call_id, name, text in zip(ids.to_pylist(), names.to_pylist(), arguments.to_pylist()):
            call = {"id": call_id, "name": name, "type": "call"}
            try:
                value = parse(text)
                written, good = canonical({"arguments": value, **call}), name in tools and fits(value, tools[name])
            except (ValueError, RecursionError):
                written, good = canonical({"arguments": text, **call}), False
            valid.append(good)
            out.append(written)
        return pa.StructArray.from_arrays([pa.array(valid, pa.bool_()), pa.array(out, pa.string())], names=["valid", "json"])

    return check


@F.arrow_udf(StringType())
def _message_json(roles: pa.Array, texts: pa.Array, ids: pa.Array) -> pa.Array:
    out = []
    for role, text, call_id in zip(roles.to_pylist(), texts.to_pylist(), ids.to_pylist()):
        linked = {"id": call_id, "type": "result"} if role == "tool" else {"role": role, "type": "message"}
        out.append(canonical({"text": text, **linked}))
    return pa.array(out, pa.string())


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """``conv_id``, ``at`` (sorts a conversation), ``turn``, ``call_id``, ``status`` and ``json``.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of
    structs of ``id``, ``name`` and ``arguments``, a JSON text) and, where the role is ``tool``,
    ``tool_call_id``. ``tools`` maps a tool's name to the schema of its arguments.
    """
    base = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    turns = base.schema["turn"].dataType
    keys = ["conv_id", "call_id"]
    zero = F.lit(0)

    def at(turn, call, result=F.lit(None)):
        return F.struct(turn.alias("turn"), call.alias("call"), result.cast(turns).alias("result"))


    calls = base.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "c")).select(
        "conv_id", "turn", (F.col("place") + 1).alias("place"), F.col("c.id").alias("call_id"), "c.name", "c.arguments"
    )
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    results = base.where(is_result).select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), "role", "text")
    calls = calls.withColumn("checked", _checked_calls(tools)("call_id", "name", "arguments"))
    first = calls.groupBy(*keys).agg(F.min(F.struct("turn", "place", F.col("checked.valid").alias("valid"))).alias("call"))
    answered = results.select(*keys).distinct().join(first, keys)

    is_first = F.struct("turn", "place").eqNullSafe(F.struct("call.turn", "call.place"))
    call_status = F.when(~F.col("checked.valid"), "invalid").when(is_first, "ok").otherwise("unanswered")
    call_rows = calls.join(answered, keys, "left").select(
        "conv_id", at(F.col("turn"), F.col("place")).alias("at"), "turn", "call_id",
        call_status.alias("status"), F.col("checked.json").alias("json"),
    )
    result_rows = results.join(first, keys, "left").select(
        "conv_id",
        at(F.coalesce("call.turn", "turn"), F.coalesce("call.place", zero), F.col("turn")).alias("at"),
        "turn", "call_id",
        F.when(F.col("call").isNull(), "orphan").when(F.col("call.valid"), "ok").otherwise("invalid").alias("status"),
        _message_json("role", "text", "call_id").alias("json"),
    )
    plain = base.where(~is_result).select(
        "conv_id", at(F.col("turn"), zero).alias("at"), "turn", F.lit(None).cast("string").alias("call_id"),
        F.lit("ok").alias("status"), _message_json("role", "text", F.lit(None).cast("string")).alias("json"),
    )
    return plain.unionByName(call_rows).unionByName(result_rows)
