"""Links tool calls with their results for chat training data.

Calls and results meet in a hash join on their identifier. Each call gets a step, one more than the last
step among the calls whose results it uses, so sorting a conversation by step never puts a call before
what it needs. Arguments are checked against the tool's JSON schema, and the call is written
as canonical JSON: sorted keys, no white space, no escapes that aren't needed.

Steps come from joins over the calls' keys, so even a conversation in which each call needs the one before is
spread over tasks; only calls that need several others, and depend on each other, are put in order in one task.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.frames import connected_components, saved
from crestline.llm.words import column

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _is_of(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    # A number without a fraction is an integer however it is written.
    return isinstance(value, TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def schema_errors(value: object, schema: dict, path: str = "$") -> list[str]:
    """Where a value departs from a JSON schema: type, enum, required, properties, additionalProperties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_of(value, kind) for kind in kinds):
        return [f"{path} is not of type {' or '.join(kinds)}"]
    errors = [f"{path} is not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name} is missing" for name in schema.get("required", []) if name not in value]
        for name, part in sorted(value.items()):
            if name in known:
                errors += schema_errors(part, known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{path}.{name} is not known")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, part in enumerate(value) for e in schema_errors(part, schema["items"], f"{path}[{i}]")]
    return errors


def canonical(value: object) -> str:
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    # Half of a character pair has no place in text, so it stays escaped.
    return _LONE_SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def _finite(number: str) -> float:
    value = float(number)
    if math.isinf(value):
        raise ValueError(f"{number} is too large")
    return value


def checked(arguments: str | None, schema: str | None) -> tuple[object, list[str]]:
    """The arguments (None if they can't be read) and what is wrong with them."""
    def constant(name: str) -> None:
        raise ValueError(name)

    try:
        value = json.loads(arguments or "{}", parse_constant=constant, parse_float=_finite)
        canonical(value)
    except (ValueError, RecursionError):
        return None, ["arguments are not JSON"]
    if not schema:
        return value, ["tool has no schema"]
    try:
        return value, schema_errors(value, json.loads(schema))
    except (ValueError, TypeError, AttributeError, KeyError, RecursionError):
        return value, ["tool has no valid schema"]


def steps(needs: dict[int, dict[int | None, int]]) -> dict[int, int | None]:
    """The longest way from each call to one that needs nothing; None in a circle and behind one.

    needs tells how far each needed call is; None stands for calls that need nothing.
    """
    users: dict[int, list[int]] = {}
    for call, others in needs.items():
        for other in others.keys() - {None}:
            users.setdefault(other, []).append(call)
    open_ = {call: len(others.keys() - {None}) for call, others in needs.items()}
    step = {call: others.get(None, 0) for call, others in needs.items()}
    ready = [x for x, n in open_.items() if n == 0]
    while ready:
        call = ready.pop()
        for user in users.get(call, []):
            step[user] = max(step[user], step[call] + needs[user][call])
            open_[user] -= 1
            if open_[user] == 0:
                ready.append(user)
    return {call: step[call] if open_[call] == 0 else None for call in open_}


def _step_table(table: pa.Table) -> pa.Table:
    needs: dict[int, dict[int | None, int]] = {}
    for call, other, far in zip(*(table.column(x).to_pylist() for x in ("a", "b", "far")), strict=True):
        needs.setdefault(call, {})[other] = far
    found = steps(needs)
    return pa.table({"key": pa.array(list(found), pa.int64()), "step": pa.array(list(found.values()), pa.int64())})


def call_steps(needs: DataFrame) -> DataFrame:
    """(key, step) of every call `a` that needs a call `b`; step is null in a circle and behind one.

    Calls that need one other are followed to the first that needs none or several; the distance known doubles
    in each round, and only circles are left when a round settles no call. Those that need several are then
    put in order among themselves.
    """
    needs = saved(needs.distinct(), "needs")
    counts = needs.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
    ways = counts.where("n = 1").select(F.col("a").alias("node"), F.col("b").alias("at"), F.lit(1).cast("long").alias("far"))
    ahead = ways.select(F.col("node").alias("at"), F.lit(True).alias("on"))
    ways = saved(ways.join(ahead, "at", "left").select("node", "at", "far", F.col("on").isNotNull().alias("open")), "ways")
    before = None
    while (now := ways.where("open").count()) not in (0, before):
        before = now
        ahead = ways.select(F.col("node").alias("at"), F.col("at").alias("next"), F.col("far").alias("more"), F.col("open").alias("on"))
        moved = ways.where("open").join(ahead, "at").select("node", F.col("next").alias("at"), (F.col("far") + F.col("more")).alias("far"), F.col("on").alias("open"))
        ways = saved(ways.where("NOT open").unionByName(moved), "ways")

    several = counts.where("n > 1").select("a")
    if several.isEmpty():
        return ways.select(F.col("node").alias("key"), F.when(~F.col("open"), F.col("far")).alias("step"))
    # What leads into a circle counts as a need of itself, which is one.
    end = F.when(F.col("open"), F.col("a")).otherwise(F.coalesce("at", "b")).alias("end")
    rest = needs.join(several, "a", "left_semi").join(ways, F.col("b") == F.col("node"), "left").select("a", end, (F.coalesce("far", F.lit(0)) + 1).alias("far"))
    rest = rest.join(several.select(F.col("a").alias("end"), F.col("a").alias("b")), "end", "left")
    rest = saved(rest.groupBy("a", "b").agg(F.max("far").cast("long").alias("far")), "rest")
    chains = connected_components(rest.where("b IS NOT NULL").select("a", "b"), "chains")
    order = rest.join(chains, F.col("a") == F.col("node"), "left").select(F.coalesce("root", "a").alias("root"), "a", "b", "far")
    order = saved(order.groupBy("root").applyInArrow(_step_table, "key long, step long"), "order")
    behind = ways.join(order, F.col("at") == F.col("key"), "left")
    step = F.when(~F.col("open"), F.when(F.col("key").isNull(), F.col("far")).otherwise(F.col("step") + F.col("far")))
    return behind.select(F.col("node").alias("key"), step.alias("step")).unionByName(order)


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        problems, lines = [], []
        for row in batch.select(["call_id", "name", "arguments", "schema", "result", "n_results", "step"]).to_pylist():
            arguments, errors = checked(row["arguments"], row["schema"])
            errors += ["no result"] if not row["n_results"] else []
            errors += ["calls need each other in a circle"] if row["step"] is None else []
            problems.append(errors)
            lines.append(canonical({"arguments": arguments, "id": row["call_id"], "name": row["name"], "result": row["result"]}))
        own = [column(batch, x) for x in ("conv_id", "call_id", "turn", "step", "n_calls", "n_results")]
        yield pa.RecordBatch.from_arrays([*own, pa.array(problems, pa.list_(pa.string())), pa.array(lines, pa.string())],
                                         names=["conv_id", "call_id", "turn", "step", "n_calls", "n_results", "problems", "message"])


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: conv_id, call_id, turn, step, n_calls, n_results, problems and message.

    calls: conv_id, turn, call_id, name, arguments (JSON text) and uses (ids of calls in the same conversation
    whose results it needs). results: conv_id, turn, call_id, result. schemas: name, schema (JSON text).
    Of calls or results that share an identifier, the first by turn counts, and n_calls and n_results
    tell how many there were. A call without an identifier gets one from its turn and content and has no result.
    Needed calls that don't exist are ignored. step is null for calls in a circle, or behind one.
    problems lists what is wrong, a faulty schema included; message is canonical JSON, with null arguments where
    they can't be read, as with numbers too large for JSON readers or nesting too deep for them.
    """
    kind = calls.schema["conv_id"].dataType.simpleString()
    name = F.coalesce("call_id", F.concat_ws("-", F.lit("unnamed"), "turn", F.hex(F.xxhash64("name", "arguments"))))
    first = calls.select("conv_id", name.alias("call_id"), F.struct(F.col("turn").isNull().alias("late"), "turn", "name", "arguments", "uses").alias("call")).groupBy(
        "conv_id", "call_id").agg(F.min("call").alias("call"), F.count("*").alias("n_calls"))
    first = saved(first.select(F.xxhash64("conv_id", "call_id").alias("key"), "conv_id", "call_id", "call.turn", "call.name", "call.arguments", "call.uses", "n_calls"), "calls")
    answers = results.where(F.col("call_id").isNotNull()).groupBy("conv_id", "call_id").agg(
        F.min(F.struct(F.col("turn").isNull().alias("late"), "turn", "result")).alias("answer"), F.count("*").alias("n_results"))

    needs = first.select(F.col("key").alias("a"), "conv_id", F.explode("uses").alias("other")).select("a", F.xxhash64("conv_id", "other").alias("b"))
    order = call_steps(needs.join(first.select(F.col("key").alias("b")), "b", "left_semi").select("a", "b")).withColumn("chained", F.lit(True))

    tools = schemas.groupBy("name").agg(F.min("schema").alias("schema"))
    linked = first.join(answers, ["conv_id", "call_id"], "left").join(order, "key", "left").join(tools, "name", "left")
    return linked.select(
        "conv_id", "call_id", "turn", "name", "arguments", "schema", "n_calls", F.coalesce("n_results", F.lit(0)).cast("long").alias("n_results"),
        F.col("answer.result").alias("result"), F.when(F.col("chained"), F.col("step")).otherwise(0).cast("long").alias("step"),
    ).mapInArrow(_write, f"conv_id {kind}, call_id string, turn long, step long, n_calls long, n_results long, problems array<string>, message string")
