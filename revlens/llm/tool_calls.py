"""Tool calls in conversations: linked to their results, ordered, checked and serialised.

An assistant message may be a JSON object with ``content`` and ``tool_calls``,
each with ``id``, ``name`` and ``arguments``; a message of role ``tool`` is one
with ``tool_call_id`` and ``content``.  An argument value ``$<id>`` stands for the
result of another call of the conversation.  All other messages are plain text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.workspace import checkpointed

CALLS = "content string, tool_calls array<struct<id:string,name:string,arguments:string>>"
RESULT = "tool_call_id string, content string"
_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spaces and no escapes beyond the needed ones."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problem(value: Any, schema: Mapping[str, Any], where: str = "arguments") -> str | None:
    """First breach of a JSON schema (type, enum, required, properties, additionalProperties, items)."""
    kind = schema.get("type")
    if kind and (not isinstance(value, _KINDS[kind]) or (isinstance(value, bool) and kind in ("integer", "number"))):
        return f"{where}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{where}.{name}: missing"
        for name, item in sorted(value.items()):
            if name not in known:
                if schema.get("additionalProperties", True) is False:
                    return f"{where}.{name}: unknown"
            elif found := problem(item, known[name], f"{where}.{name}"):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((p for i, x in enumerate(value) if (p := problem(x, schema["items"], f"{where}[{i}]"))), None)
    return None


def checked(name: str | None, arguments: str | None, schemas: Mapping[str, Mapping[str, Any]]) -> tuple[str | None, str]:
    """(what is wrong with a call or None, its arguments as canonical JSON).

    Arguments that cannot be read, or hold numbers beyond the range of a double,
    are given as one JSON string.
    """
    try:
        value = json.loads(arguments or "{}")
        shown = canonical(value)
        shown.encode()
    except (ValueError, RecursionError) as error:
        wrong = "nested too deeply" if isinstance(error, RecursionError) else "not valid JSON"
        return f"arguments: {wrong}", canonical((arguments or "").encode("utf-8", "replace").decode())
    if name not in schemas:
        return "unknown tool", shown
    return problem(value, schemas[name]), shown


def _call_order(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``conv_id, call_id, ready, depth`` of the calls that need results of others.

    ``calls`` has ``conv_id, call_id, ready``, the turn by which a call and its
    result are there; ``needs`` has ``conv_id, call_id, needed_id``.  Calls are
    placed once all they need is placed, so there are as many rounds as the
    longest chain of calls.  Those in a circle are never placed and left out.
    """
    keys = ["conv_id", "call_id"]
    waiting = checkpointed(needs)
    first = calls.join(needs.select(*keys).distinct(), keys, "left_anti").withColumn("depth", F.lit(1))
    placed = checkpointed(first)
    found = []
    while not waiting.isEmpty():
        known = placed.select("conv_id", F.col("call_id").alias("needed_id"), F.col("ready").alias("after"), "depth")
        state = waiting.join(known, ["conv_id", "needed_id"], "left").groupBy(*keys).agg(
            F.max("after").alias("after"), (F.max("depth") + 2).alias("depth"), F.count_if(F.col("after").isNull()).alias("open")
        )
        new = state.where("open = 0").join(calls, keys).select(*keys, F.greatest("ready", "after").alias("ready"), "depth")
        new = checkpointed(new)
        if new.isEmpty():
            break
        found.append(new)
        placed = checkpointed(placed.union(new))
        waiting = checkpointed(waiting.join(new.select(*keys), keys, "left_anti"))
    out = first.limit(0)
    for rows in found:
        out = out.union(rows)
    return out


def chat_lines(messages: DataFrame, schemas: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """Canonical JSON lines of all conversations, one row per message, call and result.

    Returns ``conv_id, ready, depth, turn, part, kind, call_id, status, line``.
    Sorted by ``ready, depth, turn, part``, the lines of a conversation have each
    call before its result and after the results it refers to, and otherwise
    keep the order of the turns.

    ``kind`` is message, call or result.  ``status`` is ``ok``, or for a call
    what breaks its schema, ``unanswered``, ``repeated`` (its id was used
    before) or ``circular``, and for a result ``orphan`` if its call is missing.
    Null texts are empty messages, and tool messages that are no JSON objects
    are orphans.  Rows without a conversation belong to none: their calls and
    results are not linked.
    """
    rows = messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    parsed = rows.withColumn(
        "asked", F.when((F.col("role") == "assistant") & F.col("text").startswith("{"), F.from_json("text", CALLS))
    ).withColumn("got", F.when(F.col("role") == "tool", F.from_json("text", RESULT)))
    has_calls = F.coalesce(F.size("asked.tool_calls") > 0, F.lit(False))

    calls = checkpointed(
        parsed.where(has_calls)
        .select("conv_id", "turn", F.posexplode("asked.tool_calls").alias("part", "call"))
        .select("conv_id", "turn", (F.col("part") + 1).alias("part"), F.col("call.id").alias("call_id"), "call.name", "call.arguments")
    )
    results = parsed.where(F.col("role") == "tool").select(
        "conv_id", "turn", F.lit(0).alias("part"), F.col("got.tool_call_id").alias("call_id"), F.coalesce("got.content", "text").alias("content")
    )
    # A repeated id means its first call.
    keys = ["conv_id", "call_id"]
    targets = calls.groupBy(*keys).agg(F.min(F.struct("turn", "part")).alias("at"))
    answers = results.groupBy(*keys).agg(F.min("turn").alias("answered"))
    linked = checkpointed(targets.join(answers, keys, "left"))
    timed = linked.select(*keys, F.greatest("at.turn", "answered").alias("ready"))
    references = F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), 1)
    needs = (
        calls.select(*keys, F.struct("turn", "part").alias("at"), F.explode(references).alias("needed_id"))
        .join(linked.select(*keys, "at"), [*keys, "at"])
        .select(*keys, "needed_id")
        .join(linked.select("conv_id", F.col("call_id").alias("needed_id")), ["conv_id", "needed_id"], "left_semi")
        .distinct()
    )
    needing = checkpointed(needs)
    ordered = _call_order(timed, needing).select(*keys, F.col("ready").alias("late"), "depth")
    waits = needing.select(*keys).distinct().withColumn("waits", F.lit(True))
    plan = checkpointed(linked.join(ordered, keys, "left").join(waits, keys, "left"))

    @F.pandas_udf("problem string, line string")
    def call_line(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for ids, names, arguments in batches:
            out = []
            for call_id, name, text in zip(ids, names, arguments):
                wrong, shown = checked(name, text, schemas)
                head = canonical({"id": call_id, "name": name})
                out.append((wrong, f'{{"arguments":{shown},{head[1:]}'))
            yield pd.DataFrame(out, columns=["problem", "line"])

    @F.pandas_udf("string")
    def text_line(role: pd.Series, call_id: pd.Series, content: pd.Series) -> pd.Series:
        fields = zip(role, call_id, content)
        return pd.Series(
            [canonical({"role": r, "content": c} | ({"tool_call_id": i} if i is not None else {})) for r, i, c in fields],
            dtype=object,
        )

    none = F.lit(None).cast("string")
    order = ["conv_id", "ready", "depth", "turn", "part", "kind", "call_id", "status", "line"]
    plain = parsed.where((F.col("role") != "tool") | F.col("role").isNull()).withColumn(
        "content", F.when(has_calls, F.coalesce("asked.content", F.lit(""))).otherwise(F.col("text"))
    )
    plain = plain.where(~has_calls | (F.col("content") != "")).select(
        "conv_id", F.col("turn").alias("ready"), F.lit(0).alias("depth"), "turn", F.lit(0).alias("part"),
        F.lit("message").alias("kind"), none.alias("call_id"), F.lit("ok").alias("status"), text_line("role", none, "content").alias("line"),
    )
    own = F.struct("turn", "part") == F.col("at")
    # A call stands at its own turn unless it waits for later results.
    call_rows = calls.join(plan, keys, "left").withColumn("made", call_line("call_id", "name", "arguments"))
    status = (
        F.when(F.col("made.problem").isNotNull(), F.col("made.problem"))
        .when(F.col("at").isNotNull() & ~own, "repeated")
        .when(F.col("waits") & F.col("depth").isNull(), "circular")
        .when(F.col("answered").isNull(), "unanswered")
        .otherwise("ok")
    )
    call_rows = call_rows.select(
        "conv_id", F.when(own & F.col("late").isNotNull(), F.greatest("turn", "late")).otherwise(F.col("turn")).alias("ready"),
        F.coalesce(F.when(own, F.col("depth")), F.lit(1)).alias("depth"), "turn", "part",
        F.lit("call").alias("kind"), "call_id", status.alias("status"), "made.line",
    )
    result_rows = results.join(plan, keys, "left").select(
        "conv_id", F.greatest("turn", "at.turn", "late").alias("ready"), (F.coalesce("depth", F.lit(1)) + 1).alias("depth"),
        "turn", "part", F.lit("result").alias("kind"), "call_id",
        F.when(F.col("at").isNull(), "orphan").otherwise("ok").alias("status"),
        text_line(F.lit("tool"), "call_id", "content").alias("line"),
    )
    return plain.select(*order).union(call_rows.select(*order)).union(result_rows.select(*order))
