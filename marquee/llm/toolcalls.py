"""Tool calls of conversations: linked to their results, put in order, checked and serialised.

Calls and results meet in a hash join on conversation and call id. A call whose
arguments refer to another call's result, as ``{"$ref": "<call id>"}``, comes a
step after it. Arguments are checked against the tool's JSON schema, and call and
result are written as canonical JSON: sorted keys, no spaces, UTF-8.
"""

from __future__ import annotations

import json
import math
import re
from fractions import Fraction
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import slices, written

_CALL = ["conv_id", "call_id"]
_REFERENCE = r'"\$ref"\s*:\s*"([^"]*)"'
_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
          "integer": int, "number": (int, float)}


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


# JSON schema keywords by what they hold: schemas by name, a list of schemas, one schema, or plain values.
_BY_NAME = {"properties", "patternProperties", "dependentSchemas", "$defs", "definitions"}
_LISTS, _ONE = {"allOf", "anyOf", "oneOf", "prefixItems"}, {
    "items", "additionalItems", "additionalProperties", "propertyNames", "contains", "not", "if", "then", "else"}
_VALUES = {"type", "enum", "const", "required", "dependentRequired", "minimum", "maximum", "exclusiveMinimum",
           "exclusiveMaximum", "multipleOf", "minLength", "maxLength", "pattern", "minItems", "maxItems", "uniqueItems",
           "minContains", "maxContains", "minProperties", "maxProperties", "$ref",
           "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "$schema", "$id",
           "$comment"}
_LIMITS = [("minimum", "maximum", "value"), ("minLength", "maxLength", "length"),
           ("minItems", "maxItems", "number of items"), ("minProperties", "maxProperties", "number of properties")]


def _pattern(text: str) -> re.Pattern:
    """A schema's pattern; its ``$`` is the very end of a text, and its classes are ASCII."""
    ends = re.sub(r"\\.|\[(?:\\.|[^\]\\])*\]|\$", lambda m: r"\Z" if m[0] == "$" else m[0], text)
    return re.compile(ends, re.ASCII)


def _target(root, reference: str):
    """The part of the schema ``root`` that a reference within it points to."""
    if reference != "#" and not reference.startswith("#/"):
        raise KeyError(reference)
    for name in unquote(reference).split("/")[1:]:
        name = name.replace("~1", "/").replace("~0", "~")
        root = root[int(name)] if isinstance(root, list) else root[name]
    return root


def _unchecked(schema, root) -> set[str]:
    """Keywords of a schema and its parts that :func:`schema_faults` cannot check."""
    if not isinstance(schema, dict):
        return set()
    found = set(schema) - _BY_NAME - _LISTS - _ONE - _VALUES
    for key, read in (("$ref", lambda x: _target(root, x)), ("pattern", _pattern),
                      ("patternProperties", lambda x: [*map(_pattern, x)])):
        try:
            read(schema[key]) if key in schema else None
        except (re.error, LookupError, ValueError, TypeError):
            found.add(key)
    parts = [p for k in _BY_NAME & set(schema) for p in schema[k].values()]
    for key in (_LISTS | _ONE) & set(schema):
        parts += schema[key] if isinstance(schema[key], list) else [schema[key]]
    return found.union(*(_unchecked(p, root) for p in parts))


def _plain(value):
    """``value`` in a form that is equal where JSON values are: 1 equals 1.0 but not true."""
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return [_plain(v) for v in value] if isinstance(value, list) else (bool, value) if isinstance(value, bool) else value


def schema_faults(value, schema: dict, path: str = "arguments") -> list[str]:
    """Where ``value`` departs from a JSON schema.

    A reference to another call's result stands for any value. A schema with
    keywords that are not known here, ``format`` among them, is reported as not
    checkable, and only what its other keywords rule out is reported with it.
    """
    unchecked = sorted(_unchecked(schema, schema))
    try:
        faults = _faults(value, schema, path, schema, not unchecked)
    except RecursionError:
        unchecked, faults = ["$ref"], []
    return [f"schema is not checkable: {', '.join(unchecked)}"] * bool(unchecked) + faults


def _faults(value, schema, path: str, root, whole: bool) -> list[str]:
    """Without ``whole``, keywords that ask whether a value fits another schema are left out."""
    if isinstance(value, dict) and set(value) == {"$ref"} or schema is True:
        return []
    if schema is False:
        return [f"{path} is not allowed"]

    def check(part, by, at=path):
        return _faults(part, by, at, root, whole)

    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool))
                         for k in kinds):
        return [f"{path} is not {' or '.join(kinds)}"]
    faults = []
    if "enum" in schema and _plain(value) not in map(_plain, schema["enum"]):
        faults.append(f"{path} is not one of the allowed values")
    if "const" in schema and _plain(value) != _plain(schema["const"]):
        faults.append(f"{path} is not the allowed value")
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    sizes = [value if number else None, *(len(value) if isinstance(value, k) else None for k in (str, list, dict))]
    for size, (least, most, what) in zip(sizes, _LIMITS):
        if size is not None and size < schema.get(least, size):
            faults.append(f"{path} has a {what} below {schema[least]}")
        if size is not None and size > schema.get(most, size):
            faults.append(f"{path} has a {what} above {schema[most]}")
    if number:
        low, high, step = (schema.get(k) for k in ("exclusiveMinimum", "exclusiveMaximum", "multipleOf"))
        # Older schemas say true here and give the bound as minimum or maximum.
        low, high = (schema.get(k) if x is True else None if x is False else x
                     for x, k in ((low, "minimum"), (high, "maximum")))
        if low is not None and value <= low or high is not None and value >= high:
            faults.append(f"{path} is not within its exclusive bounds")
        if step is not None and (not math.isfinite(value) or Fraction(str(value)) % Fraction(str(step))):
            faults.append(f"{path} is not a multiple of {step}")
    if isinstance(value, str) and "pattern" in schema and not _matches(schema["pattern"], value):
        faults.append(f"{path} does not match its pattern")
    if isinstance(value, dict):
        known, patterns = schema.get("properties", {}), schema.get("patternProperties", {})
        needed = [*schema.get("required", []), *(n for k, names in schema.get("dependentRequired", {}).items()
                                                 if k in value for n in names)]
        faults += [f"{path}.{name} is missing" for name in dict.fromkeys(needed) if name not in value]
        for name, part in sorted(value.items()):
            own = [known[k] for k in (name,) if k in known] + [s for p, s in patterns.items() if _matches(p, name)]
            other = schema.get("additionalProperties", True)
            if not own and other is False:
                faults.append(f"{path}.{name} is unknown")
            else:
                faults += [f for s in own or [other] for f in check(part, s, f"{path}.{name}")]
            faults += check(name, schema.get("propertyNames", True), f"{path}: the name {name}")
        faults += [f for k, s in schema.get("dependentSchemas", {}).items() if k in value for f in check(value, s)]
    if isinstance(value, list):
        first, rest = schema.get("prefixItems", []), schema.get("items", True)
        if isinstance(rest, list):
            first, rest = rest, schema.get("additionalItems", True)
        for i, part in enumerate(value):
            faults += check(part, first[i] if i < len(first) else rest, f"{path}[{i}]")
        plain = [_plain(v) for v in value] if schema.get("uniqueItems") else []
        if any(v in plain[:i] for i, v in enumerate(plain)):
            faults.append(f"{path} has an item twice")
        if whole and "contains" in schema:
            fit = sum(not check(v, schema["contains"]) for v in value)
            if not schema.get("minContains", 1) <= fit <= schema.get("maxContains", fit):
                faults.append(f"{path} has {fit} items of the kind it must contain")
    if "$ref" in schema and (whole or not _unchecked({"$ref": schema["$ref"]}, root)):
        faults += check(value, _target(root, schema["$ref"]))
    faults += [f for s in schema.get("allOf", []) for f in check(value, s)]
    if whole:
        if "anyOf" in schema and all(check(value, s) for s in schema["anyOf"]):
            faults.append(f"{path} fits none of its schemas")
        if "oneOf" in schema and (fit := sum(not check(value, s) for s in schema["oneOf"])) != 1:
            faults.append(f"{path} fits {fit} of its schemas instead of one")
        if "not" in schema and not check(value, schema["not"]):
            faults.append(f"{path} fits a schema that it must not fit")
        if "if" in schema:
            faults += check(value, schema.get("else" if check(value, schema["if"]) else "then", True))
    return faults


def _matches(pattern: str, text: str) -> bool:
    """Whether ``text`` matches; one that cannot be read, and is reported as such, rules nothing out."""
    try:
        return bool(_pattern(pattern).search(text))
    except re.error:
        return True


def link(messages: DataFrame) -> DataFrame:
    """Every call with its result, and a row of its own for each result without a call.

    ``messages`` has ``conv_id, turn, role, text``, ``calls`` (an array of
    ``id, name, arguments``) and ``call_id``, which a ``tool`` message answers.
    An id may be used again: a result belongs to the latest turn before it that
    calls with its id, and the results of a turn's calls come in their order.
    Calls and results without an id cannot be linked and stay alone.
    """
    same_id, one = Window.partitionBy(*_CALL), F.lit(1)
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = (messages.select("conv_id", "turn", F.posexplode("calls").alias("place", "call"))
             .select("conv_id", F.col("call.id").alias("call_id"), F.col("turn").alias("asked"),
                     F.struct("turn", "place", "call.name", "call.arguments").alias("call")))
    results = (messages.where(F.col("role") == "tool")
               .select(*_CALL, "turn", F.struct("turn", "text").alias("result")))
    asked = calls.where(linkable).select(*_CALL, F.col("asked").alias("turn"), "asked").distinct()
    answers = (results.where(linkable).unionByName(asked, allowMissingColumns=True)
               .withColumn("asked", F.last("asked", ignorenulls=True).over(
                   same_id.orderBy("turn", F.col("result").isNotNull())))
               .where("result is not null"))
    in_turn = Window.partitionBy(*_CALL, "asked")
    calls_in_order = (calls.where(linkable).withColumn("use", F.row_number().over(in_turn.orderBy("call")))
                      .withColumn("n_calls", F.count(one).over(same_id)))
    answers = (answers.withColumn("use", F.row_number().over(in_turn.orderBy("result")))
               .withColumn("n_results", F.count(one).over(same_id)).drop("turn"))
    linked = calls_in_order.join(answers, [*_CALL, "asked", "use"], "full").drop("asked", "use")
    return (linked.unionByName(calls.where(~linkable).drop("asked"), allowMissingColumns=True)
            .unionByName(results.where(~linkable).drop("turn"), allowMissingColumns=True))


def references(linked: DataFrame) -> DataFrame:
    """``(row, needed)``: the rows of the calls that each call's arguments refer to, null if unknown.

    Where an id is used again, the latest call up to the referring one's turn
    is meant, or else the first after it. A call means itself only if no
    earlier one has its id.
    """
    known = linked.where("call is not null")
    at = [F.col("call.turn").alias("turn"), F.col("call.place").alias("place")]
    named = known.select("row", "conv_id", F.col("call_id").alias("own"), *at, F.explode(F.array_distinct(
        F.regexp_extract_all("call.arguments", F.lit(_REFERENCE), 1))).alias("call_id"))
    # A reference to another id stands behind all calls of its turn, one to its own id just before its call.
    named = named.select("row", *_CALL, "turn", F.when(F.col("own").eqNullSafe(F.col("call_id")), F.col("place"))
                         .otherwise(F.lit((1 << 31) - 1)).alias("place"))
    called = known.where("conv_id is not null and call_id is not null").select(
        *_CALL, *at, F.col("row").alias("needed"))
    order = Window.partitionBy(*_CALL).orderBy("turn", "place", F.col("needed").isNotNull(), "needed")
    before = F.last("needed", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("needed", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    return (named.unionByName(called, allowMissingColumns=True)
            .select("row", F.coalesce(before, after).alias("needed")).where("row is not null"))


def steps(linked: DataFrame, needs: DataFrame) -> DataFrame:
    """``(row, step)``: 0 without references, else one more than the latest call referred to.

    Takes a round for each step. Calls that refer to each other in a circle,
    and those that wait for them, get no row. References to unknown calls are
    ignored here.
    """
    needs = needs.where("needed is not null")
    rounds = [written(linked.where("call is not null").select("row").join(needs, "row", "left_anti")
                      .withColumn("step", F.lit(0)), "call-steps")]
    while True:
        done = reduce(DataFrame.unionByName, rounds)
        ready = (needs.join(done, "row", "left_anti")
                 .join(done.withColumnRenamed("row", "needed"), "needed", "left")
                 .groupBy("row").agg(F.every(F.col("step").isNotNull()).alias("all_done"),
                                     (F.max("step") + 1).alias("step"))
                 .where("all_done").select("row", "step"))
        ready = written(ready, "call-steps")
        if ready.isEmpty():
            return done
        rounds.append(ready)


def tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """``(conv_id, call_id, turn, place, step, faults, json)`` for each call, and each result without one.

    Sorted by ``step, turn, place``, a conversation's calls stand after those
    whose results they use. ``tools`` holds ``name`` and ``schema`` (JSON) of the
    callable tools, a short list. ``faults`` says what is wrong: a missing id, call
    or result, an id used twice, a circle, an unknown tool or reference, or
    arguments that are not JSON or do not fit the schema.
    """
    schemas = {row["name"]: json.loads(row["schema"]) for row in tools.select("name", "schema").collect()}
    linked = written(link(messages).withColumn("row", F.monotonically_increasing_id()), "linked-calls")
    needs = written(references(linked), "call-needs")
    unknown = needs.where("needed is null").groupBy("row").agg(F.count(F.lit(1)).alias("n_unknown"))
    rows = linked.join(steps(linked, needs), "row", "left").join(unknown, "row", "left")

    def serialised(batches):
        for batch in batches:
            for part in slices(batch):
                out = []
                for row in part.to_pylist():
                    call, result, faults = row["call"], row["result"], []
                    if row["call_id"] is None:
                        faults.append("no id")
                    if not call:
                        faults.append("no call")
                    if not result:
                        faults.append("no result")
                    if (row["n_calls"] or 0) > 1 or (row["n_results"] or 0) > 1:
                        faults.append("id used twice")
                    if row["n_unknown"]:
                        faults.append("unknown reference")
                    value = {"id": row["call_id"], "result": result and result["text"]}
                    if call:
                        if row["step"] is None:
                            faults.append("circular references")
                        value |= {"name": call["name"], "arguments": call["arguments"]}
                        try:
                            value["arguments"] = json.loads(call["arguments"] or "")
                        except ValueError:
                            faults.append("arguments are not JSON")
                        else:
                            faults += (schema_faults(value["arguments"], schemas[call["name"]])
                                       if call["name"] in schemas else ["unknown tool"])
                    out.append({"conv_id": row["conv_id"], "call_id": row["call_id"],
                                "turn": call and call["turn"], "place": call and call["place"],
                                "step": row["step"], "faults": faults, "json": canonical(value)})
                yield pa.RecordBatch.from_pylist(out, schema=_ARROW_LINKED)

    return rows.mapInArrow(serialised, "conv_id long, call_id string, turn long, place int, step int, "
                                       "faults array<string>, json string")


_ARROW_LINKED = pa.schema([
    ("conv_id", pa.int64()), ("call_id", pa.string()), ("turn", pa.int64()), ("place", pa.int32()),
    ("step", pa.int32()), ("faults", pa.list_(pa.string())), ("json", pa.string())])
