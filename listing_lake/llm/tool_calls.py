"""Tool calls of conversations joined to their results, checked, ordered and written as canonical JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.tables import saved

#: The parts of a JSON schema that are checked.
RULES = ("struct<type: variant, enum: array<variant>, required: array<string>, properties: map<string, variant>, "
         "additionalProperties: variant, items: variant, minimum: double, maximum: double, minLength: bigint, "
         "maxLength: bigint, minItems: bigint, maxItems: bigint>")

#: No chain of calls is this long; lengths around a cycle stop here.
LONGEST_CHAIN = 1 << 40

#: Parameter types of a schema and the value types that Spark reports for them.
VALUE_TYPES = {
    "string": "^STRING",
    "integer": "^(BIGINT|DECIMAL\\([0-9]+,0\\))",
    "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)",
    "boolean": "^BOOLEAN",
    "array": "^ARRAY",
    "object": "^OBJECT",
    "null": "^VOID",
}


def canonical_json(text: Column) -> Column:
    """One spelling per JSON value: object keys in order, no white space, shortest numbers; null if not valid JSON."""
    return F.to_json(F.try_parse_json(text))


def _steps(calls: DataFrame) -> DataFrame:
    """Length of the longest chain of calls that must come before each one; null on and behind a cycle.

    ``links`` holds for each call what is known of that length (``up`` is null) and the calls that it still waits for,
    with the distance to each.  Each pass replaces a call that itself waits for one other by that other, so plain
    chains of n calls take log2(n) passes; calls that wait for several take one pass after the last of them.  No
    conversation is gathered in a task.
    """
    ids = ["conv_id", "call_id"]
    after = F.col("after") if calls.schema["after"].dataType.typeName() == "array" else F.array("after")
    known = calls.select("conv_id", F.col("call_id").alias("up"))
    waits = calls.select(*ids, F.explode(after).alias("up")).distinct().join(known, ["conv_id", "up"])
    links = saved(calls.select(*ids, F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("length"))
                  .unionByName(waits.select(*ids, F.col("up").cast("string"), F.lit(1).cast("long").alias("length"))))
    waiting = links.where("up is not null").count()
    while waiting:
        above = links.groupBy("conv_id", F.col("call_id").cast("string").alias("up")).agg(
            F.max(F.when(F.col("up").isNull(), F.col("length"))).alias("least"), F.count("up").alias("open"),
            F.max("up").alias("next"), F.max(F.when(F.col("up").isNotNull(), F.col("length"))).alias("more"))
        moved = links.where("up is not null").join(above, ["conv_id", "up"]).select(*ids, F.explode(F.array(
            F.struct(F.lit(None).cast("string").alias("up"), (F.col("length") + F.col("least")).alias("length")),
            F.when(F.col("open") == 1, F.struct(
                F.col("next").alias("up"), (F.col("length") + F.col("more")).alias("length")))
            .when(F.col("open") > 1, F.struct("up", "length")))).alias("link")).where("link is not null")
        links = saved(links.where("up is null").unionByName(moved.select(*ids, "link.*")).groupBy(*ids, "up").agg(
            F.least(F.max("length"), F.lit(LONGEST_CHAIN)).alias("length")), links)
        left = links.where("up is not null").count()
        if left == waiting:
            break
        waiting = left
    return links.groupBy(*ids).agg(F.when(F.count("up") == 0, F.max("length")).alias("step"))


def _member(at: Column, name: Column) -> Column:
    """Key of the schema of a property, below the schema with key ``at``; the name's length keeps keys unique."""
    return F.concat(at, F.length(name).cast("string"), F.lit(":"), name)


def _with_rules(tools: DataFrame) -> tuple[DataFrame, int]:
    """Add ``rules``, a map of all schemas inside each tool's schema, and return how deep they are nested.

    The root has the key '', list items add ``[`` and properties that a schema doesn't name add ``*``.
    """
    def inner(one: Column) -> Column:
        at, rules = one["at"], one["schema"].try_cast(RULES)
        named = F.transform(F.map_entries(rules["properties"]), lambda p: F.struct(
            _member(at, p["key"]).alias("at"), p["value"].alias("schema")))
        others = F.array(F.struct(F.concat(at, F.lit("[")).alias("at"), rules["items"].alias("schema")),
                         F.struct(F.concat(at, F.lit("*")).alias("at"), rules["additionalProperties"].alias("schema")))
        return F.filter(F.concat(F.coalesce(named, F.slice(others, 1, 0)), others), lambda s: s["schema"].isNotNull())

    entries = F.transform("level", lambda one: F.struct(one["at"], F.struct(
        one["schema"].try_cast(RULES).alias("rules"), (F.to_json(one["schema"]) == "false").alias("banned"))))
    root = F.array(F.struct(F.lit("").alias("at"), "schema"))
    tools = tools.where("schema is not null").select("name", root.alias("level"))
    tools = tools.withColumn("found", F.slice(entries, 1, 0))
    levels = 0
    while not tools.where("size(level) > 0").isEmpty():
        tools = tools.select("name", F.flatten(F.transform("level", inner)).alias("level"),
                             F.concat("found", entries).alias("found"))
        levels += 1
    return tools.select("name", F.map_from_entries("found").alias("rules")), levels


def _nodes(values: Column) -> Column:
    """Values (``path``, ``at``, ``value``) with what their schemas say; those without a schema are left out."""
    known = F.transform(values, lambda v: F.struct(
        v["path"], v["at"], v["value"], F.try_element_at("rules", v["at"]).alias("told"),
        F.coalesce(F.schema_of_variant(v["value"]), F.lit("VOID")).alias("kind")))
    return F.filter(known, lambda node: node["told"].isNotNull())


def _inner(node: Column) -> Column:
    """The members of an object or list, each with the key of its schema."""
    path, at = node["path"], node["at"]
    members = F.transform(F.map_entries(node["value"].try_cast("map<string, variant>")), lambda m: F.struct(
        F.concat(path, F.when(path == "", "").otherwise("."), m["key"]).alias("path"),
        F.when(F.map_contains_key("rules", _member(at, m["key"])), _member(at, m["key"]))
        .otherwise(F.concat(at, F.lit("*"))).alias("at"), m["value"].alias("value")))
    items = F.transform(node["value"].try_cast("array<variant>"), lambda value, i: F.struct(
        F.concat(path, F.lit("["), i.cast("string"), F.lit("]")).alias("path"), F.concat(at, F.lit("[")).alias("at"),
        value.alias("value")))
    none = F.array().cast("array<struct<path: string, at: string, value: variant>>")
    return (F.when(node["kind"].startswith("OBJECT"), members).when(node["kind"].startswith("ARRAY"), items)
            .otherwise(none))


def _problems(node: Column) -> Column:
    """What is wrong with a value itself, its members left aside."""
    value, rules, path, kind = node["value"], node["told"]["rules"], node["path"], node["kind"]
    types = F.coalesce(rules["type"].try_cast("array<string>"), F.array(rules["type"].try_cast("string")))

    def fits(wanted: Column) -> Column:
        return reduce(lambda rest, pair: rest.when(wanted == pair[0], kind.rlike(pair[1])), VALUE_TYPES.items(),
                      F.when(wanted.isNull(), True)).otherwise(True)

    def outside(type_name: str, size: Column, least: str, most: str) -> Column:
        limited = rules[least].isNotNull() | rules[most].isNotNull()
        return limited & kind.rlike(VALUE_TYPES[type_name]) & ~size.between(
            F.coalesce(rules[least], size), F.coalesce(rules[most], size))

    found = F.array(
        F.when(node["told"]["banned"], "unknown"),
        F.when(rules["type"].isNotNull() & ~F.exists(types, fits), "type"),
        F.when(~F.exists(rules["enum"], lambda one: F.coalesce(F.to_json(one), F.lit("null"))
                         == F.coalesce(F.to_json(value), F.lit("null"))), "value"),
        F.when(outside("number", value.try_cast("double"), "minimum", "maximum")
               | outside("string", F.length(value.try_cast("string")), "minLength", "maxLength")
               | outside("array", F.size(value.try_cast("array<variant>")), "minItems", "maxItems"), "range"))
    missing = F.when(F.size(rules["required"]) > 0, F.array_except(
        rules["required"], F.map_keys(value.try_cast("map<string, variant>"))))
    return F.concat(
        F.transform(F.filter(found, lambda f: f.isNotNull()), lambda f: F.concat(f, F.lit(" "), path)),
        F.coalesce(F.transform(missing, lambda name: F.concat(
            F.lit("missing "), path, F.when(path == "", "").otherwise("."), name)), F.array().cast("array<string>")))


def _with_argument_errors(calls: DataFrame, levels: int) -> DataFrame:
    """Add ``wrong``: what is wrong with the arguments ``given`` under the tool's ``rules``; empty if nothing is.

    Values are followed into objects and lists, one level at a time, as far as the schemas tell about them.
    """
    root = F.array(F.struct(F.lit("").alias("path"), F.lit("").alias("at"), F.col("given").alias("value")))
    calls = calls.withColumns({"level": _nodes(root), "wrong": F.array().cast("array<string>")})
    for level in range(levels):
        deeper = {"level": _nodes(F.flatten(F.transform("level", _inner)))} if level + 1 < levels else {}
        calls = calls.withColumns({"wrong": F.concat("wrong", F.flatten(F.transform("level", _problems))), **deeper})
    is_object = F.coalesce(F.schema_of_variant("given").startswith("OBJECT"), F.lit(False))
    return calls.drop("level").withColumn(
        "wrong", F.when(F.col("rules").isNull(), F.array(F.lit("unknown tool")))
        .when(~is_object, F.array(F.lit("arguments are not a JSON object"))).otherwise(F.array_sort("wrong")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Join calls to results by identifier, put them in order, check arguments and write canonical JSON.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON text), after (the call that must come first, a list of
    such calls, or null).
    ``results``: conv_id, call_id, turn, content.  ``schemas``: name, schema (JSON schema text of the parameters).

    Returns one row per call: ``step`` is the length of the longest chain of calls that must come before it, so ordering
    by (step, turn) runs every call after all those that it needs.  ``errors`` lists what is wrong with its arguments at
    every depth, such as ``type filter.tags[0]``: missing and unknown properties, types, listed values and ranges.
    ``message`` is canonical JSON of the call with its result.  ``status`` is ``linked``, ``unanswered`` or, for a
    result without a call, ``orphan``.  Of calls with the same conversation and identifier the one with the earliest
    turn counts, and so for results.  Rows without a conversation or identifier are orphans or unanswered.  An
    ``after`` that names no call is ignored; a call on or behind a cycle has no step and the error ``cycle``.  Empty
    tables give an empty result.
    """
    ids = ["conv_id", "call_id"]

    def earliest(rows: DataFrame, *columns: str) -> DataFrame:
        named = rows.where("conv_id is not null and call_id is not null")
        kept = named.groupBy(*ids).agg(F.min(F.struct("turn", *columns)).alias("row")).select(*ids, "row.*")
        return kept.unionByName(rows.where("conv_id is null or call_id is null").select(*ids, "turn", *columns))

    calls = earliest(calls, "name", "arguments", "after").withColumn("called", F.lit(True))
    results = earliest(results, "content").select(*ids, F.col("turn").alias("result_turn"), "content",
                                                  F.lit(True).alias("answered"))
    tools = schemas.groupBy("name").agg(F.min("schema").alias("schema")).select(
        "name", F.try_parse_json("schema").alias("schema"))
    tools, levels = _with_rules(tools)
    steps = _steps(calls.where("conv_id is not null and call_id is not null"))

    linked = _with_argument_errors(
        calls.hint("shuffle_hash").join(results, ids, "full").join(steps, ids, "left").join(tools, "name", "left")
        .withColumn("given", F.try_parse_json("arguments")), levels)
    errors = F.when(F.col("called"), F.concat(
        "wrong",
        F.when(F.col("step").isNull() & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull(),
               F.array(F.lit("cycle"))).otherwise(F.array().cast("array<string>"))))
    message = canonical_json(F.to_json(F.struct(
        F.col("call_id").alias("id"), "name", F.coalesce(canonical_json(F.col("arguments")), "arguments")
        .alias("arguments"), F.col("content").alias("result"))))
    return linked.select(
        *ids, "name", "turn", "result_turn", "step",
        F.when(F.col("called").isNull(), "orphan").when(F.col("answered"), "linked").otherwise("unanswered")
        .alias("status"), errors.alias("errors"), message.alias("message"))
