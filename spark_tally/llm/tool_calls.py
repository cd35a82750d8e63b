"""Link tool calls with their results and write them as canonical JSON, by Spark functions alone.

Calls and results are hash-joined by conversation and identifier.  A call may continue from the
result of another; its depth is the number of calls it builds on, so sorting by depth puts every
call after those it needs.  Depths come from pointer jumping: each round doubles the
distance looked back, so a chain of n calls takes log2(n) rounds and no task holds a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tally.llm.tables import stored

MAX_ROUNDS = 40  # chains of up to 2 ** 40 calls; what is left then runs in a circle


def call_depths(calls: DataFrame) -> DataFrame:
    """Return (conv_id, call_id, depth) for calls (conv_id, call_id, after).

    ``after`` is the id of the call whose result is used, or null.  An id that the conversation
    lacks counts as none.  Calls that wait for each other, or for such calls, have a null depth.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("known"))
    jumps = stored(
        calls.join(ids, ["conv_id", "after"], "left").select(
            "conv_id", "call_id", F.when(F.col("known") == 1, F.col("after")).alias("back"),
            F.coalesce("known", F.lit(0)).cast("long").alias("depth"),
        ),
        "jumps",
    )
    for _ in range(MAX_ROUNDS):
        if jumps.where("back is not null").isEmpty():
            break
        further = jumps.select(
            "conv_id", F.col("call_id").alias("back"), F.col("back").alias("next"), F.col("depth").alias("more")
        )
        jumps = stored(
            jumps.join(further, ["conv_id", "back"], "left").select(
                "conv_id", "call_id", F.col("next").alias("back"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            ),
            "jumps",
        )
    return jumps.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """Sorted faults of parsed ``arguments`` against a map of parameter to (type, required).

    Types are string, integer, number, boolean, array and object.
    """
    given = F.coalesce(F.try_variant_get(arguments, "$", "map<string, variant>"), F.create_map().cast("map<string, variant>"))
    names = F.map_keys(given)

    def wrong(name: Column) -> Column:
        kind = F.schema_of_variant(given[name])
        wanted = parameters[name]["type"]
        integer = kind == "BIGINT"
        fits = (
            F.when(wanted == "string", kind == "STRING")
            .when(wanted == "integer", integer)
            .when(wanted == "number", integer | kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"))
            .when(wanted == "boolean", kind == "BOOLEAN")
            .when(wanted == "array", kind.startswith("ARRAY"))
            .when(wanted == "object", kind.startswith("OBJECT"))
        )
        return ~F.coalesce(fits, F.lit(False))

    known = F.map_keys(parameters)
    missing = F.filter(known, lambda n: parameters[n]["required"] & ~F.array_contains(names, n))
    unknown = F.filter(names, lambda n: ~F.array_contains(known, n))
    mistyped = F.filter(names, lambda n: F.array_contains(known, n) & wrong(n))
    faults = F.concat(
        F.transform(missing, lambda n: F.concat(F.lit("missing "), n)),
        F.transform(unknown, lambda n: F.concat(F.lit("unknown "), n)),
        F.transform(mistyped, lambda n: F.concat(F.lit("wrong type "), n)),
    )
    return (
        F.when(arguments.isNull(), F.array(F.lit("arguments are not JSON")))
        .when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .otherwise(F.array_sort(faults))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return one row per call: conv_id, call_id, tool, depth, turn, result_turn, errors, linked.

    ``calls`` has conv_id, call_id, turn, tool, arguments (JSON text) and after; ``results`` has
    conv_id, call_id, turn and content; ``schemas`` has tool, parameter, type and required.
    ``linked`` is the call with its result as JSON: keys sorted, no spaces, nulls left out.
    Depth, turn and call_id put a conversation's calls in order.

    The first of several calls, results or schema rows under one key counts, by turn and then
    content.  Calls without an id or conversation link to nothing and are left out, as are
    results without a call.  A call without a result has a null result_turn.
    """
    first = F.min(F.struct("turn", "tool", "arguments", "after")).alias("call")
    own = stored(
        calls.where("call_id is not null and conv_id is not null").groupBy("conv_id", "call_id").agg(first)
        .select("conv_id", "call_id", "call.*"),
        "calls",
    )
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("answer"))
    rules = schemas.where("tool is not null and parameter is not null").groupBy("tool", "parameter").agg(
        F.min(F.struct("type", F.coalesce("required", F.lit(False)).alias("required"))).alias("rule")
    )
    rules = rules.groupBy("tool").agg(F.map_from_entries(F.collect_list(F.struct("parameter", "rule"))).alias("rules"))
    joined = (
        own.join(answers, ["conv_id", "call_id"], "left")
        .join(call_depths(own), ["conv_id", "call_id"])
        .join(rules, "tool", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    linked = F.to_json(
        F.struct(
            F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"),
            F.col("answer.content").alias("result"),
        )
    )
    return joined.select(
        "conv_id", "call_id", "tool", "depth", "turn", F.col("answer.turn").alias("result_turn"),
        argument_errors(F.col("parsed"), F.col("rules")).alias("errors"), linked.alias("linked"),
    )
