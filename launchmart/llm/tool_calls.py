"""Linking tool calls in chats to their results.

Assistant messages may hold calls, ``{"tool_calls": [{"id", "name", "arguments"}]}``;
tool messages hold results, ``{"tool_call_id", "content"}``. Calls and results are
joined on conversation and call id. An argument ``"$other-id"`` stands for the result of
another call when the conversation has a call of that id; else it is plain text.

Calls are put in topological order. A result can only be used by a later message or
by another call of its own message, so the turns order most calls already, and only those
that refer to calls beside them need a ``level``: one above the highest level they
refer to, 0 without such. ``turn``, ``level`` and ``place`` sort the calls of a
conversation, however long it is. References in a circle or to a later message leave
``level`` null. A call that refers to one whose result never came, or came only after the
message that uses it, has status ``no input``.

Arguments are validated against the tools' schemas, and every linked call is written as
one canonical JSON record (keys sorted, no spaces). One row per call keeps long
conversations out of single rows; texts are read whole, whatever their length.

Of results with the same id the earliest counts. Of calls with the same id all are
returned; the first is linked and the others have status ``repeated id``. Messages
that are null, not JSON or without calls give no rows, and neither does an empty table. A
missing id links to nothing. Other columns are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchmart.llm.tables import stored

CALLS = "struct<tool_calls:array<struct<id:string,name:string,arguments:string>>>"
RESULT = "struct<tool_call_id:string,content:string>"
#: Variant types that each schema type admits.
TYPES = {"integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "string": "STRING", "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*"}


def faults(arguments: Column, name: Column, refers_to: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with the arguments by the schema of the tool: an array of messages, null for an unknown tool.

    An argument that refers to another call may have any type.
    """

    def by_schema(schema: dict) -> Column:
        value, found = F.try_parse_json(arguments), []
        for key, kind in schema["properties"].items():
            here = F.schema_of_variant(F.try_variant_get(value, f"$.{key}", "variant"))
            wrong = here.isNotNull() & ~here.rlike(f"^({TYPES[kind]})$") & ~F.coalesce(F.array_contains(F.transform(refers_to, lambda r: F.concat(F.lit("$"), r)), F.get_json_object(arguments, f"$.{key}")), F.lit(False))
            found.append(F.when(wrong, F.lit(f"{key} is not of type {kind}")))
            if key in schema.get("required", ()):
                found.append(F.when(here.isNull(), F.lit(f"{key} is missing")))
        keys = F.json_object_keys(arguments)
        extra = F.transform(F.array_except(F.coalesce(keys, F.array().cast("array<string>")), F.array(*[F.lit(k) for k in schema["properties"]]).cast("array<string>")), lambda k: F.concat(k, F.lit(" is unknown")))
        return F.when(keys.isNull(), F.array(F.lit("not a JSON object"))).otherwise(F.concat(F.array_compact(F.array(*found)).cast("array<string>"), extra))

    return reduce(lambda rest, s: F.when(name == s[0], by_schema(s[1])).otherwise(rest), schemas.items(), F.lit(None).cast("array<string>"))


def levels(calls: Column) -> Column:
    """The level of each of a message's ``calls`` (call_id, needs) that refer to others of it; null in or behind a circle."""
    ids = F.transform(calls, lambda c: c["call_id"])
    # Where each call's needs stand among the calls; 0 for one that refers to nothing itself.
    places = F.transform(calls, lambda c: F.transform(c["needs"], lambda n: F.array_position(ids, n).cast("int")))
    level = lambda found, at: F.when(at == 0, F.lit(0)).otherwise(F.get(found, at - 1))
    known = lambda found, needs: F.forall(needs, lambda at: level(found, at).isNotNull())
    step = lambda found, _: F.transform(places, lambda needs: F.when(known(found, needs), 1 + F.array_max(F.transform(needs, lambda at: level(found, at)))))
    return F.aggregate(calls, F.transform(calls, lambda _: F.lit(None).cast("int")), step)


def references(calls: DataFrame, answers: DataFrame) -> DataFrame:
    """For calls that refer to others of their conversation: ``refers_to``, their ``depth`` in the message (null if they can't
    be ordered), and whether a result that they refer to is ``lacking``. ``answers`` has the turn of each call's result."""
    targets = calls.where("not again and call_id is not null").join(answers, ["conv_id", "call_id"], "left")
    targets = targets.select("conv_id", F.col("call_id").alias("needed"), F.col("turn").alias("needed_turn"), "answered")
    found = calls.where(F.size("needs") > 0).select("conv_id", "turn", "place", "call_id", F.explode("needs").alias("needed")).join(targets, ["conv_id", "needed"])
    beside = F.collect_set(F.when(F.col("needed_turn") == F.col("turn"), F.col("needed")))
    came = F.coalesce((F.col("answered") > F.col("needed_turn")) & ((F.col("needed_turn") == F.col("turn")) | (F.col("answered") < F.col("turn"))), F.lit(False))
    found = found.groupBy("conv_id", "turn", "place", "call_id").agg(F.collect_set("needed").alias("refers_to"), beside.alias("needs"), F.max(F.col("needed_turn") > F.col("turn")).alias("early"), F.max(~came).alias("lacking"))
    found = stored(found, "call-references")
    messages = found.where((F.size("needs") > 0) & F.col("call_id").isNotNull()).groupBy("conv_id", "turn").agg(F.collect_list(F.struct("call_id", "needs")).alias("calls"))
    ranked = messages.select("conv_id", "turn", F.explode(F.arrays_zip(F.col("calls.call_id").alias("call_id"), levels(F.col("calls")).alias("level"))).alias("c")).select("conv_id", "turn", "c.*")
    depth = F.when(~F.col("early"), F.when(F.size("needs") == 0, F.lit(0)).otherwise(F.col("level")))
    return found.join(ranked, ["conv_id", "turn", "call_id"], "left").select("conv_id", "turn", "place", "refers_to", "lacking", depth.alias("depth"))


def link_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call of ``messages`` (conv_id, turn, role, text), linked, ordered, validated and serialised."""
    rows = messages.select("conv_id", "turn", "role", "text")
    calls = rows.where(F.col("role") == "assistant").select("conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("place", "call")).where("call is not null")
    first = Window.partitionBy("conv_id", "call_id").orderBy("turn", "place")
    needs = F.array_distinct(F.regexp_extract_all(F.coalesce("call.arguments", F.lit("")), F.lit(r'"\$([^"\\]+)"'), F.lit(1)))
    named = calls.select("conv_id", "turn", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments"), needs.alias("needs"))
    numbered = stored(named.withColumn("again", F.row_number().over(first) > 1), "tool-calls")
    result = F.from_json("text", RESULT)
    results = rows.where(F.col("role") == "tool").select("conv_id", "turn", result.alias("r")).where("r.tool_call_id is not null")
    answers = results.groupBy("conv_id", F.col("r.tool_call_id").alias("call_id")).agg(F.min("turn").alias("answered"))
    results = results.groupBy("conv_id", F.col("r.tool_call_id").alias("call_id")).agg(F.min(F.struct("turn", "r.content")).alias("result"))
    joined = numbered.join(results, ["conv_id", "call_id"], "left").join(references(numbered, answers), ["conv_id", "turn", "place"], "left")
    joined = joined.withColumn("level", F.when(F.col("refers_to").isNull(), F.lit(0)).otherwise(F.col("depth")))
    joined = joined.withColumn("faults", faults(F.col("arguments"), F.col("name"), F.coalesce("refers_to", F.array().cast("array<string>")), schemas))
    status = (
        F.when(F.col("again") & F.col("call_id").isNotNull(), "repeated id")
        .when(F.col("faults").isNull(), "unknown tool")
        .when(F.size("faults") > 0, "invalid arguments")
        .when(F.col("level").isNull(), "unordered")
        .when(F.col("result").isNull() | (F.col("result.turn") <= F.col("turn")), "no result")
        .when(F.col("lacking"), "no input")
        .otherwise("linked")
    )
    body = F.to_json(F.struct(F.col("arguments"), F.col("call_id").alias("id"), "name", F.col("result.content").alias("result")))
    plain = F.to_json(F.try_parse_json("arguments"))
    record = F.when(plain.isNull(), body).otherwise(F.concat(F.lit('{"arguments":'), plain, F.lit(","), F.substring(F.to_json(F.struct(F.col("call_id").alias("id"), "name", F.col("result.content").alias("result"))), 2, 1 << 30)))
    return joined.select("conv_id", "call_id", "level", "turn", "place", "name", status.alias("status"), "faults", record.alias("record"))
