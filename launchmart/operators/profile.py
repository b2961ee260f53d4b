"""Profiling operators: field types, null counts, key counts and record diffs.

Each one reduces its input with a single grouped aggregation (all measures
in one ``agg``), so it reads the data once and shuffles only partial
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchmart.sources.pages import split_pages


def _json_type(schema_text: F.Column) -> F.Column:
    """JSON type name from a variant schema string such as ``BIGINT`` or ``OBJECT<...>``."""
    head = F.regexp_extract(schema_text, r"^([A-Z]+)", 1)
    return (
        F.when(head == "STRING", "string")
        .when(head.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE"), "number")
        .when(head == "BOOLEAN", "boolean")
        .when(head == "VOID", "null")
        .when(head == "OBJECT", "object")
        .when(head == "ARRAY", "array")
        .otherwise(F.lower(head))
    )


def record_variants(pages: DataFrame) -> DataFrame:
    """One variant ``rec`` per record of split ``pages``, with its position; invalid pages have none.

    A key that a record repeats counts once, with its last value.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = F.posexplode(F.when(F.col("is_valid"), F.col("texts"))).alias("pos", "text")
    rest = [c for c in pages.columns if c not in ("body", "texts")]
    return pages.select(*rest, texts).select(*rest, "pos", F.try_parse_json("text").alias("rec"))


def field_types(pages: DataFrame) -> DataFrame:
    """Every top-level record key of split ``pages`` with each JSON type it takes, and how many records."""
    fields = record_variants(pages).select(F.explode(F.try_variant_get("rec", "$", "map<string,variant>")).alias("field", "value"))
    typed = fields.select("field", _json_type(F.schema_of_variant("value")).alias("json_type"))
    return typed.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("records"))


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null count per column and the row total, one row per column."""
    wide = df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = wide.unpivot(["total"], columns, "column_name", "null_count")
    return long.select("column_name", F.col("null_count").cast("long"), F.col("total").cast("long"))


def key_counts(df: DataFrame, table_name: str, key: str = "launch_id") -> DataFrame:
    """Rows, distinct non-null keys and null keys of one table, as one row."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("distinct_ids"),
        F.count_if(F.col(key).isNull()).alias("null_ids"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_ids", "null_ids")


def changed_record_ids(ends: DataFrame) -> DataFrame:
    """Per file, distinct record ids that differ between its first and last landing.

    ``ends`` holds ``source_file``, ``landed_at``, ``body`` and ``_side`` ('first' or
    'last'). Records are compared as parsed JSON values (the first
    occurrence of an id in a body); an id present on one side only counts.
    The count is null when either body does not parse.
    """
    sides = split_pages(ends.dropDuplicates(["source_file", "_side"]), "_side")
    ok = sides.groupBy("source_file").agg(F.count_if(~F.col("is_valid")).alias("_bad"))
    recs = record_variants(sides).select(
        "source_file",
        "_side",
        "pos",
        F.try_variant_get("rec", "$.id", "string").alias("id"),
        F.sha2(F.to_json("rec"), 256).alias("_h"),
    )
    first_occ = (
        recs.where(F.col("id").isNotNull())
        .groupBy("source_file", "_side", "id")
        .agg(F.min_by("_h", "pos").alias("_h"))
    )
    a = first_occ.where(F.col("_side") == "first").select("source_file", "id", F.col("_h").alias("_a"))
    b = first_occ.where(F.col("_side") == "last").select("source_file", "id", F.col("_h").alias("_b"))
    diff = (
        a.join(b, ["source_file", "id"], "full_outer")
        .groupBy("source_file")
        .agg(F.count_if(~F.col("_a").eqNullSafe(F.col("_b"))).alias("_changed"))
    )
    return ok.join(diff, "source_file", "left").select(
        "source_file",
        F.when(F.col("_bad") == 0, F.coalesce("_changed", F.lit(0))).cast("long").alias("changed_ids"),
    )
