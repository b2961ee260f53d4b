"""Exact copies of documents.

Two texts are copies when they are equal after each run of ASCII white space
becomes one space. Rows are grouped by a 128-bit content hash together with
the normalised text, so grouping itself compares the bytes and two texts that
merely share a hash stay apart. Spark collapses the copies inside each map task
before the shuffle, so a text that a third of all rows repeat costs one row per
task.

A null text counts as empty. A null id is larger than any other and is kept only
when every copy has one. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.llm.tables import SPACE, read


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", " ")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays, the group's size and the text's SHA-256.

    ``kept`` marks the rows with the smallest id of their group; rows that
    repeat both id and text are all marked, as nothing tells them apart.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("norm"))
    hashes = [F.unhex(F.md5("norm")).alias("hash"), F.sha2("norm", 256).alias("text_sha256")]
    groups = (
        rows.groupBy(F.unhex(F.md5("norm")).alias("hash"), "norm")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return rows.select("doc_id", *hashes).join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row per distinct text, the one with the smallest id."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    first = F.struct(F.col(id_col).isNull(), F.col(id_col))
    norm = normalised(F.col(text_col))
    kept = docs.groupBy(F.unhex(F.md5(norm)).alias("_hash"), norm.alias("_norm")).agg(F.min_by(row, first).alias("_row"))
    return kept.select("_row.*")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are copies of another one, and which one stays."""
    return find_copies(read(spark, sf_dir, "documents"))
