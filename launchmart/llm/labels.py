"""Labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each id, from the CRC-32 of its text form; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``most`` labelled documents, chosen by a hash of their ids: columns doc_id, text, label.

    Of conflicting labels the larger counts; null labels and ids are passed
    over. The bound makes the label side safe to broadcast.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_label_id")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("_label_id"), "_label_id").limit(most)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("_label_id")).select("doc_id", "text", "label")
