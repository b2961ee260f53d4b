"""Helpers shared by the corpus operators: reading tables and storing intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchmart.session import fresh_dir

#: ASCII white space, the characters that separate words everywhere in this package.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it from there.

    For results that feed several branches or the next step of a loop: the
    written files cut the lineage, so a lost executor costs no recomputation.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_in(text: Column) -> Column:
    """Number of words in ``text``; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running(df: DataFrame, group: str, order: list[str], value: Column, buckets: int, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows come in the order of a hash of the ``order`` columns, then of the
    columns themselves. The hash space is cut into ``buckets``; only the bucket
    totals of a group meet in one window, and each bucket is summed on its own,
    so one group may hold any share of the rows. A null group is a group.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")).withColumn("_v", value.cast("long"))
    totals = dealt.groupBy(F.col(group).alias("_g"), F.col("_bucket").alias("_b")).agg(F.sum("_v").alias("_t"))
    earlier = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_g", "_b", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_bucket").orderBy(F.xxhash64(*order), *order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn("_within", F.coalesce(F.sum("_v").over(inside), F.lit(0)))
    match = F.col(group).eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b"))
    return summed.join(offsets, match).select(*df.columns, (F.col("_before") + F.col("_within")).alias(name))
