"""Ordered numbering and running totals within groups that may be very large.

A plain ``Window.partitionBy(group).orderBy(...)`` sends every row of a group
to one task. Launch data is skewed (a handful of vehicles fly a large share
of all launches), so these operators split a hot group into buckets:

* ``number_within`` takes a bucket column that never decreases along the
  order (for launches, the UTC day of the launch time). It counts rows per
  (group, bucket), accumulates those counts per group on that small summary,
  and numbers rows inside each bucket with a window over (group, bucket).
* ``running_sum_within`` cuts each group's sequence into fixed-size blocks,
  sums each block, accumulates block totals per group on that small
  summary, and finishes with a window over single blocks.

Everything is deterministic (no sampling, no partition ids), so any stage can
be recomputed after a lost executor with the same result. Only windows over
bounded partitions and equi-joins on (group, bucket) are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def _cols(names):
    return [F.col(c) if isinstance(c, str) else c for c in names]


def number_within(
    df: DataFrame, group: str, order: list[str | Column], bucket: Column, name: str = "seq"
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` value in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group and
    non-null; ``order`` must be total within a group (end it with a unique
    key). Rows with a null group get a null number.
    """
    keyed = df.where(F.col(group).isNotNull()).withColumn("_bkt", bucket)
    sizes = keyed.groupBy(group, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bkt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(group, "_bkt").orderBy(*_cols(order))
    numbered = (
        keyed.withColumn("_rn", F.row_number().over(inside))
        .join(offsets, [group, "_bkt"], "inner")
        .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int"))
        .drop("_bkt", "_rn", "_off")
    )
    nulls = df.where(F.col(group).isNull()).withColumn(name, F.lit(None).cast("int"))
    return numbered.unionByName(nulls)


def running_sum_within(
    df: DataFrame, group: str, seq: str, values: list[str], block: int = DEFAULT_BLOCK, suffix: str = "_cum"
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows 1..seq of the group.

    ``seq`` must be a dense 1-based number within the group (as from
    ``number_within``).
    """
    blocked = df.withColumn("_blk", ((F.col(seq) - 1) / F.lit(block)).cast("long"))
    totals = blocked.groupBy(group, "_blk").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        group, "_blk", *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    inside = Window.partitionBy(group, "_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    within = blocked.select("*", *[F.sum(v).over(inside).alias(f"_w_{v}") for v in values])
    out = within.join(offsets, [group, "_blk"], "inner")
    return out.select(
        *df.columns, *[(F.col(f"_o_{v}") + F.col(f"_w_{v}")).alias(f"{v}{suffix}") for v in values]
    )


def previous_within(df: DataFrame, group: str, seq: str, columns: list[str], prefix: str = "prev_") -> DataFrame:
    """Attach ``columns`` of the row numbered ``seq - 1`` in the same group."""
    prev = df.select(
        F.col(group), (F.col(seq) + 1).alias(seq), *[F.col(c).alias(f"{prefix}{c}") for c in columns]
    ).where(F.col(seq).isNotNull())
    return df.join(prev, [group, seq], "left")
