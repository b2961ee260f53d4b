"""Joining many fact rows to a dimension with one row per key.

Launch facts are skewed on their dimension keys (a few vehicles fly a large
share of launches), and a dimension that comes out of an aggregate is already
hash-partitioned by its key. A plain join on the key would reuse that
partitioning, so only the fact side is shuffled and the partition holding a
hot key cannot be split by adaptive execution. ``lookup`` joins on (hash of
key, key) instead: when the dimension is small Spark still broadcasts it (by
its size estimate), and otherwise both sides arrive through the join's own
shuffle, where adaptive execution splits an oversized partition. Fact rows
with a null key take a hash of the whole row as their join hash, so they
spread over partitions instead of piling up in one; they never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOIN_HASH = "_lookup_hash"


def _hashable(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]


def lookup(facts: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``facts`` joined to ``dim`` on ``key`` (``how`` is left or inner), key column first."""
    spread = F.when(F.col(key).isNull(), F.xxhash64(*_hashable(facts))).otherwise(F.xxhash64(key))
    left = facts.withColumn(JOIN_HASH, spread)
    right = dim.withColumn(JOIN_HASH, F.xxhash64(key))
    return left.join(right, [key, JOIN_HASH], how).drop(JOIN_HASH)
