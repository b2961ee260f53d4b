"""The guarded upsert of launches into bronze.

Rules: a source id absent from the target is inserted; a target row whose id
is in the source is replaced by the source row (every column, nulls
included) only when both versions are non-null and the source's is greater
as text; otherwise it stays. Target rows are never deleted or
deduplicated, so null-key rows and repeated ids already in the target stay,
each copy compared on its own. Source rows with a null key are quarantined.

A target may carry the column ``awaits_version``. It marks rows that an earlier
upsert inserted without a version: the first source row that has one replaces
them, so the order in which records arrive doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchmart.operators.launches import dedupe_latest

AWAITS_VERSION = "awaits_version"
INSERT, UPDATE, KEEP, NONE = "insert", "update", "keep", "none"


def quarantine(source: DataFrame, key: str = "launch_id") -> tuple[DataFrame, DataFrame]:
    """Split the source into loadable rows and rows with a null key."""
    return source.where(F.col(key).isNotNull()), source.where(F.col(key).isNull())


def replace_older(target: DataFrame, src: DataFrame, key: str = "launch_id", version: str = "last_updated") -> DataFrame:
    """The rows of ``target``, each replaced by its newer row in ``src`` if there is one, with ``_action``:
    update, none (matched, kept) or keep (not in the source).

    ``src`` has one row per key. Stored rows go through a left equi-join with
    it, so a key repeated many times in the target is a skewed left side that
    adaptive execution can split across tasks (a full outer join could not be
    split). The join is on (hash of key, key): a reduced source is partitioned
    by the key alone, so the extra join column makes Spark shuffle both sides
    for the join itself, which is what lets adaptive execution split a skewed
    partition. Null-key target rows skip the join entirely (they can never
    match), so they cannot pile up in one join partition.
    """
    columns = target.columns
    if AWAITS_VERSION in columns:
        src = src.withColumn(AWAITS_VERSION, F.col(version).isNull())
    matched = target.where(F.col(key).isNotNull()).select(*[F.col(c).alias(f"_t_{c}") for c in columns], F.xxhash64(key).alias("_t_h"))
    source_side = src.select(
        *[F.col(c).alias(f"_s_{c}") for c in columns], F.xxhash64(key).alias("_s_h"), F.lit(True).alias("_in_s")
    )
    same_key = (F.col("_t_h") == F.col("_s_h")) & (F.col(f"_t_{key}") == F.col(f"_s_{key}"))
    matched = matched.join(source_side, same_key, "left")
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    take_source = in_s & is_newer(f"_s_{version}", f"_t_{version}", f"_t_{AWAITS_VERSION}" if AWAITS_VERSION in columns else None)
    action = F.when(~in_s, F.lit(KEEP)).when(take_source, F.lit(UPDATE)).otherwise(F.lit(NONE))
    stored = matched.select(
        *[F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in columns],
        action.alias("_action"),
    )
    return stored.unionByName(target.where(F.col(key).isNull()).select(*columns, F.lit(KEEP).alias("_action")))


def is_newer(incoming: str, present: str, awaits: str | None = None) -> Column:
    """Whether a record with version ``incoming`` replaces a stored one with version ``present``."""
    newer = F.col(incoming) > F.col(present)
    if awaits:
        newer = F.coalesce(newer, F.col(awaits) & F.col(incoming).isNotNull())
    return F.coalesce(newer, F.lit(False))


def guarded_upsert(
    target: DataFrame, source: DataFrame, key: str = "launch_id", version: str = "last_updated"
) -> DataFrame:
    """The new target rows, each with ``_action``: insert, update, none (matched,
    kept) or keep (not in the source).

    The source is first reduced to one row per key. New keys are those not
    among the stored keys that occur in the source, so only as many stored
    keys as the source has are shuffled to find them.
    """
    loadable, _ = quarantine(source, key)
    src = dedupe_latest(loadable, key, version)
    known = target.select(key).join(src.select(key), key, "left_semi").distinct()
    inserted = src.join(known, key, "left_anti")
    if AWAITS_VERSION in target.columns:
        inserted = inserted.withColumn(AWAITS_VERSION, F.col(version).isNull())
    return replace_older(target, src, key, version).unionByName(inserted.select(*target.columns, F.lit(INSERT).alias("_action")))


def merge_actions(target: DataFrame, source: DataFrame, key: str = "launch_id", version: str = "last_updated") -> DataFrame:
    """Per source id: what the guarded upsert does with it and why."""
    loadable, _ = quarantine(source, key)
    src = dedupe_latest(loadable, key, version).select(key, F.col(version).alias("source_version"))
    tgt = (
        target.where(F.col(key).isNotNull())
        .select(key, F.col(version).alias("_tv"))
        .groupBy(key)
        .agg(
            F.max("_tv").alias("target_version"),
            F.min("_tv").alias("_tv_min"),
            F.count_if(F.col("_tv").isNull()).alias("_tv_nulls"),
        )
        .withColumn("_in_t", F.lit(True))
    )
    j = src.join(tgt, key, "left")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    sv = F.col("source_version")
    replaced = sv.isNotNull() & F.col("target_version").isNotNull() & (sv > F.col("_tv_min"))
    action = F.when(~in_t, F.lit(INSERT)).when(replaced, F.lit(UPDATE)).otherwise(F.lit(NONE))
    reason = (
        F.when(~in_t, F.lit("new"))
        .when(replaced, F.lit("newer"))
        .when(sv.isNull() | F.col("target_version").isNull(), F.lit("null_version"))
        .when(sv == F.col("target_version"), F.lit("equal"))
        .otherwise(F.lit("older"))
    )
    return j.select(key, "source_version", "target_version", action.alias("action"), reason.alias("reason"))
