"""Bronze to current, typed and scoped launches.

``current_rows`` keeps one row per launch id, ``cast_silver`` types it while
keeping every row, and ``scope_launches`` decides which launches belong to the
Earth-orbital market by the vehicle's curated class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchmart.functions.columns import (
    integer_from_text,
    is_outcome_known,
    outcome_of,
    parse_utc_timestamp,
    yyyymmdd_to_date,
)
from launchmart.operators.flatten import STAGING_COLUMNS
from launchmart.operators.joins import lookup

LINEAGE_ORDER = ("ingest_date", "source_file")


def version_order(columns: list[str] = STAGING_COLUMNS, key: str = "launch_id", version: str = "last_updated"):
    """Sort order that puts the row to keep first within a key.

    Greatest version as text (nulls last), then the smallest ingest date and
    source file, then the remaining columns in table order, nulls first. The
    order is total, so the kept row never depends on how data is partitioned.
    """
    rest = [c for c in columns if c not in (key, version, *LINEAGE_ORDER)]
    return [
        F.col(version).desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in LINEAGE_ORDER if c in columns],
        *[F.col(c).asc_nulls_first() for c in rest],
    ]


def dedupe_latest(df: DataFrame, key: str = "launch_id", version: str = "last_updated") -> DataFrame:
    """One row per non-null key, the newest version.

    Planned as a window with a ``row_number() == 1`` filter, which Spark runs
    as a partial group limit on each map task before the shuffle on ``key``.
    """
    w = Window.partitionBy(key).orderBy(*version_order(df.columns, key, version))
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


# Silver conversions, in table order: column -> converter.
SILVER_CASTS = {
    "net": parse_utc_timestamp,
    "last_updated": parse_utc_timestamp,
    "status_id": lambda c: integer_from_text(c, "int"),
    "provider_id": lambda c: integer_from_text(c, "bigint"),
    "mission_id": lambda c: integer_from_text(c, "bigint"),
    "orbit_id": lambda c: integer_from_text(c, "bigint"),
    "pad_id": lambda c: integer_from_text(c, "bigint"),
    "ingest_date": yyyymmdd_to_date,
}


def cast_silver(current: DataFrame) -> DataFrame:
    """Type the current launches, keep every row, and record failed conversions.

    A non-null value that does not convert becomes null and its column name
    goes into ``failed_casts`` in table order. ``outcome`` classifies the
    status; ``is_outcome_known`` is true for success, failure and partial
    failure.
    """
    typed = {c: fn(F.col(c)) for c, fn in SILVER_CASTS.items()}
    failed = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(c)) for c in SILVER_CASTS])
    )
    out = current.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in STAGING_COLUMNS],
        failed.alias("failed_casts"),
    )
    return out.select(
        *STAGING_COLUMNS,
        outcome_of("status_id").alias("outcome"),
        is_outcome_known(outcome_of("status_id")).alias("is_outcome_known"),
        "failed_casts",
    )


def seed_classes(seed: DataFrame) -> DataFrame:
    """One class per seeded configuration: the trimmed, lower-cased class, or
    ``unclassified`` when its seed rows disagree."""
    cls = F.lower(F.trim(F.col("vehicle_class")))
    return (
        seed.select("config_id", cls.alias("cls"))
        .groupBy("config_id")
        .agg(F.min("cls").alias("lo"), F.max("cls").alias("hi"))
        .select(
            "config_id",
            F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.lit("unclassified")).alias("vehicle_class"),
        )
    )


def scope_launches(silver: DataFrame, seed: DataFrame, override_ids: list[str] | None = None) -> DataFrame:
    """Mark each launch in or out of the Earth-orbital market by vehicle class.

    In scope means class ``orbital`` and an orbit other than ``Suborbital``;
    a null or ``Unknown`` orbit stays in. An orbit never brings a launch into
    scope and capacity plays no part. ``override_ids`` narrows the suborbital
    override to the listed configurations. No launch is dropped: the seed is
    left-joined on its reduced one-row-per-configuration form with
    ``lookup``, which Spark broadcasts when its estimated size is under the
    broadcast threshold and otherwise plans so that a vehicle flying a large
    share of launches can be split across tasks.
    """
    classes = seed_classes(seed)
    joined = lookup(silver, classes, "config_id")
    vclass = F.coalesce(F.col("vehicle_class"), F.lit("unclassified"))
    suborbital = F.coalesce(F.trim(F.col("orbit_name")) == "Suborbital", F.lit(False))
    if override_ids is not None:
        suborbital = suborbital & F.col("config_id").isin(*override_ids)
    in_scope = (vclass == "orbital") & ~suborbital
    reason = (
        F.when(in_scope, F.lit("orbital"))
        .when(vclass == "orbital", F.lit("suborbital_override"))
        .otherwise(vclass)
    )
    cols = [c for c in silver.columns]
    return joined.select(
        *cols,
        vclass.alias("vehicle_class"),
        in_scope.alias("in_scope"),
        reason.alias("scope_reason"),
    )
