"""Data-quality checks and coverage profiles of bronze and its typed form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.operators.joins import lookup
from launchmart.operators.launches import SILVER_CASTS
from launchmart.plans.launches import bronze, current_launches, silver_launches
from launchmart.sources.tables import LAUNCH_ORBITS, LAUNCH_STATUSES, VEHICLE_SEED, read_table

# (rule, column) pairs reported by ``bronze_quality_checks``, in report order.
BRONZE_RULES = [("not_null", "launch_id"), ("unique", "launch_id")]
SILVER_RULES = [
    ("not_null", "last_updated"),
    ("accepted_values", "status_id"),
    ("foreign_key", "status_id"),
    ("foreign_key", "orbit_id"),
    ("foreign_key", "config_id"),
] + [("failed_cast", c) for c in SILVER_CASTS]


def _rule_name(rule: str, column: str) -> str:
    return f"{rule}__{column}"


def bronze_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Violations per rule, every rule reported even with zero violations.

    Bronze rules read bronze once (one grouped count per key gives both the
    null keys and the repeated ones);
    silver rules read the typed launches once, with the two fixed-size code
    lookups broadcast and the seed reduced to its distinct ids before the
    join. All counts of one table come from a single aggregate.
    """
    per_key = bronze(spark, root).groupBy("launch_id").agg(F.count(F.lit(1)).alias("_n"))
    bronze_counts = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("launch_id").isNull(), F.col("_n"))), F.lit(0)).alias(
            _rule_name("not_null", "launch_id")
        ),
        F.coalesce(F.sum(F.when(F.col("launch_id").isNotNull() & (F.col("_n") >= 2), F.col("_n"))), F.lit(0)).alias(
            _rule_name("unique", "launch_id")
        ),
    )

    s = silver_launches(spark, root)
    statuses = F.broadcast(read_table(spark, root, LAUNCH_STATUSES).select(F.col("id").alias("_status_ok")))
    orbits = F.broadcast(read_table(spark, root, LAUNCH_ORBITS).select(F.col("id").cast("bigint").alias("_orbit_ok")))
    seeded = read_table(spark, root, VEHICLE_SEED).select("config_id").distinct().withColumn("_seeded", F.lit(True))
    j = lookup(
        s.join(statuses, s["status_id"] == statuses["_status_ok"], "left").join(
            orbits, s["orbit_id"] == orbits["_orbit_ok"], "left"
        ),
        seeded,
        "config_id",
    )
    checks = {
        ("not_null", "last_updated"): F.col("last_updated").isNull(),
        ("accepted_values", "status_id"): F.col("outcome") == "invalid",
        ("foreign_key", "status_id"): F.col("status_id").isNotNull() & F.col("_status_ok").isNull(),
        ("foreign_key", "orbit_id"): F.col("orbit_id").isNotNull() & F.col("_orbit_ok").isNull(),
        ("foreign_key", "config_id"): F.col("config_id").isNotNull() & F.col("_seeded").isNull(),
    }
    for c in SILVER_CASTS:
        checks[("failed_cast", c)] = F.array_contains("failed_casts", c)
    silver_counts = j.agg(*[F.count_if(cond).alias(_rule_name(*k)) for k, cond in checks.items()])
    rows = None
    for counts, rules in ((bronze_counts, BRONZE_RULES), (silver_counts, SILVER_RULES)):
        names = [_rule_name(*r) for r in rules]
        long = counts.unpivot([], names, "_key", "violations")
        rows = long if rows is None else rows.unionByName(long)
    return rows.select(
        F.split_part("_key", F.lit("__"), F.lit(1)).alias("rule"),
        F.split_part("_key", F.lit("__"), F.lit(2)).alias("column_name"),
        F.col("violations").cast("long"),
    )


def silver_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every value that failed its silver conversion, with the raw text."""
    cur = current_launches(spark, root)
    failures = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & fn(F.col(c)).isNull(),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")),
                )
                for c, fn in SILVER_CASTS.items()
            ]
        )
    )
    return cur.select("launch_id", F.explode(failures).alias("f")).select("launch_id", "f.column_name", "f.raw_value")


def mission_orbit_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Disjoint counts: no mission, a mission without an orbit, a recorded orbit."""
    cur = current_launches(spark, root)
    m = F.col("mission_id").isNotNull()
    o = F.col("orbit_id").isNotNull()
    return cur.agg(
        F.count_if(~m).alias("no_mission"),
        F.count_if(m & ~o).alias("mission_no_orbit"),
        F.count_if(m & o).alias("with_orbit"),
        F.count(F.lit(1)).alias("total"),
    )


def orbit_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Launches per recorded orbit name, largest first; missing orbits give no row."""
    cur = current_launches(spark, root).where(F.col("orbit_name").isNotNull())
    return (
        cur.groupBy("orbit_name")
        .agg(F.count(F.lit(1)).alias("launches"))
        .orderBy(F.col("launches").desc(), F.col("orbit_name").asc())
    )
