"""Jobs over launcher configurations and the classification seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchmart.functions.columns import safe_ratio, wilson_bounds
from launchmart.operators import configs as C
from launchmart.operators import kpi
from launchmart.operators.joins import lookup
from launchmart.operators.launches import seed_classes
from launchmart.plans.launches import current_launches, scoped, silver_launches
from launchmart.session import fresh_dir, materialize
from launchmart.sources.seed import export_worksheet, read_worksheet
from launchmart.sources.tables import LAUNCHER_CONFIGS, VEHICLE_SEED, read_table

PREVIEW_ROWS = 30
TOP_CONFIGS = 15


def launcher_configs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LAUNCHER_CONFIGS)


def config_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One current row per configuration id with the fields the analysis uses."""
    return C.config_dimension(launcher_configs(spark, root))


def config_display_names(spark: SparkSession, root: str) -> DataFrame:
    """A canonical display name per configuration, for grouping and display only."""
    return C.display_names(config_dimension(spark, root))


def duplicate_config_names(spark: SparkSession, root: str) -> DataFrame:
    """Normalized names shared by several configuration ids."""
    return C.duplicate_names(config_display_names(spark, root))


def config_family_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Configuration-to-family bridge."""
    return C.family_bridge(launcher_configs(spark, root))


def family_maturation_curve(spark: SparkSession, root: str) -> DataFrame:
    """Running reliability and cadence of each vehicle family, aligned to the family's first flight.

    A new configuration continues its family's record here instead of starting
    at flight 1. A configuration listed in several families counts in each;
    launches of unlisted configurations count in none.
    """
    bridge = C.family_bridge(launcher_configs(spark, root)).select(F.col("config_id").cast("string").alias("config_id"), "family_id")
    flights = lookup(scoped(spark, root), bridge.distinct(), "config_id")
    return kpi.maturation_curve(kpi.flight_numbers(flights, "family_id"), "family_id")


def vehicle_family_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Reliability per vehicle family over in-scope launches, pooling the family's configurations.

    Membership comes from the configuration-to-family bridge; a configuration
    listed in several families counts in each, and launches of unlisted
    configurations count in none. Outcomes are first counted per
    configuration, and only that one-row-per-configuration summary meets the
    many-to-many bridge, so launch rows are never multiplied or shuffled by
    family.
    """
    counts = [name for name, _ in kpi.OUTCOME_COUNTS]
    per_config = kpi.reliability(scoped(spark, root), "config_id").select("config_id", *counts)
    bridge = C.family_bridge(launcher_configs(spark, root)).select(
        F.col("config_id").cast("string").alias("config_id"), "family_id", "family_name"
    )
    fam = (
        per_config.join(bridge, "config_id", "inner")
        .groupBy("family_id")
        .agg(
            F.min("family_name").alias("family_name"),
            F.count(F.lit(1)).alias("configs"),
            *[F.sum(c).cast("long").alias(c) for c in counts],
        )
        .withColumn("n", F.col("successes") + F.col("failures") + F.col("partial_failures"))
    )
    low, high = wilson_bounds("successes", "n")
    return fam.select(
        "family_id",
        "family_name",
        "configs",
        *counts,
        "n",
        safe_ratio("successes", "n").alias("success_rate"),
        low.alias("wilson_low"),
        high.alias("wilson_high"),
    )


def config_capacity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Configurations by capacity state: null, zero, positive, positive apogee, placeholder."""
    return C.capacity_profile(config_dimension(spark, root))


def first_null_capacity_configs(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Preview of the first ``n`` configurations without a low-orbit capacity, by id."""
    dim = config_dimension(spark, root)
    return dim.where(F.col("leo_capacity").isNull()).orderBy("id").limit(n).select("id", "name", "gto_capacity", "apogee")


def zero_capacity_configs(spark: SparkSession, root: str) -> DataFrame:
    """Configurations whose low-orbit capacity is exactly zero (often: not entered)."""
    dim = config_dimension(spark, root)
    return dim.where(F.col("leo_capacity") == 0).select("id", "name", "leo_capacity", "apogee")


def _flown_ids(spark: SparkSession, root: str) -> DataFrame:
    return current_launches(spark, root).where(F.col("config_id").isNotNull()).select("config_id").distinct()


def flown_configs_without_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Flown configurations whose listing has no low-orbit capacity, and flown ones not listed at all."""
    flown = _flown_ids(spark, root)
    dim = config_dimension(spark, root).select("config_id", F.col("leo_capacity").isNull().alias("_null"))
    j = flown.join(dim, "config_id", "left")
    return j.agg(
        F.count_if(F.col("_null")).alias("n_configs"),
        F.count_if(F.col("_null").isNull()).alias("missing_configs"),
    )


def config_tally_discrepancy(spark: SparkSession, root: str) -> DataFrame:
    """Configurations whose listed launch tallies disagree with the recorded launches."""
    counted = (
        silver_launches(spark, root)
        .where(F.col("config_id").isNotNull())
        .groupBy("config_id")
        .agg(
            F.count(F.lit(1)).alias("counted"),
            F.count_if(F.col("outcome") == "success").alias("counted_successes"),
            F.count_if(F.col("outcome") == "failure").alias("counted_failures"),
        )
    )
    dim = config_dimension(spark, root)
    j = dim.join(counted, "config_id", "left").select(
        "id",
        F.col("total_launch_count").alias("listed_total"),
        F.coalesce("counted", F.lit(0)).alias("counted"),
        F.col("successful_launches").alias("listed_successes"),
        F.coalesce("counted_successes", F.lit(0)).alias("counted_successes"),
        F.col("failed_launches").alias("listed_failures"),
        F.coalesce("counted_failures", F.lit(0)).alias("counted_failures"),
    )
    differs = (
        ~F.col("listed_total").eqNullSafe(F.col("counted"))
        | ~F.col("listed_successes").eqNullSafe(F.col("counted_successes"))
        | ~F.col("listed_failures").eqNullSafe(F.col("counted_failures"))
    )
    return j.where(differs)


def launches_with_config_details(spark: SparkSession, root: str) -> DataFrame:
    """Each current launch with its configuration's capacity, apogee and placeholder flag."""
    cur = current_launches(spark, root).select("launch_id", "config_id", "config_name")
    return C.enrich_configs(cur, config_dimension(spark, root)).select(
        "launch_id", "config_id", "config_name", "leo_capacity", "apogee", "is_placeholder"
    )


def launches_per_config(spark: SparkSession, root: str) -> DataFrame:
    """Current launches per (config_id, config_name) pair; null ids or names left out."""
    cur = current_launches(spark, root).where(F.col("config_id").isNotNull() & F.col("config_name").isNotNull())
    return cur.groupBy("config_id", "config_name").agg(F.count(F.lit(1)).alias("launches"))


def top_configs(spark: SparkSession, root: str, k: int = TOP_CONFIGS) -> DataFrame:
    """The ``k`` most-flown configurations, ties broken by id then name."""
    order = [F.col("launches").desc(), F.col("config_id").asc(), F.col("config_name").asc()]
    top = launches_per_config(spark, root).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "config_id", "config_name", "launches"
    )


WORKSHEET_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.StringType()),
        T.StructField("config_name", T.StringType()),
        T.StructField("launch_count", T.LongType()),
        T.StructField("leo_capacity", T.DoubleType()),
        T.StructField("apogee", T.DoubleType()),
        T.StructField("is_placeholder", T.BooleanType()),
        T.StructField("vehicle_class", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)


def worksheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Launch counts per flown (config_id, config_name), enriched, with blank class and notes.

    Counting happens before the dimension lookup, so the join sees one row per
    pair rather than one per launch.
    """
    counts = launches_per_config(spark, root).withColumnRenamed("launches", "launch_count")
    rows = C.enrich_configs(counts, config_dimension(spark, root))
    return rows.select(
        "config_id",
        "config_name",
        "launch_count",
        "leo_capacity",
        "apogee",
        "is_placeholder",
        F.lit("").alias("vehicle_class"),
        F.lit("").alias("notes"),
    ).orderBy(F.col("launch_count").desc(), "config_id", "config_name")


def seed_worksheet(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export the classification review worksheet as headed CSV and read it back."""
    target = path or fresh_dir(spark, "worksheet")
    export_worksheet(worksheet_rows(spark, root), target)
    back = read_worksheet(spark, target, WORKSHEET_SCHEMA)
    return back.orderBy(F.col("launch_count").desc(), "config_id", "config_name")


def seed_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Flown configurations without exactly one classification seed row."""
    cur = current_launches(spark, root).where(F.col("config_id").isNotNull())
    flown = cur.groupBy("config_id").agg(F.count(F.lit(1)).alias("launches"))
    seed = (
        read_table(spark, root, VEHICLE_SEED)
        .groupBy("config_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("seed_rows"),
            F.sort_array(F.collect_set(F.lower(F.trim("vehicle_class")))).alias("classes"),
        )
    )
    j = flown.join(seed, "config_id", "left")
    return j.select(
        "config_id",
        "launches",
        F.coalesce("seed_rows", F.lit(0)).cast("int").alias("seed_rows"),
        F.coalesce("classes", F.array().cast("array<string>")).alias("classes"),
    ).where(F.col("seed_rows") != 1)


def _capacity_state(c: F.Column) -> F.Column:
    return F.when(c.isNull(), "unknown").when(c == 0, "zero").when(c < 0, "negative").otherwise("positive")


def seed_class_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Suggest a class for flown configurations that have no seed row, for review.

    Each flown configuration gets a profile: its listed capacity state,
    whether it lists a positive apogee, whether it is a placeholder, and how
    its recorded orbits split (mostly suborbital, some suborbital, none). The
    curated seed (configurations with one agreed class) is grouped by profile
    to learn how often each class occurs there; an unseeded configuration is
    given its profile's most frequent class, with that class's share as
    ``confidence`` and the number of curated configurations behind it as
    ``support``. A profile the seed never shows falls back to the seed's most
    frequent class overall, with ``basis`` 'overall'. Nothing is written back:
    the output is a review list.
    """
    sc = scoped(spark, root).where(F.col("config_id").isNotNull())
    orbit = F.trim(F.col("orbit_name"))
    flown = sc.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("launches"),
        F.count_if(orbit == "Suborbital").alias("_sub"),
        F.count_if(F.col("orbit_name").isNotNull() & (orbit != "Suborbital") & (F.col("orbit_name") != "Unknown")).alias(
            "_orb"
        ),
    )
    names = current_launches(spark, root).where(F.col("config_id").isNotNull()).groupBy("config_id").agg(
        F.max_by("config_name", "last_updated").alias("config_name")
    )
    dim = config_dimension(spark, root).select("config_id", "leo_capacity", "apogee", "is_placeholder")
    orbit_mix = (
        F.when(F.col("_sub") == 0, "no_suborbital")
        .when(F.col("_sub") >= F.col("_orb"), "mostly_suborbital")
        .otherwise("some_suborbital")
    )
    profiles = flown.join(dim, "config_id", "left").select(
        "config_id",
        "launches",
        "leo_capacity",
        "apogee",
        _capacity_state(F.col("leo_capacity")).alias("capacity_state"),
        F.coalesce(F.col("apogee") > 0, F.lit(False)).alias("has_apogee"),
        F.coalesce(F.col("is_placeholder"), F.lit(False)).alias("placeholder"),
        orbit_mix.alias("orbit_mix"),
    )
    profiles = materialize(profiles)
    keys = ["capacity_state", "has_apogee", "placeholder", "orbit_mix"]
    seed = read_table(spark, root, VEHICLE_SEED)
    classes = seed_classes(seed).where(F.col("vehicle_class") != "unclassified")
    curated = materialize(profiles.join(classes, "config_id", "inner"))
    per_class = curated.groupBy(*keys, "vehicle_class").agg(F.count(F.lit(1)).alias("_n"))
    by_profile = Window.partitionBy(*keys)
    best = (
        per_class.withColumn("_total", F.sum("_n").over(by_profile))
        .withColumn("_rank", F.row_number().over(by_profile.orderBy(F.col("_n").desc(), "vehicle_class")))
        .where(F.col("_rank") == 1)
        .select(*keys, F.col("vehicle_class").alias("_cls"), (F.col("_n") / F.col("_total")).alias("_conf"), F.col("_total").alias("_support"))
    )
    overall = curated.groupBy("vehicle_class").agg(F.count(F.lit(1)).alias("_n"))
    overall_total = overall.agg(F.sum("_n")).scalar()
    top = overall.orderBy(F.col("_n").desc(), "vehicle_class").limit(1)
    top_cls = top.select("vehicle_class").scalar()
    top_share = top.select(F.col("_n") / overall_total).scalar()
    unseeded = profiles.join(seed.select("config_id").distinct(), "config_id", "left_anti")
    out = unseeded.join(best, keys, "left").join(names, "config_id", "left")
    matched = F.col("_cls").isNotNull()
    return out.select(
        "config_id",
        "config_name",
        "launches",
        "leo_capacity",
        "apogee",
        *keys,
        F.when(matched, F.col("_cls")).otherwise(top_cls).alias("suggested_class"),
        F.when(matched, F.col("_conf")).otherwise(top_share).alias("confidence"),
        F.when(matched, F.col("_support")).otherwise(overall_total).cast("long").alias("support"),
        F.when(matched, F.lit("profile")).otherwise(F.lit("overall")).alias("basis"),
    )
