"""The gold star schema: the launch fact table and its dimensions.

Dimension attributes that change over time (a provider's or pad's name)
take the value on the launch with the greatest ``last_updated`` (nulls
oldest), ties by smallest ``launch_id``. That choice is made with one
``min`` over a struct whose first field is the negated update time, so it is
an ordinary partial aggregation: a provider with a huge share of launches is
reduced on every map task instead of being sorted in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.functions.columns import decade_of, is_outcome_known, normalized_name, outcome_of
from launchmart.plans.configs import config_dimension
from launchmart.plans.launches import scoped, silver_launches
from launchmart.session import materialize
from launchmart.sources.tables import LAUNCH_ORBITS, LAUNCH_STATUSES, read_table

NULL_LAST = 9223372036854775807


def latest_value(value: str, version: str = "last_updated", tiebreak: str = "launch_id") -> Column:
    """Aggregate: ``value`` from the row with the greatest ``version`` timestamp
    (nulls oldest), ties by smallest ``tiebreak``."""
    rank = F.coalesce(-F.unix_micros(F.col(version)), F.lit(NULL_LAST))
    return F.min(F.struct(rank.alias("r"), F.col(tiebreak).alias("t"), F.col(value).alias("v")))["v"]


def fact_rows(scoped_launches: DataFrame) -> DataFrame:
    """The fact table's columns of scoped launches."""
    return scoped_launches.select(
        "launch_id",
        "net",
        F.to_date("net").alias("net_date"),
        "net_precision_name",
        "config_id",
        "provider_id",
        "pad_id",
        "orbit_id",
        "status_id",
        "outcome",
        "is_outcome_known",
        "vehicle_class",
        "in_scope",
        "scope_reason",
    )


def gold_fct_launches(spark: SparkSession, root: str) -> DataFrame:
    """Launch grain fact table: time and its precision, typed keys, outcome and scope."""
    return fact_rows(scoped(spark, root))


def gold_dim_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """One row per flown configuration: current name, class and listed capacity."""
    s = scoped(spark, root).where(F.col("config_id").isNotNull())
    per = s.groupBy("config_id").agg(
        latest_value("config_name").alias("config_name"),
        F.first("vehicle_class").alias("vehicle_class"),
        F.count(F.lit(1)).alias("launches"),
    )
    dim = config_dimension(spark, root).select("config_id", "leo_capacity", "apogee", "is_placeholder", "maiden_flight")
    return per.join(dim, "config_id", "left").select(
        "config_id",
        "config_name",
        normalized_name("config_name").alias("normalized_name"),
        "vehicle_class",
        "leo_capacity",
        "apogee",
        "is_placeholder",
        "maiden_flight",
        "launches",
    )


def gold_dim_provider(spark: SparkSession, root: str) -> DataFrame:
    """One row per provider: current name, launches and active span."""
    s = silver_launches(spark, root).where(F.col("provider_id").isNotNull())
    return s.groupBy("provider_id").agg(
        latest_value("provider_name").alias("provider_name"),
        F.count(F.lit(1)).alias("launches"),
        F.min("net").alias("first_net"),
        F.max("net").alias("last_net"),
    )


def gold_dim_pad(spark: SparkSession, root: str) -> DataFrame:
    """One row per launch pad: current name and launches."""
    s = silver_launches(spark, root).where(F.col("pad_id").isNotNull())
    return s.groupBy("pad_id").agg(
        latest_value("pad_name").alias("pad_name"),
        F.count(F.lit(1)).alias("launches"),
    )


def gold_dim_orbit(spark: SparkSession, root: str) -> DataFrame:
    """The orbit lookup with launches per orbit (0 when none)."""
    counts = (
        silver_launches(spark, root)
        .where(F.col("orbit_id").isNotNull())
        .groupBy("orbit_id")
        .agg(F.count(F.lit(1)).alias("launches"))
    )
    orbits = read_table(spark, root, LAUNCH_ORBITS).select("id", "name", "abbrev")
    return orbits.join(counts, orbits["id"].cast("bigint") == counts["orbit_id"], "left").select(
        F.col("id").cast("int").alias("id"), "name", "abbrev", F.coalesce("launches", F.lit(0)).cast("long").alias("launches")
    )


def gold_dim_status(spark: SparkSession, root: str) -> DataFrame:
    """The status lookup with each status's outcome class and censoring flag."""
    st = read_table(spark, root, LAUNCH_STATUSES)
    return st.select(
        F.col("id").cast("int").alias("id"),
        "name",
        "abbrev",
        "description",
        outcome_of("id").alias("outcome"),
        is_outcome_known(outcome_of("id")).alias("is_outcome_known"),
    )


def gold_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day from the first to the last launch date, with launch counts."""
    days = silver_launches(spark, root).where(F.col("net").isNotNull()).select(F.to_date("net").alias("date"))
    counts = materialize(days.groupBy("date").agg(F.count(F.lit(1)).alias("launches")))
    lo = counts.agg(F.min("date")).scalar()
    hi = counts.agg(F.max("date")).scalar()
    spine = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("date"))
    d = F.col("date")
    return spine.join(counts, "date", "left").select(
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        decade_of(d).alias("decade"),
        F.coalesce("launches", F.lit(0)).cast("long").alias("launches"),
    )
