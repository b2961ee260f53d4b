"""Jobs over the bronze launch table: current, typed and scoped launches, and
the measures built on them.

Each public function takes a session and the folder holding the tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchmart.functions.columns import days_between, decade_of, safe_ratio, wilson_bounds
from launchmart.operators import kpi
from launchmart.operators.flatten import STAGING_COLUMNS
from launchmart.operators.launches import cast_silver, dedupe_latest, scope_launches
from launchmart.operators.sequence import number_within, previous_within
from launchmart.session import materialize
from launchmart.sources.tables import BRONZE_LAUNCHES, VEHICLE_SEED, read_table

FOCUS_CONFIG_ID = "1"
SURVIVAL_STREAK = 3


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BRONZE_LAUNCHES).select(*STAGING_COLUMNS)


def current_launches(spark: SparkSession, root: str) -> DataFrame:
    """One current row per launch id: the newest version, all 20 text columns."""
    return dedupe_latest(bronze(spark, root))


def silver_launches(spark: SparkSession, root: str) -> DataFrame:
    """Typed current launches with failed conversions and the outcome class."""
    return cast_silver(current_launches(spark, root))


def scoped(spark: SparkSession, root: str) -> DataFrame:
    return scope_launches(silver_launches(spark, root), read_table(spark, root, VEHICLE_SEED))


SCOPED_COLUMNS = [
    "launch_id",
    "config_id",
    "net",
    "net_precision_name",
    "provider_id",
    "orbit_name",
    "outcome",
    "is_outcome_known",
    "vehicle_class",
    "in_scope",
    "scope_reason",
]


def scoped_launches(spark: SparkSession, root: str) -> DataFrame:
    """Every current launch marked in or out of the Earth-orbital market, with the reason."""
    return scoped(spark, root).select(*SCOPED_COLUMNS)


def vehicle_reliability(spark: SparkSession, root: str) -> DataFrame:
    """How reliable is each orbital vehicle: outcome counts, rates and Wilson bounds."""
    return kpi.reliability(scoped(spark, root), "config_id")


def provider_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Reliability per launch service provider over in-scope launches."""
    return kpi.reliability(scoped(spark, root), "provider_id")


def vehicle_flight_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope launch's flight number in its vehicle's life, with day gaps."""
    return kpi.flight_numbers(scoped(spark, root), "config_id")


def maturation_curve(spark: SparkSession, root: str) -> DataFrame:
    """Running reliability and cadence of each vehicle aligned to its first flight."""
    return kpi.maturation_curve(vehicle_flight_numbers(spark, root), "config_id")


def reliability_by_flight(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes pooled over vehicles at each flight number in life."""
    return kpi.reliability_by_flight(vehicle_flight_numbers(spark, root))


def reliability_survival_curve(spark: SparkSession, root: str, streak: int = SURVIVAL_STREAK) -> DataFrame:
    """Kaplan-Meier curve of flights needed before a first run of ``streak`` straight successes."""
    sc = materialize(scoped(spark, root).select("launch_id", "config_id", "net", "outcome", "is_outcome_known", "in_scope"))
    vehicles = sc.where(F.col("in_scope") & F.col("config_id").isNotNull()).select("config_id").distinct()
    flights = kpi.flight_numbers(sc, "config_id")
    return kpi.survival_curve(kpi.streak_durations(flights, vehicles, "config_id", streak))


def vehicle_cadence_ramp(spark: SparkSession, root: str) -> DataFrame:
    """Flights in each vehicle's first, second and third year after its first flight."""
    f = vehicle_flight_numbers(spark, root).where(F.col("flight_number").isNotNull())
    d = F.col("days_since_first")
    return f.groupBy("config_id").agg(
        F.min_by("net", "flight_number").alias("first_flight"),
        F.count_if(d < 365.25).alias("year1"),
        F.count_if((d >= 365.25) & (d < 730.5)).alias("year2"),
        F.count_if((d >= 730.5) & (d < 1095.75)).alias("year3"),
        F.count(F.lit(1)).alias("total"),
    )


def approx_flight_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of days between a vehicle's flights, per decade."""
    f = vehicle_flight_numbers(spark, root).where(F.col("days_since_previous").isNotNull())
    return f.groupBy(decade_of("net").alias("decade")).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("days_since_previous", [0.5, 0.9], 10000).alias("_q"),
    ).select("decade", "gaps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def focus_vehicle_standing(spark: SparkSession, root: str, focus: str = FOCUS_CONFIG_ID) -> DataFrame:
    """Where a chosen vehicle stands: its reliability rank and gap to the field's median.

    The field is summarised by scalar subqueries (vehicle count, the median of
    the other vehicles, how many rate higher), so no join is needed.
    """
    rel = materialize(vehicle_reliability(spark, root).where(F.col("success_rate").isNotNull()))
    me = rel.where(F.col("config_id") == focus).select("config_id", "n", "success_rate")
    mine = me.select("success_rate").scalar()
    vehicles = rel.agg(F.count(F.lit(1))).scalar()
    higher = rel.agg(F.count_if(F.col("success_rate") > mine)).scalar()
    median = rel.where(F.col("config_id") != focus).agg(F.median("success_rate")).scalar()
    return me.select(
        "config_id",
        "n",
        "success_rate",
        (higher + 1).cast("int").alias("rank"),
        vehicles.alias("vehicles"),
        median.alias("field_median"),
        (F.col("success_rate") - median).alias("gap"),
    )


def in_scope_flights(spark: SparkSession, root: str) -> DataFrame:
    return scoped(spark, root).where(F.col("in_scope") & F.col("is_outcome_known") & F.col("net").isNotNull())


def launch_cadence_monthly(spark: SparkSession, root: str) -> DataFrame:
    """In-scope launches per calendar month, empty months as zero, month-or-finer dates only."""
    kept = kpi.keep_precision(in_scope_flights(spark, root), "Month", include_coarse=False)
    counts = materialize(kept.groupBy(F.trunc("net", "month").alias("month")).agg(F.count(F.lit(1)).alias("launches")))
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    return spine.join(counts, "month", "left").select(
        "month", F.coalesce("launches", F.lit(0)).cast("long").alias("launches")
    )


def launch_cadence_yearly_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """In-scope launches per provider per year, empty years as zero, coarse dates kept."""
    kept = kpi.keep_precision(
        in_scope_flights(spark, root).where(F.col("provider_id").isNotNull()), "Year", include_coarse=True
    )
    counts = materialize(
        kept.groupBy("provider_id", F.year("net").alias("year")).agg(F.count(F.lit(1)).alias("launches"))
    )
    lo = counts.agg(F.min("year")).scalar()
    hi = counts.agg(F.max("year")).scalar()
    grid = counts.select("provider_id").distinct().select("provider_id", F.explode(F.sequence(lo, hi)).alias("year"))
    return grid.join(counts, ["provider_id", "year"], "left").select(
        "provider_id", F.col("year").cast("int"), F.coalesce("launches", F.lit(0)).cast("long").alias("launches")
    )


def provider_market_share_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's share and dense rank of in-scope launches per year."""
    base = in_scope_flights(spark, root).where(F.col("provider_id").isNotNull())
    share = kpi.market_share(base.withColumn("year", F.year("net")), "year", "provider_id")
    return share.select(F.col("year").cast("int"), "provider_id", "launches", "share", "rank")


def runner_up_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the launch counts that placed a provider first, second and third."""
    share = provider_market_share_yearly(spark, root)
    return share.groupBy("year").agg(
        F.count(F.lit(1)).alias("providers"),
        F.sum("launches").cast("long").alias("total"),
        F.max(F.when(F.col("rank") == 1, F.col("launches"))).alias("first_launches"),
        F.max(F.when(F.col("rank") == 2, F.col("launches"))).alias("second_launches"),
        F.max(F.when(F.col("rank") == 3, F.col("launches"))).alias("third_launches"),
    )


def vehicle_class_summary(spark: SparkSession, root: str) -> DataFrame:
    """Configurations and launches per vehicle class, unclassified included."""
    return scoped(spark, root).groupBy("vehicle_class").agg(
        F.count_distinct("config_id").alias("configs"),
        F.count(F.lit(1)).alias("launches"),
        F.count_if("in_scope").alias("in_scope"),
    )


def _orbit_missing(df: DataFrame, by: list) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("launches"),
        F.count_if(F.col("orbit_name").isNull()).alias("missing_orbit"),
        F.count_if(F.col("orbit_name") == "Unknown").alias("unknown_orbit"),
    ).withColumn("missing_rate", safe_ratio("missing_orbit", "launches"))


def missing_orbit_rate_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Missing-orbit rate per decade; explicit Unknown orbits are counted apart."""
    s = silver_launches(spark, root).where(F.col("net").isNotNull())
    return _orbit_missing(s, [decade_of("net").alias("decade")])


def missing_orbit_rate_by_provider_decade(spark: SparkSession, root: str) -> DataFrame:
    """Missing-orbit rate per provider and decade."""
    s = silver_launches(spark, root).where(F.col("net").isNotNull() & F.col("provider_id").isNotNull())
    return _orbit_missing(s, ["provider_id", decade_of("net").alias("decade")])


def coarse_date_share_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Per decade, launches per date precision and their share of the decade."""
    s = silver_launches(spark, root).where(F.col("net").isNotNull())
    counts = s.groupBy(decade_of("net").alias("decade"), "net_precision_name").agg(
        F.count(F.lit(1)).alias("launches")
    )
    w = Window.partitionBy("decade")
    return counts.withColumn("share", F.col("launches") / F.sum("launches").over(w))


def in_scope_orbit_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """In-scope launches per orbit, the no-orbit launches as their own row, with coverage."""
    s = scoped(spark, root).where("in_scope")
    counts = materialize(s.groupBy("orbit_name").agg(F.count(F.lit(1)).alias("launches")))
    total = counts.agg(F.sum("launches")).scalar()
    known = F.col("orbit_name").isNotNull() & (F.col("orbit_name") != "Unknown")
    covered = counts.agg(F.coalesce(F.sum(F.when(known, F.col("launches"))), F.lit(0))).scalar()
    return counts.select(
        "orbit_name",
        "launches",
        (F.col("launches") / total).alias("share"),
        (covered / total).alias("coverage"),
    )


def orbit_breakdown_by_year(spark: SparkSession, root: str) -> DataFrame:
    """In-scope launches per orbit per year, with each year's orbit coverage."""
    s = in_scope_flights(spark, root).withColumn("year", F.year("net").cast("int"))
    counts = s.groupBy("year", "orbit_name").agg(F.count(F.lit(1)).alias("launches"))
    w = Window.partitionBy("year")
    covered = F.when(F.col("orbit_name").isNotNull() & (F.col("orbit_name") != "Unknown"), F.col("launches")).otherwise(0)
    return counts.select(
        "year",
        "orbit_name",
        "launches",
        (F.col("launches") / F.sum("launches").over(w)).alias("share"),
        (F.sum(covered).over(w) / F.sum("launches").over(w)).alias("coverage"),
    )


def orbit_filter_bias(spark: SparkSession, root: str) -> DataFrame:
    """Per provider and decade, in-scope launches a naive orbit filter would lose."""
    s = scoped(spark, root).where(F.col("in_scope") & F.col("net").isNotNull() & F.col("provider_id").isNotNull())
    agg = s.groupBy("provider_id", decade_of("net").alias("decade")).agg(
        F.count(F.lit(1)).alias("in_scope"),
        F.count_if(F.col("orbit_name").isNull()).alias("lost"),
    )
    return agg.withColumn("lost_share", safe_ratio("lost", "in_scope"))


def seed_orbit_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Each flown configuration's class beside the orbits its launches recorded, with conflicts flagged."""
    s = scoped(spark, root).where(F.col("config_id").isNotNull())
    orbit = F.trim(F.col("orbit_name"))
    agg = s.groupBy("config_id").agg(
        F.first("vehicle_class").alias("vehicle_class"),
        F.count(F.lit(1)).alias("launches"),
        F.count_if(orbit == "Suborbital").alias("suborbital_orbit"),
        F.count_if(F.col("orbit_name").isNotNull() & (orbit != "Suborbital") & (F.col("orbit_name") != "Unknown")).alias(
            "other_orbit"
        ),
        F.count_if(F.col("orbit_name").isNull() | (F.col("orbit_name") == "Unknown")).alias("no_orbit"),
    )
    conflict = ((F.col("vehicle_class") == "orbital") & (F.col("suborbital_orbit") > 0)) | (
        (F.col("vehicle_class") == "suborbital") & (F.col("other_orbit") > 0)
    )
    return agg.withColumn("conflict", F.coalesce(conflict, F.lit(False)))


def provider_reliability_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Reliability per provider per decade of launch, to see whether a provider improved."""
    sc = scoped(spark, root).where(F.col("net").isNotNull()).withColumn("decade", decade_of("net"))
    return kpi.reliability(sc, ["provider_id", "decade"])


def vehicle_success_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest and current runs of straight successes per vehicle, and its last setback."""
    return kpi.success_streaks(vehicle_flight_numbers(spark, root), "config_id")


def orbit_class_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Reliability per recorded orbit (LEO, GTO, SSO and the rest) over in-scope launches.

    Launches without a recorded orbit form their own row (a null
    ``orbit_name``), so the rows add up to the whole in-scope market and the
    per-orbit rates can be read against how much of the market has an orbit.
    """
    return kpi.reliability(scoped(spark, root), "orbit_name", keep_null_keys=True)


def provider_entry_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Providers grouped by the decade of their first in-scope flight, with
    their flights and reliability in that decade and every later one.

    Flights are in-scope launches with a known outcome and a launch time.
    Per (provider, decade) counts are aggregated first, so the per-provider
    window that finds the entry decade holds at most one row per decade.
    """
    per = (
        in_scope_flights(spark, root)
        .where(F.col("provider_id").isNotNull())
        .groupBy("provider_id", decade_of("net").alias("decade"))
        .agg(*[F.count_if(F.col("outcome") == o).alias(name) for name, o in kpi.OUTCOME_COUNTS[:3]])
    )
    entry = F.min("decade").over(Window.partitionBy("provider_id"))
    cohorts = per.withColumn("cohort", entry).groupBy("cohort", "decade").agg(
        F.count(F.lit(1)).alias("providers"),
        *[F.sum(name).alias(name) for name, _ in kpi.OUTCOME_COUNTS[:3]],
    )
    n = F.col("successes") + F.col("failures") + F.col("partial_failures")
    low, high = wilson_bounds("successes", "n")
    return cohorts.withColumn("n", n).select(
        F.col("cohort").cast("int").alias("cohort"),
        F.col("decade").cast("int").alias("decade"),
        ((F.col("decade") - F.col("cohort")) / 10).cast("int").alias("decades_since_entry"),
        "providers",
        F.col("n").cast("long").alias("flights"),
        F.col("successes").cast("long").alias("successes"),
        F.col("failures").cast("long").alias("failures"),
        F.col("partial_failures").cast("long").alias("partial_failures"),
        safe_ratio("successes", "n").alias("success_rate"),
        low.alias("wilson_low"),
        high.alias("wilson_high"),
    )


def pad_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """How quickly each pad is reused: days between consecutive in-scope flights from it.

    Flights (known outcome, launch time, pad) are numbered per pad by launch
    time with the skew-safe numbering, paired with the previous flight by an
    equi-join, and summarised per pad. The median gap is an approximate
    percentile (a bounded sketch per pad), so a very busy pad never has to
    hold all of its gaps in one task.
    """
    fl = materialize(
        in_scope_flights(spark, root)
        .where(F.col("pad_id").isNotNull())
        .select("launch_id", "pad_id", "pad_name", "net", "last_updated")
    )
    numbered = number_within(fl, "pad_id", ["net", "launch_id"], F.to_date("net"), "seq")
    gaps = previous_within(numbered, "pad_id", "seq", ["net"]).withColumn("gap", days_between("net", "prev_net"))
    rank = F.coalesce(-F.unix_micros("last_updated"), F.lit(9223372036854775807))
    return gaps.groupBy("pad_id").agg(
        F.min(F.struct(rank.alias("r"), F.col("launch_id").alias("t"), F.col("pad_name").alias("v")))["v"].alias(
            "pad_name"
        ),
        F.count(F.lit(1)).alias("flights"),
        F.min("net").alias("first_net"),
        F.max("net").alias("last_net"),
        F.min("gap").alias("min_gap_days"),
        F.percentile_approx("gap", 0.5, 10000).alias("median_gap_days"),
    )
