"""Launch-market measures: reliability, vehicle maturation, survival, cadence
and market share.

All of them run on in-scope launches and count only known outcomes as
flights. The formulas are this library's own definitions of the measures:
rates are over n = successes + failures + partial failures, bounds are the
95% Wilson score interval, and time is measured in days with fractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchmart.functions.columns import days_between, precision_rank, safe_ratio, wilson_bounds
from launchmart.operators.joins import lookup
from launchmart.operators.sequence import number_within, previous_within, running_sum_within
from launchmart.session import materialize

OUTCOME_COUNTS = (
    ("successes", "success"),
    ("failures", "failure"),
    ("partial_failures", "partial_failure"),
    ("censored", "censored"),
)


def reliability(scoped: DataFrame, by: str | list[str], keep_null_keys: bool = False) -> DataFrame:
    """Outcome counts, rates and Wilson bounds per ``by`` over in-scope launches.

    Launches with a null key are left out unless ``keep_null_keys``, which
    gives them their own group.
    """
    keys = [by] if isinstance(by, str) else list(by)
    present = F.col("in_scope")
    for k in keys if not keep_null_keys else []:
        present = present & F.col(k).isNotNull()
    counts = (
        scoped.where(present)
        .groupBy(*keys)
        .agg(*[F.count_if(F.col("outcome") == o).alias(name) for name, o in OUTCOME_COUNTS])
    )
    return with_rates(counts, keys)


def with_rates(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and outcome counts with the number of known outcomes, rates and Wilson bounds."""
    n = F.col("successes") + F.col("failures") + F.col("partial_failures")
    low, high = wilson_bounds("successes", "n")
    return counts.withColumn("n", n).select(
        *keys,
        "successes",
        "failures",
        "partial_failures",
        "censored",
        "n",
        safe_ratio("successes", "n").alias("success_rate"),
        safe_ratio("failures", "n").alias("failure_rate"),
        safe_ratio("partial_failures", "n").alias("partial_rate"),
        low.alias("wilson_low"),
        high.alias("wilson_high"),
    )


def flight_numbers(scoped: DataFrame, unit: str = "config_id") -> DataFrame:
    """Each in-scope launch's position in its vehicle's life.

    Flights are launches with a known outcome and a launch time, numbered by
    ``net`` then ``launch_id``. ``days_since_previous`` is null for flight 1;
    ``days_since_first`` is 0 for it. Other in-scope launches stay with null
    numbers. Numbering is skew-safe (see ``number_within``). The in-scope
    projection and the numbered flights each feed several branches, so they
    are materialized once instead of being recomputed from bronze per branch.
    """
    base = materialize(
        scoped.where(F.col("in_scope") & F.col(unit).isNotNull()).select(
            "launch_id", unit, "net", "outcome", "is_outcome_known"
        )
    )
    is_flight = F.col("is_outcome_known") & F.col("net").isNotNull()
    flights = base.where(is_flight).drop("is_outcome_known")
    others = base.where(~is_flight).drop("is_outcome_known")
    numbered = materialize(number_within(flights, unit, ["net", "launch_id"], F.to_date("net"), "flight_number"))
    with_prev = previous_within(numbered, unit, "flight_number", ["net"])
    firsts = flights.groupBy(unit).agg(F.min("net").alias("_first_net"))
    out = lookup(with_prev, firsts, unit).select(
        "launch_id",
        unit,
        "net",
        "outcome",
        "flight_number",
        days_between("net", "prev_net").alias("days_since_previous"),
        days_between("net", "_first_net").alias("days_since_first"),
    )
    rest = others.select(
        "launch_id",
        unit,
        "net",
        "outcome",
        F.lit(None).cast("int").alias("flight_number"),
        F.lit(None).cast("double").alias("days_since_previous"),
        F.lit(None).cast("double").alias("days_since_first"),
    )
    return out.unionByName(rest)


def _outcome_flags(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        (F.col("outcome") == "success").cast("long").alias("_s"),
        (F.col("outcome") == "failure").cast("long").alias("_f"),
        (F.col("outcome") == "partial_failure").cast("long").alias("_p"),
    )


def maturation_curve(flights: DataFrame, unit: str = "config_id") -> DataFrame:
    """Running reliability and cadence of each vehicle from its first flight."""
    numbered = _outcome_flags(flights.where(F.col("flight_number").isNotNull()))
    cum = running_sum_within(numbered, unit, "flight_number", ["_s", "_f", "_p"])
    n = F.col("flight_number").cast("long")
    low, high = wilson_bounds("_s_cum", n)
    return cum.select(
        unit,
        "flight_number",
        F.col("_s_cum").alias("successes"),
        F.col("_f_cum").alias("failures"),
        F.col("_p_cum").alias("partial_failures"),
        n.alias("n"),
        safe_ratio("_s_cum", n).alias("success_rate"),
        low.alias("wilson_low"),
        high.alias("wilson_high"),
        F.when(
            F.col("flight_number") > 1, F.col("days_since_first") / (F.col("flight_number") - 1)
        ).alias("mean_days_between"),
    )


def reliability_by_flight(flights: DataFrame) -> DataFrame:
    """Outcomes pooled over all vehicles at each flight number."""
    agg = (
        flights.where(F.col("flight_number").isNotNull())
        .groupBy("flight_number")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            F.count_if(F.col("outcome") == "success").alias("successes"),
            F.count_if(F.col("outcome") == "failure").alias("failures"),
            F.count_if(F.col("outcome") == "partial_failure").alias("partial_failures"),
        )
    )
    n = F.col("successes") + F.col("failures") + F.col("partial_failures")
    low, high = wilson_bounds("successes", "n")
    return agg.withColumn("n", n).select(
        "flight_number",
        "vehicles",
        "successes",
        "failures",
        "partial_failures",
        "n",
        safe_ratio("successes", "n").alias("success_rate"),
        low.alias("wilson_low"),
        high.alias("wilson_high"),
    )


def streak_durations(flights: DataFrame, vehicles: DataFrame, unit: str = "config_id", streak: int = 3) -> DataFrame:
    """Per vehicle: the flight completing its first run of ``streak`` straight
    successes (``event`` true), or its flight count when censored.

    Runs are found as islands: for successes, ``flight_number`` minus the
    running count of successes is constant within one unbroken run. Any
    non-success (failure or partial failure) breaks a run.
    """
    numbered = _outcome_flags(flights.where(F.col("flight_number").isNotNull()))
    cum = running_sum_within(numbered, unit, "flight_number", ["_s"])
    islands = (
        cum.where(F.col("_s") == 1)
        .withColumn("_island", F.col("flight_number") - F.col("_s_cum"))
        .groupBy(unit, "_island")
        .agg(F.min("flight_number").alias("_start"), F.count(F.lit(1)).alias("_len"))
        .where(F.col("_len") >= streak)
        .groupBy(unit)
        .agg(F.min(F.col("_start") + streak - 1).alias("_event_at"))
    )
    counts = numbered.groupBy(unit).agg(F.max("flight_number").alias("_flights"))
    return (
        vehicles.join(counts, unit, "left")
        .join(islands, unit, "left")
        .select(
            unit,
            F.coalesce(F.col("_event_at"), F.col("_flights"), F.lit(0)).cast("int").alias("duration"),
            F.col("_event_at").isNotNull().alias("event"),
        )
    )


def survival_curve(durations: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate over (duration, event) rows, one row per t from 0.

    The per-vehicle input is first reduced to one row per duration; the
    global windows then run only on that small summary.
    """
    per_t = durations.groupBy("duration").agg(
        F.count_if(F.col("event")).alias("events"),
        F.count_if(~F.col("event")).alias("censored"),
        F.count(F.lit(1)).alias("_n"),
    )
    top = durations.agg(F.max("duration").alias("_max"))
    spine = top.select(F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("t"))
    filled = spine.join(per_t, spine["t"] == per_t["duration"], "left").select(
        "t",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("censored", F.lit(0)).cast("long").alias("censored"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("_n"),
    )
    from_t = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    up_to_t = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = filled.withColumn("at_risk", F.sum("_n").over(from_t))
    factor = F.lit(1.0) - F.coalesce(F.try_divide(F.col("events").cast("double"), F.col("at_risk")), F.lit(0.0))
    return at_risk.withColumn("survival", F.product(factor).over(up_to_t)).select(
        F.col("t").cast("int").alias("t"), "at_risk", "events", "censored", "survival"
    )


def keep_precision(df: DataFrame, grain: str, include_coarse: bool, column: str = "net_precision_name") -> DataFrame:
    """Keep rows whose date precision is at least as fine as ``grain``, unless
    ``include_coarse`` asks to keep coarser dates too."""
    if include_coarse:
        return df
    return df.where(precision_rank(column) <= precision_rank(F.lit(grain)))


def market_share(df: DataFrame, period: str, by: str, weight: str | None = None) -> DataFrame:
    """Share and dense rank of ``by`` within each ``period``, by count or by ``weight``."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.groupBy(period, by).agg(measure.alias("launches"))
    w = Window.partitionBy(period)
    ranked = Window.partitionBy(period).orderBy(F.col("launches").desc())
    return counts.select(
        period,
        by,
        "launches",
        (F.col("launches") / F.sum("launches").over(w)).alias("share"),
        F.dense_rank().over(ranked).cast("int").alias("rank"),
    )


def success_streaks(flights: DataFrame, unit: str = "config_id") -> DataFrame:
    """Per vehicle: flights, longest run of straight successes, the run still
    going at its latest flight, and the number of its last non-success flight.

    A failure or partial failure ends a run. Runs are islands of successes
    found from running success counts, so no window holds a whole vehicle.
    """
    numbered = _outcome_flags(flights.where(F.col("flight_number").isNotNull()))
    cum = running_sum_within(numbered, unit, "flight_number", ["_s"])
    longest = (
        cum.where(F.col("_s") == 1)
        .groupBy(unit, (F.col("flight_number") - F.col("_s_cum")).alias("_island"))
        .agg(F.count(F.lit(1)).alias("_len"))
        .groupBy(unit)
        .agg(F.max("_len").alias("longest_streak"))
    )
    per = numbered.groupBy(unit).agg(
        F.count(F.lit(1)).alias("flights"),
        F.max(F.when(F.col("_s") == 0, F.col("flight_number"))).alias("last_setback_flight"),
    )
    return per.join(longest, unit, "left").select(
        unit,
        "flights",
        F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak"),
        (F.col("flights") - F.coalesce("last_setback_flight", F.lit(0))).cast("long").alias("current_streak"),
        "last_setback_flight",
    )
