"""What lies ahead for vehicles: how fast new ones earn reliability, and how likely a pending launch succeeds."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.operators import kpi
from launchmart.operators.cox import fit_cox
from launchmart.operators.joins import lookup
from launchmart.operators.sequence import number_within, running_sum_within
from launchmart.plans.launches import SURVIVAL_STREAK, scoped
from launchmart.session import materialize

FACTORS = ["debut_year", "provider_experience"]
#: Flights from this moment on test the forecast and are not learned from.
HELD_OUT_FROM = "2020-01-01"
#: Flights' worth of weight that the whole field's success rate has in a vehicle's or provider's record.
PRIOR_FLIGHTS = 3.0


def earlier_record(flights: DataFrame, unit: str) -> DataFrame:
    """For each ``unit`` and ``net`` of its flights: how many it had ``before`` that moment and how many of them were ``won``.

    Flights of the same moment don't count for each other. Sums run over blocks, so
    no task holds all flights of a unit.
    """
    moments = flights.where(F.col(unit).isNotNull()).groupBy(unit, "net").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "success").alias("s"))
    numbered = number_within(moments, unit, ["net"], F.to_date("net"), "seq")
    so_far = running_sum_within(numbered, unit, "seq", ["n", "s"])
    return so_far.select(unit, "net", (F.col("n_cum") - F.col("n")).alias("before"), (F.col("s_cum") - F.col("s")).alias("won"))


def flights_of(launches: DataFrame) -> DataFrame:
    return launches.where("is_outcome_known and net is not null")


def maturation_speed(launches: DataFrame, streak: int = SURVIVAL_STREAK) -> DataFrame:
    """One row per factor: its effect on the flights a vehicle needs for its first ``streak`` straight successes."""
    spark = launches.sparkSession
    launches = materialize(launches.where("in_scope and config_id is not null").select("launch_id", "config_id", "net", "provider_id", "outcome", "is_outcome_known", "in_scope"))
    flights = flights_of(launches)
    firsts = flights.groupBy("config_id").agg(F.min(F.struct("net", "launch_id", "provider_id")).alias("f")).select("config_id", "f.net", "f.provider_id").where("provider_id is not null")
    # Experience counts flights of all the provider's vehicles.
    experience = firsts.join(earlier_record(flights, "provider_id"), ["provider_id", "net"])
    durations = kpi.streak_durations(kpi.flight_numbers(launches), firsts.select("config_id"), "config_id", streak)
    subjects = durations.join(experience, "config_id").select("duration", "event", F.year("net").cast("double").alias(FACTORS[0]), F.log1p("before").alias(FACTORS[1]))
    fit = fit_cox(materialize(subjects), FACTORS)
    none = [None] * len(FACTORS)
    rows = [(f, c, e, None if c is None else math.exp(c), fit.subjects, fit.events) for f, c, e in zip(FACTORS, fit.coefficients or none, fit.errors or none)]
    return spark.createDataFrame(rows, "factor string, coefficient double, std_error double, hazard_ratio double, vehicles long, events long")


def maturation_speed_factors(spark: SparkSession, root: str) -> DataFrame:
    """How a vehicle's debut year and its provider's experience speed up its way to three straight successes."""
    return maturation_speed(scoped(spark, root))


def log_odds(won: str, before: str, rate: float) -> Column:
    """A record's odds, drawn towards the field's ``rate`` while it is short."""
    return F.log((F.col(won) + PRIOR_FLIGHTS * rate) / (F.col(before) - F.col(won) + PRIOR_FLIGHTS * (1 - rate)))


def chances(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with a ``success_probability`` learned from the flights in ``known``.

    Both hold the vehicle's and the provider's earlier record. A logistic regression
    weighs the two and the vehicle's experience. Where only one outcome is known there is
    nothing to weigh, and everyone gets the known rate, drawn towards one half.
    """
    n, won = known.agg(F.count(F.lit(1)), F.count_if(F.col("outcome") == "success")).first()
    rate = (won + 1) / (n + 2)
    if not 0 < won < n:
        return asked.withColumn("success_probability", F.lit(rate))
    facts = {"vehicle": log_odds("vehicle_won", "vehicle_before", rate), "provider": log_odds("provider_won", "provider_before", rate), "flown": F.log1p("vehicle_before"), "debut": (F.col("vehicle_before") == 0).cast("double")}
    rows = lambda df: VectorAssembler(inputCols=list(facts), outputCol="facts").transform(df.withColumns(facts))
    model = LogisticRegression(featuresCol="facts", labelCol="won", regParam=1e-3).fit(rows(known).withColumn("won", (F.col("outcome") == "success").cast("double")))
    chance = vector_to_array("probability")[1]
    return model.transform(rows(asked)).withColumn("success_probability", F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6)))


def success_forecast(launches: DataFrame, held_out_from: str = HELD_OUT_FROM) -> DataFrame:
    """Each pending launch's chance of success, and that of every flight since ``held_out_from`` as it could have been told before.

    A flight's own record is what its vehicle and provider had done strictly before it.
    """
    launches = materialize(launches.where("in_scope and config_id is not null").select("launch_id", "config_id", "provider_id", "net", "outcome", "is_outcome_known"))
    flights = flights_of(launches)
    units = {"config_id": "vehicle", "provider_id": "provider"}
    told, pending = flights, launches.where("outcome = 'censored'")
    for unit, name in units.items():
        columns = lambda df: df.withColumnsRenamed({"before": f"{name}_before", "won": f"{name}_won"})
        told = told.join(columns(earlier_record(flights, unit)), [unit, "net"], "left")
        totals = flights.where(F.col(unit).isNotNull()).groupBy(unit).agg(F.count(F.lit(1)).alias("before"), F.count_if(F.col("outcome") == "success").alias("won"))
        pending = lookup(pending, columns(totals), unit)
    records = [f"{name}_{c}" for name in units.values() for c in ("before", "won")]
    told, pending = materialize(told.fillna(0, records)), pending.fillna(0, records)
    recent = F.col("net") >= F.lit(held_out_from).cast("timestamp")
    shown = lambda df, role: df.select("launch_id", "config_id", F.lit(role).alias("role"), "success_probability")
    return shown(chances(told.where(~recent), told.where(recent)), "held_out").union(shown(chances(told, pending), "pending"))


def launch_success_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The chance of success of every pending launch, with held-out flights to judge it by."""
    return success_forecast(scoped(spark, root))
