"""How new launch providers did in their first three years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.functions.columns import safe_ratio
from launchmart.plans.launches import in_scope_flights
from launchmart.session import materialize


def after_years(moment: F.Column, years: int) -> F.Column:
    """The same moment ``years`` calendar years later; 29 February becomes 28 February where needed."""
    return moment + F.make_ym_interval(F.lit(years))


def entrant_standing(flights: DataFrame, top: int = 3) -> DataFrame:
    """One row per provider of ``flights`` (provider_id, net, outcome): its first three years and the rank it had in the third.

    Every provider's third year is a span of its own. Yearly counts tell which others
    can have flown more often in it at all; only the flights of those are counted
    exactly, in the calendar years that the span touches.
    """
    flights = materialize(flights.select("provider_id", "net", "outcome", F.year("net").alias("year")))
    entry = flights.groupBy("provider_id").agg(F.min("net").alias("entry"))
    spans = entry.select("provider_id", "entry", after_years(F.col("entry"), 2).alias("third"), after_years(F.col("entry"), 3).alias("end"))
    own = flights.join(spans, "provider_id").where("net < end").groupBy("provider_id", "entry", "third", "end")
    counts = [F.count_if(F.col("outcome") == o).alias(name) for name, o in (("successes", "success"), ("failures", "failure"), ("partial_failures", "partial_failure"))]
    own = materialize(own.agg(F.count(F.lit(1)).alias("flights"), *counts, F.count_if(F.col("net") >= F.col("third")).alias("in_third")))

    newest = flights.agg(F.max("net")).scalar()
    ranked = own.where("in_third > 0").where(F.col("end") <= newest)
    ranked = ranked.select("provider_id", "third", "end", "in_third", F.explode(F.sequence(F.year("third"), F.year("end"))).alias("year"))
    yearly = flights.groupBy(F.col("provider_id").alias("rival"), "year").agg(F.count(F.lit(1)).alias("n"))
    keys = ["provider_id", "third", "end", "in_third", "rival"]
    able = ranked.join(yearly, "year").groupBy(*keys).agg(F.sum("n").alias("most"), F.collect_list("year").alias("years")).where("most > in_third and rival != provider_id")
    theirs = flights.select(F.col("provider_id").alias("rival"), "year", "net")
    ahead = able.select(*keys, F.explode("years").alias("year")).join(theirs, ["rival", "year"]).where("net >= third and net < end")
    ahead = ahead.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > in_third").groupBy("provider_id").agg(F.count(F.lit(1)).alias("ahead"))

    known = F.col("end") <= newest
    rank = F.when(known & (F.col("in_third") > 0), F.coalesce("ahead", F.lit(0)) + 1).cast("int")
    return own.join(ahead, "provider_id", "left").select(
        "provider_id", "entry", "flights", "successes", "failures", "partial_failures", safe_ratio("successes", "flights").alias("success_rate"),
        F.when(known, F.col("in_third")).alias("third_year_flights"), rank.alias("third_year_rank"), F.when(known, F.coalesce(rank <= top, F.lit(False))).alias("top_three"),
    )


def entrant_three_year_standing(spark: SparkSession, root: str) -> DataFrame:
    """What each provider's first three years looked like, and the market rank it reached in the third."""
    return entrant_standing(in_scope_flights(spark, root).where("provider_id is not null"))
