"""What the source said about each launch over time, and which launches a fetch run missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchmart.functions.columns import parse_utc_timestamp
from launchmart.operators.flatten import STAGING_COLUMNS, flatten_records
from launchmart.operators.launches import LINEAGE_ORDER, SILVER_CASTS
from launchmart.plans.launches import bronze
from launchmart.plans.pages import launch_pages
from launchmart.session import materialize
from launchmart.sources import pages as P

#: What a launch's history follows, in the order in which changes are listed.
FOLLOWED = ["net", "net_precision_name", "status_id", "provider_id", "config_id", "orbit_id", "pad_id"]


def validity_periods(versions: DataFrame) -> DataFrame:
    """Rows in bronze's columns to one row per period in which nothing FOLLOWED changed.

    Rows without a launch id or a valid ``last_updated`` are left out. Of rows with
    the same id and time one counts, chosen by a grouped minimum, so repeats are
    reduced before the shuffle. Changes are found by comparing each version with the
    one before it, in one pass in time order that holds two rows at a time.
    """
    at = parse_utc_timestamp("last_updated").alias("at")
    order = [*LINEAGE_ORDER, *[c for c in STAGING_COLUMNS if c not in (*LINEAGE_ORDER, "launch_id")]]
    one = versions.select("launch_id", at, F.struct(*order).alias("row")).where("launch_id is not null and at is not null").groupBy("launch_id", "at").agg(F.min("row").alias("row"))
    typed = one.select("launch_id", "at", *[F.col(f"row.{c}").alias(c) for c in FOLLOWED])
    typed = typed.select("launch_id", "at", *[SILVER_CASTS[c](F.col(c)).alias(c) if c in SILVER_CASTS else F.col(c) for c in FOLLOWED])

    in_time = Window.partitionBy("launch_id").orderBy("at")
    before = typed.withColumn("first", F.lag("at").over(in_time).isNull()).withColumns({f"old_{c}": F.lag(c).over(in_time) for c in FOLLOWED})
    differing = [F.when(~F.col("first") & ~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in FOLLOWED]
    opened = before.withColumn("changed", F.array_compact(F.array(*differing))).where(F.col("first") | (F.size("changed") > 0))
    return opened.select("launch_id", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"), *FOLLOWED, "changed")


def launch_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every launch's status, time, vehicle, orbit and pad over the periods in which the source reported them."""
    landed = flatten_records(P.page_records(P.parse_pages(launch_pages(spark, root))))
    return validity_periods(bronze(spark, root).union(landed))


def skipped_launches(pages: DataFrame) -> DataFrame:
    """Launches that earlier and later fetch runs returned but a run between them did not.

    Runs are numbered in order of their dates. A launch's runs are compared with
    the next one that has it, so only the gaps are expanded, never every launch
    times every run. ``page_lost`` tells that the run lacks a page which may have held it.
    """
    parsed = P.latest_parsed(P.parse_pages(pages, P.RECORD_COUNT_SCHEMA))
    held = F.when(F.col("is_valid"), F.array_distinct("results.id"))
    files = materialize(parsed.select("ingest_date", "page_number", "is_valid", held.alias("ids")).where("ingest_date is not null"))
    span = F.max("page_number") - F.min("page_number") + 1
    lost = F.count_if(~F.col("is_valid")) + F.coalesce(span - F.count_distinct("page_number"), F.lit(0)) > 0
    runs = files.groupBy("ingest_date").agg(lost.alias("page_lost"))
    # One row per run, so a single task numbers them.
    runs = materialize(runs.withColumn("run", F.row_number().over(Window.orderBy("ingest_date"))))

    seen = files.select("ingest_date", F.explode("ids").alias("launch_id")).where("launch_id is not null").distinct()
    seen = seen.join(runs.select("ingest_date", "run"), "ingest_date")
    later = Window.partitionBy("launch_id").orderBy("run")
    gaps = seen.select("launch_id", F.col("ingest_date").alias("last_seen"), "run", F.lead("run").over(later).alias("next_run"), F.lead("ingest_date").over(later).alias("next_seen"))
    missed = gaps.where("next_run > run + 1").select("launch_id", "last_seen", "next_seen", F.explode(F.sequence(F.col("run") + 1, F.col("next_run") - 1)).alias("run"))
    return missed.join(runs, "run").select("ingest_date", "launch_id", "last_seen", "next_seen", "page_lost")


def skipped_launches_by_run(spark: SparkSession, root: str) -> DataFrame:
    """The launches that each fetch run missed although runs before and after returned them."""
    return skipped_launches(launch_pages(spark, root))
