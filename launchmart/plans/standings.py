"""Vehicle standings that are kept up to date from what each load changes.

The published table holds outcome counts per vehicle, and how many in-scope launches they
come from. A load returns the launches it inserted or replaced. Only those are counted, once
as bronze had them and once as it has them now, and the difference is added to the
published counts. A changed seed moves other launches too: then ``publish_standings``
counts everything afresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.functions.columns import safe_ratio
from launchmart.operators.kpi import OUTCOME_COUNTS, with_rates
from launchmart.operators.launches import cast_silver, dedupe_latest, scope_launches
from launchmart.plans.load import STAGING_NAME, open_store
from launchmart.plans.pages import flatten_pages
from launchmart.session import materialize
from launchmart.sources.bronze_store import BronzeStore
from launchmart.sources.published import PublishedTable
from launchmart.sources.tables import VEHICLE_SEED, read_table

COUNTS = [name for name, _ in OUTCOME_COUNTS]


def outcome_counts(bronze: DataFrame, seed: DataFrame) -> DataFrame:
    """Per vehicle, its in-scope launches and their outcomes."""
    launches = scope_launches(cast_silver(dedupe_latest(bronze)), seed).where(F.col("in_scope") & F.col("config_id").isNotNull())
    return launches.groupBy("config_id").agg(F.count(F.lit(1)).alias("launches"), *[F.count_if(F.col("outcome") == o).alias(name) for name, o in OUTCOME_COUNTS])


def publish_standings(bronze: DataFrame, seed: DataFrame, table: PublishedTable) -> None:
    """Count all of bronze and publish the result."""
    table.publish(outcome_counts(bronze, seed))


def read_standings(table: PublishedTable) -> DataFrame:
    """The published reliability of every vehicle with an in-scope launch."""
    return with_rates(table.current(), ["config_id"])


def refresh_standings(store: BronzeStore, source: DataFrame | Callable[[], DataFrame], source_name: str, seed: DataFrame, table: PublishedTable) -> DataFrame:
    """Load ``source`` into ``store`` and publish the new standings; return the vehicles whose counts changed.

    A failed load raises and leaves the standings as they are.
    """
    if table.current() is None:
        publish_standings(store.current(), seed, table)
    published = table.current()
    before, after = store.load(source, source_name).before_and_after()
    measures = ["launches", *COUNTS]
    taken = outcome_counts(before, seed).select("config_id", *[(-F.col(c)).alias(c) for c in measures])
    moved = taken.union(outcome_counts(after, seed).select("config_id", *measures)).groupBy("config_id").agg(*[F.sum(c).alias(f"more_{c}") for c in measures])
    old = published.select("config_id", *[F.col(c).alias(f"old_{c}") for c in measures])
    merged = old.join(moved, "config_id", "full_outer")
    both = [(F.coalesce(f"old_{c}", F.lit(0)).alias(f"old_{c}"), (F.coalesce(f"old_{c}", F.lit(0)) + F.coalesce(f"more_{c}", F.lit(0))).alias(f"new_{c}")) for c in measures]
    merged = materialize(merged.select("config_id", *[c for pair in both for c in pair]))
    table.publish(merged.where("new_launches > 0").select("config_id", *[F.col(f"new_{c}").alias(c) for c in measures]))

    differs = F.lit(False)
    for c in COUNTS:
        differs = differs | (F.col(f"old_{c}") != F.col(f"new_{c}"))
    rate = lambda age: safe_ratio(f"{age}_successes", F.col(f"{age}_successes") + F.col(f"{age}_failures") + F.col(f"{age}_partial_failures")).alias(f"{age}_success_rate")
    return merged.where(differs).select("config_id", *[f"{age}_{c}" for c in COUNTS for age in ("old", "new")], rate("old"), rate("new"))


def refresh_vehicle_standings(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed pages, bring the published standings up to date, and report whose record changed."""
    store = open_store(spark, root)
    staged = lambda: flatten_pages(spark, root, f"{store.root}/staging/{STAGING_NAME}")
    return refresh_standings(store, staged, STAGING_NAME, read_table(spark, root, VEHICLE_SEED), PublishedTable(spark, f"{store.root}/standings"))
