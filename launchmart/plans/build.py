"""Building every layer from files alone: page files, the classification CSV and configuration pages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.functions.columns import safe_ratio
from launchmart.operators.kpi import OUTCOME_COUNTS
from launchmart.operators.launches import cast_silver, dedupe_latest, scope_launches
from launchmart.plans.gold import fact_rows
from launchmart.plans.pages import invalid_pages, log_rejected, stage_pages
from launchmart.session import materialize, use_utc
from launchmart.sources.bronze_store import BronzeStore
from launchmart.sources.published import PublishedTable
from launchmart.sources.raw_files import scan_config_pages, scan_raw_pages
from launchmart.sources.seed import load_seed


def listed_configs(configs: DataFrame) -> DataFrame:
    """config_id, name and leo_capacity of each configuration as its greatest source file lists it.

    Of two listings in that file the smallest name and the largest capacity count.
    """
    per_file = configs.groupBy("id", "source_file").agg(F.min("name").alias("name"), F.max("leo_capacity").alias("leo_capacity"))
    newest = per_file.groupBy("id").agg(F.max_by(F.struct("name", "leo_capacity"), "source_file").alias("c"))
    return newest.where("id is not null").select(F.col("id").cast("string").alias("config_id"), "c.name", "c.leo_capacity")


def build_from_files(spark: SparkSession, pages_dir: str, seed_path: str, configs_dir: str, store_root: str) -> DataFrame:
    """Load the page files into the bronze store, publish the launch fact table, and return one row per flown configuration.

    Nothing has to exist before: the store under ``store_root`` makes its tables
    on the first run and takes up where it was on later ones, so that a repeated
    run inserts and updates nothing. Pages that don't parse give no rows; they are
    logged and listed beside the staging table, ``<store_root>/staging/<run>``.
    The fact table is published as ``<store_root>/fct_launches``.
    """
    use_utc(spark)
    store = BronzeStore(spark, store_root)
    staging = f"{store.root}/staging/{uuid.uuid4().hex}"
    store.load(lambda: stage_pages(scan_raw_pages(spark, pages_dir), f"{staging}/launches.parquet"), "launches.parquet")
    log_rejected(invalid_pages(scan_raw_pages(spark, configs_dir)))

    silver = cast_silver(dedupe_latest(store.current()))
    launches = materialize(scope_launches(silver, load_seed(spark, seed_path)))
    PublishedTable(spark, f"{store.root}/fct_launches").publish(fact_rows(launches))

    counted = [F.count_if(F.col("in_scope") & (F.col("outcome") == o)).alias(name) for name, o in OUTCOME_COUNTS]
    flown = launches.where("config_id is not null").groupBy("config_id").agg(F.first("vehicle_class").alias("vehicle_class"), F.count(F.lit(1)).alias("launches"), *counted)
    known = F.col("successes") + F.col("failures") + F.col("partial_failures")
    return flown.join(listed_configs(scan_config_pages(spark, configs_dir)), "config_id", "left").select(
        "config_id", "name", "vehicle_class", "leo_capacity", "launches", *[name for name, _ in OUTCOME_COUNTS], safe_ratio("successes", known).alias("success_rate")
    )
