"""Loading flattened pages into bronze, with the audit trail.

``load_bronze`` runs the whole path: flatten the landed pages into a fresh
staging table, open a bronze store whose starting point is the given bronze
table and audit log, upsert, and return the new current bronze.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.operators.flatten import STAGING_COLUMNS
from launchmart.operators.upsert import merge_actions as plan_merge_actions
from launchmart.plans.launches import bronze
from launchmart.plans.pages import flatten_pages, staging_rows
from launchmart.session import fresh_dir
from launchmart.sources.bronze_store import AUDIT_SCHEMA, NO_FILES, BronzeStore, LoadResult
from launchmart.sources.tables import LOAD_AUDIT, read_table

STAGING_NAME = "launches.parquet"


def open_store(spark: SparkSession, root: str, store_root: str | None = None) -> BronzeStore:
    """A bronze store starting from the tables under ``root``.

    The given bronze table is the base version and the given audit rows are
    copied in unchanged, so the store's log continues the existing one. A table
    that is absent counts as empty.
    """
    store = BronzeStore(spark, store_root or fresh_dir(spark, "bronze-store"), base=if_present(lambda: bronze(spark, root)))
    store.ensure_tables()
    history = if_present(lambda: read_table(spark, root, LOAD_AUDIT))
    if history is not None:
        store.append_audit(history.select(*[f.name for f in AUDIT_SCHEMA.fields]))
    return store


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in NO_FILES:
            raise
        return None


def run_load(spark: SparkSession, root: str, store_root: str | None = None) -> tuple[BronzeStore, LoadResult]:
    store = open_store(spark, root, store_root)
    staging_path = f"{store.root}/staging/{STAGING_NAME}"
    result = store.load(lambda: flatten_pages(spark, root, staging_path), STAGING_NAME)
    return store, result


def load_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the flattened pages into bronze under the version guard; return the new bronze."""
    store, _ = run_load(spark, root)
    return store.current().select(*STAGING_COLUMNS)


def audited_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """The audit row appended by one bronze load."""
    store, result = run_load(spark, root)
    return store.audit().where(F.col("run_id") == result.run_id)


def merge_actions(spark: SparkSession, root: str) -> DataFrame:
    """What the guarded upsert would do with each incoming launch, and why."""
    return plan_merge_actions(bronze(spark, root), staging_rows(spark, root))


def load_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Loads, rows moved and no-change replays per status, with the latest run."""
    audit = read_table(spark, root, LOAD_AUDIT)
    latest = F.max(F.struct("run_timestamp", "run_id"))
    return audit.groupBy("status").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("rows_in_source").cast("long").alias("rows_in_source"),
        F.sum("rows_inserted").cast("long").alias("rows_inserted"),
        F.sum("rows_updated").cast("long").alias("rows_updated"),
        F.count_if((F.col("rows_inserted") == 0) & (F.col("rows_updated") == 0)).alias("no_change_loads"),
        latest["run_id"].alias("latest_run_id"),
        latest["run_timestamp"].alias("latest_run_timestamp"),
    )
