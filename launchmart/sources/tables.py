"""Reading the pipeline's stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a root
folder. Reads go through ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchmart.session import use_utc

LAUNCH_PAGES = "launch_pages"
BRONZE_LAUNCHES = "bronze_launches"
LAUNCHER_CONFIGS = "launcher_configs"
VEHICLE_SEED = "vehicle_seed"
LAUNCH_STATUSES = "launch_statuses"
LAUNCH_ORBITS = "launch_orbits"
LOAD_AUDIT = "load_audit"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))
