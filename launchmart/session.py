"""Session settings and the shared work folder.

Every job here assumes UTC calendar arithmetic (years, decades, months are
taken in UTC), so ``use_utc`` pins the session time zone. Intermediate
tables that must outlive a task (bronze versions, archives, stream state) go
under the folder the cluster names in ``spark.checkpoint.dir``; a private
folder is made only when that setting is unset and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "launchmart") -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a private folder only when unset in local mode."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="launchmart-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    Used where one intermediate result feeds several branches of a job: without
    it each branch would recompute the whole lineage (for launches, the scan
    and the shuffle that reduces bronze to current rows). The checkpoint also
    cuts the lineage, so a lost executor recomputes from the written files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
