"""Result tables that are replaced as a whole while others read them.

Every publication is written to a folder of its own and then named in a small log, so
readers see the old table until the new one is complete, and keep it if writing fails.
A table that equals the published one, in whatever order its rows come, is not published
again; its files stay unnamed. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from launchmart.sources.bronze_store import NO_FILES

LOG_SCHEMA = "version long, folder string, rows long, digest decimal(38,0)"


class PublishedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def newest(self) -> Row | None:
        """The log entry of the published version."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() not in NO_FILES:
                raise
            return None

    def current(self) -> DataFrame | None:
        """The published table, or None before the first publication."""
        entry = self.newest()
        return self.spark.read.parquet(f"{self.root}/{entry.folder}") if entry else None

    def publish(self, table: DataFrame) -> bool:
        """Write ``table`` and make it the published version, unless it equals that; whether it did."""
        before, folder = self.newest(), f"version-{uuid.uuid4().hex}"
        table.write.parquet(f"{self.root}/{folder}")
        written = self.spark.read.parquet(f"{self.root}/{folder}")
        digest = F.coalesce(F.sum(F.xxhash64(*written.columns).cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)")
        now = written.agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).first()
        if before and (before.rows, before.digest) == (now.rows, now.digest):
            return False
        entry = (before.version + 1 if before else 1, folder, now.rows, now.digest)
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return True
