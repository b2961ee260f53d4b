"""Monitoring page files as they land, per fetch run.

A streaming aggregation keeps running per-file totals (landings, first and
last landing, late landings) in the checkpointed state store, so totals
survive restarts. Each micro-batch emits the files whose totals changed
(update mode); they are written as one snapshot folder per batch id, which a
replayed batch simply overwrites. The run summary is read from the newest
snapshot of every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.functions.columns import ingest_date_of, yyyymmdd_to_date
from launchmart.streaming.ingest import read_landed_pages

LATE_AFTER_DAYS = 1


def per_file_totals(pages: DataFrame) -> DataFrame:
    """Running totals per landed file name (works on a stream or a table)."""
    run_day = yyyymmdd_to_date(ingest_date_of("source_file"))
    late = F.date_diff(F.to_date("landed_at"), run_day) > LATE_AFTER_DAYS
    return (
        pages.select(
            ingest_date_of("source_file").alias("ingest_date"),
            "source_file",
            "landed_at",
            F.coalesce(late, F.lit(False)).cast("long").alias("_late"),
        )
        .groupBy("ingest_date", "source_file")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.sum("_late").alias("late"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def run_summary(files: DataFrame) -> DataFrame:
    """Per ingest date: landings, distinct files, relanded files, late landings and span."""
    return files.groupBy("ingest_date").agg(
        F.sum("landings").cast("long").alias("landings"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("landings") >= 2).alias("relanded"),
        F.sum("late").cast("long").alias("late"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def latest_snapshots(spark: SparkSession, snapshots: str) -> DataFrame:
    """The newest per-file totals across all snapshot batches."""
    snaps = spark.read.parquet(snapshots)
    newest = F.max_by(F.struct("landings", "late", "first_landed_at", "last_landed_at"), "batch_id")
    return snaps.groupBy("ingest_date", "source_file").agg(newest.alias("s")).select("ingest_date", "source_file", "s.*")


def track_arrivals(
    spark: SparkSession,
    landing_dir: str,
    snapshots: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed file not seen yet, then return the per-run summary."""

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{snapshots}/batch_id={batch_id}")

    query = (
        per_file_totals(read_landed_pages(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return run_summary(latest_snapshots(spark, snapshots))
