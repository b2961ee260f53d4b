"""Incremental, resumable ingestion of landed page files into bronze.

Page rows ``(source_file, landed_at, body)`` arrive as Parquet files in a
landing folder. A Structured Streaming query picks up new files in arrival
order; each micro-batch is flattened into a staging table of its own and
upserted into the bronze store with one audit row. The stream checkpoints a
batch only after ``foreachBatch`` returns, i.e. after the bronze write and the
audit row, so a crash replays the batch; the version guard then makes the
replay insert and update nothing, and it adds only a 0/0 audit row. No
watermark is used: a correction to an old launch must still apply.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.operators.flatten import STAGING_COLUMNS, flatten_records
from launchmart.sources.bronze_store import COMPRESSION, BronzeStore
from launchmart.sources.pages import (
    PAGES_TABLE_SCHEMA,
    RECORD_COUNT_SCHEMA,
    page_records,
    parse_pages,
)

log = logging.getLogger(__name__)


def read_landed_pages(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed page rows from Parquet files under ``landing_dir``."""
    reader = spark.readStream.schema(PAGES_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def flatten_batch(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staging rows of one batch, every landing of a file included, and its unparsable pages.

    The rejected pages are found with the id-only record schema, as in the
    batch flatten, so that check never runs the full record parse.
    """
    rows = flatten_records(page_records(parse_pages(pages)))
    checked = parse_pages(pages, RECORD_COUNT_SCHEMA)
    rejected = checked.where(~F.col("is_valid")).select("source_file", "landed_at")
    return rows, rejected


def ingest_batch(store: BronzeStore, pages: DataFrame, batch_id: int) -> None:
    """Flatten one batch into its own staging table, then load it into bronze."""
    spark = pages.sparkSession
    rows, rejected = flatten_batch(pages)
    staging_path = f"{store.root}/staging/batch_id={batch_id}"
    rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(staging_path)
    rejected.write.mode("overwrite").parquet(f"{store.root}/rejected/batch_id={batch_id}")
    for r in spark.read.parquet(f"{store.root}/rejected/batch_id={batch_id}").limit(20).collect():
        log.warning("batch %d: page %s (landed %s) does not parse", batch_id, r.source_file, r.landed_at)
    staging = spark.read.parquet(staging_path).select(*STAGING_COLUMNS)
    store.load(staging, f"batch_id={batch_id}")


def incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    store: BronzeStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every landed file not yet processed, then return the current bronze.

    Runs with ``availableNow``: all files present at start are processed in
    arrival order, in batches of ``max_files_per_trigger`` files, and the
    query stops. Calling it again with the same ``checkpoint`` resumes where
    it stopped without rereading processed files.
    """
    store.ensure_tables()
    query = (
        read_landed_pages(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(store, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.current()
