"""Readers for page files as they land on storage, and small table helpers.

A fetch run writes one JSON file per page, named
``launches_YYYYMMDD_pageNNN.json``, possibly across several run folders.
``scan_raw_pages`` reads every such file as one row (the whole text kept
unchanged) with its base name and modification time, which is the same
``(source_file, landed_at, body)`` shape as the stored page table, so the
rest of the pipeline does not care where pages came from. Configuration and
code-lookup pages are read with declared schemas and exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchmart.sources.pages import PAGES_TABLE_SCHEMA, page_records, parse_pages

PAGE_GLOB = "*.json"

CONFIG_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("is_placeholder", T.BooleanType()),
        T.StructField("reusable", T.BooleanType()),
        T.StructField("leo_capacity", T.DoubleType()),
        T.StructField("gto_capacity", T.DoubleType()),
        T.StructField("launch_mass", T.DoubleType()),
        T.StructField("apogee", T.DoubleType()),
        T.StructField("maiden_flight", T.StringType()),
        T.StructField("total_launch_count", T.IntegerType()),
        T.StructField("successful_launches", T.IntegerType()),
        T.StructField("failed_launches", T.IntegerType()),
        T.StructField(
            "families",
            T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])),
        ),
        T.StructField(
            "manufacturer",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("description", T.StringType()),
                ]
            ),
        ),
    ]
)

LOOKUP_RECORD = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("abbrev", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


def _whole_files(reader, path: str, glob: str):
    return reader.format("text").option("wholetext", "true").option("pathGlobFilter", glob).option(
        "recursiveFileLookup", "true"
    ).load(path)


def _as_pages(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def scan_raw_pages(spark: SparkSession, root: str, glob: str = PAGE_GLOB) -> DataFrame:
    """Every page file under ``root`` (all run folders) as one row, text unchanged."""
    return _as_pages(_whole_files(spark.read, root, glob))


def read_landed_json(
    spark: SparkSession, landing_dir: str, glob: str = PAGE_GLOB, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of page files arriving under ``landing_dir``, in the page-table shape."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_pages(_whole_files(reader, landing_dir, glob))


def _records(spark: SparkSession, root: str, record: T.StructType, glob: str) -> DataFrame:
    """The records of all pages; a page that doesn't parse gives none, and ``plans.pages.invalid_pages`` names it."""
    return page_records(parse_pages(scan_raw_pages(spark, root, glob), record))


def scan_config_pages(spark: SparkSession, root: str, glob: str = PAGE_GLOB) -> DataFrame:
    """Detailed configuration pages to one row per listed configuration."""
    return _records(spark, root, CONFIG_RECORD, glob).select("rec.*", "source_file")


def scan_lookup_pages(spark: SparkSession, root: str, glob: str = PAGE_GLOB) -> DataFrame:
    """Status or orbit code pages to ``id, name, abbrev, description`` rows."""
    return _records(spark, root, LOOKUP_RECORD, glob).select("rec.*")


def union_pages(*frames: DataFrame) -> DataFrame:
    """Concatenate page sets (runs, folders), keeping duplicates and aligning by name."""
    aligned = [f.select(*[F.col(c.name).cast(c.dataType) for c in PAGES_TABLE_SCHEMA.fields]) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staging table written by a flatten."""
    return spark.read.parquet(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` (a session-scoped view)."""
    df.createOrReplaceTempView(name)
    return df


def preview(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (planned as a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
