"""The raw page archive: page bodies kept unchanged, grouped by run ingest date.

The archive is a Parquet dataset partitioned by ``ingest_date``. A run's date
is archived once: writing into a date the archive already holds is refused
before anything is written, so the archive stays immutable. Partition values
are read back as text through a declared schema, never inferred as numbers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchmart.functions.columns import ingest_date_of, page_number_of
from launchmart.sources.bronze_store import NO_FILES

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("ingest_date", T.StringType()),
    ]
)


class ArchivedDateError(RuntimeError):
    """Raised when a write targets an ingest date the archive already holds."""


def archived_dates(spark: SparkSession, root: str) -> DataFrame:
    """Ingest dates present in the archive (reads only partition values)."""
    try:
        return read_archive(spark, root).select("ingest_date").distinct()
    except AnalysisException as error:
        if error.getCondition() not in NO_FILES:
            raise
        return spark.createDataFrame([], "ingest_date string")


def archive_pages(pages: DataFrame, root: str) -> None:
    """Land ``(source_file, body)`` rows under ``root`` grouped by ingest date.

    Refuses the whole write, writing nothing, when any incoming ingest date is
    already archived.
    """
    spark = pages.sparkSession
    rows = pages.select(
        "source_file",
        page_number_of("source_file").alias("page_number"),
        "body",
        ingest_date_of("source_file").alias("ingest_date"),
    )
    clash = rows.select("ingest_date").distinct().join(archived_dates(spark, root), "ingest_date", "left_semi")
    taken = [r.ingest_date for r in clash.limit(10).collect()]
    if taken:
        raise ArchivedDateError(f"ingest dates already archived: {', '.join(sorted(taken))}")
    rows.write.mode("append").partitionBy("ingest_date").parquet(root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive back: one row per archived file."""
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(root)
    return df.select("source_file", "ingest_date", F.col("page_number").cast("int"), "body")
