"""Adding columns to stored bronze that only the raw page archive holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchmart.functions.columns import integer_from_text
from launchmart.operators.flatten import STAGING_COLUMNS
from launchmart.operators.joins import lookup
from launchmart.plans.launches import bronze
from launchmart.plans.pages import launch_pages
from launchmart.session import fresh_dir, materialize
from launchmart.sources import pages as P
from launchmart.sources.published import PublishedTable

#: Added column -> the bronze id that it describes and its path in a record.
ADDED = {
    "location_id": ("pad_id", "pad.location.id"),
    "location_name": ("pad_id", "pad.location.name"),
    "celestial_body": ("pad_id", "pad.location.celestial_body.name"),
    "provider_type": ("provider_id", "launch_service_provider.type"),
}
RECORD_IDS = {"pad_id": "pad.id", "provider_id": "launch_service_provider.id"}


def newest_values(records: DataFrame, key: str, paths: dict[str, str]) -> DataFrame:
    """For each ``key`` of ``records`` and each of the ``paths``, the newest record's value that isn't null.

    Newest is the greatest ``last_updated`` text, nulls last, then the smallest source
    file and position. Both steps are grouped sums of a kind, so a pad that very many
    launches use is reduced inside each task.
    """
    first = lambda path: F.min(F.when(F.col(f"rec.{path}").isNotNull(), F.struct("source_file", "pos", F.col(f"rec.{path}").alias("value"))))
    version = F.col("rec.last_updated").alias("version")
    found = records.select(integer_from_text(f"rec.{RECORD_IDS[key]}").alias(key), version, "rec", "source_file", "pos").where(f"{key} is not null")
    per_version = found.groupBy(key, "version").agg(*[first(path).alias(name) for name, path in paths.items()])
    newest = lambda name: F.max(F.when(F.col(name).isNotNull(), F.struct("version", f"{name}.value")))["value"]
    return per_version.groupBy(key).agg(*[newest(name).alias(name) for name in paths])


def widen(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Bronze ``rows``, each with the location and body of its pad and the type of its provider as the records tell them."""
    out = rows.select(*STAGING_COLUMNS, *[integer_from_text(k).alias(f"_{k}") for k in RECORD_IDS])
    for key in RECORD_IDS:
        values = newest_values(records, key, {name: path for name, (of, path) in ADDED.items() if of == key})
        out = lookup(out, values.withColumnRenamed(key, f"_{key}"), f"_{key}")
    return out.select(*STAGING_COLUMNS, *ADDED)


def publish_widened(rows: DataFrame, pages: DataFrame, table: PublishedTable) -> bool:
    """Store the widened bronze, unless it is stored already; whether anything changed."""
    wanted = [path for _, path in ADDED.values()] + list(RECORD_IDS.values())
    records = materialize(P.records_of_latest(pages, P.record_schema_for(*wanted)))
    return table.publish(widen(rows, records))


def widen_bronze_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Bronze with pad location, celestial body and provider type added from the landed pages."""
    table = PublishedTable(spark, fresh_dir(spark, "widened-bronze"))
    publish_widened(bronze(spark, root), launch_pages(spark, root), table)
    return table.current()
