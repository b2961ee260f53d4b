"""The fixed projection of a launch record into the 20-column staging row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchmart.functions.columns import ingest_date_of

# Staging and bronze column order: eighteen record fields, then lineage.
STAGING_COLUMNS = [
    "launch_id",
    "name",
    "slug",
    "net",
    "net_precision_name",
    "last_updated",
    "status_id",
    "status_name",
    "provider_id",
    "provider_name",
    "config_id",
    "config_name",
    "mission_id",
    "mission_name",
    "orbit_id",
    "orbit_name",
    "pad_id",
    "pad_name",
    "source_file",
    "ingest_date",
]

# Staging column -> path inside one record.
RECORD_PATHS = {
    "launch_id": "id",
    "name": "name",
    "slug": "slug",
    "net": "net",
    "net_precision_name": "net_precision.name",
    "last_updated": "last_updated",
    "status_id": "status.id",
    "status_name": "status.name",
    "provider_id": "launch_service_provider.id",
    "provider_name": "launch_service_provider.name",
    "config_id": "rocket.configuration.id",
    "config_name": "rocket.configuration.name",
    "mission_id": "mission.id",
    "mission_name": "mission.name",
    "orbit_id": "mission.orbit.id",
    "orbit_name": "mission.orbit.name",
    "pad_id": "pad.id",
    "pad_name": "pad.name",
}


def extract_paths(record: str, paths: dict[str, str]) -> list[Column]:
    """Nested field lookups; a missing step anywhere on the path gives null."""
    return [F.col(f"{record}.{path}").alias(name) for name, path in paths.items()]


def flatten_records(records: DataFrame, record: str = "rec") -> DataFrame:
    """Records (with ``source_file``) to staging rows, every column a string."""
    return records.select(
        *extract_paths(record, RECORD_PATHS),
        F.col("source_file"),
        ingest_date_of("source_file").alias("ingest_date"),
    ).select(*[F.col(c).cast("string").alias(c) for c in STAGING_COLUMNS])


def to_bronze_strings(df: DataFrame, columns: list[str] = STAGING_COLUMNS) -> DataFrame:
    """Coerce every staging column to a nullable string, in bronze order."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])
