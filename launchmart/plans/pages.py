"""Jobs over the landed page files: flatten, parse and completeness reports,
raw-record profiles, and measures that need fields only the raw records carry.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchmart.functions.columns import days_between, integer_from_text, parse_utc_timestamp, safe_ratio
from launchmart.operators import profile
from launchmart.operators.flatten import STAGING_COLUMNS, flatten_records
from launchmart.plans.launches import bronze, scoped
from launchmart.session import fresh_dir, materialize
from launchmart.sources import pages as P
from launchmart.sources.archive import archive_pages as write_archive
from launchmart.sources.archive import read_archive
from launchmart.sources.tables import LAUNCH_PAGES, read_table

log = logging.getLogger(__name__)

RECORD_COUNT_SCHEMA = P.RECORD_COUNT_SCHEMA


def launch_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LAUNCH_PAGES).select("source_file", "landed_at", "body")


def latest_records(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Records of each file's latest landing, unparsable bodies skipped, repeats kept.

    With ``fields`` (dotted record paths) only those, the id and the version
    are parsed; without, every declared field is.
    """
    schema = P.record_schema_for(*fields) if fields else P.RECORD_SCHEMA
    return P.records_of_latest(launch_pages(spark, root), schema)


def newest_records(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """The newest raw record of every launch id, parsed for ``fields`` only when given."""
    return P.newest_record_per_id(latest_records(spark, root, *fields))


def staging_rows(spark: SparkSession, root: str) -> DataFrame:
    """The flattened staging rows, lazily (no write)."""
    return flatten_records(latest_records(spark, root))


def invalid_pages(pages: DataFrame) -> DataFrame:
    """Latest landings whose body does not parse as a page object."""
    parsed = P.latest_parsed(P.parse_pages(pages, RECORD_COUNT_SCHEMA))
    return parsed.where(~F.col("is_valid")).select("source_file", "landed_at", "ingest_date", "page_number")


def write_staging(staging: DataFrame, path: str) -> None:
    """Replace the staging table at ``path`` with ``staging``."""
    staging.write.mode("overwrite").parquet(path)


def stage_pages(pages: DataFrame, path: str) -> DataFrame:
    """Flatten ``pages`` (source_file, landed_at, body) into the staging table at ``path`` and read it back.

    Unparsable pages are written beside it as ``<path>_rejected`` and logged.
    """
    spark = pages.sparkSession
    write_staging(flatten_records(P.records_of_latest(pages)), path)
    invalid_pages(pages).write.mode("overwrite").parquet(f"{path}_rejected")
    log_rejected(spark.read.parquet(f"{path}_rejected"))
    return spark.read.parquet(path).select(*STAGING_COLUMNS)


def log_rejected(rejected: DataFrame, most: int = 20) -> None:
    """Say how many pages don't parse, and name the first of them."""
    total = rejected.count()
    for row in rejected.orderBy("source_file").limit(most).collect() if total else []:
        log.warning("page %s (landed %s) does not parse and gave no rows", row.source_file, row.landed_at)
    if total > most:
        log.warning("%d pages do not parse in all", total)


def flatten_pages(spark: SparkSession, root: str, staging_path: str | None = None) -> DataFrame:
    """Flatten every landed page into the 20-column staging table and report bad pages.

    The staging table is replaced at ``staging_path`` (a fresh folder under the
    checkpoint root by default) and read back.
    """
    return stage_pages(launch_pages(spark, root), staging_path or f"{fresh_dir(spark, 'staging')}/launches.parquet")


def page_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Every landing of a page file: does it parse, its reported count, next page and size.

    Parsing runs before deduplication, so only the small parsed columns are
    shuffled, never the bodies.
    """
    parsed = P.parse_pages(launch_pages(spark, root), RECORD_COUNT_SCHEMA)
    report = parsed.select(
        "source_file",
        "landed_at",
        "ingest_date",
        "page_number",
        "is_valid",
        F.when(F.col("is_valid"), integer_from_text("count_text", "bigint")).alias("reported_count"),
        F.when(F.col("is_valid"), F.col("next").isNotNull()).alias("has_next"),
        F.when(F.col("is_valid"), F.size("results")).alias("n_results"),
    )
    return report.dropDuplicates(["source_file", "landed_at"])


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch run: records against the reported count, count drift and missing pages.

    Bodies are parsed once into a narrow per-page table (counts and record
    ids), which the three summaries then read.
    """
    parsed = P.latest_parsed(P.parse_pages(launch_pages(spark, root), RECORD_COUNT_SCHEMA))
    pages = materialize(
        parsed.select(
            "ingest_date",
            "page_number",
            "is_valid",
            F.when(F.col("is_valid"), integer_from_text("count_text", "bigint")).alias("cnt"),
            F.when(F.col("is_valid"), F.size("results")).alias("n"),
            F.when(F.col("is_valid"), F.col("results.id")).alias("ids"),
        )
    )
    per_run = pages.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("is_valid")).alias("invalid_pages"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records"),
        F.max_by("cnt", F.when(F.col("is_valid"), F.col("page_number"))).alias("reported_count"),
        (F.max("cnt") - F.min("cnt")).alias("count_drift"),
        F.min("page_number").alias("_lo"),
        F.max("page_number").alias("_hi"),
    )
    ids = (
        pages.where("is_valid")
        .select("ingest_date", F.explode("ids").alias("id"))
        .groupBy("ingest_date")
        .agg(F.count_distinct("id").alias("distinct_ids"))
    )
    present = pages.select("ingest_date", "page_number").where(F.col("page_number").isNotNull())
    spine = per_run.where(F.col("_lo").isNotNull()).select(
        "ingest_date", F.explode(F.sequence("_lo", "_hi")).alias("page_number")
    )
    missing = (
        spine.join(present, ["ingest_date", "page_number"], "left_anti")
        .groupBy("ingest_date")
        .agg(F.sort_array(F.collect_list("page_number")).alias("missing_pages"))
    )
    out = per_run.join(ids, "ingest_date", "left").join(missing, "ingest_date", "left")
    return out.select(
        "ingest_date",
        "pages",
        "invalid_pages",
        "records",
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        "reported_count",
        "count_drift",
        (F.col("reported_count") - F.coalesce("distinct_ids", F.lit(0))).alias("shortfall"),
        F.coalesce("missing_pages", F.array().cast("array<int>")).alias("missing_pages"),
    )


def approx_distinct_ids_by_run(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct launch ids received per fetch run."""
    parsed = P.latest_parsed(P.parse_pages(launch_pages(spark, root), RECORD_COUNT_SCHEMA))
    ids = parsed.where("is_valid").select("ingest_date", F.explode_outer("results.id").alias("id"))
    return ids.groupBy("ingest_date").agg(
        F.approx_count_distinct("id", 0.01).cast("double").alias("approx_distinct_ids")
    )


def overwritten_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page files landed more than once, and whether a later landing changed them.

    Bodies are compared by SHA-256 digest, so the aggregation shuffles digests
    rather than bodies; only the earliest and latest landings of the
    overwritten files are parsed to count changed records.
    """
    pages = launch_pages(spark, root).withColumn("_digest", F.sha2("body", 256))
    per_file = (
        pages.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_distinct("_digest").alias("distinct_bodies"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("landings") >= 2)
        .withColumn("changed", F.col("distinct_bodies") > 1)
    )
    ends = pages.join(
        per_file.select("source_file", "first_landed_at", "last_landed_at"), "source_file", "inner"
    )
    sides = F.array_compact(
        F.array(
            F.when(F.col("landed_at") == F.col("first_landed_at"), F.lit("first")),
            F.when(F.col("landed_at") == F.col("last_landed_at"), F.lit("last")),
        )
    )
    ends = ends.select("source_file", "landed_at", "body", F.explode(sides).alias("_side"))
    changed = profile.changed_record_ids(ends)
    return per_file.join(changed, "source_file", "left").select(
        "source_file",
        "landings",
        "distinct_bodies",
        "changed",
        "first_landed_at",
        "last_landed_at",
        "changed_ids",
    )


def record_field_types(spark: SparkSession, root: str) -> DataFrame:
    """Every top-level record field with each JSON type it takes, over all records."""
    return profile.field_types(P.latest_parsed(P.split_pages(launch_pages(spark, root))))


def staging_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and row total per staging column."""
    return profile.null_profile(staging_rows(spark, root), STAGING_COLUMNS)


def row_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows against distinct non-null launch ids for staging and bronze."""
    return profile.key_counts(staging_rows(spark, root), "staging").unionByName(
        profile.key_counts(bronze(spark, root), "bronze")
    )


def launches_missing_attempt_count(spark: SparkSession, root: str) -> DataFrame:
    """Launches whose newest raw record lacks the orbital attempt count."""
    return (
        newest_records(spark, root, "name", "net", "orbital_launch_attempt_count")
        .where(F.col("rec.orbital_launch_attempt_count").isNull())
        .select("launch_id", F.col("rec.name").alias("name"), F.col("rec.net").alias("net"))
    )


def launch_program_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Launch-to-program bridge from the newest record of each launch."""
    progs = newest_records(spark, root, "program").select("launch_id", F.explode("rec.program").alias("p"))
    return (
        progs.select(
            "launch_id",
            integer_from_text(F.col("p.id"), "bigint").alias("program_id"),
            F.col("p.name").alias("program_name"),
        )
        .where(F.col("program_id").isNotNull())
        .groupBy("launch_id", "program_id")
        .agg(F.min("program_name").alias("program_name"))
    )


def schedule_slip(spark: SparkSession, root: str) -> DataFrame:
    """How far each launch's planned time moved between its first and last archived versions."""
    recs = latest_records(spark, root, "net").select(
        F.col("rec.id").alias("launch_id"),
        parse_utc_timestamp(F.col("rec.last_updated")).alias("lu"),
        parse_utc_timestamp(F.col("rec.net")).alias("net"),
    )
    versions = (
        recs.where(F.col("launch_id").isNotNull() & F.col("lu").isNotNull() & F.col("net").isNotNull())
        .groupBy("launch_id", "lu")
        .agg(F.min("net").alias("lo"), F.max("net").alias("hi"))
    )
    per_id = versions.groupBy("launch_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min_by("lo", "lu").alias("first_net"),
        F.max_by("hi", "lu").alias("last_net"),
    )
    return per_id.where(F.col("versions") >= 2).withColumn("slip_days", days_between("last_net", "first_net"))


def approx_slip_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of schedule slip."""
    return schedule_slip(spark, root).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("slip_days", [0.5, 0.9, 0.99], 10000).alias("_q"),
    ).select("n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def non_earth_launches(spark: SparkSession, root: str) -> DataFrame:
    """Flag launches from another celestial body by the pad's body, else by the seed class."""
    bodies = newest_records(spark, root, "pad.location.celestial_body.name").select(
        "launch_id", F.trim(F.col("rec.pad.location.celestial_body.name")).alias("pad_body")
    )
    s = scoped(spark, root).select("launch_id", "vehicle_class")
    j = s.join(bodies, "launch_id", "left")
    has_body = F.col("pad_body").isNotNull()
    return j.select(
        "launch_id",
        "pad_body",
        "vehicle_class",
        F.when(has_body, F.lower("pad_body") != "earth").otherwise(F.col("vehicle_class") == "non_earth_launch").alias(
            "is_non_earth"
        ),
        F.when(has_body, F.lit("pad")).otherwise(F.lit("class")).alias("basis"),
    )


def launch_site_share_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Share and rank of each launch location (the pad's location) among in-scope flights per year.

    The location is taken from the launch's newest raw record, since bronze
    does not carry it. Flights whose newest record names no location, or that
    have no raw record, form a null-location row that takes part in the
    year's total but not in the ranking. A location's name is the one on the
    most recently updated record that names the location. The per-launch
    locations feed both the names and the counts, so they are written once.
    """
    recs = materialize(
        newest_records(spark, root, "pad.location.id", "pad.location.name").select(
            "launch_id",
            integer_from_text(F.col("rec.pad.location.id"), "bigint").alias("location_id"),
            F.col("rec.pad.location.name").alias("location_name"),
            parse_utc_timestamp(F.col("rec.last_updated")).alias("_lu"),
        )
    )
    newest_first = F.coalesce(-F.unix_micros("_lu"), F.lit(9223372036854775807))
    names = (
        recs.where(F.col("location_id").isNotNull() & F.col("location_name").isNotNull())
        .groupBy("location_id")
        .agg(
            F.min(F.struct(newest_first.alias("r"), F.col("launch_id").alias("t"), F.col("location_name").alias("v")))[
                "v"
            ].alias("location_name")
        )
    )
    flights = scoped(spark, root).where(F.col("in_scope") & F.col("is_outcome_known") & F.col("net").isNotNull())
    per_year = (
        flights.select("launch_id", F.year("net").cast("int").alias("year"))
        .join(recs.select("launch_id", "location_id"), "launch_id", "left")
        .groupBy("year", "location_id")
        .agg(F.count(F.lit(1)).alias("launches"))
    )
    known = F.col("location_id").isNotNull()
    ranked = Window.partitionBy("year", known).orderBy(F.col("launches").desc())
    return per_year.join(names, "location_id", "left").select(
        "year",
        "location_id",
        "location_name",
        "launches",
        (F.col("launches") / F.sum("launches").over(Window.partitionBy("year"))).alias("share"),
        F.when(known, F.dense_rank().over(ranked)).cast("int").alias("rank"),
    )


def provider_type_share_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Share of in-scope flights per year by the provider's type (government, commercial, ...).

    The type is the launch service provider's type on the launch's newest raw
    record, trimmed; flights without a record or a type form a null-type row
    that counts in the year's total. ``rank`` orders the known types within a
    year by flights (dense, largest first).
    """
    types = newest_records(spark, root, "launch_service_provider.type").select(
        "launch_id", F.trim(F.col("rec.launch_service_provider.type")).alias("provider_type")
    )
    flights = scoped(spark, root).where(F.col("in_scope") & F.col("is_outcome_known") & F.col("net").isNotNull())
    per_year = (
        flights.select("launch_id", F.year("net").cast("int").alias("year"))
        .join(types, "launch_id", "left")
        .groupBy("year", "provider_type")
        .agg(F.count(F.lit(1)).alias("launches"))
    )
    known = F.col("provider_type").isNotNull()
    ranked = Window.partitionBy("year", known).orderBy(F.col("launches").desc())
    return per_year.select(
        "year",
        "provider_type",
        "launches",
        (F.col("launches") / F.sum("launches").over(Window.partitionBy("year"))).alias("share"),
        F.when(known, F.dense_rank().over(ranked)).cast("int").alias("rank"),
    )


def provider_mass_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of payload mass delivered per provider per year by successful in-scope launches."""
    masses = F.transform("rec.mission.payloads", lambda p: p["mass_kg"].try_cast("double"))
    known = F.filter(masses, lambda m: m.isNotNull())
    mass = newest_records(spark, root, "mission.payloads").select(
        "launch_id",
        F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda acc, m: acc + m)).alias("mass_kg"),
    )
    s = scoped(spark, root).where(
        F.col("in_scope")
        & (F.col("outcome") == "success")
        & F.col("net").isNotNull()
        & F.col("provider_id").isNotNull()
    )
    j = s.select("launch_id", "provider_id", F.year("net").cast("int").alias("year")).join(mass, "launch_id", "left")
    agg = j.groupBy("year", "provider_id").agg(
        F.count(F.lit(1)).alias("successes"),
        F.count("mass_kg").alias("with_mass"),
        F.coalesce(F.sum("mass_kg"), F.lit(0.0)).alias("mass_kg"),
    )
    year_total = F.sum("mass_kg").over(Window.partitionBy("year"))
    return agg.select(
        "year",
        "provider_id",
        "successes",
        "with_mass",
        "mass_kg",
        F.when(year_total > 0, F.col("mass_kg") / year_total).alias("mass_share"),
        safe_ratio("with_mass", "successes").alias("coverage"),
    )


def _stage_reused(stage):
    """A stage counts as reused only when its flag is true; null is not reused."""
    return F.coalesce(F.lower(stage["reused"]) == "true", F.lit(False))


def reuse_rate_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Share of in-scope launches per year that flew reused stages, any or all."""
    stages = newest_records(spark, root, "rocket.launcher_stage").select(
        "launch_id",
        F.exists("rec.rocket.launcher_stage", _stage_reused).alias("reused_any"),
        F.forall("rec.rocket.launcher_stage", _stage_reused).alias("reused_all"),
        F.size(F.coalesce("rec.rocket.launcher_stage", F.array())).alias("_stages"),
    )
    s = scoped(spark, root).where(F.col("in_scope") & F.col("is_outcome_known") & F.col("net").isNotNull())
    j = s.select("launch_id", F.year("net").cast("int").alias("year")).join(stages, "launch_id", "inner")
    agg = (
        j.where(F.col("_stages") > 0)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("launches"),
            F.count_if("reused_any").alias("reused_any"),
            F.count_if("reused_all").alias("reused_all"),
        )
    )
    return agg.select(
        "year",
        "launches",
        "reused_any",
        "reused_all",
        safe_ratio("reused_any", "launches").alias("rate_any"),
        safe_ratio("reused_all", "launches").alias("rate_all"),
    )


def archive_pages(spark: SparkSession, root: str, archive_root: str | None = None) -> DataFrame:
    """Archive each file's latest landing by ingest date and read the archive back."""
    target = archive_root or fresh_dir(spark, "archive")
    write_archive(P.latest_landings(launch_pages(spark, root)), target)
    return read_archive(spark, target)
