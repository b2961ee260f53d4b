"""Bronze in buckets of launches, named by a manifest and the load audit log.

Plain Parquet has no row-level ``MERGE`` and a path cannot be overwritten while it is
being read. So bronze is kept in buckets by a hash of the launch id, and a load writes only
its new and newer launches, as one more layer of their buckets under ``<root>/bronze/<run id>``.
Readers put the newer launches in place of the older ones. A bucket that has LAYERS layers is
written anew with the next load that changes it. The manifest lists the layers of every bucket,
and the audit row comes last. The current bronze is what the manifest of the newest ``success``
audit row lists: a failed or interrupted load never changes what readers see, and a load costs
as much as it changes, however large the table is. Before the first load the current bronze
is an optional base table given at construction; the first load that changes it puts all of it
into buckets. The store assumes one writer at a time.

Stored rows also keep, out of readers' sight, whether a load inserted them without a
``last_updated``: those give way to the first record that has one.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchmart.operators.flatten import STAGING_COLUMNS
from launchmart.operators.launches import dedupe_latest
from launchmart.operators.upsert import AWAITS_VERSION, is_newer, quarantine, replace_older
from launchmart.session import materialize

log = logging.getLogger(__name__)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("rows_in_source", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

# Error conditions of reading a table folder that is absent or still empty.
NO_FILES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

BRONZE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STAGING_COLUMNS])
STORED_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField(AWAITS_VERSION, T.BooleanType())])
# Whether a row stands in for older stored copies of its launch, not for itself.
IS_UPDATE = "is_update"
LAYER_SCHEMA = T.StructType([*STORED_SCHEMA.fields, T.StructField(IS_UPDATE, T.BooleanType())])
# One row per load, bucket and layer: which load wrote the layer, its place among the bucket's layers, whether it
# holds updates, and how many buckets there are.
MANIFEST_SCHEMA = "run_id string, bucket int, written_by string, buckets int, place int, updates boolean"

#: Enough for some tens of gigabytes; a larger table should have one bucket for about each gigabyte.
BUCKETS = 32
#: More layers make loads cheaper and reading dearer.
LAYERS = 8
#: Launch texts repeat a lot; this takes about two thirds of the disk that the default takes.
COMPRESSION = "zstd"


@dataclass
class LoadResult:
    run_id: str
    rows_in_source: int
    rows_inserted: int
    rows_updated: int
    status: str
    #: The launches that the load inserted or replaced: their rows in the source, and in bronze before the load.
    changes: DataFrame
    present: DataFrame

    def before_and_after(self) -> tuple[DataFrame, DataFrame]:
        """The bronze rows of the changed launches as they were and as they are now."""
        before = materialize(self.present)
        new = self.changes.where("replaces is null").select(*STAGING_COLUMNS)
        after = replace_older(before, self.changes.where("replaces > 0").select(*STAGING_COLUMNS))
        return before.select(*STAGING_COLUMNS), after.select(*STAGING_COLUMNS).union(new)


class BronzeStore:
    """Bucketed bronze plus its append-only audit table under ``root``.

    ``buckets`` counts for a new store; an existing one keeps the number it has.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.buckets = buckets

    @property
    def bronze_root(self) -> str:
        return f"{self.root}/bronze"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/load_audit"

    def ensure_tables(self) -> None:
        """Create the manifest and the audit table if absent (empty, typed tables)."""
        for schema, path in ((MANIFEST_SCHEMA, self.manifest_path), (AUDIT_SCHEMA, self.audit_path)):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def audit(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)

    def append_audit(self, rows: DataFrame) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields]).write.mode("append").parquet(
            self.audit_path
        )

    def manifest(self) -> dict[int, str] | None:
        """For each bucket with rows, the load that wrote its newest layer; None before the first load that changed anything."""
        layers = self._layers()
        return None if layers is None else {b: found[-1].written_by for b, found in layers.items()}

    def _layers(self) -> dict[int, list[Row]] | None:
        """The layers (written_by, updates) of each bucket with rows, oldest first."""
        try:
            listed = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
            layer = F.struct("bucket", "place", "written_by", "updates")
            runs = listed.groupBy("run_id").agg(F.sort_array(F.collect_list(layer)).alias("layers"), F.max("buckets").alias("buckets"))
            newest = runs.join(self.audit().where("status = 'success'"), "run_id").orderBy(F.desc("run_timestamp"), F.desc("run_id")).limit(1).collect()
        except AnalysisException as error:
            if error.getCondition() not in NO_FILES:
                raise
            return None
        if not newest:
            return None
        self.buckets = newest[0].buckets
        found: dict[int, list[Row]] = {}
        for layer in newest[0].layers:
            found.setdefault(layer.bucket, []).append(layer)
        return found

    def current(self) -> DataFrame:
        """The current bronze table (all string columns)."""
        return self._rows(self._layers()).select(*STAGING_COLUMNS)

    def _rows(
        self,
        layers: dict[int, list[Row]] | None,
        only: set[int] | None = None,
        launches: DataFrame | None = None,
        columns: Sequence[str] = STAGING_COLUMNS,
    ) -> DataFrame:
        """``columns`` (id and version among them) of the stored rows of all buckets or ``only`` some, and of all launches or
        those with a ``launch_id`` in ``launches``."""
        kept = [*columns, AWAITS_VERSION]
        wanted = lambda rows: rows if launches is None else rows.join(launches, "launch_id", "left_semi").select(*rows.columns)
        if layers is None and self.base is not None:
            return wanted(self.base.select(*columns, F.lit(False).alias(AWAITS_VERSION)))
        parts = {True: [], False: []}
        for b, found in (layers or {}).items():
            if only is None or b in only:
                parts[any(x.updates for x in found)] += [f"{self.bronze_root}/{x.written_by}/bucket={b}" for x in found]
        stored = [self.spark.createDataFrame([], STORED_SCHEMA).select(*kept)]
        if parts[False]:
            stored.append(wanted(self.spark.read.schema(STORED_SCHEMA).parquet(*parts[False]).select(*kept)))
        if parts[True]:
            rows = wanted(self.spark.read.schema(LAYER_SCHEMA).parquet(*parts[True]).select(*kept, IS_UPDATE))
            # A later update of a launch always has a greater version than an earlier one.
            newest = rows.where(IS_UPDATE).groupBy("launch_id").agg(F.max_by(F.struct(*columns), "last_updated").alias("newest")).select("newest.*")
            own = rows.where(~F.coalesce(IS_UPDATE, F.lit(False))).select(*kept)
            stored.append(replace_older(own, newest).select(*kept))
        return reduce(DataFrame.union, stored[1:] or stored)

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _keep(self, rows: DataFrame, run_id: str, name: str) -> DataFrame:
        """Store an intermediate result of a load, compressed, and read it from there."""
        path = f"{self.root}/loads/{run_id}/{name}"
        rows.write.option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _changes(self, run_id: str, source: DataFrame, layers: dict[int, list[Row]] | None) -> DataFrame:
        """The source rows that bronze lacks or has older copies of, with their ``bucket`` and the number of copies they
        replace (null for a new launch).

        Keys and versions alone tell which these are, so whole rows are only moved once, and of the stored ones only the
        keys and versions of the buckets that the source touches are read.
        """
        source = quarantine(source)[0].select(*STAGING_COLUMNS)
        versions = source.groupBy("launch_id").agg(F.max("last_updated").alias("last_updated"))
        versions = self._keep(versions.withColumn("bucket", self._bucket(F.col("launch_id"))), run_id, "versions")
        touched = {r.bucket for r in versions.select("bucket").distinct().collect()}
        present = self._rows(layers, touched, versions.select("launch_id"), ("launch_id", "last_updated"))
        present = present.select("launch_id", F.col("last_updated").alias("_present"), AWAITS_VERSION, F.xxhash64("launch_id").alias("_hash"))
        known = present.join(versions.select("launch_id", "last_updated", F.xxhash64("launch_id").alias("_hash")), ["_hash", "launch_id"])
        replaced = known.groupBy("launch_id").agg(F.count_if(is_newer("last_updated", "_present", AWAITS_VERSION)).alias("replaces"))
        changed = versions.drop("last_updated").join(replaced, "launch_id", "left").where("replaces is null or replaces > 0")
        return self._keep(dedupe_latest(source).join(changed, "launch_id"), run_id, "changes")

    def _write(self, run_id: str, changes: DataFrame, updates: dict[int, bool], layers: dict[int, list[Row]] | None) -> None:
        """Write the changes as a layer of their buckets, then the manifest; ``updates`` tells of each changed bucket whether stored rows are replaced."""
        is_update = F.col("replaces").isNotNull()
        rows = changes.select(*STAGING_COLUMNS, (F.col("last_updated").isNull() & ~is_update).alias(AWAITS_VERSION), is_update.alias(IS_UPDATE), "bucket")
        anew = None if layers is None else {b for b in updates if len(layers.get(b, ())) >= LAYERS}
        # Rows without an id are spread by the page that they came from.
        bucket = self._bucket(F.coalesce("launch_id", "source_file"))
        old = lambda: self._rows(layers, anew).withColumn(IS_UPDATE, F.lit(False)).withColumn("bucket", bucket)
        # Spark splits a bucket that one repeated id makes large, and joins small ones.
        rows = (old().union(rows) if anew else rows).hint("rebalance", F.col("bucket"))
        if anew is None:
            # The whole base table goes into its buckets from where it is read, without a shuffle.
            rows = old().union(rows)
        path = f"{self.bronze_root}/{run_id}"
        rows.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy("bucket").parquet(path)
        listed = {b: [(x.written_by, x.updates) for x in found] for b, found in (layers or {}).items() if b not in anew}
        for r in self.spark.read.parquet(path).select("bucket").distinct().collect():
            listed.setdefault(r.bucket, []).append((run_id, updates.get(r.bucket, False)))
        entries = [(run_id, b, by, self.buckets, place, updated) for b, found in listed.items() for place, (by, updated) in enumerate(found)]
        self.spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def load(self, source: DataFrame | Callable[[], DataFrame], source_name: str) -> LoadResult:
        """Upsert ``source`` into bronze and append one audit row, success or failed.

        ``source`` may be a function that prepares the rows; its failure is
        audited like any other.

        When nothing would change nothing is written but the audit row. A failure
        is audited with 0 inserted and 0 updated and then re-raised, so a caller
        (such as a stream) never records progress past a failed load.
        """
        self.ensure_tables()
        run_id = str(uuid.uuid4())
        started = dt.datetime.now(dt.timezone.utc)
        clock = time.monotonic()
        rows_in_source = inserted = updated = 0
        try:
            source = source() if callable(source) else source
            rows_in_source = source.count()
            layers = self._layers()
            changes = self._changes(run_id, source, layers)
            moved = changes.groupBy("bucket").agg(F.count_if(F.col("replaces").isNull()).alias("i"), F.coalesce(F.sum("replaces"), F.lit(0)).alias("u")).collect()
            inserted, updated = sum(r.i for r in moved), sum(r.u for r in moved)
            if moved:
                self._write(run_id, changes, {r.bucket: r.u > 0 for r in moved}, layers)
            status = "success"
        except Exception:
            self._write_audit(run_id, started, source_name, rows_in_source, 0, 0, time.monotonic() - clock, "failed")
            raise
        self._write_audit(
            run_id, started, source_name, rows_in_source, inserted, updated, time.monotonic() - clock, status
        )
        log.info("load %s: %d source rows, %d inserted, %d updated", run_id, rows_in_source, inserted, updated)
        present = self._rows(layers, {r.bucket for r in moved}, changes.select("launch_id"))
        return LoadResult(run_id, rows_in_source, inserted, updated, status, changes, present)

    def _write_audit(self, run_id, started, source_name, rows, inserted, updated, seconds, status) -> None:
        row = [(run_id, started, source_name, int(rows), int(inserted), int(updated), round(float(seconds), 2), status)]
        self.append_audit(self.spark.createDataFrame(row, AUDIT_SCHEMA))
