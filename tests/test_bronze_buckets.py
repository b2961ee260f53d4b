"""Bronze in buckets: what a load rewrites, and what readers see when one fails."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from launchmart.operators.flatten import STAGING_COLUMNS
from launchmart.session import checkpoint_root
from launchmart.sources import bronze_store
from launchmart.sources.bronze_store import BronzeStore

from .test_rules import bronze_df


def rows(spark, ids, version, name="made up"):
    return bronze_df(spark, [dict(launch_id=i, last_updated=version, name=name) for i in ids])


@pytest.mark.parametrize("with_base", [False, True])
def test_a_load_rewrites_only_the_buckets_it_changes(spark, tmp_dir, with_base):
    ids = [f"launch-{i}" for i in range(60)]
    first = rows(spark, ids, "2020").union(bronze_df(spark, [dict(name="keyless")] * 3))
    store = BronzeStore(spark, f"{tmp_dir}/store", base=first if with_base else None, buckets=8)
    assert store.current().count() == (63 if with_base else 0)
    result = store.load(rows(spark, ids + ["new"], "2020"), "all")
    assert (result.rows_inserted, result.rows_updated) == ((1, 0) if with_base else (61, 0))
    before = store.manifest()
    assert len(before) == 8 and set(before.values()) == {result.run_id}

    one = store.load(rows(spark, ["launch-7"], "2021", "changed"), "one")
    after = store.manifest()
    assert sum(after[b] != before[b] for b in before) == 1 and list(after.values()).count(one.run_id) == 1
    assert {r.launch_id for r in store.current().where("name = 'changed'").collect()} == {"launch-7"}
    assert store.current().count() == (64 if with_base else 61)

    again = BronzeStore(spark, f"{tmp_dir}/store", buckets=3)
    assert again.load(rows(spark, ["launch-7"], "2021", "again"), "one").rows_updated == 0
    assert again.manifest() == after and again.buckets == 8


def test_readers_stay_on_the_old_files_when_a_load_fails(spark, tmp_dir, monkeypatch):
    store = BronzeStore(spark, f"{tmp_dir}/store", buckets=4)
    store.load(rows(spark, "abcdef", "2020"), "first")
    before, files = sorted(store.current().collect()), store.manifest()
    with pytest.raises(Exception):
        store.load(rows(spark, "ab", "2021").withColumn("name", F.raise_error(F.lit("broken on purpose"))), "second")
    # The new files and their manifest are there, but the load ends before its audit row.
    monkeypatch.setattr(store, "_write_audit", lambda *a: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        store.load(rows(spark, "ab", "2021"), "third")
    assert store.manifest() == files and sorted(store.current().collect()) == before


def test_a_load_writes_only_the_launches_it_changes(spark, tmp_dir, monkeypatch):
    """Also when a bucket has so many layers that it is written anew."""
    monkeypatch.setattr(bronze_store, "LAYERS", 3)
    copies = [dict(launch_id="a", last_updated=v, name="old") for v in ("2001", "2009", None)]
    base = bronze_df(spark, [*copies, *[dict(launch_id=f"launch-{i}", last_updated="2000") for i in range(50)]])
    store = BronzeStore(spark, f"{tmp_dir}/store", base=base, buckets=1)
    written = lambda result: spark.read.parquet(f"{store.bronze_root}/{result.run_id}").count()
    first = store.load(rows(spark, ["new"], None), "first")
    loads = [store.load(rows(spark, ["a", "new"], version, version), version) for version in ("2002", "2003", "2010", "2011")]
    assert [written(r) for r in (first, *loads)] == [54, 2, 2, 56, 2]
    assert [(r.rows_inserted, r.rows_updated) for r in loads] == [(0, 2), (0, 2), (0, 3), (0, 3)]
    found = sorted((r.launch_id, r.last_updated, r.name) for r in store.current().where("last_updated is distinct from '2000'").fillna("").collect())
    assert found == [("a", "", "old"), ("a", "2011", "2011"), ("a", "2011", "2011"), ("new", "2011", "2011")] and store.current().count() == 54


def test_a_load_keeps_little_beside_bronze(spark, tmp_dir):
    """What a load leaves on disk, its intermediate results included, is a small multiple of the launches; they are made up."""
    made_up = {"launch_id": F.sha2(F.col("id").cast("string"), 224), "last_updated": F.lit("2020")}
    launches = spark.range(30_000).select(*[made_up.get(c, F.lit(f"the same long {c} " * 3)).alias(c) for c in STAGING_COLUMNS])
    on_disk = lambda *roots: sum(f.stat().st_size for root in roots for f in Path(root).rglob("*") if f.is_file())
    kept = checkpoint_root(spark).removeprefix("file:")
    before = on_disk(kept)
    store = BronzeStore(spark, f"{tmp_dir}/store", buckets=2)
    assert store.load(launches, "all").rows_inserted == 30_000
    assert on_disk(kept, store.root) - before < 4 * on_disk(store.bronze_root)
