"""Page parsing, flatten, archive, worksheet CSV, the guarded upsert, the
audited load and the resumable stream, on small made-up inputs.

Every page body and launch record here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from launchmart.operators.flatten import STAGING_COLUMNS, flatten_records
from launchmart.operators.upsert import guarded_upsert, merge_actions
from launchmart.sources import pages as P
from launchmart.sources.archive import ArchivedDateError, archive_pages, read_archive
from launchmart.sources.bronze_store import BronzeStore
from launchmart.sources.seed import export_worksheet, read_worksheet
from launchmart.streaming.arrivals import track_arrivals
from launchmart.streaming.ingest import incremental_ingest, ingest_batch

from .test_rules import bronze_df


def record(rid, last_updated="2020-03-02T00:00:00Z", **extra):
    rec = {
        "id": rid,
        "name": "Heron 1 | Demo",
        "slug": "heron-1-demo",
        "net": "2020-03-01T12:00:00Z",
        "net_precision": {"id": 0, "name": "Second"},
        "last_updated": last_updated,
        "status": {"id": 3, "name": "Launch Successful"},
        "launch_service_provider": {"id": 1, "name": "Example Space"},
        "rocket": {"id": 900, "configuration": {"id": 10, "name": "Heron 1"}},
        "mission": {"id": 7, "name": "Demo", "orbit": {"id": 8, "name": "Low Earth Orbit"}},
        "pad": {"id": 2, "name": "Pad A"},
    }
    rec.update(extra)
    return rec


def page(records, count=None, nxt=None):
    return json.dumps({"count": count if count is not None else len(records), "next": nxt, "results": records})


T0 = dt.datetime(2020, 3, 2, 1, 0, 0)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, P.PAGES_TABLE_SCHEMA)


def test_flatten_edge_cases(spark):
    body = page(
        [
            record("L1"),
            record("L2", mission=None),
            record("L3", mission={}),
            record("L4", status={"id": "7", "name": "Partial"}),
        ]
    )
    odd = {k: v for k, v in record("L5").items() if k != "mission"}
    rows = [
        ("launches_20200302_page001.json", T0, body),
        ("launches_20200302_page002.json", T0, page([odd])),
        ("launches_20200302_page003.json", T0, page([])),
        ("launches_20200302_page004.json", T0, body[:60]),
    ]
    recs = P.records_of_latest(pages_df(spark, rows))
    flat = {r.launch_id: r for r in flatten_records(recs).collect()}
    assert set(flat) == {"L1", "L2", "L3", "L4", "L5"}
    assert flat["L1"].config_id == "10" and flat["L1"].status_id == "3" and flat["L1"].ingest_date == "20200302"
    assert flat["L4"].status_id == "7"
    for rid in ("L2", "L3", "L5"):
        r = flat[rid]
        assert (r.mission_id, r.mission_name, r.orbit_id, r.orbit_name) == (None, None, None, None)
    parsed = {r.source_file: r for r in P.parse_pages(pages_df(spark, rows)).collect()}
    assert parsed["launches_20200302_page003.json"].is_valid
    assert not parsed["launches_20200302_page004.json"].is_valid
    assert list(flatten_records(recs).columns) == STAGING_COLUMNS


def test_latest_landing_wins(spark):
    name = "launches_20200302_page001.json"
    rows = [(name, T0, page([record("A")])), (name, T0 + dt.timedelta(days=3), page([record("B")]))]
    recs = P.records_of_latest(pages_df(spark, rows)).select("rec.id").collect()
    assert [r.id for r in recs] == ["B"]


def test_archive_refuses_archived_date(spark, tmp_dir):
    rows = [
        ("launches_20200302_page001.json", T0, page([record("A")])),
        ("launches_20200302_page002.json", T0, "{truncated"),
        ("launches_20200303_page001.json", T0, page([record("B")])),
    ]
    root = f"{tmp_dir}/archive"
    archive_pages(pages_df(spark, rows), root)
    back = {r.source_file: r for r in read_archive(spark, root).collect()}
    assert back["launches_20200302_page002.json"].body == "{truncated"
    assert back["launches_20200303_page001.json"].ingest_date == "20200303"
    assert back["launches_20200302_page001.json"].page_number == 1
    again = [("launches_20200303_page009.json", T0, page([record("C")]))]
    with pytest.raises(ArchivedDateError):
        archive_pages(pages_df(spark, again), root)
    assert read_archive(spark, root).count() == 3


def test_worksheet_csv_round_trip(spark, tmp_dir):
    schema = "config_id string, config_name string, launch_count long, leo_capacity double, notes string"
    rows = [("1", 'Heron "Big", Mk 2', 5, None, ""), ("2", "It's a test", 1, 2.5, "a, b")]
    df = spark.createDataFrame(rows, schema)
    export_worksheet(df, f"{tmp_dir}/ws")
    back = read_worksheet(spark, f"{tmp_dir}/ws", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_guarded_upsert_rules(spark):
    target = bronze_df(
        spark,
        [
            dict(launch_id="new_ver", last_updated="2020-01-01T00:00:00Z", orbit_name="LEO", name="t"),
            dict(launch_id="same", last_updated="2020-01-01T00:00:00Z", name="t"),
            dict(launch_id="older", last_updated="2020-01-05T00:00:00Z", name="t"),
            dict(launch_id="nullver", last_updated=None, name="t"),
            dict(launch_id="twice", last_updated="2020-01-01T00:00:00Z", name="t1"),
            dict(launch_id="twice", last_updated="2020-01-09T00:00:00Z", name="t2"),
            dict(launch_id=None, name="keyless"),
            dict(launch_id="untouched", last_updated="2020-01-01T00:00:00Z", name="t"),
        ],
    )
    source = bronze_df(
        spark,
        [
            dict(launch_id="new_ver", last_updated="2020-01-02T00:00:00Z", orbit_name=None, name="s"),
            dict(launch_id="same", last_updated="2020-01-01T00:00:00Z", name="s"),
            dict(launch_id="older", last_updated="2020-01-04T00:00:00Z", name="s"),
            dict(launch_id="nullver", last_updated="2020-01-04T00:00:00Z", name="s"),
            dict(launch_id="twice", last_updated="2020-01-05T00:00:00Z", name="s"),
            dict(launch_id="fresh", last_updated=None, name="s"),
            dict(launch_id=None, name="quarantined"),
        ],
    )
    merged = guarded_upsert(target, source)
    rows = merged.collect()
    by = {}
    for r in rows:
        by.setdefault(r.launch_id, []).append(r)
    assert by["new_ver"][0].name == "s" and by["new_ver"][0].orbit_name is None
    assert by["same"][0].name == "t" and by["older"][0].name == "t" and by["nullver"][0].name == "t"
    assert sorted(r.name for r in by["twice"]) == ["s", "t2"]
    assert by["fresh"][0]._action == "insert"
    assert [r.name for r in by[None]] == ["keyless"]
    assert len(rows) == 9
    actions = [r._action for r in rows]
    assert actions.count("insert") == 1 and actions.count("update") == 2
    again = guarded_upsert(merged.drop("_action"), source)
    assert again.where(F.col("_action").isin("insert", "update")).count() == 0
    why = {r.launch_id: (r.action, r.reason) for r in merge_actions(target, source).collect()}
    assert why["new_ver"] == ("update", "newer")
    assert why["same"] == ("none", "equal")
    assert why["older"] == ("none", "older")
    assert why["nullver"] == ("none", "null_version")
    assert why["twice"] == ("update", "newer")
    assert why["fresh"] == ("insert", "new")
    assert None not in why


def test_audited_load_success_repeat_and_failure(spark, tmp_dir):
    base = bronze_df(spark, [dict(launch_id="a", last_updated="2020-01-01T00:00:00Z", name="t", source_file="f", ingest_date="20200101")])
    store = BronzeStore(spark, f"{tmp_dir}/store", base=base)
    src = bronze_df(
        spark,
        [
            dict(launch_id="a", last_updated="2020-01-02T00:00:00Z", name="s", source_file="g", ingest_date="20200102"),
            dict(launch_id="b", last_updated="2020-01-02T00:00:00Z", name="s", source_file="g", ingest_date="20200102"),
            dict(launch_id=None, name="q", source_file="g", ingest_date="20200102"),
        ],
    )
    first = store.load(src, "staging.parquet")
    assert (first.rows_in_source, first.rows_inserted, first.rows_updated) == (3, 1, 1)
    second = store.load(src, "staging.parquet")
    assert (second.rows_inserted, second.rows_updated) == (0, 0)
    before = sorted(store.current().collect())
    broken = src.withColumn("name", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        store.load(broken, "staging.parquet")
    assert sorted(store.current().collect()) == before
    audit = store.audit().orderBy("run_timestamp").collect()
    assert [r.status for r in audit] == ["success", "success", "failed"]
    assert (audit[2].rows_inserted, audit[2].rows_updated) == (0, 0)


def test_a_row_inserted_without_a_version_gives_way_to_the_first_that_has_one(spark, tmp_dir):
    base = bronze_df(spark, [dict(launch_id="old", name="stored")])
    store = BronzeStore(spark, f"{tmp_dir}/unversioned-store", base=base)
    rows = lambda version, name: bronze_df(spark, [dict(launch_id=i, last_updated=version, name=name) for i in ("old", "new")])
    moved = [store.load(rows(*r), "staging.parquet") for r in ((None, "first"), (None, "second"), ("2020", "third"), (None, "fourth"), ("2019", "fifth"))]
    assert [(r.rows_inserted, r.rows_updated) for r in moved] == [(1, 0), (0, 0), (0, 1), (0, 0), (0, 0)]
    assert {(r.launch_id, r.last_updated, r.name) for r in store.current().collect()} == {("old", None, "stored"), ("new", "2020", "third")}


def _land(spark, landing, rows):
    pages_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def _version(row):
    return (row.launch_id, row.last_updated)


def test_stream_resumes_and_equals_one_load(spark, tmp_dir):
    base = bronze_df(spark, [dict(launch_id="a", last_updated="2020-01-01T00:00:00Z", name="t", source_file="f", ingest_date="20200101")])
    first = [("launches_20200302_page001.json", T0, page([record("a", "2020-01-03T00:00:00Z"), record("b")]))]
    second = [
        ("launches_20200302_page002.json", T0 + dt.timedelta(hours=1), page([record("c"), record("a", "2020-01-02T00:00:00Z")])),
        ("launches_20200302_page003.json", T0 + dt.timedelta(hours=2), "{not json"),
    ]
    landing = f"{tmp_dir}/landing"
    store = BronzeStore(spark, f"{tmp_dir}/stream-store", base=base)
    ck = f"{tmp_dir}/ck"
    _land(spark, landing, first)
    incremental_ingest(spark, landing, store, ck, max_files_per_trigger=1)
    _land(spark, landing, second)
    streamed = incremental_ingest(spark, landing, store, ck, max_files_per_trigger=1)
    audit = store.audit().collect()
    assert len(audit) == 2

    one = BronzeStore(spark, f"{tmp_dir}/batch-store", base=base)
    all_rows = pages_df(spark, first + second)
    ingest_batch(one, all_rows, 0)
    assert sorted(map(_version, streamed.collect())) == sorted(map(_version, one.current().collect()))
    assert {r.launch_id: r.last_updated for r in streamed.collect()}["a"] == "2020-01-03T00:00:00Z"

    ingest_batch(store, pages_df(spark, second), 1)
    replay = store.audit().orderBy("run_timestamp").collect()[-1]
    assert (replay.rows_inserted, replay.rows_updated) == (0, 0)


def test_arrival_totals_survive_restart(spark, tmp_dir):
    landing, snaps, ck = f"{tmp_dir}/landing", f"{tmp_dir}/snaps", f"{tmp_dir}/ck"
    name = "launches_20200302_page001.json"
    _land(spark, landing, [(name, T0, "{}"), ("launches_20200302_page002.json", T0, "{}")])
    track_arrivals(spark, landing, snaps, ck)
    _land(spark, landing, [(name, T0 + dt.timedelta(days=5), "{}")])
    out = track_arrivals(spark, landing, snaps, ck).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.ingest_date, r.landings, r.files, r.relanded, r.late) == ("20200302", 3, 2, 1, 1)
    assert r.first_landed_at == T0 and r.last_landed_at == T0 + dt.timedelta(days=5)
