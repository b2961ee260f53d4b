"""Reading landed JSON files: pages, configuration pages and code lookups.

The files are written by the test and their contents are made up.
"""

from __future__ import annotations

import json
import os

from launchmart.operators.flatten import flatten_records
from launchmart.sources import pages as P
from launchmart.sources.raw_files import (
    preview,
    read_landed_json,
    scan_config_pages,
    scan_lookup_pages,
    scan_raw_pages,
    union_pages,
)

from .test_pages_and_load import page, record


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_raw_pages_reads_all_runs_unchanged(spark, tmp_dir):
    body = page([record("A"), record("B")])
    _write(f"{tmp_dir}/20200302", "launches_20200302_page001.json", body)
    _write(f"{tmp_dir}/20200303", "launches_20200303_page001.json", page([record("C")]))
    _write(f"{tmp_dir}/20200303", "launches_20200303_page002.json", '{"count": 3, "results": [')
    _write(f"{tmp_dir}/20200303", "notes.txt", "not a page")
    raw = scan_raw_pages(spark, tmp_dir)
    rows = {r.source_file: r for r in raw.collect()}
    assert set(rows) == {
        "launches_20200302_page001.json",
        "launches_20200303_page001.json",
        "launches_20200303_page002.json",
    }
    assert rows["launches_20200302_page001.json"].body == body
    flat = flatten_records(P.records_of_latest(raw)).collect()
    assert sorted(r.launch_id for r in flat) == ["A", "B", "C"]
    assert {r.ingest_date for r in flat} == {"20200302", "20200303"}
    both = union_pages(raw, raw)
    assert both.count() == 6
    assert preview(raw, 1, "source_file").collect()[0].source_file == "launches_20200302_page001.json"


def test_landed_json_stream(spark, tmp_dir):
    _write(f"{tmp_dir}/land", "launches_20200302_page001.json", page([record("A")]))
    seen = []
    q = (
        read_landed_json(spark, f"{tmp_dir}/land", max_files_per_trigger=1)
        .writeStream.foreachBatch(lambda df, _: seen.extend(r.source_file for r in df.collect()))
        .option("checkpointLocation", f"{tmp_dir}/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert seen == ["launches_20200302_page001.json"]


def test_config_and_lookup_pages(spark, tmp_dir):
    cfg = {
        "count": 2,
        "results": [
            {"id": 10, "name": "Heron 1", "leo_capacity": 500, "maiden_flight": "2020-01-02",
             "families": [{"id": 3, "name": "Heron"}], "manufacturer": {"id": 1, "name": "Example"},
             "total_launch_count": 4},
            {"id": 11, "name": "Heron-1", "leo_capacity": None, "families": []},
        ],
    }
    _write(f"{tmp_dir}/cfg", "configs_detailed_page001.json", json.dumps(cfg, indent=2))
    rows = {r.id: r for r in scan_config_pages(spark, f"{tmp_dir}/cfg").collect()}
    assert rows[10].leo_capacity == 500.0 and rows[10].families[0].name == "Heron"
    assert rows[10].source_file == "configs_detailed_page001.json"
    assert rows[11].leo_capacity is None and rows[11].families == []
    lookup = {"results": [{"id": 3, "name": "Success", "abbrev": "Success", "description": "Done."}]}
    _write(f"{tmp_dir}/st", "statuses_page001.json", json.dumps(lookup))
    st = scan_lookup_pages(spark, f"{tmp_dir}/st").collect()
    assert [(r.id, r.abbrev) for r in st] == [(3, "Success")]


def test_seed_csv_keeps_text_ids_quotes_and_commas(spark, tmp_dir):
    from launchmart.sources.raw_files import register_view
    from launchmart.sources.seed import load_seed

    # Made-up seed rows: a name with a comma, a note with doubled quotes, an
    # id with a leading zero that must stay text, and an empty capacity.
    text = (
        "config_id,config_name,launch_count,leo_capacity,apogee,is_placeholder,vehicle_class,notes\n"
        '010,"Heron 1, Block B",12,450.5,,false,orbital,"called ""the bird"""\n'
        "11,Kite,3,,120,true,suborbital,\n"
    )
    _write(f"{tmp_dir}/seed", "vehicle_classification.csv", text)
    seed = load_seed(spark, f"{tmp_dir}/seed")
    rows = {r.config_id: r for r in seed.collect()}
    assert set(rows) == {"010", "11"}
    assert rows["010"].config_name == "Heron 1, Block B"
    assert rows["010"].notes == 'called "the bird"'
    assert rows["010"].launch_count == 12 and rows["010"].apogee is None
    assert rows["11"].leo_capacity is None and rows["11"].is_placeholder is True and rows["11"].notes is None
    register_view(seed, "seed_rows")
    assert spark.sql("SELECT count(*) AS n FROM seed_rows WHERE vehicle_class = 'orbital'").collect()[0].n == 1
