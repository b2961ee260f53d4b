"""The build from files alone, and standings kept up to date from changed launches."""

from __future__ import annotations

import json
import logging
import os

import pytest
from pyspark.sql import functions as F

from launchmart.plans.build import build_from_files
from launchmart.plans.launches import bronze, vehicle_reliability
from launchmart.plans.load import load_bronze
from launchmart.plans.standings import outcome_counts, publish_standings, read_standings, refresh_standings, refresh_vehicle_standings
from launchmart.sources.bronze_store import BronzeStore
from launchmart.sources.published import PublishedTable
from launchmart.sources.tables import VEHICLE_SEED, read_table

from .test_pages_and_load import page, record
from .test_rules import bronze_df


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write(text)


def test_build_from_files(spark, tmp_dir, caplog):
    """Pages, seed and configurations are made up; two files are cut off on purpose."""
    pages, seed, configs, store = (f"{tmp_dir}/{x}" for x in ("pages", "seed", "configs", "store"))
    vehicle = lambda i: {"id": 1, "configuration": {"id": i, "name": "as launched"}}
    write(pages, "launches_20200302_page001.json", page([record("a", rocket=vehicle(10)), record("b", rocket=vehicle(10), status={"id": 4}), record("c", rocket=vehicle(11))]))
    write(pages, "launches_20200302_page002.json", page([record("d", rocket=vehicle(12)), record("e", rocket=None)], count=9)[:-40])
    write(pages, "launches_20200302_page003.json", page([record("f", rocket=vehicle(12)), record("g", rocket=None)]))
    write(seed, "classes.csv", 'config_id,config_name,launch_count,leo_capacity,apogee,is_placeholder,vehicle_class,notes\n10,"Heron ""1"", é",2,,,false," Orbital ","a\nb, c"\n11,K,1,,,false,suborbital,\n')
    listed = lambda *found: json.dumps({"results": [{"id": i, "name": n, "leo_capacity": c} for i, n, c in found]})
    write(configs, "configs_page001.json", listed((10, "old", 9.0), (12, " Kite, “2” ", None)))
    write(configs, "configs_page002.json", listed((10, "Heron b", 1.5), (10, "Heron a", 1.0)))
    write(configs, "configs_page003.json", listed((11, "lost", 1.0))[:-3])
    with caplog.at_level(logging.WARNING):
        found = {r.config_id: tuple(r)[1:] for r in build_from_files(spark, pages, seed, configs, store).collect()}
    assert found == {
        "10": ("Heron a", "orbital", 1.5, 2, 1, 1, 0, 0, 0.5),
        "11": (None, "suborbital", None, 1, 0, 0, 0, 0, None),
        "12": (" Kite, “2” ", "unclassified", None, 1, 0, 0, 0, 0, None),
    }
    assert "launches_20200302_page002.json" in caplog.text and "configs_page003.json" in caplog.text
    facts = PublishedTable(spark, f"{store}/fct_launches")
    assert facts.current().count() == 5 and facts.newest().version == 1
    build_from_files(spark, pages, seed, configs, store)
    audit = BronzeStore(spark, store).audit().orderBy("run_timestamp").collect()
    assert [(r.rows_in_source, r.rows_inserted, r.rows_updated, r.status) for r in audit] == [(5, 5, 0, "success"), (5, 0, 0, "success")]
    assert facts.newest().version == 1


def test_standings_follow_each_load(spark, tmp_dir):
    """Made-up launches move between vehicles, scopes and outcomes; the kept table must equal a fresh count each time."""
    seed = spark.createDataFrame([("1", "orbital"), ("2", "orbital"), ("3", "suborbital")], "config_id string, vehicle_class string")
    launch = lambda i, version, config, status, orbit=None: dict(launch_id=i, last_updated=version, config_id=config, status_id=status, orbit_name=orbit)
    store = BronzeStore(spark, f"{tmp_dir}/store", base=bronze_df(spark, [launch("a", "1", "1", "3"), launch("b", "1", "1", "4"), launch("b", "0", "2", "3"), launch("c", "1", "2", "99"), launch("x", "1", "3", "3")]), buckets=4)
    table = PublishedTable(spark, f"{tmp_dir}/standings")
    loads = [
        [launch("a", "2", "2", "7"), launch("n", "1", "1", "1"), launch("x", "2", "1", "3")],
        [launch("c", "2", "3", "3"), launch("b", "2", "1", "4", "Suborbital")],
        [launch("a", "2", "1", "3"), launch("b", "1", "1", "3")],
    ]
    reports = []
    for rows in loads:
        report = refresh_standings(store, bronze_df(spark, rows), "made up", seed, table)
        reports.append({r.config_id: (r.old_successes, r.new_successes, r.old_failures, r.new_failures, r.old_partial_failures, r.new_partial_failures, r.old_censored, r.new_censored, r.old_success_rate, r.new_success_rate) for r in report.collect()})
        assert sorted(table.current().collect()) == sorted(outcome_counts(store.current(), seed).collect())
    assert reports[0] == {"1": (1, 1, 1, 1, 0, 0, 0, 1, 0.5, 0.5), "2": (0, 0, 0, 0, 0, 1, 0, 0, None, 0.0)}
    assert reports[1] == {"1": (1, 1, 1, 0, 0, 0, 1, 1, 0.5, 1.0)} and reports[2] == {}
    before = table.newest()
    with pytest.raises(Exception):
        refresh_standings(store, bronze_df(spark, loads[0]).withColumn("name", F.raise_error(F.lit("broken on purpose"))), "made up", seed, table)
    assert table.newest() == before


def test_published_standings_equal_the_reliability_job(spark, sf001, tmp_dir):
    table = PublishedTable(spark, f"{tmp_dir}/standings")
    publish_standings(bronze(spark, sf001), read_table(spark, sf001, VEHICLE_SEED), table)
    assert sorted(read_standings(table).collect(), key=str) == sorted(vehicle_reliability(spark, sf001).collect(), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_reports_what_the_stored_load_changes(spark, request, folder):
    root = request.getfixturevalue(folder)
    counts = ["successes", "failures", "partial_failures", "censored"]
    rows = lambda df: {r.config_id: tuple(r[c] for c in counts) for r in df.collect()}
    old = rows(vehicle_reliability(spark, root))
    new = rows(outcome_counts(load_bronze(spark, root), read_table(spark, root, VEHICLE_SEED)))
    none = (0, 0, 0, 0)
    wanted = {c: (old.get(c, none), new.get(c, none)) for c in old.keys() | new.keys() if old.get(c, none) != new.get(c, none)}
    found = refresh_vehicle_standings(spark, root).collect()
    assert wanted and {r.config_id: tuple(tuple(r[f"{age}_{c}"] for c in counts) for age in ("old", "new")) for r in found} == wanted
