"""Hand-made cases for the pipeline's rules: outcomes, typing, scope, names,
precision, bounds, survival and the skew-safe sequence operators.

All launch rows here are made up for the tests.
"""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from launchmart.functions.columns import normalized_name, outcome_of, wilson_bounds
from launchmart.operators import kpi
from launchmart.operators.flatten import STAGING_COLUMNS
from launchmart.operators.launches import cast_silver, dedupe_latest, scope_launches
from launchmart.operators.sequence import number_within, running_sum_within


def bronze_row(**values):
    return tuple(values.get(c) for c in STAGING_COLUMNS)


def bronze_df(spark, rows):
    schema = ", ".join(f"{c} string" for c in STAGING_COLUMNS)
    return spark.createDataFrame([bronze_row(**r) for r in rows], schema)


def test_outcome_classes(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 7, 8, 9, 99, None]], "s int")
    got = [r.o for r in df.select(outcome_of("s").alias("o")).collect()]
    assert got.count("success") == 2
    assert got.count("failure") == 1
    assert got.count("partial_failure") == 1
    assert got.count("censored") == 5
    assert got.count("invalid") == 2


def test_silver_casts_keep_rows_and_flag_failures(spark):
    rows = [
        dict(launch_id="a", orbit_id="8", net="2020-03-01T12:00:00Z", ingest_date="20200302"),
        dict(launch_id="b", orbit_id="8.0", net="2020-03-01T12:00:00+00:00", last_updated="2020-03-01T12:00:07.5Z"),
        dict(launch_id="c", orbit_id="8.5", net="2020-03-01", ingest_date="2020030"),
        dict(launch_id="d", orbit_id="x", status_id="7.0"),
        dict(launch_id="e", orbit_id=None, status_id="3"),
    ]
    out = {r.launch_id: r for r in cast_silver(bronze_df(spark, rows)).collect()}
    assert out["a"].orbit_id == 8 and out["a"].failed_casts == []
    assert str(out["a"].ingest_date) == "2020-03-02"
    assert out["b"].orbit_id == 8 and out["b"].net is not None and out["b"].last_updated is not None
    assert out["c"].orbit_id is None and out["c"].failed_casts == ["net", "orbit_id", "ingest_date"]
    assert out["d"].orbit_id is None and out["d"].failed_casts == ["orbit_id"]
    assert out["d"].status_id == 7 and out["d"].outcome == "partial_failure"
    assert out["e"].orbit_id is None and out["e"].failed_casts == []
    assert out["e"].outcome == "success" and out["e"].is_outcome_known


def test_current_row_is_newest_text_version(spark):
    rows = [
        dict(launch_id="a", last_updated="2020-01-01T00:00:00Z", name="old", ingest_date="20200101", source_file="f1"),
        dict(launch_id="a", last_updated="2020-01-02T00:00:00Z", name="new", ingest_date="20200102", source_file="f2"),
        dict(launch_id="a", last_updated=None, name="nullver", ingest_date="20200103", source_file="f3"),
        dict(launch_id="b", last_updated="2020-01-01T00:00:00Z", name="later", ingest_date="20200105", source_file="f1"),
        dict(launch_id="b", last_updated="2020-01-01T00:00:00Z", name="earlier", ingest_date="20200104", source_file="f9"),
        dict(launch_id=None, name="keyless"),
    ]
    out = {r.launch_id: r.name for r in dedupe_latest(bronze_df(spark, rows)).collect()}
    assert out == {"a": "new", "b": "earlier"}


def test_scope_rules(spark):
    silver = cast_silver(
        bronze_df(
            spark,
            [
                dict(launch_id="1", config_id="10", orbit_name=None, status_id="3"),
                dict(launch_id="2", config_id="10", orbit_name="Unknown", status_id="3"),
                dict(launch_id="3", config_id="10", orbit_name=" Suborbital ", status_id="3"),
                dict(launch_id="4", config_id="20", orbit_name="Low Earth Orbit", status_id="3"),
                dict(launch_id="5", config_id="30", orbit_name="Low Earth Orbit", status_id="3"),
                dict(launch_id="6", config_id="40", orbit_name="Low Earth Orbit", status_id="3"),
                dict(launch_id="7", config_id=None, orbit_name="Low Earth Orbit", status_id="3"),
            ],
        )
    )
    seed = spark.createDataFrame(
        [("10", " Orbital"), ("20", "suborbital"), ("40", "orbital"), ("40", "suborbital")],
        "config_id string, vehicle_class string",
    )
    got = {r.launch_id: (r.in_scope, r.scope_reason) for r in scope_launches(silver, seed).collect()}
    assert got["1"] == (True, "orbital")
    assert got["2"] == (True, "orbital")
    assert got["3"] == (False, "suborbital_override")
    assert got["4"] == (False, "suborbital")
    assert got["5"] == (False, "unclassified")
    assert got["6"] == (False, "unclassified")
    assert got["7"] == (False, "unclassified")


def test_normalized_names(spark):
    df = spark.createDataFrame([(1, "Heron 1"), (2, "Heron-1"), (3, "Heron 1+"), (4, " HERON  - 1 "), (5, None)], "id int, name string")
    got = {r.id: r.n for r in df.select("id", normalized_name("name").alias("n")).collect()}
    assert got[1] == got[2] == got[4] == "heron 1"
    assert got[3] == "heron 1+"
    assert got[5] is None
    assert len({got[1], got[2], got[3]}) == 2


def test_precision_filter(spark):
    df = spark.createDataFrame([("Second",), ("Month",), ("Quarter",), ("Year",), (None,)], "net_precision_name string")
    assert kpi.keep_precision(df, "Month", include_coarse=False).count() == 2
    assert kpi.keep_precision(df, "Month", include_coarse=True).count() == 5


def test_wilson_bounds_examples(spark):
    df = spark.createDataFrame([(8, 10), (1, 1), (0, 1), (0, 0)], "s long, n long")
    low, high = wilson_bounds("s", "n")
    got = [(r.lo, r.hi) for r in df.select(low.alias("lo"), high.alias("hi")).collect()]
    expected = [(0.490157, 0.943319), (0.206543, 1.0), (0.0, 0.793457)]
    for (lo, hi), (elo, ehi) in zip(got, expected):
        assert math.isclose(lo, elo, abs_tol=1e-6) and math.isclose(hi, ehi, abs_tol=1e-6)
    assert got[3] == (None, None)


def test_survival_curve_streak_two(spark):
    # Vehicles A-E, flights in order: A fail, ok, ok; B ok, ok; C ok, partial, ok; D fail; E none.
    flights = [
        ("a1", "A", 1, "failure"),
        ("a2", "A", 2, "success"),
        ("a3", "A", 3, "success"),
        ("b1", "B", 1, "success"),
        ("b2", "B", 2, "success"),
        ("c1", "C", 1, "success"),
        ("c2", "C", 2, "partial_failure"),
        ("c3", "C", 3, "success"),
        ("d1", "D", 1, "failure"),
    ]
    df = spark.createDataFrame(flights, "launch_id string, config_id string, flight_number int, outcome string")
    vehicles = spark.createDataFrame([(v,) for v in "ABCDE"], "config_id string")
    curve = kpi.survival_curve(kpi.streak_durations(df, vehicles, "config_id", 2)).orderBy("t").collect()
    assert [r.t for r in curve] == [0, 1, 2, 3]
    assert [r.at_risk for r in curve] == [5, 4, 3, 2]
    assert [r.events for r in curve] == [0, 0, 1, 1]
    assert [r.censored for r in curve] == [1, 1, 0, 1]
    assert [round(r.survival, 6) for r in curve] == [1.0, 1.0, 0.666667, 0.333333]


def test_number_within_matches_plain_window_on_skewed_groups(spark):
    # One hot group holding most rows, many tiny groups, ties on the time column.
    rows = [("hot", i // 3, f"id{i:05d}") for i in range(3000)]
    rows += [(f"g{i % 50}", i, f"x{i:05d}") for i in range(200)]
    rows += [(None, 1, "nokey")]
    df = spark.createDataFrame(rows, "grp string, t long, k string").withColumn("ts", F.timestamp_seconds(F.col("t") * 3600))
    got = number_within(df, "grp", ["ts", "k"], F.to_date("ts"), "seq")
    w = Window.partitionBy("grp").orderBy("ts", "k")
    want = df.where(F.col("grp").isNotNull()).withColumn("seq", F.row_number().over(w))
    a = {(r.grp, r.k): r.seq for r in got.collect()}
    b = {(r.grp, r.k): r.seq for r in want.collect()}
    assert a[(None, "nokey")] is None
    del a[(None, "nokey")]
    assert a == b


def test_running_sum_within_matches_plain_window(spark):
    rows = [("hot", i, i % 3) for i in range(1, 2001)] + [("cold", i, 1) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "grp string, seq int, v long")
    got = {(r.grp, r.seq): r.v_cum for r in running_sum_within(df, "grp", "seq", ["v"], block=64).collect()}
    w = Window.partitionBy("grp").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.grp, r.seq): r.c for r in df.select("grp", "seq", F.sum("v").over(w).alias("c")).collect()}
    assert got == want
