"""Physical plan properties that keep the jobs fast on large inputs."""

from __future__ import annotations

import pytest

from launchmart.operators.launches import cast_silver
from launchmart.plans import configs, gold, launches, load, pages, quality


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    launches.vehicle_reliability,
    launches.silver_launches,
    launches.maturation_curve,
    launches.provider_market_share_yearly,
    pages.page_parse_report,
    pages.schedule_slip,
    pages.provider_mass_share,
    configs.config_dimension,
    configs.launches_with_config_details,
    gold.gold_dim_provider,
    gold.gold_fct_launches,
    quality.bronze_quality_checks,
    load.merge_actions,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_dedupe_limits_groups_before_the_shuffle(spark, sf001):
    plan = plan_of(launches.current_launches(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fixed_lookups_are_broadcast(spark, sf001):
    df = quality.bronze_quality_checks(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)


def test_scans_read_only_needed_columns(spark, sf001):
    df = launches.vehicle_reliability(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<config_id:string,vehicle_class:string>" in text


def test_dimension_attribute_choice_is_an_aggregate_not_a_window(spark, sf001):
    plan = plan_of(gold.gold_dim_provider(spark, sf001))
    assert plan.count("Window [") == 1


def test_upsert_has_no_full_outer_join(spark, sf001):
    from launchmart.operators.upsert import guarded_upsert

    plan = plan_of(guarded_upsert(launches.bronze(spark, sf001), pages.staging_rows(spark, sf001)))
    assert "FullOuter" not in plan
    assert "LeftOuter" in plan and "LeftAnti" in plan


def test_skewed_repeated_target_key_is_split(spark):
    from launchmart.operators.upsert import guarded_upsert

    from .test_rules import bronze_df

    # Made-up rows: one key repeated across most of the target, many single keys.
    hot = [dict(launch_id="hot", last_updated=f"2020-01-{1 + i % 9:02d}", name=f"n{i}") for i in range(4000)]
    cold = [dict(launch_id=f"k{i}", last_updated="2020-01-01", name="c") for i in range(400)]
    target = bronze_df(spark, hot + cold).repartition(16)
    source = bronze_df(spark, [dict(launch_id="hot", last_updated="2020-01-05", name="s")])
    previous = {k: spark.conf.get(k) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        df = guarded_upsert(target, source)
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert len(rows) == 4400
    assert sum(r._action == "update" for r in rows) == sum(r["last_updated"] < "2020-01-05" for r in hot)
    assert "skew=true" in plan


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_hot_vehicle_is_split_in_the_scope_join(spark):
    from launchmart.operators.launches import scope_launches

    from .test_rules import bronze_df

    # Made-up launches: one configuration flies most of them; a few have no configuration.
    rows = [dict(launch_id=f"h{i}", config_id="hot", status_id="3", orbit_name="LEO") for i in range(4000)]
    rows += [dict(launch_id=f"c{i}", config_id=f"c{i % 50}", status_id="4") for i in range(400)]
    rows += [dict(launch_id=f"n{i}", config_id=None, status_id="3") for i in range(40)]
    silver = cast_silver(bronze_df(spark, rows).repartition(16))
    seed = spark.createDataFrame([("hot", "Orbital")] + [(f"c{i}", "suborbital") for i in range(50)], "config_id string, vehicle_class string")
    previous = {k: spark.conf.get(k) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        df = scope_launches(silver, seed.repartition(4))
        got = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert len(got) == 4440
    assert sum(r.in_scope for r in got) == 4000
    assert {r.vehicle_class for r in got if r.config_id is None} == {"unclassified"}
    assert "skew=true" in plan


def test_bodies_are_parsed_once_and_only_for_the_fields_read(spark, sf001):
    full = plan_of(pages.newest_records(spark, sf001))
    # The page once, and each record once from its own text.
    assert full.count("from_json(") == 2
    narrow = plan_of(pages.newest_records(spark, sf001, "pad.location.id"))
    assert narrow.count("from_json(") == 2
    assert "payloads" in full and "payloads" not in narrow and "launcher_stage" not in narrow
