"""The Cox fit, the success forecast and widened bronze; all rows that aren't read from the stored tables are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchmart.operators.cox import fit_cox
from launchmart.operators.flatten import STAGING_COLUMNS
from launchmart.plans.launches import bronze, reliability_survival_curve, scoped
from launchmart.plans.pages import launch_pages
from launchmart.plans.prospects import launch_success_forecast, maturation_speed, maturation_speed_factors, success_forecast
from launchmart.plans.widen import ADDED, publish_widened, widen_bronze_from_archive
from launchmart.sources import pages as P
from launchmart.sources.published import PublishedTable

from .test_pages_and_load import T0, page, pages_df, record
from .test_rules import bronze_df

SUBJECT = "duration int, event boolean, a double, b double"


def efron(rows, beta):
    """The partial log-likelihood, straight from its definition."""
    total = 0.0
    for t in {r[0] for r in rows if r[1]}:
        score = lambda r: math.exp(r[2] * beta[0] + r[3] * beta[1])
        tied = [r for r in rows if r[0] == t and r[1]]
        risk = sum(score(r) for r in rows if r[0] >= t)
        for i, r in enumerate(tied):
            total += math.log(score(r)) - math.log(risk - i / len(tied) * sum(map(score, tied)))
    return total


def test_cox_fit_is_the_maximum(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(80):
        a, b = rng.gauss(0, 1), rng.choice([0.0, 1.0, 2.0])
        rows.append((1 + min(9, int(rng.expovariate(0.3 * math.exp(0.5 * a - 0.4 * b)))), rng.random() < 0.8, a, b))
    fit = fit_cox(spark.createDataFrame(rows, SUBJECT), ["a", "b"])
    assert (fit.subjects, fit.events) == (80, sum(r[1] for r in rows))
    at, h = np.array(fit.coefficients), 1e-4
    step = np.eye(2) * h
    slope = [(efron(rows, at + s) - efron(rows, at - s)) / (2 * h) for s in step]
    curve = [[(efron(rows, at + s + u) - efron(rows, at + s - u) - efron(rows, at - s + u) + efron(rows, at - s - u)) / (4 * h * h) for s in step] for u in step]
    assert np.allclose(slope, 0, atol=1e-5)
    assert np.allclose(fit.errors, np.sqrt(np.diag(np.linalg.inv(-np.array(curve)))), rtol=1e-3)
    far = fit_cox(spark.createDataFrame([(d, e, 2000 + 7 * a, b) for d, e, a, b in rows], SUBJECT), ["a", "b"])
    assert np.allclose(far.coefficients, at / [7, 1], rtol=1e-7)


@pytest.mark.parametrize("rows", [
    [(i, True, float(i), float(i % 3)) for i in range(1, 12)],
    [(i % 4 + 1, True, float(i * i % 7), 2.0 * (i * i % 7) + 1) for i in range(12)],
    [(i % 4 + 1, True, 3.0, float(i * i % 7)) for i in range(12)],
    [(i % 4 + 1, False, float(i), float(i * i % 7)) for i in range(12)],
    [],
], ids=["ordered by a factor", "same factor twice", "constant factor", "no events", "no subjects"])
def test_cox_without_a_unique_solution(spark, rows):
    fit = fit_cox(spark.createDataFrame(rows, SUBJECT), ["a", "b"])
    assert (fit.subjects, fit.events, fit.coefficients, fit.errors) == (len(rows), sum(r[1] for r in rows), None, None)


def test_speed_factors_see_the_vehicles_of_the_survival_curve(spark, sf001):
    found = maturation_speed_factors(spark, sf001).collect()
    assert [r.factor for r in found] == ["debut_year", "provider_experience"]
    curve = reliability_survival_curve(spark, sf001).collect()
    flown = curve[0].at_risk - curve[0].censored
    assert all(0.9 * flown <= r.vehicles <= flown and r.events <= sum(c.events for c in curve) for r in found)
    assert all(r.hazard_ratio == pytest.approx(math.exp(r.coefficient)) and r.std_error > 0 for r in found)
    assert [r.coefficient for r in maturation_speed(scoped(spark, sf001).limit(0)).collect()] == [None, None]


def test_forecast_beats_the_base_rate(spark, sf001):
    launches = scoped(spark, sf001).where("in_scope and config_id is not null").collect()
    flights = {r.launch_id: r for r in launches if r.is_outcome_known and r.net}
    old = [r.outcome == "success" for r in flights.values() if r.net.year < 2020]
    found = launch_success_forecast(spark, sf001).collect()
    held = {r.launch_id: r.success_probability for r in found if r.role == "held_out"}
    assert set(held) == {i for i, r in flights.items() if r.net.year >= 2020}
    assert {r.launch_id for r in found if r.role == "pending"} == {r.launch_id for r in launches if r.outcome == "censored"}
    assert all(0 < r.success_probability < 1 for r in found)
    loss = lambda p, won: -math.log(p if won else 1 - p)
    base = sum(old) / len(old)
    assert sum(loss(p, flights[i].outcome == "success") for i, p in held.items()) < sum(loss(base, flights[i].outcome == "success") for i in held)


def test_forecast_uses_nothing_later(spark, sf001):
    """Turning the outcomes of the latest flights around changes no earlier forecast."""
    launches = scoped(spark, sf001)
    turned = launches.withColumn("outcome", F.when((F.col("net") >= "2024-01-01") & F.col("is_outcome_known"), F.when(F.col("outcome") == "success", "failure").otherwise("success")).otherwise(F.col("outcome")))
    cut = launches.where("net >= '2020-01-01' and net <= '2024-01-01'").select("launch_id")
    one, two = (success_forecast(df).where("role = 'held_out'").join(cut, "launch_id").collect() for df in (launches, turned))
    assert len(one) > 20 and {r.launch_id: round(r.success_probability, 9) for r in one} == {r.launch_id: round(r.success_probability, 9) for r in two}


def test_forecast_without_flights_to_learn_from(spark, sf001):
    found = success_forecast(scoped(spark, sf001).where("outcome = 'censored' or net >= '2020-01-01' and outcome = 'success'")).collect()
    assert {r.role for r in found} == {"held_out", "pending"} and all(0 < r.success_probability < 1 for r in found)


def test_widened_bronze(spark, tmp_dir, odd):
    pad = lambda i, place, body=None: {"id": i, "name": "p", "location": {"id": place, "name": f"at {place}", "celestial_body": body and {"id": 1, "name": body}}}
    maker = lambda i, kind: {"id": i, "name": "m", "type": kind}
    rows = [
        ("launches_20200302_page001.json", T0, page([record("a", "2020", pad=pad(1, 5, "Moon"), launch_service_provider=maker(1, "Old")), record("b", "2021", pad=pad(1, 6), launch_service_provider=maker(1, None))])),
        ("launches_20200302_page002.json", T0, page([record("c", "2021", pad=pad("1", 7), launch_service_provider=maker(2, "New")), record("d", None, pad=pad(2, 9, "Earth"))])),
    ]
    stored = bronze_df(spark, [dict(launch_id="x", pad_id="1.0", provider_id="1"), dict(launch_id=None, pad_id="2", provider_id="2"), dict(launch_id="x", pad_id="3", provider_id="x")])
    table = PublishedTable(spark, f"{tmp_dir}/widened")
    assert publish_widened(stored, pages_df(spark, rows), table)
    found = {(r.launch_id, r.pad_id): tuple(r[c] for c in ADDED) for r in table.current().collect()}
    assert found == {("x", "1.0"): ("6", "at 6", "Moon", "Old"), (None, "2"): ("9", "at 9", "Earth", "New"), ("x", "3"): (None,) * 4}
    before = table.newest()
    assert not publish_widened(stored.orderBy("pad_id"), pages_df(spark, rows), table) and table.newest() == before

    wide = widen_bronze_from_archive(spark, odd)
    assert wide.columns == [*STAGING_COLUMNS, *ADDED]
    assert wide.select(*STAGING_COLUMNS).exceptAll(bronze(spark, odd)).isEmpty() and wide.count() == bronze(spark, odd).count()
    newest = {}
    for r in P.records_of_latest(launch_pages(spark, odd)).collect():
        for name, (key, path) in ADDED.items():
            value = r.rec
            for part in path.split("."):
                value = value and value[part]
            unit = r.rec.pad if key == "pad_id" else r.rec.launch_service_provider
            if value is not None and unit and unit.id:
                order = (r.rec.last_updated is not None, r.rec.last_updated or "")
                seen = newest.get((name, unit.id))
                if not seen or order > seen[0] or order == seen[0] and (r.source_file, r.pos) < seen[1]:
                    newest[name, unit.id] = (order, (r.source_file, r.pos), value)
    for r in wide.collect():
        assert [r[name] for name in ADDED] == [newest.get((name, r[key]), (None,) * 3)[2] for name, (key, _) in ADDED.items()]
