"""Properties that must hold for any input, checked on generated rows.

The rows are made up by Hypothesis: small pools of ids, versions and
outcomes so that collisions, ties, nulls and repeated keys come up often.
Each example runs real Spark jobs, so the example counts are kept small.
"""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from launchmart.operators import kpi
from launchmart.operators.sequence import number_within
from launchmart.operators.upsert import guarded_upsert

from .test_rules import bronze_df

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])

IDS = st.sampled_from(["a", "b", "c", "d", None])
VERSIONS = st.sampled_from(["2020-01-01", "2020-01-02", "2020-01-03", None])
NAMES = st.sampled_from(["x", "y", None])
ROWS = st.lists(st.fixed_dictionaries({"launch_id": IDS, "last_updated": VERSIONS, "name": NAMES}), max_size=8)


def _bag(df):
    return Counter(tuple(r) for r in df.drop("_action").collect())


@SETTINGS
@given(target=ROWS, source=ROWS)
def test_upsert_is_idempotent(spark, target, source):
    once = guarded_upsert(bronze_df(spark, target), bronze_df(spark, source)).drop("_action")
    once_rows = _bag(once)
    twice = guarded_upsert(bronze_df(spark, [r.asDict() for r in once.collect()]), bronze_df(spark, source))
    assert _bag(twice) == once_rows
    assert twice.where(F.col("_action").isin("insert", "update")).count() == 0


@st.composite
def two_batches(draw):
    # Each id appears at most once per batch and every version is distinct and
    # non-null, the case where the order of two loads must not matter.
    ids = draw(st.lists(st.sampled_from("abcdef"), unique=True, max_size=6))
    versions = iter(draw(st.permutations(list(range(3 * len(ids) + 1)))))

    def batch():
        chosen = [i for i in ids if draw(st.booleans())]
        return [dict(launch_id=i, last_updated=f"v{next(versions):03d}", name=draw(NAMES)) for i in chosen]

    return batch(), batch(), batch()


@SETTINGS
@given(batches=two_batches())
def test_load_order_does_not_matter_for_distinct_versions(spark, batches):
    target, a, b = batches

    def load(*sources):
        cur = bronze_df(spark, target)
        for s in sources:
            cur = guarded_upsert(cur, bronze_df(spark, s)).drop("_action")
            cur = bronze_df(spark, [r.asDict() for r in cur.collect()])
        return _bag(cur)

    assert load(a, b) == load(b, a)


OUTCOMES = st.sampled_from(["success", "failure", "partial_failure", "censored", "invalid"])
SCOPED_ROWS = st.lists(
    st.tuples(st.sampled_from(["1", "2", "3", None]), OUTCOMES, st.booleans()), min_size=1, max_size=30
)


@SETTINGS
@given(rows=SCOPED_ROWS)
def test_outcome_counts_add_up_and_bounds_hold(spark, rows):
    df = spark.createDataFrame(rows, "config_id string, outcome string, in_scope boolean")
    got = {r.config_id: r for r in kpi.reliability(df, "config_id").collect()}
    want = Counter((c, o) for c, o, s in rows if s and c is not None)
    assert set(got) == {c for c, _ in want}
    for c, r in got.items():
        assert r.successes == want[(c, "success")]
        assert r.failures == want[(c, "failure")]
        assert r.partial_failures == want[(c, "partial_failure")]
        assert r.censored == want[(c, "censored")]
        assert r.n == r.successes + r.failures + r.partial_failures
        if r.n == 0:
            assert r.success_rate is None and r.wilson_low is None
        else:
            assert math.isclose(r.success_rate + r.failure_rate + r.partial_rate, 1.0)
            assert r.wilson_low - 1e-12 <= r.success_rate <= r.wilson_high + 1e-12
            assert 0.0 <= r.wilson_low and r.wilson_high <= 1.0 + 1e-12


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([2019, 2020, 2021]), st.sampled_from("pqrs")), min_size=1, max_size=40))
def test_shares_sum_to_one_and_ranks_are_dense(spark, rows):
    df = spark.createDataFrame(rows, "year int, provider string")
    out = kpi.market_share(df, "year", "provider").collect()
    for year in {y for y, _ in rows}:
        mine = [r for r in out if r.year == year]
        assert math.isclose(sum(r.share for r in mine), 1.0)
        counts = sorted({r.launches for r in mine}, reverse=True)
        for r in mine:
            assert r.rank == counts.index(r.launches) + 1


def _km(durations):
    top = max((d for d, _ in durations), default=0)
    s, out = 1.0, []
    for t in range(top + 1):
        at_risk = sum(1 for d, _ in durations if d >= t)
        events = sum(1 for d, e in durations if d == t and e)
        if at_risk:
            s *= 1 - events / at_risk
        out.append((t, at_risk, events, s))
    return out


VEHICLE_FLIGHTS = st.dictionaries(
    st.sampled_from("ABCDEFG"),
    st.lists(st.sampled_from(["success", "failure", "partial_failure"]), max_size=8),
    min_size=1,
)


@SETTINGS
@given(vehicles=VEHICLE_FLIGHTS, streak=st.integers(min_value=1, max_value=3))
def test_survival_never_rises_and_matches_kaplan_meier(spark, vehicles, streak):
    flights = [(f"{v}{i}", v, i + 1, o) for v, outs in vehicles.items() for i, o in enumerate(outs)]
    df = spark.createDataFrame(flights, "launch_id string, config_id string, flight_number int, outcome string")
    units = spark.createDataFrame([(v,) for v in vehicles], "config_id string")
    curve = kpi.survival_curve(kpi.streak_durations(df, units, "config_id", streak)).orderBy("t").collect()
    durations = []
    for outs in vehicles.values():
        run, at = 0, None
        for i, o in enumerate(outs):
            run = run + 1 if o == "success" else 0
            if run == streak:
                at = i + 1
                break
        durations.append((at, True) if at is not None else (len(outs), False))
    want = _km(durations)
    assert [(r.t, r.at_risk, r.events) for r in curve] == [w[:3] for w in want]
    for r, w in zip(curve, want):
        assert math.isclose(r.survival, w[3], abs_tol=1e-12)
    assert all(a.survival >= b.survival for a, b in zip(curve, curve[1:]))


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "x", "y", None]), st.integers(0, 4), st.integers(0, 3)),
        max_size=40,
    )
)
def test_bucketed_numbering_equals_a_plain_window(spark, rows):
    data = [(g, day, minute, f"id{i:03d}") for i, (g, day, minute) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, day int, minute int, id string")
    got = {r.id: r.seq for r in number_within(df, "g", ["day", "minute", "id"], F.col("day"), "seq").collect()}
    w = Window.partitionBy("g").orderBy("day", "minute", "id")
    plain = df.withColumn("seq", F.when(F.col("g").isNotNull(), F.row_number().over(w)))
    assert got == {r.id: r.seq for r in plain.collect()}
