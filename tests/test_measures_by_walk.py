"""Load, profile and measure jobs against direct Python computations.

The page side is walked with the ``json`` module (helpers shared with the
page-job tests); the launch side starts from jobs that are themselves
checked against DuckDB (scoped launches, flight numbers, reliability), so
each test here checks only the step its job adds.
"""

from __future__ import annotations

import math
import statistics

import pandas as pd
import pytest

from launchmart.plans import launches, load, pages

from .compare import assert_same_rows
from .test_page_jobs import _dig, _neg, _newest, _records, _text

FOLDERS = ["sf001", "odd"]

RECORD_PATHS = [
    ("id",),
    ("name",),
    ("slug",),
    ("net",),
    ("net_precision", "name"),
    ("last_updated",),
    ("status", "id"),
    ("status", "name"),
    ("launch_service_provider", "id"),
    ("launch_service_provider", "name"),
    ("rocket", "configuration", "id"),
    ("rocket", "configuration", "name"),
    ("mission", "id"),
    ("mission", "name"),
    ("mission", "orbit", "id"),
    ("mission", "orbit", "name"),
    ("pad", "id"),
    ("pad", "name"),
]
COLUMNS = (
    "launch_id name slug net net_precision_name last_updated status_id status_name provider_id provider_name "
    "config_id config_name mission_id mission_name orbit_id orbit_name pad_id pad_name source_file ingest_date"
).split()


def _staging(root):
    return [
        tuple(_text(_dig(rec, *p)) for p in RECORD_PATHS) + (name, name.split("_")[1])
        for name, _, rec in _records(root)
    ]


def _bronze(root):
    df = pd.read_parquet(f"{root}/bronze_launches.parquet")[COLUMNS]
    rows = df.astype(object).where(df.notna(), None).itertuples(index=False)
    return [tuple(r) for r in rows]


def _nulls_first(v):
    return (0,) if v is None else (1, v)


def _keep_key(row):
    # Newest version as text (nulls last), then lineage, then the rest, nulls first.
    lu = row[5]
    lineage = ("launch_id", "last_updated", "ingest_date", "source_file")
    rest = [v for c, v in zip(COLUMNS, row) if c not in lineage]
    return ((1,) if lu is None else (0, _neg(lu)), _nulls_first(row[19]), _nulls_first(row[18]), *map(_nulls_first, rest))


def _upsert(target, source):
    best = {}
    for r in source:
        if r[0] is not None and (r[0] not in best or _keep_key(r) < _keep_key(best[r[0]])):
            best[r[0]] = r
    out, updated = [], 0
    for t in target:
        s = best.get(t[0]) if t[0] is not None else None
        if s is not None and s[5] is not None and t[5] is not None and s[5] > t[5]:
            out.append(s)
            updated += 1
        else:
            out.append(t)
    known = {t[0] for t in target if t[0] is not None}
    fresh = [s for k, s in best.items() if k not in known]
    return out + fresh, len(fresh), updated


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_and_its_audit_row_match_direct_upsert(spark, request, folder):
    root = request.getfixturevalue(folder)
    staging = _staging(root)
    want, inserted, updated = _upsert(_bronze(root), staging)
    assert_same_rows(load.load_bronze(spark, root).collect(), want)
    audit = load.audited_load_counts(spark, root).collect()
    assert len(audit) == 1
    row = audit[0]
    assert (row.rows_in_source, row.rows_inserted, row.rows_updated, row.status) == (
        len(staging),
        inserted,
        updated,
        "success",
    )
    assert row.source_file and row.run_id and row.duration_seconds >= 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_counts_and_null_profile_match_walk(spark, request, folder):
    root = request.getfixturevalue(folder)
    staging, bronze = _staging(root), _bronze(root)

    def counts(rows):
        ids = [r[0] for r in rows]
        return len(rows), len({i for i in ids if i is not None}), sum(i is None for i in ids)

    want = [("staging", *counts(staging)), ("bronze", *counts(bronze))]
    assert_same_rows(pages.row_key_counts(spark, root).collect(), want)
    profile = [(c, sum(r[i] is None for r in staging), len(staging)) for i, c in enumerate(COLUMNS)]
    assert_same_rows(pages.staging_null_profile(spark, root).collect(), profile)


@pytest.mark.parametrize("folder", FOLDERS)
def test_non_earth_and_reuse_match_walk(spark, request, folder):
    root = request.getfixturevalue(folder)
    newest = {_text(k): v for k, v in _newest(root).items()}
    scoped = launches.scoped_launches(spark, root).collect()
    flags = []
    for r in scoped:
        rec = newest.get(r.launch_id)
        body = _text(_dig(rec, "pad", "location", "celestial_body", "name")) if rec is not None else None
        body = body.strip(" ") if body is not None else None
        if body is not None:
            flags.append((r.launch_id, body, r.vehicle_class, body.lower() != "earth", "pad"))
        else:
            flags.append((r.launch_id, None, r.vehicle_class, r.vehicle_class == "non_earth_launch", "class"))
    assert_same_rows(pages.non_earth_launches(spark, root).collect(), flags)

    per_year = {}
    for r in scoped:
        if not (r.in_scope and r.is_outcome_known and r.net is not None):
            continue
        rec = newest.get(r.launch_id)
        stages = _dig(rec, "rocket", "launcher_stage") if rec is not None else None
        if not isinstance(stages, list) or not stages:
            continue
        reused = [isinstance(s, dict) and (_text(s.get("reused")) or "").lower() == "true" for s in stages]
        n, a, b = per_year.get(r.net.year, (0, 0, 0))
        per_year[r.net.year] = (n + 1, a + any(reused), b + all(reused))
    want = [(y, n, a, b, a / n, b / n) for y, (n, a, b) in per_year.items()]
    assert_same_rows(pages.reuse_rate_yearly(spark, root).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_focus_standing_matches_direct_ranking(spark, request, folder):
    root = request.getfixturevalue(folder)
    rel = [r for r in launches.vehicle_reliability(spark, root).collect() if r.success_rate is not None]
    got = launches.focus_vehicle_standing(spark, root).collect()
    mine = [r for r in rel if r.config_id == launches.FOCUS_CONFIG_ID]
    if not mine:
        assert got == []
        return
    me = mine[0]
    others = [r.success_rate for r in rel if r.config_id != me.config_id]
    median = statistics.median(others) if others else None
    rank = 1 + sum(r.success_rate > me.success_rate for r in rel)
    gap = me.success_rate - median if median is not None else None
    assert_same_rows(got, [(me.config_id, me.n, me.success_rate, rank, len(rel), median, gap)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_survival_curve_matches_direct_kaplan_meier(spark, request, folder):
    root = request.getfixturevalue(folder)
    units = {r.config_id for r in launches.scoped_launches(spark, root).collect() if r.in_scope and r.config_id is not None}
    seqs = {u: [] for u in units}
    for r in launches.vehicle_flight_numbers(spark, root).collect():
        if r.flight_number is not None:
            seqs[r.config_id].append((r.flight_number, r.outcome))
    durations = []
    for flights in seqs.values():
        run, at = 0, None
        for number, outcome in sorted(flights):
            run = run + 1 if outcome == "success" else 0
            if run == launches.SURVIVAL_STREAK:
                at = number
                break
        durations.append((at, True) if at is not None else (len(flights), False))
    s, want = 1.0, []
    for t in range(max(d for d, _ in durations) + 1):
        at_risk = sum(d >= t for d, _ in durations)
        events = sum(d == t and e for d, e in durations)
        censored = sum(d == t and not e for d, e in durations)
        s *= 1 - events / at_risk if at_risk else 1
        want.append((t, at_risk, events, censored, s))
    assert_same_rows(launches.reliability_survival_curve(spark, root).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flight_gap_quantiles_within_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    gaps = {}
    for r in launches.vehicle_flight_numbers(spark, root).collect():
        if r.days_since_previous is not None:
            gaps.setdefault(r.net.year // 10 * 10, []).append(r.days_since_previous)
    got = {r.decade: r for r in launches.approx_flight_gap_quantiles(spark, root).collect()}
    assert set(got) == set(gaps)
    for decade, values in gaps.items():
        values.sort()
        row = got[decade]
        assert row.gaps == len(values)
        for q, val in ((0.5, row.p50), (0.9, row.p90)):
            lo = values[max(math.ceil((q - 0.01) * len(values)), 1) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * len(values)), 1), len(values)) - 1]
            assert lo <= val <= hi, (decade, q, val, lo, hi)
