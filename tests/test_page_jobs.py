"""Page-file jobs against a brute-force Python reading of the same tables.

The expected values come from walking every page body with the ``json``
module in the test process, which is only possible because the test tables
are small.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd
import pytest

from launchmart.plans import pages as jobs

from .compare import assert_same_rows

FOLDERS = ["sf001", "odd"]


def _load(root):
    df = pd.read_parquet(f"{root}/launch_pages.parquet")
    df["landed_at"] = pd.to_datetime(df["landed_at"], utc=True).dt.tz_localize(None)
    return df


def _parse(body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("results"), list):
        return None
    return obj


def _latest(df):
    rows = {}
    for r in df.itertuples(index=False):
        cur = rows.get(r.source_file)
        if cur is None or r.landed_at > cur.landed_at:
            rows[r.source_file] = r
    return rows


def _records(root):
    out = []
    for name, r in _latest(_load(root)).items():
        obj = _parse(r.body)
        if obj is None:
            continue
        for pos, rec in enumerate(obj["results"]):
            out.append((name, pos, rec))
    return out


def _dig(rec, *path):
    cur = rec
    for p in path:
        if not isinstance(cur, dict):
            return None
        cur = cur.get(p)
    return cur


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _newest(root):
    best = {}
    for name, pos, rec in _records(root):
        rid = _dig(rec, "id")
        if rid is None:
            continue
        lu = _dig(rec, "last_updated")
        key = (0 if lu is not None else 1, _neg(lu), name, pos)
        if rid not in best or key < best[rid][0]:
            best[rid] = (key, rec)
    return {k: v[1] for k, v in best.items()}


def _neg(text):
    # Sort key that orders strings descending by their UTF-8 bytes.
    if text is None:
        return ()
    return tuple(255 - b for b in text.encode()) + (256,)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_matches_walk(spark, request, folder, tmp_dir):
    root = request.getfixturevalue(folder)
    paths = [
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
    want = [
        tuple(_text(_dig(rec, *p)) for p in paths) + (name, name.split("_")[1])
        for name, _, rec in _records(root)
    ]
    got = jobs.flatten_pages(spark, root, f"{tmp_dir}/staging.parquet").collect()
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_parse_report_matches_walk(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = _load(root).drop_duplicates(["source_file", "landed_at"])
    want = []
    for r in df.itertuples(index=False):
        obj = _parse(r.body)
        page_no = int(r.source_file.split("page")[1].split(".")[0])
        if obj is None:
            want.append((r.source_file, r.landed_at, r.source_file.split("_")[1], page_no, False, None, None, None))
        else:
            want.append(
                (
                    r.source_file,
                    r.landed_at,
                    r.source_file.split("_")[1],
                    page_no,
                    True,
                    int(obj["count"]) if obj.get("count") is not None else None,
                    obj.get("next") is not None,
                    len(obj["results"]),
                )
            )
    assert_same_rows(jobs.page_parse_report(spark, root).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_completeness_matches_walk(spark, request, folder):
    root = request.getfixturevalue(folder)
    runs = {}
    for name, r in _latest(_load(root)).items():
        runs.setdefault(name.split("_")[1], []).append((int(name.split("page")[1].split(".")[0]), _parse(r.body)))
    want = []
    for date, pages in runs.items():
        valid = [(n, o) for n, o in pages if o is not None]
        ids = {rec.get("id") for _, o in valid for rec in o["results"] if isinstance(rec, dict)} - {None}
        counts = [int(o["count"]) for _, o in valid if o.get("count") is not None]
        reported = int(max(valid)[1]["count"]) if valid else None
        numbers = [n for n, _ in pages]
        missing = sorted(set(range(min(numbers), max(numbers) + 1)) - set(numbers))
        want.append(
            (
                date,
                len(pages),
                len(pages) - len(valid),
                sum(len(o["results"]) for _, o in valid),
                len(ids),
                reported,
                (max(counts) - min(counts)) if counts else None,
                (reported - len(ids)) if reported is not None else None,
                missing,
            )
        )
    assert_same_rows(jobs.run_completeness(spark, root).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_types_matches_walk(spark, request, folder):
    root = request.getfixturevalue(folder)

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        if isinstance(v, dict):
            return "object"
        return "array"

    counts = {}
    for _, _, rec in _records(root):
        if isinstance(rec, dict):
            for k, v in rec.items():
                counts[(k, kind(v))] = counts.get((k, kind(v)), 0) + 1
    want = [(k, t, n) for (k, t), n in counts.items()]
    assert_same_rows(jobs.record_field_types(spark, root).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_newest_record_jobs_match_walk(spark, request, folder):
    root = request.getfixturevalue(folder)
    newest = _newest(root)
    missing = [
        (rid, _text(rec.get("name")), _text(rec.get("net")))
        for rid, rec in newest.items()
        if rec.get("orbital_launch_attempt_count") is None
    ]
    assert_same_rows(jobs.launches_missing_attempt_count(spark, root).collect(), missing)
    bridge = {}
    for rid, rec in newest.items():
        for p in rec.get("program") or []:
            if isinstance(p, dict) and p.get("id") is not None:
                key = (rid, int(p["id"]))
                name = p.get("name")
                if key not in bridge or (name is not None and (bridge[key] is None or name < bridge[key])):
                    bridge[key] = name
    want = [(k[0], k[1], v) for k, v in bridge.items()]
    assert_same_rows(jobs.launch_program_bridge(spark, root).collect(), want)


def _iso(text):
    import re

    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)", text):
        return None
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _micros(ts):
    return (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_launch_site_share_matches_walk(spark, request, folder):
    import re

    from launchmart.plans import launches

    root = request.getfixturevalue(folder)
    newest = {_text(rid): rec for rid, rec in _newest(root).items()}

    def location(rec):
        text = _text(_dig(rec, "pad", "location", "id"))
        if text is None or not re.fullmatch(r"-?\d+(\.0+)?", text):
            return None
        return int(text.split(".")[0])

    named = {}
    for rid, rec in newest.items():
        lid, name = location(rec), _text(_dig(rec, "pad", "location", "name"))
        if lid is None or name is None:
            continue
        lu = _iso(_text(rec.get("last_updated")))
        key = (0, -_micros(lu), rid) if lu is not None else (1, 0, rid)
        if lid not in named or key < named[lid][0]:
            named[lid] = (key, name)
    counts = {}
    for r in launches.scoped_launches(spark, root).collect():
        if not (r.in_scope and r.is_outcome_known and r.net is not None):
            continue
        rec = newest.get(r.launch_id)
        lid = location(rec) if rec is not None else None
        counts[(r.net.year, lid)] = counts.get((r.net.year, lid), 0) + 1
    totals = {}
    for (year, _), n in counts.items():
        totals[year] = totals.get(year, 0) + n
    want = []
    for (year, lid), n in counts.items():
        rank = None
        if lid is not None:
            higher = {m for (y, other), m in counts.items() if y == year and other is not None and m > n}
            rank = len(higher) + 1
        name = named[lid][1] if lid in named else None
        want.append((year, lid, name, n, n / totals[year], rank))
    assert_same_rows(jobs.launch_site_share_yearly(spark, root).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_provider_type_share_matches_walk(spark, request, folder):
    from launchmart.plans import launches

    root = request.getfixturevalue(folder)
    newest = {_text(rid): rec for rid, rec in _newest(root).items()}
    counts = {}
    for r in launches.scoped_launches(spark, root).collect():
        if not (r.in_scope and r.is_outcome_known and r.net is not None):
            continue
        kind = _text(_dig(newest.get(r.launch_id), "launch_service_provider", "type"))
        kind = kind.strip(" ") if kind is not None else None
        counts[(r.net.year, kind)] = counts.get((r.net.year, kind), 0) + 1
    totals = {}
    for (year, _), n in counts.items():
        totals[year] = totals.get(year, 0) + n
    want = []
    for (year, kind), n in counts.items():
        higher = {m for (y, k), m in counts.items() if y == year and k is not None and m > n}
        want.append((year, kind, n, n / totals[year], len(higher) + 1 if kind is not None else None))
    assert_same_rows(jobs.provider_type_share_yearly(spark, root).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_schedule_slip_matches_walk(spark, request, folder):
    root = request.getfixturevalue(folder)
    versions = {}
    for _, _, rec in _records(root):
        rid, lu, net = rec.get("id"), _iso(rec.get("last_updated")), _iso(rec.get("net"))
        if rid is None or lu is None or net is None:
            continue
        versions.setdefault(rid, {}).setdefault(lu, []).append(net)
    want = []
    for rid, v in versions.items():
        if len(v) < 2:
            continue
        first, last = min(v[min(v)]), max(v[max(v)])
        want.append((rid, len(v), first, last, (last - first).total_seconds() / 86400))
    got = jobs.schedule_slip(spark, root).collect()
    assert_same_rows(got, want)
    q = jobs.approx_slip_quantiles(spark, root).collect()[0]
    slips = sorted(w[4] for w in want)
    assert q.n == len(slips)
    for qq, val in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        if not slips:
            assert val is None
            continue
        allowed = {slips[max(math.ceil(x * len(slips)), 1) - 1] for x in (qq - 0.01, qq, qq + 0.01) if 0 < x <= 1}
        lo = slips[max(math.ceil((qq - 0.01) * len(slips)), 1) - 1]
        hi = slips[min(max(math.ceil((qq + 0.01) * len(slips)), 1), len(slips)) - 1]
        assert lo <= val <= hi or val in allowed


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_ids_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {}
    for name, _, rec in _records(root):
        exact.setdefault(name.split("_")[1], set())
        if isinstance(rec, dict) and rec.get("id") is not None:
            exact[name.split("_")[1]].add(rec["id"])
    got = {r.ingest_date: r.approx_distinct_ids for r in jobs.approx_distinct_ids_by_run(spark, root).collect()}
    for date, ids in exact.items():
        assert abs(got[date] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("folder", FOLDERS)
def test_overwritten_pages_match_walk(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = _load(root)
    want = []
    for name, grp in df.groupby("source_file"):
        if len(grp) < 2:
            continue
        first = grp[grp.landed_at == grp.landed_at.min()].iloc[0]
        last = grp[grp.landed_at == grp.landed_at.max()].iloc[0]
        a, b = _parse(first.body), _parse(last.body)
        if a is None or b is None:
            changed = None
        else:
            def firsts(o):
                seen = {}
                for rec in o["results"]:
                    if isinstance(rec, dict) and rec.get("id") is not None and rec["id"] not in seen:
                        seen[rec["id"]] = rec
                return seen

            fa, fb = firsts(a), firsts(b)
            changed = sum(1 for k in set(fa) | set(fb) if fa.get(k) != fb.get(k))
        n_bodies = grp.body.nunique()
        want.append((name, len(grp), n_bodies, n_bodies > 1, grp.landed_at.min(), grp.landed_at.max(), changed))
    assert_same_rows(jobs.overwritten_pages(spark, root).collect(), want)
