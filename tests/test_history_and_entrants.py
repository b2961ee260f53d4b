"""Launch histories, skipped launches and entrants' third years against direct walks.

Every launch, page and flight here is made up, except where the stored tables are read.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from launchmart.operators.flatten import STAGING_COLUMNS, flatten_records
from launchmart.operators.launches import cast_silver
from launchmart.plans.entrants import entrant_standing, entrant_three_year_standing
from launchmart.plans.history import FOLLOWED, launch_version_history, skipped_launches, validity_periods
from launchmart.plans.launches import bronze, scoped
from launchmart.plans.pages import launch_pages
from launchmart.sources import pages as P

from .test_pages_and_load import T0, page, pages_df, record
from .test_rules import bronze_df


def test_periods_by_hand(spark):
    base = dict(launch_id="a", ingest_date="20200101", source_file="f", status_id="1", orbit_id="8.0", net="2020-05-01T00:00:00Z")
    rows = [
        base | dict(last_updated="2020-01-01T00:00:00Z"),
        base | dict(last_updated="2020-01-02T00:00:00.0Z", orbit_id="8", name="renamed"),
        base | dict(last_updated="2020-01-03T00:00:00+00:00", status_id="3", net=None, source_file="g"),
        base | dict(last_updated="2020-01-03T00:00:00Z", status_id="2", source_file="h"),
        base | dict(last_updated="2020-01-04T00:00:00Z", status_id="3", net=None, pad_id="x"),
        base | dict(last_updated="yesterday", status_id="9"),
        base | dict(last_updated=None, status_id="9"),
        base | dict(launch_id=None, last_updated="2020-01-01T00:00:00Z"),
    ]
    found = validity_periods(bronze_df(spark, rows)).orderBy("valid_from").collect()
    day = lambda d: dt.datetime(2020, 1, d)
    assert [(r.valid_from, r.valid_to, r.status_id, r.orbit_id, r.changed) for r in found] == [(day(1), day(3), 1, 8, []), (day(3), None, 3, 8, ["net", "status_id"])]


def test_history_of_the_stored_launches(spark, odd):
    """Periods have no gaps or overlaps, and each version lies in the period that tells the same."""
    landed = flatten_records(P.page_records(P.parse_pages(launch_pages(spark, odd)))).collect()
    best = {}
    rest = [c for c in STAGING_COLUMNS if c not in ("launch_id", "ingest_date", "source_file")]
    texts = [*bronze(spark, odd).collect(), *landed]
    typed = cast_silver(spark.createDataFrame(texts, bronze(spark, odd).schema).coalesce(1)).collect()
    for text, row in zip(texts, typed):
        if row.launch_id is not None and row.last_updated is not None:
            order = tuple((text[c] is not None, text[c] or "") for c in ("ingest_date", "source_file", *rest))
            best[row.launch_id, row.last_updated] = min(best.get((row.launch_id, row.last_updated), (order, row)), (order, row), key=lambda x: x[0])
    versions = defaultdict(list)
    for (launch, at), (_, row) in sorted(best.items()):
        versions[launch].append((at, tuple(row[c] for c in FOLLOWED)))
    wanted = {}
    for launch, of in versions.items():
        starts = [i for i, (_, values) in enumerate(of) if not i or values != of[i - 1][1]]
        for i, j in zip(starts, [*starts[1:], None]):
            changed = [c for c, x, y in zip(FOLLOWED, of[i][1], of[i - 1][1]) if x != y] if i else []
            wanted[launch, of[i][0]] = (of[j][0] if j else None, *of[i][1], changed)
    found = launch_version_history(spark, odd).collect()
    assert len(found) == len(wanted) and {(r.launch_id, r.valid_from): tuple(r)[2:] for r in found} == wanted


def test_skipped_launches(spark):
    held = {"20200101": "abc", "20200201": "a", "20200301": "", "20200401": "abd", "20200501": "acd", "20200601": "d"}
    rows = [(f"launches_{d}_page001.json", T0, page([record(x) for x in ids] + [record(None)])) for d, ids in held.items()]
    rows += [("launches_20200201_page003.json", T0, page([record("a")])), ("launches_20200401_page002.json", T0, page([record("c")])[:-9])]
    rows += [("launches_20200301_page001.json", T0 - dt.timedelta(days=1), page([record("b")]))]
    found = {tuple(r) for r in skipped_launches(pages_df(spark, rows)).collect()}
    one = ("20200101", "20200401")
    assert found == {
        ("20200201", "b", *one, True), ("20200301", "b", *one, False), ("20200301", "a", "20200201", "20200401", False),
        ("20200201", "c", "20200101", "20200501", True), ("20200301", "c", "20200101", "20200501", False), ("20200401", "c", "20200101", "20200501", True),
    }


def years_later(moment, years):
    try:
        return moment.replace(year=moment.year + years)
    except ValueError:
        return moment.replace(year=moment.year + years, day=28)


def standing_by_hand(flights):
    """Columns from entry on, for flights (provider, net, outcome)."""
    newest, wanted = max(f[1] for f in flights), {}
    for p in {f[0] for f in flights}:
        entry = min(f[1] for f in flights if f[0] == p)
        third, end = years_later(entry, 2), years_later(entry, 3)
        own = Counter(f[2] for f in flights if f[0] == p and f[1] < end)
        year = Counter(f[0] for f in flights if third <= f[1] < end)
        known = end <= newest
        rank = 1 + sum(n > year[p] for n in year.values()) if known and year[p] else None
        n = own.total()
        wanted[p] = (entry, n, own["success"], own["failure"], own["partial_failure"], own["success"] / n, year[p] if known else None, rank, (rank or 9) <= 3 if known else None)
    return wanted


def test_entrants(spark, sf001):
    """Random flights, many on the same days, with an entry on 29 February and spans that end on a flight."""
    rng = random.Random(5)
    leap = dt.datetime(2016, 2, 29, 12)
    flights = [(0, leap, "success"), (0, dt.datetime(2018, 2, 28, 12), "failure"), (0, dt.datetime(2018, 2, 28, 11), "success"), (0, dt.datetime(2019, 2, 28, 12), "success")]
    for p in range(1, 12):
        start = dt.datetime(2014, 1, 1, 12) + dt.timedelta(days=rng.randrange(2000))
        flights += [(p, start + dt.timedelta(days=365 * rng.randrange(5) + rng.choice([0, 0, 1, 90])), rng.choice(["success", "failure", "partial_failure"])) for _ in range(rng.choice([1, 4, 15]))]
    found = entrant_standing(spark.createDataFrame(flights, "provider_id long, net timestamp, outcome string")).collect()
    assert {r.provider_id: tuple(r)[1:] for r in found} == standing_by_hand(flights)

    stored = scoped(spark, sf001).where("in_scope and is_outcome_known and net is not null and provider_id is not null").select("provider_id", "net", "outcome").collect()
    found = entrant_three_year_standing(spark, sf001).collect()
    assert {r.provider_id: tuple(r)[1:] for r in found} == standing_by_hand([tuple(r) for r in stored])
