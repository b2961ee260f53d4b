"""The maturation curve of vehicle families against a direct count."""

from __future__ import annotations

from collections import defaultdict

from launchmart.plans import configs, launches


def test_family_curve_counts_every_flight_in_order(spark, sf001):
    families = defaultdict(set)
    for r in configs.config_family_bridge(spark, sf001).collect():
        families[str(r.config_id)].add(r.family_id)
    flown = [r for r in launches.scoped_launches(spark, sf001).collect() if r.in_scope and r.is_outcome_known and r.net]
    expected, successes, flights = {}, defaultdict(int), defaultdict(int)
    for r in sorted(flown, key=lambda r: (r.net, r.launch_id)):
        for family in families[r.config_id] - {None}:
            flights[family] += 1
            successes[family] += r.outcome == "success"
            expected[family, flights[family]] = successes[family]
    found = configs.family_maturation_curve(spark, sf001).collect()
    assert expected and len(found) == len(expected)
    assert {(r.family_id, r.flight_number): r.successes for r in found} == expected
