"""Pad turnaround against an exact DuckDB computation; the median gap is an
approximate percentile and is checked by rank."""

from __future__ import annotations

import math

import pytest

from launchmart.plans import launches
from launchmart.plans.oracle import SCOPED_CTE

from .compare import assert_same_rows, run_duckdb

GAPS_SQL = f"""WITH {SCOPED_CTE},
f AS (SELECT launch_id, pad_id, pad_name, net, last_updated FROM scoped
      WHERE in_scope AND is_outcome_known AND net IS NOT NULL AND pad_id IS NOT NULL),
g AS (SELECT *, (epoch_us(net) - epoch_us(lag(net) OVER (PARTITION BY pad_id ORDER BY net, launch_id))) / 86400e6 AS gap FROM f)
SELECT pad_id, arg_min_null(pad_name, (coalesce(-epoch_us(last_updated), 9223372036854775807), launch_id)) AS pad_name,
  count(*) AS flights, min(net) AS first_net, max(net) AS last_net, min(gap) AS min_gap_days,
  list_sort(list(gap) FILTER (WHERE gap IS NOT NULL)) AS gaps
FROM g GROUP BY pad_id"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pad_turnaround(spark, request, folder):
    root = request.getfixturevalue(folder)
    cols, rows = run_duckdb(root, GAPS_SQL)
    got = {r.pad_id: r for r in launches.pad_turnaround(spark, root).collect()}
    assert_same_rows([tuple(r)[:6] for r in got.values()], [r[:6] for r in rows], cols[:6])
    for r in rows:
        gaps, med = r[6], got[r[0]].median_gap_days
        if not gaps:
            assert med is None
            continue
        lo = gaps[max(math.ceil(0.49 * len(gaps)), 1) - 1]
        hi = gaps[min(max(math.ceil(0.51 * len(gaps)), 1), len(gaps)) - 1]
        assert lo - 1e-9 <= med <= hi + 1e-9
