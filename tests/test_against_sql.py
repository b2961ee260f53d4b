"""Each exactly-defined job against its DuckDB statement, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from launchmart.plans import configs, gold, launches, load, pages, quality
from launchmart.plans.oracle import ORACLE_SQL

from .compare import assert_same_rows, run_duckdb

MODULES = (launches, pages, configs, gold, quality, load)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = job(name)(spark, root)
    cols, expected = run_duckdb(root, ORACLE_SQL[name])
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows(df.collect(), expected, cols)
