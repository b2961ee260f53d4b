"""Held-out accuracy of the seed class suggestions.

A fifth of the curated configurations (chosen by a hash of the id, so the
split is fixed) are removed from the seed; the suggestions for them are then
scored against their curated class and must beat always guessing the seed's
most frequent class.
"""

from __future__ import annotations

import os
import zlib

import pandas as pd
import pytest

from launchmart.plans import configs

TABLES = ["bronze_launches", "launcher_configs", "vehicle_seed", "launch_pages", "launch_statuses", "launch_orbits", "load_audit"]


def _held_out(config_id: str) -> bool:
    return zlib.crc32(config_id.encode()) % 5 == 0


def _classes(seed: pd.DataFrame) -> dict[str, str]:
    cls = seed.assign(c=seed["vehicle_class"].str.strip().str.lower()).groupby("config_id")["c"].agg(set)
    return {k: next(iter(v)) for k, v in cls.items() if len(v) == 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_suggestions_beat_the_majority_class_on_held_out_configs(spark, request, folder, tmp_dir):
    root = request.getfixturevalue(folder)
    seed = pd.read_parquet(f"{root}/vehicle_seed.parquet")
    truth = _classes(seed)
    held = {k for k in truth if _held_out(k)}
    for t in TABLES:
        if t != "vehicle_seed":
            os.symlink(f"{root}/{t}.parquet", f"{tmp_dir}/{t}.parquet")
    seed[~seed["config_id"].isin(held)].to_parquet(f"{tmp_dir}/vehicle_seed.parquet", index=False)
    got = {r.config_id: r.suggested_class for r in configs.seed_class_suggestions(spark, tmp_dir).collect()}
    scored = [k for k in held if k in got]
    assert len(scored) >= 20
    train = [c for k, c in truth.items() if k not in held]
    majority = max(sorted(set(train)), key=train.count)
    accuracy = sum(got[k] == truth[k] for k in scored) / len(scored)
    baseline = sum(truth[k] == majority for k in scored) / len(scored)
    assert accuracy >= baseline, (accuracy, baseline)
