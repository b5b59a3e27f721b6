"""Load plans: the balance against a fine search, and what the plan promises on the tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from seriescast.plans.allocation import allocate, balanced_changes, plan_load_allocation, warming_rates

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("seed", range(30))
def test_balance_against_halving_the_common_margin(seed):
    pick = np.random.default_rng(seed)
    n = 1 + seed % 7
    margin, warming = pick.normal(30, 10, n), pick.choice([1e-3, 0.5, 2.0], n)
    low, high = -pick.choice([0.0, 1.0, 5.0], n), pick.choice([0.0, 1.0, 5.0], n)
    least, most = -1e5, 1e5
    for _ in range(200):
        level = (least + most) / 2
        expected = np.clip((margin - level) / warming, low, high)
        least, most = (level, most) if expected.sum() > 0 else (least, level)
    got = balanced_changes(margin, warming, low, high)
    assert got.sum() == pytest.approx(0, abs=1e-9) and (got >= low).all() and (got <= high).all()
    assert got == pytest.approx(expected, abs=1e-6)


def test_transformers_that_take_no_part_keep_their_load(spark):
    forecast = spark.createDataFrame([(k, START, 10.0 * k if k != 4 else None, 50.0) for k in range(1, 8)], "transformer_id long, ds timestamp_ntz, load double, ot_before double")
    register = [(1, "North", 1.0, 60.0, 40000), (2, "North", 1.0, 80.0, 40000), (3, None, 1.0, 80.0, 40000), (4, "North", 1.0, 80.0, 40000),
                (5, "North", -1.0, 80.0, 40000), (6, "North", float("nan"), 80.0, 40000)]
    assets = spark.createDataFrame(register, "transformer_id long, region string, warming double, oil_limit_c double, rating_kva int")
    got = {r.transformer_id: r for r in allocate(forecast, assets).collect()}
    assert [got[k].allocated for k in range(3, 8)] == [30.0, None, 50.0, 60.0, 70.0]
    assert (got[1].allocated, got[2].allocated) == pytest.approx((0.0, 30.0)) and (got[1].ot_after, got[2].ot_after) == pytest.approx((40.0, 60.0))


def test_warming_ignores_what_other_loads_explain(spark):
    pick = np.random.default_rng(2)
    loads = pick.normal(size=(60, 4))
    rows = [(1, START + dt.timedelta(hours=h), *map(float, x), float(9 + x @ [3, 1, -2, 5])) for h, x in enumerate(loads)]
    shape = "transformer_id long, ds timestamp_ntz, HUFL double, HULL double, LUFL double, LULL double, OT double"
    found = warming_rates(spark.createDataFrame([*rows, (2, START, 1.0, 1.0, 1.0, 1.0, 1.0)], shape)).collect()
    assert [(r.transformer_id, round(r.warming, 9)) for r in found] == [(1, 3.0)]


def test_plan_keeps_each_regions_load(spark, data_dir, tmp_path):
    plan = plan_load_allocation(spark, f"{data_dir}/sf0.001", out=str(tmp_path)).toPandas()
    assert len(plan) and not plan.duplicated(["transformer_id", "ds"]).any()
    sums = plan.groupby(["region", "ds"])[["load", "allocated"]].sum()
    assert np.allclose(sums["load"], sums["allocated"], atol=1e-6)
    moved = plan.dropna(subset=["warming", "allocated"])
    assert np.allclose(moved["ot_after"], moved["ot_before"] + moved["warming"] * (moved["allocated"] - moved["load"]), atol=1e-6)
