"""Unexplained heat by month against one least-squares problem with a column for every hour."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from seriescast.plans.cooling import cooling_condition, monthly_excess

START = dt.datetime(2023, 1, 30)
SHAPE = "transformer_id long, ds timestamp_ntz, HUFL double, HULL double, LUFL double, LULL double, OT double"


@pytest.fixture(scope="module")
def rows():
    """Made-up series: gaps, one transformer with constant loads, and one alone in its hours."""
    pick = np.random.default_rng(3)
    weather = 10 * pick.normal(size=400)
    out = []
    for key in range(1, 6):
        for h in range(120):
            if pick.random() < 0.8:
                loads = [3.0, 1.0, 2.0, 0.0] if key == 5 else [*pick.normal(size=3).tolist(), 2.0 * key]
                out.append((key, h, *loads, float(30 + key * loads[0] + weather[h] + pick.normal() + (key == 2) * h / 20)))
    return out + [(6, h, 1.0 * h, 0.0, 0.0, 1.0, 5.0 * h * h) for h in range(300, 310)]


def table(spark, rows):
    missing = [(1, START + dt.timedelta(hours=390), None, 1.0, 1.0, 1.0, 9.0), (7, START, 1.0, 1.0, 1.0, 1.0, None)]
    return spark.createDataFrame([(k, START + dt.timedelta(hours=h), *x) for k, h, *x in rows] + missing, SHAPE)


def found(frame):
    return {(r.transformer_id, r.month): (r.n, r.excess) for r in frame.collect()}


def test_equals_one_problem_over_all_rows(spark, rows):
    data = np.array(rows)
    key, hour = data[:, 0].astype(int), data[:, 1].astype(int)
    mine = (key[:, None] == np.arange(1, 7)).astype(float)
    own = (mine[:, :, None] * np.column_stack([np.ones(len(data)), data[:, 2:6]])[:, None, :]).reshape(len(data), -1)
    x = np.column_stack([own, hour[:, None] == np.unique(hour)])
    left = data[:, 6] - x @ np.linalg.lstsq(x, data[:, 6], rcond=None)[0]
    months = np.array([(START + dt.timedelta(hours=int(h))).date().replace(day=1) for h in hour])
    got = found(monthly_excess(table(spark, rows)))
    assert set(got) == set(zip(key.tolist(), months))
    for (k, month), (n, excess) in got.items():
        rest = left[(key == k) & (months == month)]
        assert n == len(rest) and excess == pytest.approx(rest.mean(), abs=1e-4)
    assert got[6, dt.date(2023, 2, 1)][1] == pytest.approx(0, abs=1e-4)


def test_no_complete_rows(spark):
    assert monthly_excess(table(spark, [])).count() == 0


def test_sums_vanish_over_months_and_transformers(spark, data_dir, tmp_path):
    got = cooling_condition(spark, f"{data_dir}/sf0.001", str(tmp_path)).toPandas()
    assert list(got.columns) == ["transformer_id", "month", "n", "excess"] and len(got)
    got["sum"] = got["n"] * got["excess"]
    for by in ("transformer_id", "month"):
        both = got.groupby(by)[["sum", "n"]].sum()
        assert (both["sum"].abs() <= 1e-3 * both["n"]).all()
    assert spark.read.parquet(f"{tmp_path}/cooling").count() == len(got)
