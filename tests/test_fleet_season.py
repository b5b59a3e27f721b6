"""The fleet's shared yearly cycle against one least-squares problem over all rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from seriescast.plans.season import fleet_season_forecast, season_ahead

START = dt.datetime(2023, 1, 1)
SHAPE = "transformer_id long, ds timestamp_ntz, OT double"


def waves(hours, period, order):
    days = (np.array(hours) + (START - dt.datetime(1970, 1, 1)).days * 24) / 24
    return np.column_stack([f(2 * np.pi * i * days / period) for i in range(1, order + 1) for f in (np.sin, np.cos)])


@pytest.fixture(scope="module")
def rows():
    """Two long series, one of a few days, one with a single reading and one with none (made up)."""
    pick = np.random.default_rng(5)
    hours = [(1, h) for h in range(0, 9000, 7)] + [(2, h) for h in range(2000, 8000, 5)] + [(3, h) for h in range(100, 160)] + [(4, 50)]
    return [(k, h, 40.0 + 5 * k + 8 * np.sin(h / 1394) + 2 * np.cos(h / 3.8) + pick.normal()) for k, h in hours]


def table(spark, rows, shift=0.0):
    values = [(k, START + dt.timedelta(hours=h), float(y + shift * (k == 3))) for k, h, y in rows]
    missing = [(5, START, None), (3, START + dt.timedelta(hours=170), None)]
    return spark.createDataFrame(values + missing, SHAPE)


def test_equals_one_problem_over_all_rows(spark, rows):
    key, hour, y = map(np.array, zip(*rows))
    level = (key[:, None] == np.arange(1, 5)).astype(float)
    own = (level[:, :, None] * waves(hour, 1, 4)[:, None, :]).reshape(len(key), -1)
    shared = np.column_stack([waves(hour, 365.25, 10), waves(hour, 30.5, 5)])
    x = np.column_stack([level, own, shared])
    weights = np.linalg.solve(x.T @ x + np.diag([0.0] * 4 + [1.0] * (x.shape[1] - 4)), x.T @ y)
    got = season_ahead(table(spark, rows), 30).collect()
    last = {1: 8995, 2: 7995, 3: 170, 4: 50}
    assert sorted((r.transformer_id, r.ds) for r in got) == [(k, START + dt.timedelta(hours=h + i)) for k, h in last.items() for i in range(1, 31)]
    for r in got:
        at = [(r.ds - START).total_seconds() / 3600]
        season = np.column_stack([waves(at, 365.25, 10), waves(at, 30.5, 5)])[0] @ weights[-30:]
        k = r.transformer_id - 1
        assert r.season == pytest.approx(season, abs=1e-6)
        assert r.yhat == pytest.approx(season + weights[k] + waves(at, 1, 4)[0] @ weights[4 + 8 * k : 12 + 8 * k], abs=1e-6)


def test_a_shift_of_one_transformer_stays_there(spark, rows):
    before, after = ({(r.transformer_id, r.ds): r for r in season_ahead(table(spark, rows, shift), 3).collect()} for shift in (0.0, 100.0))
    for place, r in before.items():
        assert after[place].season == pytest.approx(r.season, abs=1e-6)
        assert after[place].yhat == pytest.approx(r.yhat + 100 * (place[0] == 3), abs=1e-6)


def test_no_readings(spark):
    assert season_ahead(spark.createDataFrame([], SHAPE), 5).count() == 0


def test_job_writes_forecast_and_scores(spark, data_dir, tmp_path):
    got = fleet_season_forecast(spark, f"{data_dir}/sf0.001", 24, str(tmp_path))
    assert got.columns == ["transformer_id", "ds", "season", "yhat"]
    n = got.select("transformer_id").distinct().count()
    assert got.count() == 24 * n and spark.read.parquet(f"{tmp_path}/season_ahead").count() == 24 * n
    assert got.groupBy("ds").agg({"season": "stddev"}).where("`stddev(season)` > 1e-9").count() == 0
    scores = spark.read.parquet(f"{tmp_path}/scores").toPandas()
    assert len(scores) and (scores["rmse"].dropna() >= scores["mae"].dropna() - 1e-9).all()
