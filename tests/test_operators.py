"""Operators checked against brute-force computations on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriescast.operators import additive, frames, regression

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2023, 1, 1)


def test_positions_count_every_row_across_time_buckets(spark):
    # Series of very different lengths, one with gaps, one with a null key.
    rows = [(1, START + i * HOUR) for i in range(24 * 40)]
    rows += [(2, START + 5 * i * HOUR) for i in range(300)]
    rows += [(None, START + i * HOUR) for i in range(7)]
    df = spark.createDataFrame(rows, "k long, ds timestamp_ntz")
    got = frames.with_positions(df, ["k"]).collect()
    expected = {}
    for k in (1, 2, None):
        times = sorted(r[1] for r in rows if r[0] == k)
        for i, t in enumerate(times, start=1):
            expected[(k, t)] = (i, len(times))
    assert len(got) == len(rows)
    assert {(r["k"], r["ds"]): (r["position"], r["n"]) for r in got} == expected


@pytest.mark.parametrize("n, train_rows_first, train_rows_last", [(720, 503, 504), (10, 7, 7), (1, 0, 0)])
def test_split_rules_differ_as_documented(spark, n, train_rows_first, train_rows_last):
    df = spark.createDataFrame([(1, START + i * HOUR) for i in range(n)], "k long, ds timestamp_ntz")
    first = frames.split_by_train_fraction(df, 0.7, ["k"]).where("split = 'train'").count()
    last = frames.split_by_test_fraction(df, 0.3, ["k"]).where("split = 'train'").count()
    assert (first, last) == (train_rows_first, train_rows_last)


def _random_regression(seed: int, keys: int = 3, rows: int = 200):
    rng = np.random.default_rng(seed)
    data = []
    for key in range(keys):
        x = rng.normal(size=(rows, 3))
        x[:, 2] = 0.6 * x[:, 0] + 0.4 * rng.normal(size=rows)  # correlated feature
        y = 2.0 + x @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=rows)
        data += [(key, *map(float, xi), float(yi)) for xi, yi in zip(x, y)]
    data.append((0, None, 1.0, 1.0, 3.0))  # incomplete row: left out of every fit
    return data


def _by_key(data, key):
    rows = np.array([r[1:] for r in data if r[0] == key and None not in r], dtype=float)
    return rows[:, :3], rows[:, 3]


def test_fit_linear_matches_least_squares(spark):
    data = _random_regression(1)
    df = spark.createDataFrame(data, "k long, a double, b double, c double, y double")
    got = {r["k"]: r for r in regression.fit_linear(df, ["k"], ["a", "b", "c"], "y").collect()}
    for key in range(3):
        x, y = _by_key(data, key)
        design = np.column_stack([np.ones(len(y)), x])
        beta = np.linalg.lstsq(design, y, rcond=None)[0]
        assert got[key]["n"] == len(y)
        assert got[key]["intercept"] == pytest.approx(beta[0], rel=1e-9, abs=1e-9)
        assert got[key]["coef"] == pytest.approx(list(beta[1:]), rel=1e-9, abs=1e-9)


def test_vif_and_pca_match_numpy(spark):
    data = _random_regression(2)
    df = spark.createDataFrame(data, "k long, a double, b double, c double, y double").where(
        F.col("a").isNotNull()
    )
    vifs = {(r["k"], r["feature"]): r["vif"] for r in regression.vif(df, ["k"], ["a", "b", "c"]).collect()}
    ratios = {(r["k"], r["component"]): r["ratio"] for r in regression.pca_variance(df, ["k"], ["a", "b", "c"]).collect()}
    for key in range(3):
        x, _ = _by_key(data, key)
        for j, name in enumerate("abc"):
            others = np.column_stack([np.ones(len(x)), np.delete(x, j, axis=1)])
            fitted = others @ np.linalg.lstsq(others, x[:, j], rcond=None)[0]
            r2 = 1 - np.sum((x[:, j] - fitted) ** 2) / np.sum((x[:, j] - x[:, j].mean()) ** 2)
            assert vifs[(key, name)] == pytest.approx(1 / (1 - r2), rel=1e-8)
        eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
        for i, e in enumerate(eig / eig.sum(), start=1):
            assert ratios[(key, i)] == pytest.approx(e, rel=1e-8, abs=1e-12)


def _objective(theta, xtx, xty, yty, n, trend_len):
    rss = yty - 2 * theta @ xty + theta @ xtx @ theta
    sigma2 = 2 * rss / (n + math.sqrt(n * n + 16 * rss))
    prior = (theta[0] ** 2 + theta[1] ** 2) / 50 + np.sum(theta[trend_len:] ** 2) / 200
    prior += 20 * np.sum(np.abs(theta[2:trend_len]))
    return n * math.log(math.sqrt(sigma2)) + rss / (2 * sigma2) + 2 * sigma2 + prior


def test_posterior_mode_is_a_minimum(spark):
    rng = np.random.default_rng(3)
    n, trend_len, p = 400, 6, 10
    x = np.column_stack([np.ones(n), np.linspace(0, 1, n)])
    knots = np.linspace(0.1, 0.7, trend_len - 2)
    x = np.column_stack([x, np.maximum(x[:, 1:2] - knots, 0), rng.normal(size=(n, p - trend_len))])
    y = x @ rng.normal(size=p) * 0.3 + rng.normal(scale=0.05, size=n)
    xtx, xty, yty = x.T @ x, x.T @ y, float(y @ y)
    theta, _, _ = additive.solve_posterior_mode(xtx, xty, yty, n, trend_len)
    best = _objective(theta, xtx, xty, yty, n, trend_len)
    for _ in range(200):
        step = rng.normal(scale=1e-3, size=p)
        assert _objective(theta + step, xtx, xty, yty, n, trend_len) >= best - 1e-9


def test_minimum_equals_coordinate_descent():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 12))
    q, c = x.T @ x + np.eye(12), x.T @ (x @ np.where(np.arange(12) % 3, 0.0, 1.0) + rng.normal(size=300))
    weight = np.where(np.arange(12) < 2, 0.0, 40.0)
    found, _, settled = additive.minimise_with_signs(q, c, weight, np.zeros(12))
    slow = np.zeros(12)
    for _ in range(2000):
        for j in range(12):
            rest = c[j] - q[j] @ slow + q[j, j] * slow[j]
            slow[j] = np.sign(rest) * max(abs(rest) - weight[j], 0.0) / q[j, j]
    assert settled and np.allclose(found, slow, atol=1e-8)
    assert 0 < np.count_nonzero(found == 0)


def test_additive_model_recovers_a_clean_daily_cycle(spark):
    hours = 24 * 60
    rows = []
    for key in (1, 2):
        for i in range(hours):
            t = START + i * HOUR
            rows.append((key, t, 10.0 * key + 0.01 * i + 3.0 * math.sin(2 * math.pi * i / 24)))
    df = spark.createDataFrame(rows, "k long, ds timestamp_ntz, y double")
    spec = additive.ModelSpec(yearly=False, weekly=False, daily=True)
    model = additive.fit_additive(df, ["k"], "ds", "y", spec)
    pred = additive.predict_additive(model, df, ["k"], "ds", spec)
    err = pred.agg(F.max(F.abs(F.col("yhat") - F.col("y"))).alias("e")).first()["e"]
    assert err < 0.05


def test_additive_fit_shuffles_once_and_follows_the_series_statistics(spark):
    rows = [(k, START + i * HOUR, math.sin(i) * k) for k, n in ((1, 90), (2, 2), (3, 31), (4, 1)) for i in range(0, n * k, k)]
    df = spark.createDataFrame(rows + [(1, START - HOUR, None), (None, START, 1.0), (None, START + HOUR, 2.0)], "k long, ds timestamp_ntz, y double")
    model = additive.fit_additive(df, ["k"])
    assert model._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    stats, places = additive.training_stats(df, ["k"])
    names = ["k", "n", "t0", "t_span", "y_scale", "yearly", "weekly", "daily", "span_days", "min_step_hours"]
    found = {r["k"]: r for r in model.collect()}
    assert {k: tuple(r[c] for c in names) for k, r in found.items()} == {r["k"]: tuple(r[c] for c in names) for r in stats.dropna(subset=["k"]).collect()}
    knots = {k: [] for k in found}
    for r in additive.changepoints(stats, places, ["k"]).orderBy("k", "j").collect():
        knots[r["k"]].append(r["knot_t"])
    assert {k: r["knots"] for k, r in found.items()} == knots


def test_repeated_values_are_followed_side_by_side(spark):
    values = [(1.0, 2.0), (1.0, None), (1.0, 3.0), (5.0, 3.0), (5.0, 3.0), (None, 3.0), (5.0, 3.0), (5.0, 4.0)]
    rows = [(k, START + (i + (i > 4) * gap) * HOUR, *v) for k, gap in ((1, 0), (2, 1)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k long, ds timestamp_ntz, a double, b double")
    runs = frames.repeated_values(df, ["a", "b"], 2, ["k"])
    long = df.selectExpr("k", "ds", "stack(2, 'a', a, 'b', b) as (channel, value)")
    expected = frames.value_runs(long, "value", ["k", "channel"]).where("hours >= 2")
    columns = ["k", "channel", "start_ds", "end_ds", "hours"]
    assert sorted(map(tuple, runs.select(*columns, "value").collect())) == sorted(map(tuple, expected.select(*columns, "first_value").collect()))
    plan = runs._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")  # a row for each column only after the one pass over the series
