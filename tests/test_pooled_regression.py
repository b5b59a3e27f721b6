"""The regression for the whole fleet against NumPy, on series built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from seriescast.plans.ingest import load_clean_series
from seriescast.plans.regression import fit_fleet, fleet_report, pooled_measured_regression, pooled_regression_frame
from seriescast.schema import COLLINEARITY_FEATURES

START = dt.datetime(2023, 1, 1)
SHAPE = "transformer_id long, ds timestamp_ntz, HUFL double, HULL double, LUFL double, LULL double, OT double"


def test_one_model_is_fitted_on_all_training_rows(spark):
    pick = np.random.default_rng(7)
    rows, train = [], []
    for key, n in ((1, 40), (2, 15)):
        for i in range(n):
            loads = pick.normal(size=4).tolist()
            values = [*loads, 20 + 3 * key + loads[0] - 2 * loads[2] + pick.normal()]
            rows.append((key, START + dt.timedelta(hours=i), *values))
            if i < n - np.ceil(0.3 * n):
                train.append(values)
    rows.append((3, START, None, 1.0, 1.0, 1.0, 5.0))  # a missing load: no say in the fit, no prediction
    train = np.array(train)
    weights = np.linalg.lstsq(np.column_stack([np.ones(len(train)), train[:, :4]]), train[:, 4], rcond=None)[0]
    got = {(r.transformer_id, r.ds): r for r in pooled_regression_frame(spark.createDataFrame(rows, SHAPE)).collect()}
    assert len(got) == len(rows) and got[3, START].predicted is None
    for key, ds, *loads, actual in rows[:-1]:
        assert got[key, ds].actual == actual
        assert got[key, ds].predicted == pytest.approx(weights[0] + np.dot(weights[1:], loads))
    assert sum(r.split == "train" for r in got.values() if r.transformer_id < 3) == len(train)


def test_no_rows_give_no_predictions(spark):
    empty = spark.createDataFrame([], SHAPE)
    assert pooled_regression_frame(empty).count() == 0
    assert fleet_report(None, pooled_regression_frame(empty)).count() == 0


def test_constant_and_collinear_loads(spark):
    rows = [(1, START + dt.timedelta(hours=i), float(i % 5), 3.0, 2.0 * (i % 5), float(i % 3), float(i)) for i in range(3)]
    model = fit_fleet(spark.createDataFrame([(*r, "train") for r in rows], SHAPE + ", split string"))
    found = dict(zip(model.features, model.vif))
    assert found["HULL"] is None and found["HUFL"] == found["LUFL"] == math.inf
    report = fleet_report(model, pooled_regression_frame(spark.createDataFrame(rows[:1], SHAPE))).collect()
    assert [r.position for r in sorted(report)] == [1, 2, 3, 4] and {(r.n_test, r.mae) for r in report} == {(0, None)}


def test_report_and_tables_equal_numpy(spark, data_dir, tmp_path):
    folder, out = f"{data_dir.rstrip('/')}/sf0.001", str(tmp_path)
    report = pooled_measured_regression(spark, folder, out).orderBy("position").toPandas()
    names = list(COLLINEARITY_FEATURES)
    rows = load_clean_series(spark, folder).toPandas().sort_values(["transformer_id", "ds"])
    place = rows.groupby("transformer_id").cumcount()
    n = rows.groupby("transformer_id")["ds"].transform("size")
    complete = rows[[*names, "OT"]].notna().all(axis=1)
    is_train = place < n - np.ceil(0.3 * n)
    train, test = (rows[complete & part][[*names, "OT"]].to_numpy() for part in (is_train, ~is_train))
    x, y = train[:, :4], train[:, 4]
    weights = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
    error = test[:, 4] - weights[0] - test[:, :4] @ weights[1:]
    assert report["feature"].tolist() == names
    assert np.allclose(report["coef"], weights[1:]) and np.allclose(report["intercept"], weights[0])
    assert np.allclose(report["vif"], np.diag(np.linalg.inv(np.corrcoef(x.T))))
    spread = np.linalg.eigvalsh(np.cov(x.T))[::-1]
    assert np.allclose(report["pc_variance_ratio"], spread / spread.sum())
    expected = [len(x), len(test), np.abs(error).mean(), np.sqrt((error**2).mean()), 1 - (error**2).mean() / test[:, 4].var()]
    assert np.allclose(report[["n_train", "n_test", "mae", "rmse", "r2"]].astype(float), expected)
    assert spark.read.parquet(f"{out}/model").count() == 4
    written = spark.read.parquet(f"{out}/forecast")
    assert written.count() == len(rows) and written.where("predicted is not null").count() == rows[names].notna().all(axis=1).sum()
