"""Forecasting jobs against results worked out in plain Python, NumPy and pandas."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriescast.functions.timecols import parse_timestamps
from seriescast.operators import additive, frames
from seriescast.plans import forecast, ingest
from seriescast.sources.tables import read_series_csv, write_results
from tests.conftest import assert_same_rows

START = datetime.datetime(2023, 3, 1)


def _hour(i: int) -> datetime.datetime:
    return START + datetime.timedelta(hours=i)


@pytest.fixture(scope="module")
def clean(spark):
    """Made-up series: one with a daily cycle, a gap and one spike, and one with a single value."""
    rows = [(1, _hour(i), 40 + 0.01 * i + 5 * math.sin(math.pi * i / 12) + math.cos(7.0 * i) / 4) for i in range(720) if i != 100]
    rows[400] = (*rows[400][:2], 140.0)
    rows += [(2, _hour(0), 30.0), (2, _hour(1), None)]
    return spark.createDataFrame(rows, "transformer_id long, ds timestamp_ntz, OT double")


def test_transformers_without_a_fit_keep_their_rows(clean):
    out = forecast.operational_forecast(clean, periods=5, interval_width=0.8)
    rows = out.groupBy("transformer_id").agg(F.count("*"), F.count("yhat"), F.count("yhat_lower"), F.count("yhat_upper")).collect()
    assert sorted(map(tuple, rows)) == [(1, 724, 724, 724, 724), (2, 7, 0, 0, 0)]


def test_prediction_follows_the_formula(clean, spark):
    spec = additive.ModelSpec(extra=(additive.MONTHLY,))
    model = additive.fit_additive(clean, ["transformer_id"], "ds", "OT", spec)
    fitted = model.first()
    ahead = spark.createDataFrame([(1, _hour(i)) for i in (0, 333, 800, 2000)], "transformer_id long, ds timestamp_ntz")
    got = additive.predict_additive(model, ahead, ["transformer_id"], "ds", spec, interval_width=0.8).orderBy("ds").collect()
    assert (fitted["yearly"], fitted["weekly"], fitted["daily"]) == (False, True, True)
    for row in got:
        seconds = (row["ds"] - datetime.datetime(1970, 1, 1)).total_seconds()
        t, theta = (seconds - fitted["t0"]) / fitted["t_span"], iter(fitted["theta"])
        trend = next(theta) + next(theta) * t + sum(next(theta) * max(t - c, 0) for c in fitted["knots"])
        season = 0.0
        for period, order in ((7, 3), (1, 4), (30.5, 5)):
            for i in range(1, order + 1):
                angle = 2 * math.pi * i * seconds / 86400 / period
                season += next(theta) * math.sin(angle) + next(theta) * math.cos(angle)
        scale, late = fitted["y_scale"], max(t - 1, 0)
        half = 1.2815515655 * scale * math.sqrt(fitted["sigma"] ** 2 + 2 / 3 * fitted["delta_scale"] ** 2 * 25 * late**3)
        expected = [scale * trend, scale * season, scale * (trend + season), scale * (trend + season) - half, scale * (trend + season) + half]
        assert np.allclose(row[2:], expected, rtol=1e-8)


def test_spike_is_flagged_and_interpolated(clean):
    flagged = forecast.anomaly_flags(clean).where("is_anomaly").collect()
    spike = max(flagged, key=lambda r: r["value"])
    assert spike["value"] == 140.0 and len(flagged) < 5
    repaired = {r["ds"]: r for r in forecast.repair_series(clean, ["OT"]).where("transformer_id = 1").collect()}
    before, here, after = (repaired[spike["ds"] + datetime.timedelta(hours=h)] for h in (-1, 0, 1))
    assert here["was_anomaly"] and here["raw"] == 140.0
    assert math.isclose(here["value"], (before["value"] + after["value"]) / 2)
    assert len(repaired) == 719


def test_both_decompositions_share_one_fit(clean):
    with_trend, without = (forecast.decompose(clean, flag).where("transformer_id = 1").orderBy("ds").toPandas() for flag in (False, True))
    assert np.allclose(with_trend["OT_trend"], without["OT_trend"])
    assert np.allclose(with_trend["OT_seasonality"] - with_trend["OT_trend"], without["OT_seasonality"])
    assert (without["split"] == "test").sum() == math.ceil(0.3 * 719)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir.rstrip('/')}/sf0.001"


def _regress(rows, features, target):
    """Least squares on all but the last 30 percent of the rows, applied to every row."""
    train = rows.iloc[: len(rows) - math.ceil(0.3 * len(rows))].dropna(subset=[*features, target])
    x, y = train[features].to_numpy(), train[target].to_numpy()
    weights = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-10) @ (y - y.mean())
    return (rows[features] - x.mean(axis=0)).to_numpy() @ weights + y.mean()


def test_written_results_are_replaced_by_partition(spark, tmp_path):
    path = str(tmp_path / "results")
    write_results(spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "model string, n int"), path, ["model"])
    write_results(spark.createDataFrame([("b", 4)], "model string, n int"), path, ["model"])
    assert sorted(map(tuple, spark.read.parquet(path).select("model", "n").collect())) == [("a", 1), ("b", 4)]


def test_ingest_writes_the_clean_series_and_the_quarantine(spark, folder, tmp_path):
    paths = [str(tmp_path / name) for name in ("clean", "quarantine")]
    ingest.run_ingest(spark, folder, *paths)
    for path, job in zip(paths, (ingest.ingest_readings, ingest.quarantine_readings)):
        expected = job(spark, folder)
        assert_same_rows(spark.read.parquet(path).select(*expected.columns).collect(), expected.collect())


def test_csv_becomes_a_design_matrix_with_components(spark, tmp_path):
    path = tmp_path / "series.csv"
    path.write_text("ds,HUFL,OT\n2023-03-01 00:00:00,1.5,30\n2023-03-01 01:00:00,,31\nnot a time,2.5,32\n")
    rows = parse_timestamps(read_series_csv(spark, str(path), "ds string, HUFL double, OT double"))
    trend = frames.select_series(rows, "OT", "trend").where("trend = 30")
    table = frames.design_matrix(frames.attach_components(rows, trend, ["trend"]), ["HUFL", "trend"], "OT")
    assert table.columns == ["ds", "const", "HUFL", "trend", "OT"]
    expected = [(_hour(0), 1.0, 1.5, 30.0, 30.0), (_hour(1), 1.0, None, None, 31.0), (None, 1.0, 2.5, None, 32.0)]
    assert_same_rows(table.collect(), expected)


def test_repaired_channels_are_put_side_by_side_without_another_shuffle(clean):
    plan = forecast.repaired_wide(clean, ["OT"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") and "hashpartitioning(transformer_id" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(transformer_id" in line and ", ds#" in line]
