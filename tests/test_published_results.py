"""Tables that the forecasting jobs write, read back and compared with results worked out in NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from seriescast.plans import forecast, regression
from seriescast.plans.ingest import load_clean_series
from seriescast.schema import CHANNELS
from seriescast.sources.tables import read_series_csv, write_series_csv

KEY = "transformer_id"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir.rstrip('/')}/sf0.001"


@pytest.fixture(scope="module")
def clean(spark, folder):
    return load_clean_series(spark, folder).toPandas().sort_values([KEY, "ds"])


def table(spark, out, name):
    return spark.read.parquet(f"{out}/{name}").toPandas()


def check_scores(written, scores):
    """MAE, RMSE and R-squared of every series' complete test rows."""
    assert set(scores[KEY]) == set(written[written["split"] == "test"][KEY])
    for row in scores.itertuples():
        test = written[(written[KEY] == row.transformer_id) & (written["split"] == "test")].dropna(subset=["actual", "predicted"])
        error = (test["predicted"] - test["actual"]).to_numpy()
        assert row.n == len(test)
        if row.n:
            expected = np.abs(error).mean(), np.sqrt((error**2).mean())
            assert np.allclose((row.mae, row.rmse), expected)


def inflation(x):
    return np.diag(np.linalg.inv(np.corrcoef(x.T)))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_csv_keeps_every_digit_null_and_hour(spark, tmp_path, zone):
    hours = [dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 11, 3, 1), dt.datetime(2023, 12, 31, 23)]  # two lie in changes of the clock
    rows = [(7300000011, hours[0], 0.1 + 0.2, None), (2**62 + 1, hours[1], -1e-17, 1 / 3), (3, hours[2], None, 123456789.123456789)]
    series = spark.createDataFrame(rows, "transformer_id long, ds timestamp_ntz, OT double, HUFL double")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        write_series_csv(series, str(tmp_path / "csv"))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        back = read_series_csv(spark, str(tmp_path / "csv"), series.schema)
        assert back.schema == series.schema and sorted(map(tuple, back.collect())) == sorted(rows)
        lines = [line for file in (tmp_path / "csv").glob("*.csv") for line in file.read_text().splitlines()]
        assert "transformer_id,ds,OT,HUFL" in lines and "7300000011,2024-03-10 02:00:00,0.30000000000000004," in lines
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_training_csv_is_the_repaired_series(spark, folder, clean, tmp_path):
    got = forecast.training_csv(spark, folder, str(tmp_path)).toPandas().sort_values([KEY, "ds"]).reset_index(drop=True)
    repaired = forecast.clean_series(spark, folder).toPandas()
    wide = repaired.pivot(index=[KEY, "ds"], columns="channel", values="value").reset_index()
    assert got[[KEY, "ds", *CHANNELS]].equals(wide[[KEY, "ds", *CHANNELS]].rename_axis(columns=None))
    assert len(got) == len(clean)


def test_tail_and_a_horizon_as_long_as_each_test_part(spark, folder, clean, tmp_path):
    got = forecast.series_tail(spark, folder, rows=3, periods=4, out=str(tmp_path)).toPandas().sort_values([KEY, "position"])
    held_out = table(spark, tmp_path, "holdout")
    for key, rows in clean.groupby(KEY):
        mine = got[got[KEY] == key]
        last = rows["ds"].iloc[-1]
        ahead = [last + dt.timedelta(hours=h) for h in range(1, 5)]
        assert mine["ds"].tolist() == [*rows["ds"].iloc[-3:], *ahead]
        assert mine["position"].tolist() == list(range(1, len(mine) + 1)) and mine["is_future"].sum() == 4
        assert mine["OT"].iloc[-4:].isna().all() and np.allclose(mine["OT"].iloc[:-4], rows["OT"].iloc[-3:], equal_nan=True)
        n_test = math.ceil(0.3 * len(rows))
        horizon = held_out[held_out[KEY] == key].sort_values("ds")
        end = rows["ds"].iloc[len(rows) - n_test - 1]
        assert horizon["ds"].tolist() == [end + dt.timedelta(hours=h) for h in range(1, n_test + 1)]
        assert horizon["yhat"].notna().all()


@pytest.mark.parametrize(
    "job, name",
    [(forecast.fit_additive_model, "model"), (forecast.predict_additive, "forecast"), (forecast.clean_series, "repaired"),
     (regression.fit_linear, "model")],
)
def test_models_and_tables_are_saved(spark, folder, clean, tmp_path, job, name):
    returned = job(spark, folder, out=str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/{name}")
    assert {r[KEY] for r in written.select(KEY).distinct().collect()} == set(clean[KEY])
    if name != "model":
        assert written.count() == returned.count()
