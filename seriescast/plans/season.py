"""Oil temperature a year ahead, with one yearly cycle learned from the whole fleet.

A transformer that has reported for a few weeks can't show how its year will go, but the rest of the fleet can.
Every transformer has a level and a daily cycle of its own; the yearly and monthly cycles are shared.  All of them
are fitted at once: each transformer's own terms are eliminated from its equations where its readings lie,
and what is left, 30 equations whatever the size of the fleet, is summed and solved for the shared terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions.timecols import epoch_days
from seriescast.operators import frames
from seriescast.operators.additive import DAILY, MONTHLY, YEARLY, Seasonality, fourier_terms
from seriescast.plans.ingest import checkpointed_clean_series
from seriescast.plans.results import publish
from seriescast.session import run_folder
from seriescast.sources.tables import store

KEY = "transformer_id"
OWN = [DAILY]
SHARED = [YEARLY, MONTHLY]


@dataclass
class FleetSeason:
    """Weights of the shared cycles, and a table with each transformer's ``own`` level and daily weights."""

    shared: list[float]
    own: DataFrame


def _terms(days: np.ndarray, seasons: Sequence[Seasonality]) -> np.ndarray:
    """The columns of ``fourier_terms`` for each of the ``seasons``, side by side."""
    angles = [2 * np.pi * i * days / s.period for s in seasons for i in range(1, s.order + 1)]
    return np.column_stack([wave(angle) for angle in angles for wave in (np.sin, np.cos)])


def _without_own_terms(rows: pd.DataFrame) -> pd.DataFrame:
    """One transformer's equations for the shared weights, and its own weights as a function of them."""
    days, value = rows["days"].to_numpy(), rows["OT"].to_numpy()
    mean = value.mean()
    own, shared = np.column_stack([np.ones(len(days)), _terms(days, OWN)]), _terms(days, SHARED)
    right = np.column_stack([value - mean, shared])
    square = own.T @ own + np.diag([0.0] + [1.0] * (own.shape[1] - 1))
    solved = np.linalg.solve(square, own.T @ right)
    left = shared.T @ right - (shared.T @ own) @ solved
    solved[0, 0] += mean
    return pd.DataFrame({KEY: [rows[KEY].iloc[0]], "solved": [solved.tolist()], "equations": [left.ravel()]})


def fit_fleet_season(series: DataFrame) -> FleetSeason | None:
    """Fit all transformers' known ``OT`` together; None without any.

    Minimises the squared errors over all rows plus the squares of all weights of the cycles; levels are free.
    """
    known = series.where(F.col("OT").isNotNull()).select(KEY, epoch_days("ds").alias("days"), "OT")
    parts = known.groupBy(KEY).applyInPandas(_without_own_terms, f"{KEY} long, solved array<array<double>>, equations array<double>")
    parts = store(parts, run_folder(series.sparkSession, "fleet-season"), "equations")
    total = parts.select(F.posexplode("equations").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).toPandas()
    if total.empty:
        return None
    equations = total.sort_values("at")["x"].to_numpy()
    size = 2 * sum(s.order for s in SHARED)
    equations = equations.reshape(size, size + 1)
    shared = np.linalg.solve(equations[:, 1:] + np.eye(size), equations[:, 0]).tolist()
    weights = F.array(*map(F.lit, shared))

    def own(row: Column) -> Column:
        products = F.zip_with(F.slice(row, 2, size), weights, lambda x, w: x * w)
        return row[0] - F.aggregate(products, F.lit(0.0), lambda a, b: a + b)

    return FleetSeason(shared, parts.select(KEY, F.transform("solved", own).alias("own")))


def season_values(model: FleetSeason) -> dict[str, Column]:
    """``season`` and ``yhat`` of rows that have ``ds`` and their transformer's ``own`` weights."""
    days = epoch_days("ds")
    season = sum((t * w for t, w in zip([t for s in SHARED for t in fourier_terms(days, s)], model.shared)), F.lit(0.0))
    daily = sum((t * F.col("own")[i] for i, t in enumerate([t for s in OWN for t in fourier_terms(days, s)], 1)), F.lit(0.0))
    return {"season": season, "yhat": F.col("own")[0] + daily + season}


def season_ahead(series: DataFrame, periods: int) -> DataFrame:
    """Every transformer's ``season`` and ``yhat`` in the ``periods`` hours after its last row of ``series``."""
    model = fit_fleet_season(series)
    last = series.groupBy(KEY).agg(F.max("ds").alias("last"))
    if model is None or periods < 1:
        return last.where("false").select(KEY, F.col("last").alias("ds"), F.lit(0.0).alias("season"), F.lit(0.0).alias("yhat"))
    hour = F.expr("INTERVAL 1 HOUR")
    hours = F.sequence(F.col("last") + hour, F.col("last") + hour * periods, hour)
    return model.own.join(last, KEY).select(KEY, "own", F.explode(hours).alias("ds")).select(KEY, "ds", *[v.alias(c) for c, v in season_values(model).items()])


def holdout_season(series: DataFrame) -> DataFrame:
    """The last 30% of each transformer's rows as predicted by a model of all the others."""
    split = frames.with_split_boundary(frames.split_by_test_fraction(series, 0.3, [KEY]), [KEY])
    rows = split.select(KEY, "ds", F.col("OT").alias("actual"), "split", "split_ds")
    model = fit_fleet_season(split.where(F.col("split") == "train"))
    if model is None:
        return rows.withColumn("predicted", F.lit(None).cast("double"))
    return rows.join(model.own, KEY, "left").withColumn("predicted", season_values(model)["yhat"]).drop("own")


def fleet_season_forecast(spark: SparkSession, folder: str, periods: int = 8760, out: str | None = None) -> DataFrame:
    """Job: oil temperature of the next ``periods`` hours, a year by default, for every transformer with any reading of it.

    ``out`` gets the table ``season_ahead`` that is returned, and the ``forecast`` and ``scores`` of a holdout.
    """
    target = out or run_folder(spark, "season")
    series = checkpointed_clean_series(spark, folder).select(KEY, "ds", "OT")
    publish(spark, target, "season", holdout_season(series))
    return store(season_ahead(series, periods), target, "season_ahead")
