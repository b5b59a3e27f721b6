"""How much hotter each transformer runs than its loads and the rest of the fleet explain, month by month.

Oil temperature is taken as a level and four load effects of the transformer plus an effect of the hour that all
transformers reporting then share, which carries weather and season.  A transformer whose cooling fails drifts
above that.  All parts are fitted at once by least squares.  Each transformer's own part is a projection of its
readings, made once and written as a table; the effects of the hours then solve one linear system, whose matrix is
never formed: conjugate gradients only need its product with a vector, one pass over that table.

The driver holds a few numbers for each hour of the calendar (70 kB a year each), however large the fleet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions.timecols import epoch_seconds
from seriescast.plans.ingest import checkpointed_clean_series
from seriescast.schema import FORECAST_MEASURES
from seriescast.session import run_folder
from seriescast.sources.tables import store

KEY = "transformer_id"
LOADS = list(FORECAST_MEASURES)
#: Directions of a transformer's loads that vary less than this, beside the strongest one, count as constant.
RANK = 1e-9
PROJECTED = f"{KEY} long, hours array<int>, basis array<double>, rest array<double>"


def _project(rows: pd.DataFrame) -> pd.DataFrame:
    """One transformer's hours, an orthonormal basis of its level and loads there, and OT without that part."""
    loads = rows[LOADS].to_numpy(dtype=float)
    loads = loads - loads.mean(axis=0)
    size = np.linalg.norm(loads, axis=0)
    left, strength, _ = np.linalg.svd(loads / np.where(size > 0, size, 1.0), full_matrices=False)
    basis = np.column_stack([np.full(len(loads), len(loads) ** -0.5), left[:, strength > RANK]])
    value = rows["OT"].to_numpy(dtype=float)
    value = value - value.mean()
    rest = value - basis @ (basis.T @ value)
    return pd.DataFrame({KEY: [rows[KEY].iloc[0]], "hours": [rows["hour"].to_numpy(np.int32)], "basis": [basis.ravel()], "rest": [rest]})


def _transformers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Id, hours, basis and rest of each transformer."""
    for batch in batches:
        for i in range(len(batch)):
            hours, basis, rest = (batch.column(c)[i].values.to_numpy() for c in ("hours", "basis", "rest"))
            yield batch.column(KEY)[i].as_py(), hours, basis.reshape(len(hours), -1), rest


def _hourly_sums(projected: DataFrame, first: int, size: int, effects: np.ndarray | None = None) -> np.ndarray:
    """For every hour, the sum over transformers of their rest; with ``effects``, of what projecting those leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for _, hours, basis, rest in _transformers(batches):
            if effects is not None:
                rest = effects[hours - first]
                rest = rest - basis @ (basis.T @ rest)
            total[hours - first] += rest
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["at", "x"])

    sums = projected.mapInArrow(run, "at int, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas()
    total = np.zeros(size)
    total[sums["at"].to_numpy(dtype=np.int64)] = sums["x"].to_numpy(dtype=float)
    return total


def hour_effects(projected: DataFrame, first: int, counts: np.ndarray, tolerance: float = 1e-6, steps: int = 1000) -> np.ndarray:
    """The effect of each hour from ``first`` on, given the number of transformers that report in it.

    Stops once no hour's remaining error exceeds ``tolerance`` degrees for each of its transformers.
    """
    scale = np.maximum(counts, 1)
    effects = np.zeros(len(counts))
    error = _hourly_sums(projected, first, len(counts))
    ahead = error / scale
    strength = error @ ahead
    for _ in range(steps):
        if np.abs(error / scale).max(initial=0) <= tolerance:
            return effects
        product = _hourly_sums(projected, first, len(counts), ahead)
        step = strength / (ahead @ product)
        effects += step * ahead
        error -= step * product
        before, strength = strength, error @ (error / scale)
        ahead = error / scale + strength / before * ahead
    raise RuntimeError(f"the effects of the hours haven't settled after {steps} steps")


def monthly_excess(series: DataFrame) -> DataFrame:
    """Mean residual of each transformer and calendar month, over its rows with ``OT`` and all loads.

    ``series`` has one row per transformer and hour.  An hour in which one transformer reports alone has residual
    0.  The residuals are unique also where loads are constant or follow each other.
    """
    complete = series.dropna(subset=[*LOADS, "OT"]).select(KEY, (epoch_seconds("ds") / 3600).cast("int").alias("hour"), *LOADS, "OT")
    projected = complete.groupBy(KEY).applyInPandas(_project, PROJECTED)
    projected = store(projected, run_folder(series.sparkSession, "cooling"), "projected")
    reports = projected.select(F.explode("hours").alias("hour")).groupBy("hour").count().toPandas()
    hours = reports["hour"].to_numpy(dtype=np.int64)
    first = int(hours.min()) if len(hours) else 0
    counts = np.zeros(int(hours.max()) - first + 1 if len(hours) else 0)
    counts[hours - first] = reports["count"]
    effects = hour_effects(projected, first, counts) if len(hours) else counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, at, basis, rest in _transformers(batches):
            shared = effects[at - first]
            left = rest - shared + basis @ (basis.T @ shared)
            month, place = np.unique(at.astype("datetime64[h]").astype("datetime64[M]"), return_inverse=True)
            n = np.bincount(place)
            columns = [np.full(len(n), key), month.astype("datetime64[D]"), n, np.bincount(place, left) / n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [KEY, "month", "n", "excess"])

    return projected.mapInArrow(run, f"{KEY} long, month date, n long, excess double")


def cooling_condition(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Job: each transformer's unexplained heat by month, also written as the table ``cooling`` in ``out``.

    A rising ``excess`` points to failing cooling.  Months without a complete reading have no row.
    """
    return store(monthly_excess(checkpointed_clean_series(spark, folder)), out or run_folder(spark, "cooling"), "cooling")
