"""How each region's transformers should share the coming load, so that none comes needlessly near its oil limit.

Shifting load from one transformer to another cools the first and warms the second, each by its own rate.  The plan
makes the smallest distance to an oil limit in a region as large as it can be, then the next smallest, and so on:
all transformers that can still give or take load end up equally far from their limits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seriescast.functions.text import title_first
from seriescast.functions.timecols import epoch_seconds
from seriescast.plans.backtest import forecast_at, history_as_of
from seriescast.schema import FORECAST_MEASURES
from seriescast.session import run_folder
from seriescast.sources.tables import TelemetryTables, store

KEY = "transformer_id"
LOAD = "HUFL"
LOADS = [LOAD, *(m for m in FORECAST_MEASURES if m != LOAD)]
PLAN = f"{KEY} long, ds timestamp_ntz, region string, load double, warming double, allocated double, ot_before double, ot_after double"


def _load_effect(rows: pd.DataFrame) -> pd.DataFrame:
    weights = np.linalg.lstsq(rows[LOADS].to_numpy(dtype=float), rows["OT"].to_numpy(dtype=float), rcond=None)[0]
    return pd.DataFrame({KEY: [rows[KEY].iloc[0]], "warming": [weights[0]]})


def warming_rates(history: DataFrame) -> DataFrame:
    """Degrees that each transformer warms for a unit of ``HUFL``, from changes over 24 hours in ``history``.

    Least squares on the changes of all four loads, without an intercept; the solution with the least weights where
    loads follow each other.  Transformers without two complete readings a day apart have no row.
    """
    day_before = Window.partitionBy(KEY).orderBy("hour").rangeBetween(-24, -24)
    rows = history.select(KEY, (epoch_seconds("ds") / 3600).cast("long").alias("hour"), *LOADS, "OT")
    changes = rows.select(KEY, *[(F.col(c) - F.max(c).over(day_before)).alias(c) for c in [*LOADS, "OT"]]).dropna()
    return changes.groupBy(KEY).applyInPandas(_load_effect, f"{KEY} long, warming double")


def balanced_changes(margin: np.ndarray, warming: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Changes of load that sum to 0, lie between ``low`` (at most 0) and ``high`` (at least 0), and balance the margins.

    At a common margin every transformer takes what brings it there, as far as its bounds allow.  The sum falls as that
    margin grows, in straight lines between the margins at which a transformer meets a bound.
    """

    def changes(level: float) -> np.ndarray:
        return np.clip((margin - level) / warming, low, high)

    levels = np.sort(np.concatenate([margin - warming * low, margin - warming * high]))
    first, last = 0, len(levels) - 1
    while last - first > 1:
        middle = (first + last) // 2
        first, last = (middle, last) if changes(levels[middle]).sum() >= 0 else (first, middle)
    more, less = changes(levels[first]), changes(levels[last])
    gap = more.sum() - less.sum()
    return more + (less - more) * (np.clip(more.sum() / gap, 0, 1) if gap > 0 else 0)


def _share(rows: pd.DataFrame) -> pd.DataFrame:
    """The plan of one region for one hour."""
    load, before, warming = (rows[c].to_numpy(dtype=float) for c in ("load", "ot_before", "warming"))
    low, high = np.minimum(0, load), np.maximum(rows["rating_kva"].to_numpy(dtype=float) / 1000, load)
    change = balanced_changes(rows["oil_limit_c"].to_numpy(dtype=float) - before, warming, low - load, high - load)
    return rows.assign(allocated=np.clip(load + change, low, high), ot_after=before + warming * change)


def allocate(forecast: DataFrame, register: DataFrame) -> DataFrame:
    """Share the ``load`` of each region and hour of ``forecast`` among its transformers.

    ``forecast`` has a row per transformer and hour with ``load`` and ``ot_before``; ``register`` one per transformer
    with ``region``, ``warming``, ``oil_limit_c`` and ``rating_kva``.  A transformer that lacks any of these,
    or that load doesn't warm, keeps its load.  One task plans a region's hour: a row for each of its transformers.
    """
    rows = forecast.join(register, KEY, "left")
    takes_part = (F.col("warming") > 0) & F.col("region").isNotNull()
    for name in ("warming", "load", "ot_before", "oil_limit_c", "rating_kva"):
        takes_part = takes_part & F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double"))
    rows = rows.withColumn("takes_part", F.coalesce(takes_part, F.lit(False)))
    names = [f.split()[0] for f in PLAN.split(", ")]
    planned = rows.where("takes_part").groupBy("region", "ds").applyInPandas(lambda part: _share(part)[names], PLAN)
    return planned.unionByName(rows.where("not takes_part").withColumns({"allocated": F.col("load"), "ot_after": F.col("ot_before")}).select(*names))


def plan_load_allocation(spark: SparkSession, folder: str, run_ts: str = "2024-01-01 00:00:00", hours: int = 48, out: str | None = None) -> DataFrame:
    """Job: the allocation of load for the ``hours`` from ``run_ts``, as known then; written as the table ``plan`` in ``out``."""
    target = out or run_folder(spark, "allocation")
    history = store(history_as_of(spark, folder, run_ts), target, "history")
    heat = forecast_at(history, run_ts, hours).select(KEY, "ds", F.col("yhat").alias("ot_before"))
    load = forecast_at(history.select(KEY, "ds", F.col(LOAD).alias("OT")), run_ts, hours).select(KEY, "ds", F.col("yhat").alias("load"))
    tables = TelemetryTables(spark, folder)
    regions = tables.substations.groupBy("substation_id").agg(F.min(title_first("region")).alias("region"))
    assets = tables.transformers.join(regions, "substation_id", "left")
    assets = assets.groupBy(KEY).agg(F.min(F.struct("region", "oil_limit_c", "rating_kva")).alias("asset")).select(KEY, "asset.*")
    register = assets.join(warming_rates(history), KEY, "left")
    return store(allocate(heat.join(load, [KEY, "ds"], "left"), register), target, "plan")
