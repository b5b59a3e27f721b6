"""Additive trend + seasonality model for many keyed series.

``yhat = s * (m + k*t + sum_j delta_j * max(t - c_j, 0) + sum_i beta_i * f_i(d))``

* ``t`` runs from 0 to 1 over a series' training span, ``s`` is its largest
  absolute training value, ``d`` is fractional days since 1970-01-01.
* Changepoints ``c_j`` sit at training rows ``round_half_even(j*(h-1)/S)``,
  ``h = floor(0.8 n)``, ``S = min(25, h-1)``.
* Fourier terms ``sin/cos(2*pi*i*d/P)`` for each enabled seasonality.
* The estimate is the posterior mode of the Gaussian likelihood with priors
  ``k, m ~ N(0, 5^2)``, ``beta ~ N(0, 10^2)``, ``delta ~ Laplace(0, 0.05)``,
  ``sigma ~ half-N(0, 0.5^2)``: it minimises
  ``n ln sigma + RSS/(2 sigma^2) + 2 sigma^2 + (k^2+m^2)/50 + sum beta^2/200 + 20 sum|delta|``.

How it runs on Spark:

1. The times and values of each series meet in one task, the only time that they
   are shuffled; their span, scale, smallest step and changepoints are found there.
2. The task builds the design matrix in NumPy, a block of rows at a time, and
   reduces it to normal equations.
3. The small system is solved exactly there (see ``solve_posterior_mode``).
4. The model is a DataFrame (one row per series, coefficients as arrays): it
   joins to any frame to predict, and saves as a table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from seriescast.functions.timecols import epoch_days, epoch_seconds

#: Rows of a series whose design matrix is held at once.
BLOCK_ROWS = 1 << 16


@dataclass(frozen=True)
class Seasonality:
    name: str
    period: float  # days
    order: int


# Built-in seasonalities: period in days and Fourier order.
YEARLY = Seasonality("yearly", 365.25, 10)
WEEKLY = Seasonality("weekly", 7.0, 3)
DAILY = Seasonality("daily", 1.0, 4)
MONTHLY = Seasonality("monthly", 30.5, 5)


@dataclass(frozen=True)
class ModelSpec:
    """Settings of the additive model.  ``None`` turns a seasonality on from the data."""

    yearly: bool | None = None
    weekly: bool | None = None
    daily: bool | None = None
    extra: tuple[Seasonality, ...] = field(default_factory=tuple)
    changepoints: int = 25
    changepoint_range: float = 0.8


# Automatic seasonalities, as the decomposition and load forecasts use.
AUTO = ModelSpec()
# Yearly and daily forced on, weekly off, plus a monthly term: the direct forecast.
FIXED = ModelSpec(yearly=True, weekly=False, daily=True, extra=(MONTHLY,))

_MODEL_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("t0", T.DoubleType()),
    T.StructField("t_span", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("knots", T.ArrayType(T.DoubleType())),
    T.StructField("yearly", T.BooleanType()),
    T.StructField("weekly", T.BooleanType()),
    T.StructField("daily", T.BooleanType()),
]


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def fourier_terms(days: Column, s: Seasonality) -> list[Column]:
    """``[sin_1, cos_1, …, sin_K, cos_K]`` of ``2*pi*i*days/period``."""
    out = []
    for i in range(1, s.order + 1):
        arg = days * F.lit(2.0 * math.pi * i / s.period)
        out += [F.sin(arg), F.cos(arg)]
    return out


def fourier_features(df: DataFrame, period: float = 30.5, order: int = 5, ts: str = "ds") -> DataFrame:
    """Add ``sin_i``/``cos_i`` columns of a custom seasonality for ``i = 1..order``."""
    d = epoch_days(F.col(ts))
    cols = []
    for i in range(1, order + 1):
        arg = d * F.lit(2.0 * math.pi * i / period)
        cols += [F.sin(arg).alias(f"sin_{i}"), F.cos(arg).alias(f"cos_{i}")]
    return df.select("*", *cols)


def _flag(spec_value: bool | None, auto: Column) -> Column:
    return auto if spec_value is None else F.lit(bool(spec_value))


def seasonality_flags(span_days: Column, min_step_hours: Column, spec: ModelSpec = AUTO) -> dict[str, Column]:
    """Which built-in seasonalities are on, from the training span and smallest step."""
    return {
        "yearly": _flag(spec.yearly, span_days >= 730),
        "weekly": _flag(spec.weekly, (span_days >= 14) & (min_step_hours < 168)),
        "daily": _flag(spec.daily, (span_days >= 2) & (min_step_hours < 24)),
    }


def training_stats(train: DataFrame, keys, ts: str = "ds", value: str = "y", spec: ModelSpec = AUTO) -> DataFrame:
    """Per-series fit settings from its non-null training rows.

    Returns ``(keys…, n, t0, t_span, y_scale, knots, yearly, weekly, daily,
    span_days, min_step_hours)`` plus ``_rows``: the training rows with their
    0-based position and scaled time, for the caller to reuse.
    """
    k = _keys(keys)
    w = Window.partitionBy(*k).orderBy(ts)
    rows = train.where(F.col(value).isNotNull()).select(*k, ts, value)
    rows = rows.withColumn("_pos", (F.row_number().over(w) - 1).cast("long")).withColumn(
        "_step_h", (epoch_seconds(F.col(ts)) - epoch_seconds(F.lag(ts).over(w))) / F.lit(3600.0)
    )
    stats = rows.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(epoch_seconds(F.col(ts))).alias("t0"),
        F.max(epoch_seconds(F.col(ts))).alias("t1"),
        F.max(F.abs(F.col(value))).alias("_absmax"),
        F.min("_step_h").alias("min_step_hours"),
    ).where(F.col("n") >= 2)
    stats = stats.withColumn("t_span", F.col("t1") - F.col("t0")).withColumn(
        "y_scale", F.when(F.col("_absmax") > 0, F.col("_absmax")).otherwise(F.lit(1.0))
    )
    stats = stats.withColumn("span_days", F.col("t_span") / F.lit(86400.0))
    for name, flag in seasonality_flags(F.col("span_days"), F.col("min_step_hours"), spec).items():
        stats = stats.withColumn(name, flag)
    # Changepoint positions.
    h = F.floor(F.col("n").cast("double") * F.lit(spec.changepoint_range))
    n_cp = F.least(F.lit(spec.changepoints).cast("long"), h - 1)
    stats = stats.withColumn("_h", h).withColumn("_S", F.greatest(n_cp, F.lit(0).cast("long")))
    stats = stats.withColumn(
        "_cp_pos",
        F.when(
            F.col("_S") >= 1,
            F.transform(
                F.sequence(F.lit(1).cast("long"), F.col("_S")),
                lambda j: F.bround(j.cast("double") * (F.col("_h") - 1).cast("double") / F.col("_S").cast("double"), 0).cast("long"),
            ),
        ).otherwise(F.array().cast("array<long>")),
    )
    return stats, rows


def changepoints(stats: DataFrame, rows: DataFrame, keys, ts: str = "ds") -> DataFrame:
    """``(keys…, j, position, knot_ds, knot_t)``: the changepoints of each series."""
    k = _keys(keys)
    pos = stats.select(*k, "t0", "t_span", F.posexplode("_cp_pos").alias("_j", "position"))
    knots = pos.join(rows.select(*k, F.col("_pos").alias("position"), ts), [*k, "position"])
    return knots.select(
        *k,
        (F.col("_j") + 1).cast("int").alias("j"),
        "position",
        F.col(ts).alias("knot_ds"),
        ((epoch_seconds(F.col(ts)) - F.col("t0")) / F.col("t_span")).alias("knot_t"),
    )


def series_settings(seconds: np.ndarray, y: np.ndarray, spec: ModelSpec) -> dict:
    """The settings of one series of two values or more, in order of time, by the rules of ``training_stats``."""
    n, span, largest = len(seconds), float(seconds[-1] - seconds[0]), float(np.abs(y).max())
    days, step = span / 86400.0, float(np.diff(seconds).min()) / 3600.0
    h = int(n * spec.changepoint_range)
    count = max(min(spec.changepoints, h - 1), 0)
    places = np.rint(np.arange(1, count + 1) * float(h - 1) / max(count, 1)).astype(np.int64)
    automatic = {"yearly": days >= 730, "weekly": days >= 14 and step < 168, "daily": days >= 2 and step < 24}
    chosen = {name: bool(auto if getattr(spec, name) is None else getattr(spec, name)) for name, auto in automatic.items()}
    return {
        "n": n, "t0": float(seconds[0]), "t_span": span, "y_scale": largest if largest != 0 else 1.0,
        "knots": ((seconds[places] - seconds[0]) / (span or 1.0)).tolist(), **chosen, "span_days": days, "min_step_hours": step,
    }


def design(seconds: np.ndarray, settings: dict, spec: ModelSpec) -> np.ndarray:
    """Design matrix ``[1, t, hinges…, fourier…]`` of one series at times given in epoch seconds."""
    t = (seconds - settings["t0"]) / (settings["t_span"] or 1.0)
    columns = [np.ones_like(t), t, *(np.maximum(t - c, 0.0) for c in settings["knots"])]
    active = [s for s in (YEARLY, WEEKLY, DAILY) if settings[s.name]]
    for s in (*active, *spec.extra):
        for i in range(1, s.order + 1):
            angle = seconds / 86400.0 * (2.0 * math.pi * i / s.period)
            columns += [np.sin(angle), np.cos(angle)]
    return np.column_stack(columns)


def _blocks(n: int) -> list[slice]:
    """Row ranges that keep a design matrix at some tens of megabytes however long the series is."""
    return [slice(start, start + BLOCK_ROWS) for start in range(0, n, BLOCK_ROWS)]


# --- normal equations -------------------------------------------------------

def minimise_with_signs(q: np.ndarray, c: np.ndarray, weight: np.ndarray, theta: np.ndarray,
                        max_steps: int = 1000) -> tuple[np.ndarray, int, bool]:
    """Minimise ``theta' q theta / 2 - c' theta + sum(weight * |theta|)`` exactly.

    Keeps a set of non-zero coefficients with assumed signs, solves for them,
    and goes along that direction to the best point at which a sign changes; a
    zero coefficient joins when its slope exceeds its weight.  Returns the
    minimiser, the steps taken and whether it was reached.
    """
    theta, free = theta.copy(), weight == 0
    sign = np.where(free, 0.0, np.sign(theta))
    tolerance = 1e-11 * np.abs(c).max(initial=1e-300) + 1e-7 * weight.max(initial=0.0)
    for step in range(max_steps):
        slope = q @ theta - c
        active = free | (sign != 0)
        if not active.any() or np.abs(slope + weight * sign)[active].max() <= tolerance:
            excess = np.where(active, -np.inf, np.abs(slope) - weight)
            enters = int(np.argmax(excess))
            if excess[enters] <= tolerance:
                return theta, step, True
            sign[enters], active[enters] = -np.sign(slope[enters]), True
        at = np.flatnonzero(active)
        target = np.zeros(len(theta))
        part = q[np.ix_(at, at)]
        try:
            target[at] = np.linalg.solve(part, (c - weight * sign)[at])
        except np.linalg.LinAlgError:
            target[at] = np.linalg.lstsq(part, (c - weight * sign)[at], rcond=None)[0]
        crossing = np.flatnonzero(~free & (theta * target < 0))
        points = [target]
        for j in crossing:
            point = theta + theta[j] / (theta[j] - target[j]) * (target - theta)
            point[j] = 0.0
            points.append(point)
        theta = min(points, key=lambda x: x @ q @ x / 2 - c @ x + weight @ np.abs(x))
        sign = np.where(free, 0.0, np.sign(theta))
    return theta, max_steps, False


def solve_posterior_mode(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, trend_len: int,
                         max_rounds: int = 500) -> tuple[np.ndarray | None, float, int]:
    """Posterior mode of the additive model from its normal equations.

    Alternates the closed-form ``sigma^2`` of the current residual sum of
    squares with the exact minimum for that ``sigma^2``, where the normal priors
    are ridge weights and the Laplace prior on the changepoint slopes is a
    weight on their absolute values.  Returns the coefficients, ``sigma`` and
    the number of linear solves; coefficients are ``None`` if it did not settle.
    """
    p = len(xty)
    ridge = np.full(p, 1.0 / 100.0)
    ridge[:2] = 1.0 / 25.0
    ridge[2:trend_len] = 0.0
    absolute = np.zeros(p)
    absolute[2:trend_len] = 1.0 / 0.05

    def noise(theta: np.ndarray) -> float:
        rss = max(yty - 2.0 * theta @ xty + theta @ xtx @ theta, 0.0)
        return max(2.0 * rss / (n + math.sqrt(n * n + 16.0 * rss)), 1e-18)

    # The noise of the unpenalised fit is the least possible, so slopes are not flattened at the start.
    theta, solves = np.zeros(p), 0
    sigma2 = noise(np.linalg.lstsq(xtx, xty, rcond=None)[0])
    for _ in range(max_rounds):
        theta, steps, settled = minimise_with_signs(xtx + sigma2 * np.diag(ridge), xty, sigma2 * absolute, theta)
        solves += steps
        before, sigma2 = sigma2, noise(theta)
        if settled and abs(sigma2 - before) <= 1e-10 * before + 1e-17:
            return theta, math.sqrt(sigma2), solves
    return None, math.nan, solves


def _by_series(rows: DataFrame, settings: DataFrame, keys: list[str]):
    """Each series' rows beside its settings, whose keys get a ``_`` in front: both may stem from one table."""
    apart = settings.withColumnsRenamed({c: f"_{c}" for c in keys})
    return rows.groupBy(*keys).cogroup(apart.groupBy(*[f"_{c}" for c in keys]))


def _fit_one(spec: ModelSpec, keys: list[str], schema: pa.Schema):
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """The settings of one series with its fitted coefficients."""
        if rows.num_rows < 2:
            return schema.empty_table()
        order = np.argsort(rows["_seconds"].to_numpy(), kind="stable")
        seconds, y = (rows[c].to_numpy()[order] for c in ("_seconds", "_y"))
        series = series_settings(seconds, y, spec)
        y = y / series["y_scale"]
        xtx, xty = 0.0, 0.0
        for part in _blocks(len(y)):
            x = design(seconds[part], series, spec)
            xtx, xty = xtx + x.T @ x, xty + x.T @ y[part]
        trend_len = 2 + len(series["knots"])
        theta, sigma, solves = solve_posterior_mode(xtx, xty, float(y @ y), len(y), trend_len)
        series |= {c: value.as_py() for c, value in zip(keys, key)}
        series |= {"theta": None, "sigma": None, "delta_scale": None, "iterations": solves}
        if theta is not None:
            slopes = np.abs(theta[2:trend_len])
            series |= {"theta": theta.tolist(), "sigma": sigma, "delta_scale": float(slopes.mean()) if len(slopes) else 0.0}
        return pa.Table.from_pylist([series], schema=schema)

    return run


def fit_additive(train: DataFrame, keys, ts: str = "ds", value: str = "y", spec: ModelSpec = AUTO) -> DataFrame:
    """Fit one model per series on the non-null ``value`` rows of ``train``.

    Series with fewer than two training values or a null key get no model row; one whose
    solution did not settle has null ``theta``, so its predictions are null.  Returns
    ``(keys…, n, t0, t_span, y_scale, knots, yearly, weekly, daily,
    span_days, min_step_hours, theta, sigma, delta_scale, iterations)``.
    """
    k = _keys(keys)
    known = train.where(F.col(value).isNotNull()).dropna(subset=k)
    values = known.select(*k, epoch_seconds(F.col(ts)).cast("double").alias("_seconds"), F.col(value).cast("double").alias("_y"))
    solved = T.StructType(
        [*[values.schema[c] for c in k],
         *_MODEL_FIELDS,
         T.StructField("span_days", T.DoubleType()),
         T.StructField("min_step_hours", T.DoubleType()),
         T.StructField("theta", T.ArrayType(T.DoubleType())),
         T.StructField("sigma", T.DoubleType()),
         T.StructField("delta_scale", T.DoubleType()),
         T.StructField("iterations", T.IntegerType())]
    )
    return values.groupBy(*k).applyInArrow(_fit_one(spec, k, to_arrow_schema(solved)), solved)


def _predict_one(spec: ModelSpec, width: float | None, outputs: list[str]):
    z = None if width is None else NormalDist().inv_cdf((1.0 + width) / 2.0)

    def run(rows: pa.Table, model: pa.Table) -> pa.Table:
        """The rows of one series with their predictions."""
        fitted = model.to_pylist()[0] if model.num_rows else {"theta": None}
        seconds = rows["_seconds"].to_numpy()
        found = np.full((len(outputs), len(seconds)), np.nan)
        if fitted["theta"] is not None:
            theta, trend_len, scale = np.array(fitted["theta"]), 2 + len(fitted["knots"]), fitted["y_scale"]
            for part in _blocks(len(seconds)):
                x = design(seconds[part], fitted, spec)
                trend = scale * (x[:, :trend_len] @ theta[:trend_len])
                seasonal = scale * (x[:, trend_len:] @ theta[trend_len:])
                found[:3, part] = trend, seasonal, trend + seasonal
                if z is not None:
                    ahead = np.maximum(x[:, 1] - 1.0, 0.0)
                    jumps = 2.0 / 3.0 * fitted["delta_scale"] ** 2 * len(fitted["knots"]) * ahead**3
                    half = z * scale * np.sqrt(fitted["sigma"] ** 2 + jumps)
                    found[3:, part] = found[2, part] - half, found[2, part] + half
        out = rows.drop_columns(["_seconds"])
        for name, column in zip(outputs, found):
            out = out.append_column(name, pa.array(column, pa.float64(), mask=np.isnan(column)))
        return out

    return run


def predict_additive(model: DataFrame, frame: DataFrame, keys, ts: str = "ds", spec: ModelSpec = AUTO,
                     interval_width: float | None = None) -> DataFrame:
    """Attach ``trend``, ``additive_terms`` and ``yhat`` to every row of ``frame``.

    Rows of series without a model get nulls.  With ``interval_width`` the
    bounds ``yhat_lower``/``yhat_upper`` are added: the noise scale on history
    and, beyond the training span (``t > 1``), the variance of future
    changepoints arriving at the training rate with Laplace(0, mean |delta|)
    slope jumps, ``(2/3) * lambda^2 * S * (t-1)^3``.
    """
    k = _keys(keys)
    outputs = ["trend", "additive_terms", "yhat"] + ([] if interval_width is None else ["yhat_lower", "yhat_upper"])
    rows = frame.drop(*outputs).withColumn("_seconds", epoch_seconds(F.col(ts)).cast("double"))
    fitted = model.select(*k, *[f.name for f in _MODEL_FIELDS], "theta", "sigma", "delta_scale")
    schema = T.StructType([f for f in rows.schema if f.name != "_seconds"] + [T.StructField(c, T.DoubleType()) for c in outputs])
    return _by_series(rows, fitted, k).applyInArrow(_predict_one(spec, interval_width, outputs), schema)


def future_frame(history: DataFrame, periods: int | Column = 48, keys=(), ts: str = "ds", step_hours: int = 1,
                 per_series: Sequence[str] = ()) -> DataFrame:
    """History timestamps of each series plus ``periods`` further hourly steps.

    ``history`` is unique on ``(keys…, ts)``.  ``periods`` may be an expression over the
    ``per_series`` columns of ``history``, which have one value in each series.  ``is_future`` marks
    the added rows; ``periods = 0`` gives the history only.
    """
    k = _keys(keys)
    hist = history.select(*k, ts).withColumn("is_future", F.lit(False))
    last = history.groupBy(*k).agg(F.max(ts).alias("_last"), *[F.first(c).alias(c) for c in per_series])
    p = periods if isinstance(periods, Column) else F.lit(int(periods))
    step = F.expr(f"INTERVAL {int(step_hours)} HOUR")
    future = last.where(p > 0).select(
        *k,
        F.explode(F.sequence(F.col("_last") + step, F.col("_last") + step * p.cast("int"), step)).alias(ts),
    ).withColumn("is_future", F.lit(True))
    return hist.unionByName(future)
