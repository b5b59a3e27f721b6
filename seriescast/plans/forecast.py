"""Oil-temperature and load forecasting jobs built on the additive model.

Splits are positional per transformer: the direct forecast trains on the first
``floor(0.7 n)`` clean rows, the decomposition and load forecasts on all but the
last ``ceil(0.3 n)`` rows, as the two halves of the original study did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.operators import additive, frames, interpolate
from seriescast.operators.additive import AUTO, FIXED, ModelSpec
from seriescast.plans.ingest import checkpointed_clean_series, load_clean_series
from seriescast.plans.results import publish
from seriescast.schema import CHANNELS, FORECAST_MEASURES
from seriescast.session import run_folder
from seriescast.sources.tables import read_series_csv, store, write_series_csv

KEY = "transformer_id"


# --- building blocks ----------------------------------------------------------

def train_rows(clean: DataFrame, rule: str = "fraction", value: str = "OT") -> DataFrame:
    """Clean rows with their ``split``; ``rule`` 'fraction' (first 70% train) or 'test' (last 30% test)."""
    if rule == "fraction":
        return frames.split_by_train_fraction(clean, 0.7, [KEY])
    return frames.split_by_test_fraction(clean, 0.3, [KEY])


def fit_on_split(split_df: DataFrame, value: str = "OT", spec: ModelSpec = AUTO, keys=(KEY,)) -> DataFrame:
    """Fit the additive model on the 'train' rows of a split frame."""
    train = split_df.where(F.col("split") == "train").select(*keys, "ds", F.col(value).alias("y"))
    return additive.fit_additive(train, list(keys), "ds", "y", spec)


def forecast_split(clean: DataFrame, value: str, spec: ModelSpec, rule: str, keys=(KEY,)) -> DataFrame:
    """Fit on the training rows of each series and predict at every row's ds.

    Returns the split frame with ``trend``, ``additive_terms``, ``yhat`` and
    ``split_ds``.
    """
    split_df = frames.split_by_train_fraction(clean, 0.7, list(keys)) if rule == "fraction" else frames.split_by_test_fraction(clean, 0.3, list(keys))
    split_df = frames.with_split_boundary(split_df, list(keys))
    model = fit_on_split(split_df, value, spec, keys)
    return additive.predict_additive(model, split_df, list(keys), "ds", spec)


# --- jobs ---------------------------------------------------------------------

def direct_forecast_frame(clean: DataFrame, spec: ModelSpec = FIXED) -> DataFrame:
    pred = forecast_split(clean.select(KEY, "ds", "OT"), "OT", spec, "fraction")
    return pred.select(
        KEY, "ds", F.col("OT").alias("actual"), F.col("yhat").alias("predicted"), "split", "split_ds"
    )


def direct_forecast(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Job: oil temperature forecast from its own history with the fixed-seasonality model.

    Writes the tables ``forecast`` and ``scores`` to ``out``.
    """
    return publish(spark, out, "direct-forecast", direct_forecast_frame(checkpointed_clean_series(spark, folder)))


def _training_frame(clean: DataFrame) -> DataFrame:
    """The fit's training rows: first ``floor(0.7 N)`` clean rows with non-null OT."""
    split_df = frames.split_by_train_fraction(clean.select(KEY, "ds", "OT"), 0.7, [KEY])
    return split_df.where((F.col("split") == "train") & F.col("OT").isNotNull()).select(KEY, "ds", F.col("OT").alias("y"))


def fit_additive_model_table(clean: DataFrame, spec: ModelSpec = AUTO) -> DataFrame:
    """The model table of the training rows (one row per transformer)."""
    return additive.fit_additive(_training_frame(clean), [KEY], "ds", "y", spec)


def fit_additive_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Job: fitted trend and seasonal components at each training row; the model goes to the table ``model`` in ``out``."""
    train = _training_frame(checkpointed_clean_series(spark, folder))
    model = store(additive.fit_additive(train, [KEY], "ds", "y", AUTO), out or run_folder(spark, "additive-model"), "model")
    pred = additive.predict_additive(model, train.select(KEY, "ds"), [KEY], "ds", AUTO)
    return pred.select(KEY, "ds", "trend", "additive_terms", "yhat")


def resolve_seasonalities(spark: SparkSession, folder: str) -> DataFrame:
    """Job: which automatic seasonalities each transformer's model turns on."""
    stats, _ = additive.training_stats(_training_frame(load_clean_series(spark, folder)), [KEY], "ds", "y", AUTO)
    return stats.select(KEY, "span_days", "min_step_hours", "yearly", "weekly", "daily")


def trend_features(spark: SparkSession, folder: str) -> DataFrame:
    """Job: changepoints of each transformer's model on its training rows."""
    stats, rows = additive.training_stats(_training_frame(load_clean_series(spark, folder)), [KEY], "ds", "y", AUTO)
    return additive.changepoints(stats, rows, [KEY])


def fourier_features(spark: SparkSession, folder: str, period: float = 30.5, order: int = 5) -> DataFrame:
    """Job: monthly Fourier terms at every clean reading hour."""
    clean = load_clean_series(spark, folder).select(KEY, "ds")
    return additive.fourier_features(clean, period, order)


def future_frame(spark: SparkSession, folder: str, periods: int = 48) -> DataFrame:
    """Job: history hours of each transformer plus ``periods`` future hours."""
    clean = load_clean_series(spark, folder).select(KEY, "ds")
    return additive.future_frame(clean, periods, [KEY])


def operational_forecast(clean: DataFrame, periods: int = 48, interval_width: float | None = None, spec: ModelSpec = AUTO) -> DataFrame:
    """Fit on every clean row with OT and predict history plus ``periods`` hours."""
    train = clean.where(F.col("OT").isNotNull()).select(KEY, "ds", F.col("OT").alias("y"))
    model = additive.fit_additive(train, [KEY], "ds", "y", spec)
    frame = additive.future_frame(clean.select(KEY, "ds"), periods, [KEY])
    return additive.predict_additive(model, frame, [KEY], "ds", spec, interval_width=interval_width)


def predict_additive(spark: SparkSession, folder: str, periods: int = 48, out: str | None = None) -> DataFrame:
    """Job: operational forecast from the whole clean history, ``periods`` hours ahead.

    Transformers that cannot be fitted keep their rows, with null predictions.  The run's table ``forecast``
    in ``out`` has one row per transformer and hour.
    """
    pred = operational_forecast(checkpointed_clean_series(spark, folder), periods)
    columns = pred.select(KEY, "ds", "trend", "additive_terms", "yhat")
    return store(columns, out or run_folder(spark, "additive-forecast"), "forecast")


def holdout_horizon(clean: DataFrame, spec: ModelSpec = AUTO) -> DataFrame:
    """The hours after each transformer's training rows, as many as it has test rows, with their forecast.

    The model knows the training rows only.  Its prediction frame goes on by the hours of the test part,
    and the horizon is the tail of that frame; where hours are missing from the test part, the two
    differ in time though not in length.
    """
    split = train_rows(clean.select(KEY, "ds", "OT"), "test")
    train = split.where(F.col("split") == "train")
    test_rows = (F.col("n") - frames.train_rows_by_test_fraction(F.col("n"), 0.3)).alias("horizon")
    lengths = split.select(KEY, test_rows).distinct()
    frame = additive.future_frame(train.join(lengths, KEY), F.col("horizon"), [KEY], per_series=["horizon"])
    tail = frames.series_tail(frame.join(lengths, KEY), F.col("horizon"), [KEY])
    return additive.predict_additive(fit_on_split(split, "OT", spec), tail.select(KEY, "ds"), [KEY], "ds", spec).select(KEY, "ds", "yhat")


def series_tail(spark: SparkSession, folder: str, rows: int = 5, periods: int = 48, out: str | None = None) -> DataFrame:
    """Job: the last ``rows`` clean readings of each transformer and the ``periods`` hours forecast after them.

    ``position`` counts a transformer's returned rows from 1; ``yhat`` is null where there is no fit.  The
    table ``holdout`` in ``out`` has the same cut for a check against known values: see ``holdout_horizon``.
    """
    clean = checkpointed_clean_series(spark, folder)
    store(holdout_horizon(clean), out or run_folder(spark, "series-tail"), "holdout")
    forecast = operational_forecast(clean, periods).select(KEY, "ds", "is_future", "yhat")
    tail = frames.series_tail(clean, rows, [KEY], "ds").select(KEY, "ds", *CHANNELS, F.lit(True).alias("_tail"))
    both = forecast.join(tail, [KEY, "ds"], "left").where(F.col("is_future") | F.col("_tail"))
    position = F.row_number().over(Window.partitionBy(KEY).orderBy("ds"))
    return both.select(KEY, position.alias("position"), "ds", "is_future", *CHANNELS, "yhat")


def prediction_interval(spark: SparkSession, folder: str, periods: int = 48, width: float = 0.8) -> DataFrame:
    """Job: the operational forecast with its ``width`` prediction interval; null where there is no fit."""
    pred = operational_forecast(checkpointed_clean_series(spark, folder), periods, interval_width=width)
    return pred.select(KEY, "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_limit_risk(spark: SparkSession, folder: str, periods: int = 48, width: float = 0.8) -> DataFrame:
    """Job: future hours whose upper forecast bound exceeds the transformer's oil limit."""
    from seriescast.sources.tables import TelemetryTables

    limits = TelemetryTables(spark, folder).transformers.where(F.col("oil_limit_c").isNotNull()).select(KEY, "oil_limit_c")
    pred = operational_forecast(checkpointed_clean_series(spark, folder), periods, interval_width=width)
    fut = pred.where(F.col("is_future") & F.col("yhat_upper").isNotNull())
    return fut.join(limits, KEY).where(F.col("yhat_upper") > F.col("oil_limit_c")).select(KEY, "ds", "yhat_upper", "oil_limit_c")


def decompose(clean: DataFrame, subtract_trend: bool = True, value: str = "OT") -> DataFrame:
    """Trend and seasonal components at every clean row from a fit on the training rows.

    Training rows are all but the last ``ceil(0.3 n)``.  ``OT_seasonality`` is
    ``additive_terms - trend`` with ``subtract_trend`` (the study's code) or
    ``additive_terms`` without (its write-up).
    """
    pred = forecast_split(clean.select(KEY, "ds", value), value, AUTO, "test")
    season = F.col("additive_terms") - F.col("trend") if subtract_trend else F.col("additive_terms")
    return pred.select(
        KEY, "ds", "trend", "additive_terms", F.col("trend").alias(f"{value}_trend"), season.alias(f"{value}_seasonality"),
        "split",
    )


def decompose_target(spark: SparkSession, folder: str, subtract_trend: bool = True) -> DataFrame:
    """Job: oil temperature split into fitted trend and seasonality for train and test rows."""
    return decompose(checkpointed_clean_series(spark, folder), subtract_trend).drop("split")


def forecast_measures(clean: DataFrame, measures=FORECAST_MEASURES, spec: ModelSpec = AUTO) -> DataFrame:
    """Forecast several measures of each series in one fit, the measure being one more key.

    Returns ``(transformer_id, measure, ds, yhat, split)`` in long form.
    """
    long = clean.select(
        KEY, "ds", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    )
    keys = [KEY, "measure"]
    split_df = frames.split_by_test_fraction(long, 0.3, keys)
    model = fit_on_split(split_df, "value", spec, keys)
    pred = additive.predict_additive(model, split_df, keys, "ds", spec)
    return pred.select(KEY, "measure", "ds", "yhat", "split")


def forecast_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Job: each of the four load channels forecast separately with the automatic model."""
    return forecast_measures(checkpointed_clean_series(spark, folder)).drop("split")


def anomaly_flags(clean: DataFrame, channel: str = "OT", width: float = 0.99, spec: ModelSpec = AUTO, carry=()) -> DataFrame:
    """Rows whose value falls outside the ``width`` band of the model fitted to all its series' values.

    ``carry`` names further clean-series columns to keep on each row.
    """
    rows = clean.where(F.col(channel).isNotNull()).select(KEY, "ds", F.col(channel).alias("value"), *carry)
    model = additive.fit_additive(rows.select(KEY, "ds", F.col("value").alias("y")), [KEY], "ds", "y", spec)
    pred = additive.predict_additive(model, rows, [KEY], "ds", spec, interval_width=width)
    pred = pred.where(F.col("yhat").isNotNull())
    return pred.select(
        KEY, "ds", *carry, "value", "yhat", F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"),
        ((F.col("value") < F.col("yhat_lower")) | (F.col("value") > F.col("yhat_upper"))).alias("is_anomaly"),
    )


def flag_anomalies(spark: SparkSession, folder: str, channel: str = "OT", width: float = 0.99) -> DataFrame:
    """Job: readings outside a wide prediction interval of their own series' model."""
    return anomaly_flags(checkpointed_clean_series(spark, folder), channel, width)


def repair_series(clean: DataFrame, channels=CHANNELS, width: float = 0.99, spec: ModelSpec = AUTO) -> DataFrame:
    """Replace model-flagged outliers by linear interpolation, channel by channel.

    All channels are fitted in one job with the channel as one more series key.
    Returns one row per clean row and channel: ``raw``, ``value``, ``was_anomaly``.

    Rows are dealt by transformer for the interpolation, so that a transformer's channels can be put side by side
    again without another shuffle.
    """
    long = clean.select(
        KEY, "ds", F.inline(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("raw")) for c in channels]))
    )
    keys = [KEY, "channel"]
    rows = long.where(F.col("raw").isNotNull()).select(*keys, "ds", F.col("raw").alias("y"))
    model = additive.fit_additive(rows, keys, "ds", "y", spec)
    pred = additive.predict_additive(model, long, keys, "ds", spec, interval_width=width)
    flagged = pred.withColumn(
        "was_anomaly",
        F.coalesce((F.col("raw") < F.col("yhat_lower")) | (F.col("raw") > F.col("yhat_upper")), F.lit(False)),
    ).withColumn("value", F.when(~F.col("was_anomaly"), F.col("raw")))
    flagged = flagged.select(*keys, "ds", "raw", "value", "was_anomaly").repartition(KEY)
    filled = interpolate.interpolate_linear(flagged, ["value"], keys)
    return filled.select(KEY, "channel", "ds", "raw", "value", "was_anomaly")


def clean_series(spark: SparkSession, folder: str, width: float = 0.99, out: str | None = None) -> DataFrame:
    """Job: the series with model-flagged outliers interpolated away, written as the table ``repaired`` in ``out``."""
    repaired = repair_series(checkpointed_clean_series(spark, folder), CHANNELS, width)
    return store(repaired, out or run_folder(spark, "clean-series"), "repaired")


def repaired_wide(clean: DataFrame, channels=CHANNELS, width: float = 0.99) -> DataFrame:
    """The repaired values of ``channels`` side by side, one row per clean row."""
    repaired = repair_series(clean, channels, width)
    values = [F.max(F.when(F.col("channel") == c, F.col("value"))).alias(c) for c in channels]
    return repaired.groupBy(KEY, "ds").agg(*values)


def training_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Job: the repaired hourly series as CSV files with a header in ``csv`` under ``out``, read back with declared types."""
    path = f"{out or run_folder(spark, 'training-csv')}/csv"
    series = repaired_wide(checkpointed_clean_series(spark, folder))
    write_series_csv(series, path)
    return read_series_csv(spark, path, series.schema)
