"""Regression jobs on measured loads: model table, diagnostics, holdout forecast, feature choice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.operators import frames, metrics, regression
from seriescast.plans.ingest import checkpointed_clean_series, load_clean_series
from seriescast.plans.results import publish
from seriescast.schema import COLLINEARITY_FEATURES, FORECAST_MEASURES, LOAD_CHANNELS
from seriescast.session import run_folder
from seriescast.sources.tables import store

KEY = "transformer_id"


def _split_last(clean: DataFrame) -> DataFrame:
    """Clean rows split by the last-30%-test rule."""
    return frames.split_by_test_fraction(clean, 0.3, [KEY])


def _train(clean: DataFrame) -> DataFrame:
    return _split_last(clean).where(F.col("split") == "train")


def linear_model_table(clean: DataFrame, features=FORECAST_MEASURES, target: str = "OT") -> DataFrame:
    """OT on the measured loads per transformer, fitted on the training rows."""
    model = regression.fit_linear(_train(clean), [KEY], list(features), target)
    return model.select(
        KEY, "n", "intercept", *[F.col("coef")[i].alias(f"coef_{f}") for i, f in enumerate(features)]
    )


def fit_linear(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Job: linear model of oil temperature on the four measured loads, saved as the table ``model`` in ``out``."""
    return store(linear_model_table(load_clean_series(spark, folder)), out or run_folder(spark, "linear-model"), "model")


def vif(spark: SparkSession, folder: str) -> DataFrame:
    """Job: variance inflation factor of each measured load feature per transformer."""
    return regression.vif(_train(load_clean_series(spark, folder)), [KEY], list(COLLINEARITY_FEATURES))


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Job: share of variance of each principal component of the four load features."""
    return regression.pca_variance(_train(load_clean_series(spark, folder)), [KEY], list(COLLINEARITY_FEATURES))


def collinearity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job: VIF and principal-component ratios of the load features side by side."""
    return regression.collinearity_report(_train(load_clean_series(spark, folder)), [KEY], list(COLLINEARITY_FEATURES))


def regression_forecast(frame: DataFrame, features, target: str, keys=(KEY,), predicted: str = "predicted") -> DataFrame:
    """Fit ``target`` on ``features`` over the 'train' rows of ``frame`` and predict every row."""
    model = regression.fit_linear(frame.where(F.col("split") == "train"), list(keys), list(features), target)
    return regression.predict_linear(model, frame, list(keys), list(features), predicted)


def _measured_rows(clean: DataFrame) -> DataFrame:
    return frames.with_split_boundary(_split_last(clean), [KEY])


def measured_regression_frame(clean: DataFrame) -> DataFrame:
    pred = regression_forecast(_measured_rows(clean), FORECAST_MEASURES, "OT")
    return pred.select(KEY, "ds", F.col("OT").alias("actual"), "predicted", "split", "split_ds")


def measured_regression(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Job: how well measured loads explain oil temperature on a chronological holdout.

    Writes the tables ``forecast``, ``scores`` and ``collinearity`` to ``out``.
    """
    clean = checkpointed_clean_series(spark, folder)
    forecast = measured_regression_frame(clean)
    return publish(spark, out, "measured-regression", forecast, _split_last(clean), COLLINEARITY_FEATURES)


@dataclass
class FleetModel:
    """One regression for all transformers, with the state of its features on the rows that it was fitted to."""

    features: list[str]
    n: int
    intercept: float
    coef: list[float]
    vif: list[float | None]
    ratios: list[float | None]


def fit_fleet(split: DataFrame, features=COLLINEARITY_FEATURES, target: str = "OT") -> FleetModel | None:
    """Least squares over the complete train rows of all transformers, each weighing the same; None without one.

    The rows are reduced to one set of moments on the executors: counts, means and covariances of the
    columns.  Coefficients, VIF and component ratios all follow from these few numbers.
    """
    names = list(features)
    train = split.where(F.col("split") == "train").withColumn("_fleet", F.lit(0))
    moments = regression.covariance_moments(train, ["_fleet"], [*names, target]).first()
    if moments is None:
        return None
    intercept, coef = regression.ols_from_moments(moments, names, target)
    cov = regression.covariance_matrix(moments, names)
    return FleetModel(names, moments["n"], intercept, coef.tolist(), regression.vif_from_cov(cov), regression.pca_ratios(cov))


def predict_fleet(split: DataFrame, model: FleetModel | None) -> DataFrame:
    """Actual and predicted values of every row; null where a load is missing, or everywhere without a model."""
    predicted = F.lit(model.intercept if model else None).cast("double")
    for weight, feature in zip(model.coef, model.features) if model else ():
        predicted = predicted + F.lit(weight) * F.col(feature)
    return split.select(KEY, "ds", F.col("OT").alias("actual"), predicted.alias("predicted"), "split", "split_ds")


def pooled_regression_frame(clean: DataFrame) -> DataFrame:
    """One regression for all transformers: fitted on everyone's training rows, predicted on every row."""
    split = _measured_rows(clean)
    return predict_fleet(split, fit_fleet(split))


def fleet_report(model: FleetModel | None, forecast: DataFrame) -> DataFrame:
    """One row per feature: its coefficient and VIF, the component of that position, and the fleet's test errors."""
    rows = [] if model is None else list(zip(range(1, 9), model.features, model.coef, model.vif, model.ratios))
    shape = "position int, feature string, coef double, vif double, pc_variance_ratio double"
    fit = forecast.sparkSession.createDataFrame(rows, shape)
    test = metrics.score(forecast.where(F.col("split") == "test"), with_r2=True).withColumnRenamed("n", "n_test")
    constant = [F.lit(model.intercept if model else None).cast("double").alias("intercept"), F.lit(model.n if model else 0).cast("long").alias("n_train")]
    scored = fit.withColumn("_all", F.lit(0)).join(test.withColumn("_all", F.lit(0)), "_all")  # a single row of errors
    return scored.select(*fit.columns, *constant, "n_test", "mae", "rmse", "r2")


def pooled_measured_regression(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Job: oil temperature explained by measured loads with one equation for the whole fleet.

    Returns the model with the collinearity of its features and its errors over all test rows.  ``out`` gets
    this report as the table ``model``, and actual and predicted oil temperature of every clean row as ``forecast``.
    """
    target = out or run_folder(spark, "fleet-regression")
    split = _measured_rows(checkpointed_clean_series(spark, folder))
    model = fit_fleet(split)
    return store(fleet_report(model, store(predict_fleet(split, model), target, "forecast")), target, "model")


def select_features(spark: SparkSession, folder: str, max_vif: float = 10.0) -> DataFrame:
    """Job: per transformer, the load-channel subset with the best holdout RMSE and every VIF <= 10."""
    clean = load_clean_series(spark, folder)
    cols = [*LOAD_CHANNELS, "OT"]
    complete = regression.complete_rows(clean.select(KEY, "ds", *cols), cols)
    split = frames.split_by_test_fraction(complete, 0.3, [KEY])
    return regression.select_features(split, [KEY], list(LOAD_CHANNELS), "OT", max_vif=max_vif)
