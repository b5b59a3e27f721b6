"""Least squares, variance inflation and principal-component ratios per series.

All of them depend on the data only through the means and the (population)
covariance matrix of the columns involved, so one ``groupBy(keys).agg`` of
``avg`` and ``covar_pop`` (map-side combined, skew-safe) feeds every
statistic.  The small per-series matrices are then solved with NumPy inside
``mapInPandas``, on the executors; no raw row reaches Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative eigenvalue below which a centred design is treated as singular.
RCOND = 1e-12


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def covariance_moments(df: DataFrame, keys, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """``(keys…, n, mean_<c>…, cov_<a>_<b>…)`` over the rows where all ``columns`` are non-null."""
    rows = complete_rows(df, columns)
    aggs: list[Column] = [F.count(F.lit(1)).alias(f"{prefix}n")]
    aggs += [F.avg(c).alias(f"{prefix}mean_{c}") for c in columns]
    for i, a in enumerate(columns):
        for b in columns[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"{prefix}cov_{a}_{b}"))
    return rows.groupBy(*_keys(keys)).agg(*aggs)


def covariance_matrix(row, columns: Sequence[str], prefix: str = "") -> np.ndarray:
    """The population covariance matrix of some of the columns of a row of ``covariance_moments``."""
    k = len(columns)
    c = np.zeros((k, k))
    for i, a in enumerate(columns):
        for j in range(i, k):
            b = columns[j]
            v = row[f"{prefix}cov_{a}_{b}"]
            v = 0.0 if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)
            c[i, j] = c[j, i] = v
    return c


def min_norm_solve(cxx: np.ndarray, cxy: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of ``cxx b = cxy`` for a symmetric PSD ``cxx``."""
    if cxx.size == 0:
        return np.zeros(0)
    w, v = np.linalg.eigh(cxx)
    top = max(float(w.max()), 0.0)
    keep = w > RCOND * top if top > 0 else np.zeros_like(w, dtype=bool)
    inv = np.where(keep, 1.0 / np.where(keep, w, 1.0), 0.0)
    return v @ (inv * (v.T @ cxy))


def ols_from_moments(row, features: Sequence[str], target: str, prefix: str = "") -> tuple[float, np.ndarray]:
    cols = [*features, target]
    c = covariance_matrix(row, cols, prefix)
    k = len(features)
    b = min_norm_solve(c[:k, :k], c[:k, k])
    means = np.array([float(row[f"{prefix}mean_{f}"]) for f in features])
    intercept = float(row[f"{prefix}mean_{target}"]) - float(b @ means)
    return intercept, b


def vif_from_cov(c: np.ndarray) -> list[float | None]:
    """``1/(1-R^2_j)`` of each column regressed on the others with an intercept.

    A constant column gives None, an exactly collinear one +inf.
    """
    k = c.shape[0]
    out: list[float | None] = []
    for j in range(k):
        cjj = float(c[j, j])
        if not cjj > 0:
            out.append(None)
            continue
        if k == 1:
            out.append(1.0)
            continue
        o = [i for i in range(k) if i != j]
        b = min_norm_solve(c[np.ix_(o, o)], c[o, j])
        r2 = float(c[j, o] @ b) / cjj
        resid = 1.0 - r2
        out.append(float("inf") if resid <= 1e-12 else 1.0 / resid)
    return out


def pca_ratios(c: np.ndarray) -> list[float | None]:
    """Explained-variance ratios of the principal components, descending."""
    w = np.clip(np.linalg.eigvalsh(c)[::-1], 0.0, None)
    total = float(w.sum())
    if not total > 0:
        return [None] * len(w)
    return [float(x / total) for x in w]


def _key_fields(df: DataFrame, keys) -> list[T.StructField]:
    k = _keys(keys)
    return [f for f in df.schema.fields if f.name in k]


def fit_linear(df: DataFrame, keys, features: Sequence[str], target: str) -> DataFrame:
    """Ordinary least squares with an unpenalised intercept per series.

    Fitted on rows where target and all features are non-null; minimum-norm
    coefficients when the centred features are singular.  Returns ``(keys…, n,
    intercept, coef)`` with ``coef`` an array in ``features`` order; series
    without rows get no model.
    """
    k = _keys(keys)
    mom = covariance_moments(df, k, [*features, target])
    schema = T.StructType(
        [*_key_fields(df, k), T.StructField("n", T.LongType()), T.StructField("intercept", T.DoubleType()),
         T.StructField("coef", T.ArrayType(T.DoubleType()))]
    )
    feats = list(features)

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                b0, b = ols_from_moments(r, feats, target)
                rows.append({**{c: r[c] for c in k}, "n": int(r["n"]), "intercept": b0, "coef": b.tolist()})
            yield pd.DataFrame(rows, columns=[*k, "n", "intercept", "coef"])

    return mom.mapInPandas(run, schema)


def predict_linear(model: DataFrame, df: DataFrame, keys, features: Sequence[str], out: str = "predicted") -> DataFrame:
    """``intercept + sum coef_i * x_i`` where every feature is non-null, else null."""
    k = _keys(keys)
    m = model.select(*k, F.col("intercept").alias("_b0"), F.col("coef").alias("_coef"))
    joined = df.join(m, k, "left")
    expr = F.col("_b0")
    for i, f in enumerate(features):
        expr = expr + F.col("_coef")[i] * F.col(f)
    return joined.withColumn(out, expr).drop("_b0", "_coef")


def vif(df: DataFrame, keys, features: Sequence[str]) -> DataFrame:
    """Variance inflation factor of each feature per series: ``(keys…, feature, vif)``."""
    k = _keys(keys)
    feats = list(features)
    mom = covariance_moments(df, k, feats)
    schema = T.StructType([*_key_fields(df, k), T.StructField("feature", T.StringType()), T.StructField("vif", T.DoubleType())])

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                for f, v in zip(feats, vif_from_cov(covariance_matrix(r, feats))):
                    rows.append({**{c: r[c] for c in k}, "feature": f, "vif": v})
            yield pd.DataFrame(rows, columns=[*k, "feature", "vif"])

    return mom.mapInPandas(run, schema)


def pca_variance(df: DataFrame, keys, features: Sequence[str]) -> DataFrame:
    """Explained-variance ratio of each principal component: ``(keys…, component, ratio)``."""
    k = _keys(keys)
    feats = list(features)
    mom = covariance_moments(df, k, feats)
    schema = T.StructType([*_key_fields(df, k), T.StructField("component", T.IntegerType()), T.StructField("ratio", T.DoubleType())])

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                for i, v in enumerate(pca_ratios(covariance_matrix(r, feats)), start=1):
                    rows.append({**{c: r[c] for c in k}, "component": i, "ratio": v})
            yield pd.DataFrame(rows, columns=[*k, "component", "ratio"])

    return mom.mapInPandas(run, schema)


def collinearity_report(df: DataFrame, keys, features: Sequence[str]) -> DataFrame:
    """VIF and principal-component ratio side by side, paired by position.

    The i-th ratio belongs to the i-th component, not to the feature printed
    beside it; the pairing is kept because reports are read that way.
    """
    k = _keys(keys)
    feats = list(features)
    mom = covariance_moments(df, k, feats)
    schema = T.StructType(
        [*_key_fields(df, k), T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
         T.StructField("vif", T.DoubleType()), T.StructField("pc_variance_ratio", T.DoubleType())]
    )

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                c = covariance_matrix(r, feats)
                for i, (f, v, p) in enumerate(zip(feats, vif_from_cov(c), pca_ratios(c)), start=1):
                    rows.append({**{c_: r[c_] for c_ in k}, "position": i, "feature": f, "vif": v, "pc_variance_ratio": p})
            yield pd.DataFrame(rows, columns=[*k, "position", "feature", "vif", "pc_variance_ratio"])

    return mom.mapInPandas(run, schema)


def select_features(df: DataFrame, keys, candidates: Sequence[str], target: str, split: str = "split", max_vif: float = 10.0) -> DataFrame:
    """Best feature subset per series by holdout RMSE among subsets with every VIF <= ``max_vif``.

    Train and test moments (two aggregates over the same rows) are enough to
    fit every subset on the training rows and score it on the test rows:
    ``MSE = var(y - b'x) + (mean(y) - b0 - b'mean(x))^2`` over the test rows.
    Ties go to fewer features, then to the comma-joined names.
    """
    k = _keys(keys)
    cols = [*candidates, target]
    train = covariance_moments(df.where(F.col(split) == "train"), k, cols, prefix="tr_")
    test = covariance_moments(df.where(F.col(split) == "test"), k, cols, prefix="te_")
    both = train.join(test, k, "left")
    cands = list(candidates)
    subsets = [list(s) for r in range(1, len(cands) + 1) for s in combinations(cands, r)]
    schema = T.StructType(
        [*_key_fields(df, k), T.StructField("features", T.StringType()), T.StructField("n_features", T.IntegerType()),
         T.StructField("max_vif", T.DoubleType()), T.StructField("test_rmse", T.DoubleType())]
    )

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                ctr = covariance_matrix(r, cols, "tr_")
                te_n = r.get("te_n")
                has_test = te_n is not None and not pd.isna(te_n) and int(te_n) > 0
                cte = covariance_matrix(r, cols, "te_") if has_test else None
                best = None
                for s in subsets:
                    idx = [cands.index(f) for f in s]
                    v = vif_from_cov(ctr[np.ix_(idx, idx)]) if len(idx) > 1 else [1.0]
                    if any(x is None or x > max_vif for x in v):
                        continue
                    if not has_test:
                        continue
                    b0, b = ols_from_moments(r, s, target, "tr_")
                    yi = len(cands)
                    mx = np.array([float(r[f"te_mean_{f}"]) for f in s])
                    my = float(r[f"te_mean_{target}"])
                    var_res = cte[yi, yi] - 2.0 * float(b @ cte[idx, yi]) + float(b @ cte[np.ix_(idx, idx)] @ b)
                    bias = my - b0 - float(b @ mx)
                    rmse = float(np.sqrt(max(var_res, 0.0) + bias * bias))
                    cand = (rmse, len(s), ",".join(s), max(v))
                    if best is None or cand[:3] < best[:3]:
                        best = cand
                if best is not None:
                    rows.append({**{c: r[c] for c in k}, "features": best[2], "n_features": best[1],
                                 "max_vif": best[3], "test_rmse": best[0]})
            yield pd.DataFrame(rows, columns=[*k, "features", "n_features", "max_vif", "test_rmse"])

    return both.mapInPandas(run, schema)
