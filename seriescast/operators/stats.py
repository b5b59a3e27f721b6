"""Per-series descriptive statistics over several channels at once.

Statistics are aggregated in wide form (one aggregate per channel and
statistic, one row per key) and only then stacked into one row per channel, so
the shuffle carries one partial row per key and task, not one per channel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_wide(df: DataFrame, keys: Sequence[str], label: str, labels: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn columns named ``f"{label_value}__{field}"`` into one row per label value."""
    structs = [
        F.struct(F.lit(v).alias(label), *[F.col(f"{v}__{f}").alias(f) for f in fields]) for v in labels
    ]
    out = df.select(*keys, F.inline(F.array(*structs)))
    return out.select(*keys, label, *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def channel_profile(df: DataFrame, channels: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Rows, nulls, min, max, mean and sample standard deviation per key and channel."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_n")]
    for c in channels:
        aggs += [
            F.count(c).alias(f"{c}__nn"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    for c in channels:
        wide = wide.withColumn(f"{c}__n", F.col("_n")).withColumn(f"{c}__nulls", F.col("_n") - F.col(f"{c}__nn"))
    fields = {"n": "long", "nulls": "long", "min": "double", "max": "double", "mean": "double", "stddev": "double"}
    return stack_wide(wide, keys, "channel", channels, fields)


def pairwise_correlations(df: DataFrame, channels: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Pearson correlation of every channel pair (a before b) over rows where both are non-null.

    Null when fewer than two such rows or when either side has zero variance
    on them.  Built from covariance and pairwise variances so that a constant
    channel gives null instead of a division error.
    """
    pairs = [(a, b) for i, a in enumerate(channels) for b in channels[i + 1 :]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        tag = f"{a}_{b}"
        aggs += [
            F.count(F.when(both, F.lit(1))).alias(f"{tag}__n"),
            F.covar_samp(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"{tag}__cov"),
            F.var_samp(F.when(both, F.col(a))).alias(f"{tag}__va"),
            F.var_samp(F.when(both, F.col(b))).alias(f"{tag}__vb"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    structs = []
    for a, b in pairs:
        tag = f"{a}_{b}"
        va, vb = F.col(f"{tag}__va"), F.col(f"{tag}__vb")
        corr = F.when(
            (F.col(f"{tag}__n") >= 2) & (va > 0) & (vb > 0),
            F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"{tag}__cov") / F.sqrt(va * vb))),
        )
        structs.append(
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"{tag}__n").cast("long").alias("n"), corr.alias("correlation"))
        )
    return wide.select(*keys, F.inline(F.array(*structs)))
