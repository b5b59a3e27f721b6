"""Projections, splits, limits, alignment and extent of keyed series.

Order only exists within a series: every positional operator ranks rows by
``ts`` inside a window partitioned by the series keys.  A series is one task's
worth of sorting, which holds as long as one series fits a task; the clean
series has one row per transformer and hour, so a series is bounded by the
hours of its period (17,520 for two years) however large the fleet or however
much one transformer sends.  Raw rows, which are not bounded that way, are
resolved on the finer (transformer, hour) key before any series operator runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.timecols import hours_between


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def series_window(keys=(), ts: str = "ds"):
    return Window.partitionBy(*_keys(keys)).orderBy(F.col(ts))


def series_partition(keys=()):
    return Window.partitionBy(*_keys(keys))


def select_series(df: DataFrame, value: str, alias: str = "y", keys=(), ts: str = "ds") -> DataFrame:
    """Pick one measure of a wide frame as ``(keys…, ts, alias)``."""
    return df.select(*_keys(keys), ts, F.col(value).alias(alias))


def design_matrix(df: DataFrame, features: Sequence[str], target: str, intercept: bool = True, keys=(), ts: str = "ds"):
    """Features and target as named columns, optionally with a constant ``const`` first."""
    cols = [F.lit(1.0).alias("const")] if intercept else []
    return df.select(*_keys(keys), ts, *cols, *features, target)


def with_positions(df: DataFrame, keys=(), ts: str = "ds", position: str = "position", count: str = "n") -> DataFrame:
    """Add the 1-based position of each row in its series and the series' row count."""
    return df.withColumn(position, F.row_number().over(series_window(keys, ts)).cast("long")).withColumn(
        count, F.count(F.lit(1)).over(series_partition(keys)).cast("long")
    )


def train_rows_by_fraction(n: Column, fraction: float) -> Column:
    """Training rows of the first-fraction rule: ``floor(n * fraction)`` in double arithmetic."""
    return F.floor(n.cast("double") * F.lit(float(fraction))).cast("long")


def train_rows_by_test_fraction(n: Column, fraction: float) -> Column:
    """Training rows of the last-fraction rule: ``n - ceil(n * fraction)`` in double arithmetic."""
    return (n - F.ceil(n.cast("double") * F.lit(float(fraction)))).cast("long")


def split_by_train_fraction(df: DataFrame, fraction: float = 0.7, keys=(), ts: str = "ds", split: str = "split") -> DataFrame:
    """Mark the first ``floor(n*fraction)`` rows of each series 'train', the rest 'test'.

    Adds ``position`` (1-based) and ``n`` as well.
    """
    out = with_positions(df, keys, ts)
    return out.withColumn(
        split, F.when(F.col("position") <= train_rows_by_fraction(F.col("n"), fraction), "train").otherwise("test")
    )


def split_by_test_fraction(df: DataFrame, fraction: float = 0.3, keys=(), ts: str = "ds", split: str = "split") -> DataFrame:
    """Mark the last ``ceil(n*fraction)`` rows of each series 'test', the rest 'train'.

    The two rules disagree for some lengths (720 rows: 503 against 504 training
    rows), so a pipeline picks one and keeps it.
    """
    out = with_positions(df, keys, ts)
    return out.withColumn(
        split, F.when(F.col("position") > train_rows_by_test_fraction(F.col("n"), fraction), "test").otherwise("train")
    )


def split_boundary(df: DataFrame, keys=(), ts: str = "ds", split: str = "split") -> DataFrame:
    """Per series: training row count and the ts of the first test row (null without one)."""
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.when(F.col(split) == "train", F.lit(1))).alias("train_rows"),
        F.min(F.when(F.col(split) == "test", F.col(ts))).alias("split_ds"),
    )


def with_split_boundary(df: DataFrame, keys=(), ts: str = "ds", split: str = "split", name: str = "split_ds") -> DataFrame:
    """Attach the first test ts of each series to all its rows."""
    return df.withColumn(name, F.min(F.when(F.col(split) == "test", F.col(ts))).over(series_partition(keys)))


def series_head(df: DataFrame, rows: int = 5, keys=(), ts: str = "ds", position: str = "position") -> DataFrame:
    """The ``rows`` earliest rows of each series, numbered from 1."""
    w = series_window(keys, ts)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= rows)


def series_tail(df: DataFrame, rows=5, keys=(), ts: str = "ds", recency: str = "recency") -> DataFrame:
    """The ``rows`` latest rows of each series (``rows`` may be a column); 1 is the latest."""
    w = Window.partitionBy(*_keys(keys)).orderBy(F.col(ts).desc())
    limit = rows if isinstance(rows, Column) else F.lit(rows)
    return df.withColumn(recency, F.row_number().over(w)).where(F.col(recency) <= limit)


def series_extent(df: DataFrame, keys=(), ts: str = "ds", value: str | None = None) -> DataFrame:
    """Row count, first and last ts and whole hours spanned of each series."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if value is not None:
        aggs.append(F.count(F.col(value)).alias(f"n_{value.lower()}"))
    aggs += [F.min(ts).alias("first_ds"), F.max(ts).alias("last_ds")]
    out = df.groupBy(*_keys(keys)).agg(*aggs)
    return out.withColumn(
        "expected_hours", (F.floor(hours_between(F.col("first_ds"), F.col("last_ds"))) + 1).cast("long")
    )


def concat_splits(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def align_series(frames: Sequence[DataFrame], keys=(), ts: str = "ds") -> DataFrame:
    """Full outer alignment of frames on ``(keys…, ts)``.

    Each frame must be unique on ``(keys…, ts)`` and bring its own value
    columns.  Instead of chaining full outer joins (one sort-merge join and
    shuffle per frame) the frames are stacked and grouped once: a column takes
    the value of the one frame that has it, and is null where that frame has
    no row.
    """
    k = [*_keys(keys), ts]
    value_cols: list[str] = []
    for f in frames:
        value_cols += [c for c in f.columns if c not in k and c not in value_cols]
    stacked = concat_splits(*[f.select(*k, *[c for c in f.columns if c not in k]) for f in frames])
    return stacked.groupBy(*k).agg(*[F.max(c).alias(c) for c in value_cols])


def attach_components(df: DataFrame, other: DataFrame, columns: Sequence[str], keys=(), ts: str = "ds") -> DataFrame:
    """Left-join ``columns`` of ``other`` onto ``df`` by ``(keys…, ts)``."""
    k = [*_keys(keys), ts]
    return df.join(other.select(*k, *columns), k, "left")


def find_gaps(df: DataFrame, keys=(), ts: str = "ds") -> DataFrame:
    """Stretches of missing hours between consecutive rows of each series.

    Rows are assumed to lie on the hour grid.  One row per gap with
    ``gap_start``/``gap_end`` (first and last missing hour) and
    ``missing_hours``.
    """
    w = series_window(keys, ts)
    prev = F.lag(ts).over(w)
    step = F.round(hours_between(prev, F.col(ts))).cast("long")
    out = df.select(*_keys(keys), F.col(ts), prev.alias("_prev"), step.alias("_step")).where(F.col("_step") > 1)
    return out.select(
        *_keys(keys),
        (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col(ts) - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (F.col("_step") - 1).alias("missing_hours"),
    )


def complete_hourly_grid(df: DataFrame, values: Sequence[str], keys=(), ts: str = "ds") -> DataFrame:
    """Put each series on a gap-free hourly grid between its first and last row.

    Missing hours are generated from the gaps alone and appended, so the
    present rows never take part in a join.  ``filled`` marks added hours.
    """
    gaps = find_gaps(df, keys, ts)
    added = gaps.select(
        *_keys(keys),
        F.explode(F.sequence("gap_start", "gap_end", F.expr("INTERVAL 1 HOUR"))).alias(ts),
    ).select(*_keys(keys), ts, *[F.lit(None).cast("double").alias(v) for v in values], F.lit(True).alias("filled"))
    present = df.select(*_keys(keys), ts, *values, F.lit(False).alias("filled"))
    return present.unionByName(added)


def value_runs(df: DataFrame, value: str, keys=(), ts: str = "ds", same_value: bool = True) -> DataFrame:
    """Maximal runs of rows at consecutive hours (gaps-and-islands).

    Only rows with a non-null ``value`` take part.  With ``same_value`` a run
    also requires an unchanged value.  One row per run: ``start_ds``,
    ``end_ds``, ``hours``, ``first_value`` and ``peak`` (largest value).
    """
    k = _keys(keys)
    rows = df.where(F.col(value).isNotNull()).select(*k, ts, value)
    w = series_window(k, ts)
    prev_ts = F.lag(ts).over(w)
    continues = F.coalesce(hours_between(prev_ts, F.col(ts)) == 1.0, F.lit(False))
    if same_value:
        continues = continues & F.coalesce(F.lag(value).over(w) == F.col(value), F.lit(False))
    rows = rows.withColumn("_new", F.when(continues, 0).otherwise(1))
    rows = rows.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.groupBy(*k, "_run").agg(
        F.min(ts).alias("start_ds"),
        F.max(ts).alias("end_ds"),
        F.count(F.lit(1)).cast("long").alias("hours"),
        F.min_by(value, ts).alias("first_value"),
        F.max(value).alias("peak"),
    ).drop("_run")


def repeated_values(df: DataFrame, values: Sequence[str], least_hours: int, keys=(), ts: str = "ds") -> DataFrame:
    """Maximal runs of at least ``least_hours`` rows at consecutive hours in which one of ``values`` stays the same.

    ``df`` is unique on ``(keys…, ts)``.  All columns are followed side by side in one pass over each series, and only
    a run's last row becomes a row of its own.  One row per run: ``channel`` (the column's name), ``start_ds``,
    ``end_ds``, ``hours`` and ``value``.
    """
    k = _keys(keys)
    w = series_window(k, ts)
    rows = df.select(*k, ts, *values)

    def same(neighbour, hours: Column) -> dict[str, Column]:
        """Whether the row before or after lies an hour away and has the same value, for each column."""
        return {c: F.coalesce((hours == 1.0) & (neighbour(c).over(w) == F.col(c)), F.lit(False)) for c in values}

    before, after = same(F.lag, hours_between(F.lag(ts).over(w), F.col(ts))), same(F.lead, hours_between(F.col(ts), F.lead(ts).over(w)))
    rows = rows.withColumns({**{f"_{c}_start": F.when(~before[c], F.col(ts)) for c in values}, **{f"_{c}_end": ~after[c] for c in values}})
    until = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"_{c}_start": F.last(f"_{c}_start", ignorenulls=True).over(until) for c in values})
    runs = [
        F.struct(F.lit(c).alias("channel"), F.col(f"_{c}_start").alias("start_ds"), F.col(c).alias("value"), F.col(f"_{c}_end").alias("_end"))
        for c in values
    ]
    hours = (F.round(hours_between(F.col("start_ds"), F.col(ts))) + 1).cast("long")
    out = rows.select(*k, ts, F.inline(F.array(*runs))).where(F.col("_end") & F.col("value").isNotNull())
    return out.select(*k, "channel", "start_ds", F.col(ts).alias("end_ds"), hours.alias("hours"), "value").where(F.col("hours") >= least_hours)
