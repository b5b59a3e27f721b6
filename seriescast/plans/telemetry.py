"""Jobs over the clean series: extent, gaps, grids, profiles, splits and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.timecols import epoch_seconds, parse_hour_text
from seriescast.operators import frames, interpolate, periods, stats
from seriescast.plans.ingest import load_clean_series
from seriescast.schema import CHANNELS, LOAD_CHANNELS
from seriescast.sources.tables import TelemetryTables

KEY = "transformer_id"


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rows with oil temperature, first and last hour, and hours spanned per transformer."""
    clean = load_clean_series(spark, folder)
    return frames.series_extent(clean, [KEY], value="OT").select(
        KEY, "n", F.col("n_ot").cast("long"), "first_ds", "last_ds", "expected_hours"
    )


def find_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of missing hours inside each transformer's clean series."""
    return frames.find_gaps(load_clean_series(spark, folder), [KEY])


def complete_hourly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Clean series on a gap-free hourly grid; added hours have null channels and ``filled``."""
    return frames.complete_hourly_grid(load_clean_series(spark, folder), CHANNELS, [KEY])


def channel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality profile per transformer and channel."""
    return stats.channel_profile(load_clean_series(spark, folder), CHANNELS, [KEY])


def dominant_periods(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` strongest recurring periods of each transformer's channels, to choose its model's seasonalities."""
    return periods.dominant_periods(load_clean_series(spark, folder), CHANNELS, [KEY], k=k)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean value of each channel per transformer and hour of day."""
    clean = load_clean_series(spark, folder).withColumn("hour_of_day", F.hour("ds"))
    aggs = []
    for c in CHANNELS:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean")]
    wide = clean.groupBy(KEY, "hour_of_day").agg(*aggs)
    out = stats.stack_wide(wide, [KEY, "hour_of_day"], "channel", CHANNELS, {"n": "long", "mean": "double"})
    return out.where(F.col("n") > 0).select(KEY, "channel", F.col("hour_of_day").cast("int"), "n", "mean")


def channel_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of the 21 channel pairs per transformer."""
    return stats.pairwise_correlations(load_clean_series(spark, folder), CHANNELS, [KEY])


def split_by_train_fraction(spark: SparkSession, folder: str, fraction: float = 0.7) -> DataFrame:
    """First ``floor(n*fraction)`` clean rows of each transformer train, the rest test."""
    out = frames.split_by_train_fraction(load_clean_series(spark, folder), fraction, [KEY])
    return out.select(KEY, "ds", "position", "split")


def split_by_test_fraction(spark: SparkSession, folder: str, fraction: float = 0.3) -> DataFrame:
    """Last ``ceil(n*fraction)`` clean rows of each transformer test, the rest train."""
    out = frames.split_by_test_fraction(load_clean_series(spark, folder), fraction, [KEY])
    return out.select(KEY, "ds", "position", "split")


def split_boundary(spark: SparkSession, folder: str, train_fraction: float = 0.7, test_fraction: float = 0.3) -> DataFrame:
    """Training rows and first test hour per transformer under both split rules."""
    clean = load_clean_series(spark, folder).select(KEY, "ds")
    ranked = frames.with_positions(clean, [KEY])
    n = F.col("n")
    by_fraction = F.col("position") <= frames.train_rows_by_fraction(n, train_fraction)
    by_test = F.col("position") <= frames.train_rows_by_test_fraction(n, test_fraction)
    return ranked.groupBy(KEY).agg(
        F.max("n").alias("n"),
        F.count(F.when(by_fraction, 1)).cast("long").alias("train_rows_fraction"),
        F.min(F.when(~by_fraction, F.col("ds"))).alias("boundary_fraction"),
        F.count(F.when(by_test, 1)).cast("long").alias("train_rows_test"),
        F.min(F.when(~by_test, F.col("ds"))).alias("boundary_test"),
    )


def series_head(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """The ``rows`` earliest clean readings of every transformer."""
    out = frames.series_head(load_clean_series(spark, folder), rows, [KEY])
    return out.select(KEY, F.col("position").cast("int"), "ds", *CHANNELS)


def latest_readings_per_transformer(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """The ``rows`` most recent clean readings of every transformer; recency 1 is the latest."""
    out = frames.series_tail(load_clean_series(spark, folder), rows, [KEY])
    return out.select(KEY, F.col("recency").cast("int"), "ds", *CHANNELS)


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Clean series with every channel gap-filled linearly by row position."""
    clean = load_clean_series(spark, folder).select(KEY, "ds", *CHANNELS)
    return interpolate.interpolate_linear(clean, CHANNELS, [KEY])


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Hours present and hours with oil temperature per transformer and calendar day.

    Days without rows inside a series' span are generated from the gaps between
    consecutive days with rows, so no calendar table is joined.
    """
    clean = load_clean_series(spark, folder)
    days = clean.groupBy(KEY, F.to_date("ds").alias("day")).agg(
        F.count(F.lit(1)).alias("hours_present"), F.count("OT").alias("hours_with_ot")
    )
    w = Window.partitionBy(KEY).orderBy("day")
    prev = F.lag("day").over(w)
    missing = (
        days.select(KEY, "day", prev.alias("_prev"))
        .where(F.datediff("day", "_prev") > 1)
        .select(KEY, F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub("day", 1))).alias("day"))
        .select(KEY, "day", F.lit(0).cast("long").alias("hours_present"), F.lit(0).cast("long").alias("hours_with_ot"))
    )
    out = days.unionByName(missing)
    return out.select(
        KEY, "day", F.col("hours_present").cast("long"), F.col("hours_with_ot").cast("long"),
        (F.col("hours_present") / F.lit(24.0)).alias("coverage"),
    )


def stuck_value_runs(spark: SparkSession, folder: str, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours where a sensor repeats one value."""
    return frames.repeated_values(load_clean_series(spark, folder), CHANNELS, min_hours, [KEY])


def oil_limit_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of consecutive hours with oil temperature above the transformer's limit."""
    t = TelemetryTables(spark, folder)
    clean = load_clean_series(spark, folder)
    limits = t.transformers.where(F.col("oil_limit_c").isNotNull()).select(KEY, "oil_limit_c")
    over = clean.join(limits, KEY).where(F.col("OT") > F.col("oil_limit_c")).select(KEY, "ds", "OT", "oil_limit_c")
    runs = frames.value_runs(over, "OT", [KEY, "oil_limit_c"], same_value=False)
    return runs.select(
        KEY, "start_ds", "end_ds", "hours", F.col("peak").alias("peak_ot"), "oil_limit_c"
    )


def approx_ot_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of oil temperature per transformer.

    ``percentile_approx`` keeps a bounded sketch per key and merges sketches
    across tasks, so no series is ever sorted whole.
    """
    clean = load_clean_series(spark, folder).where(F.col("OT").isNotNull())
    q = F.percentile_approx("OT", [0.5, 0.9, 0.99], accuracy)
    out = clean.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(KEY, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_reporting_transformers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reporting transformers per substation and day."""
    clean = load_clean_series(spark, folder)
    out = clean.groupBy("substation_id", F.to_date("ds").alias("day")).agg(
        F.approx_count_distinct(KEY, rsd).cast("double").alias("estimate")
    )
    return out


def late_arrival_summary(spark: SparkSession, folder: str, late_minutes: float = 60.0, accuracy: int = 10000) -> DataFrame:
    """Delivery delay per feed and calendar day of the hour measured."""
    raw = TelemetryTables(spark, folder).readings
    parsed = raw.select("feed", "received_at", parse_hour_text(F.col("ds")).alias("ds")).where(F.col("ds").isNotNull())
    delay = (epoch_seconds(F.col("received_at")) - epoch_seconds(F.col("ds"))) / F.lit(60.0)
    parsed = parsed.withColumn("delay_min", delay)
    q = F.percentile_approx("delay_min", [0.5, 0.99], accuracy)
    out = parsed.groupBy("feed", F.to_date("ds").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_min") > late_minutes, 1)).alias("late_rows"),
        q.alias("_q"),
    )
    return out.select(
        "feed", "day", F.col("rows").cast("long"), F.col("late_rows").cast("long"),
        F.col("_q")[0].alias("delay_p50"), F.col("_q")[1].alias("delay_p99"),
    )


def substation_hourly(clean: DataFrame) -> DataFrame:
    """Hourly substation totals of the six loads, mean and max oil temperature."""
    return clean.groupBy("substation_id", "ds").agg(
        F.count(F.lit(1)).cast("long").alias("transformers"),
        *[F.sum(c).alias(c) for c in LOAD_CHANNELS],
        F.avg("OT").alias("ot_mean"),
        F.max("OT").alias("ot_max"),
    )


def substation_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Job: hourly substation load totals over the clean series."""
    return substation_hourly(load_clean_series(spark, folder))
