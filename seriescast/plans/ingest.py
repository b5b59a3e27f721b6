"""Ingestion: raw telemetry rows to the clean hourly series.

The clean series has one row per (transformer_id, ds).  A raw row is rejected
when its hour text does not parse (``bad_ds``) or its transformer is not in the
asset register (``unknown_transformer``).  Channel values that are NaN or
outside the physical range of ``sensor_channels`` become null but keep their
row.  Among the surviving rows of one hour the latest ``received_at`` wins, ties
go to the preferred feed; if the rows still tied disagree on a channel, none of
them can be trusted and all are rejected as ``conflict``.

Resolution is one window over (transformer_id, ds): the key is fine grained, so
even a transformer or substation holding a large share of the rows spreads over
many tasks, and repeats of one hour are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.timecols import month_key, parse_hour_text
from seriescast.schema import CHANNELS, FEED_PREFERENCE
from seriescast.session import shared_dir
from seriescast.sources.tables import TelemetryTables

REJECT_REASONS = ("bad_ds", "unknown_transformer", "conflict")
CLEAN_COLUMNS = ("transformer_id", "substation_id", "ds", *CHANNELS, "received_at", "feed")
RAW_COLUMNS = ("transformer_id", "substation_id", "ds", *CHANNELS, "received_at", "feed")


def _feed_rank(feed: Column) -> Column:
    rank = F.lit(len(FEED_PREFERENCE))
    for i, name in reversed(list(enumerate(FEED_PREFERENCE))):
        rank = F.when(feed == name, F.lit(i)).otherwise(rank)
    return rank


def channel_bounds(sensor_channels: DataFrame, channels=CHANNELS) -> dict[str, tuple[float | None, float | None]]:
    """``channel -> (low, high)`` of the known channels.

    ``sensor_channels`` holds one row per channel, so keeping only the known
    channels bounds the read at ``len(channels)`` rows; the limits are then
    inlined into the scan's projection as literals instead of being looked up
    per row.
    """
    rows = sensor_channels.where(F.col("channel").isin(*channels)).select("channel", "low", "high").collect()
    return {r["channel"]: (r["low"], r["high"]) for r in rows}


def validated(sensor_channels: DataFrame, channels=CHANNELS) -> dict[str, Column]:
    """Per channel, its value with NaN and out-of-range values (bounds inclusive) nulled.

    A channel without limits (or with a null limit) is only checked for NaN on
    that side, as SQL comparisons with null are.
    """
    bounds = channel_bounds(sensor_channels, channels)
    out = {}
    for c in channels:
        v = F.col(c)
        low, high = bounds.get(c, (None, None))
        bad = F.isnan(v) | (v < F.lit(low).cast("double")) | (v > F.lit(high).cast("double"))
        out[c] = F.when(bad, F.lit(None).cast("double")).otherwise(v)
    return out


def validate_channels(df: DataFrame, sensor_channels: DataFrame, channels=CHANNELS) -> DataFrame:
    """Null out NaN and out-of-range channel values of ``df``."""
    cols = validated(sensor_channels, channels)
    return df.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in df.columns])


def prepare_readings(readings: DataFrame, transformers: DataFrame, sensor_channels: DataFrame) -> DataFrame:
    """Raw rows with ``ds_ts`` (parsed hour), ``_known`` (transformer registered) and validated ``v_<channel>``.

    Row-local checks only; the asset register join is the one exchange (or a
    broadcast when the register is small, which the planner checks).
    """
    known = transformers.select("transformer_id", F.lit(True).alias("_known")).dropDuplicates(["transformer_id"])
    checks = validated(sensor_channels)
    return (
        readings.select(*RAW_COLUMNS)
        .withColumn("ds_ts", parse_hour_text(F.col("ds")))
        .join(known, "transformer_id", "left")
        .select("*", *[checks[c].alias(f"v_{c}") for c in CHANNELS])
    )


def row_reason() -> Column:
    """Rejection reason decided by the row alone: ``bad_ds`` before ``unknown_transformer``."""
    return F.when(F.col("ds_ts").isNull(), F.lit("bad_ds")).when(F.col("_known").isNull(), F.lit("unknown_transformer"))


def stage_readings(readings: DataFrame, transformers: DataFrame, sensor_channels: DataFrame) -> DataFrame:
    """Every raw row with its verdict.

    Keeps the raw columns and adds ``ds_ts`` (parsed hour), ``v_<channel>``
    (validated values), ``reason`` (null for accepted rows) and ``keep`` (true
    for the one row per hour that enters the clean series).
    """
    prepared = prepare_readings(readings, transformers, sensor_channels).withColumn("reason", row_reason())
    # Rejected rows need no resolution: they bypass the windows, so a flood of them loads no task.
    rejected = prepared.where(F.col("reason").isNotNull()).withColumn("keep", F.lit(False)).drop("_known")
    staged = prepared.where(F.col("reason").isNull())

    # All rows of an hour, best first; every step below shares this one sort.
    staged = staged.withColumn("_p", F.struct(F.col("received_at"), (-_feed_rank(F.col("feed"))).alias("pref")))
    order = Window.partitionBy("transformer_id", "ds_ts").orderBy(
        F.col("_p").desc(), F.col("substation_id").asc_nulls_last(), F.col("ds").asc_nulls_last()
    )
    hour = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = staged.withColumn("_rn", F.row_number().over(order)).withColumn("_tier", F.col("_p") == F.first("_p").over(hour))

    # Tied rows disagree when some channel has two different values, or is
    # null in one and not in another; structs compare nulls as equal values.
    values = F.when(F.col("_tier"), F.struct(*[F.col(f"v_{c}") for c in CHANNELS]))
    staged = staged.withColumn("_conflict", F.col("_tier") & (F.min(values).over(hour) != F.max(values).over(hour)))
    staged = staged.withColumn("reason", F.when(F.col("_conflict"), F.lit("conflict")))
    staged = staged.withColumn("keep", F.col("_tier") & ~F.col("_conflict") & (F.col("_rn") == 1))
    return staged.drop("_known", "_p", "_tier", "_conflict", "_rn").unionByName(rejected)


def clean_from_staged(staged: DataFrame) -> DataFrame:
    return staged.where("keep").select(
        "transformer_id",
        "substation_id",
        F.col("ds_ts").alias("ds"),
        *[F.col(f"v_{c}").alias(c) for c in CHANNELS],
        "received_at",
        "feed",
    )


def rejected_from_staged(staged: DataFrame) -> DataFrame:
    """Rejected rows with their reason; channel values as they arrived."""
    return staged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def clean_series(readings: DataFrame, transformers: DataFrame, sensor_channels: DataFrame) -> DataFrame:
    """The clean hourly series of raw telemetry rows (see module docstring)."""
    return clean_from_staged(stage_readings(readings, transformers, sensor_channels))


def load_clean_series(spark: SparkSession, folder: str) -> DataFrame:
    t = TelemetryTables(spark, folder)
    return clean_series(t.readings, t.transformers, t.sensor_channels)


def checkpointed_clean_series(spark: SparkSession, folder: str) -> DataFrame:
    """The clean series written once to the cluster's checkpoint folder.

    Model-fitting jobs read their series several times (statistics,
    changepoints, design rows, prediction); reading a checkpoint avoids
    resolving the raw readings again for each of them.
    """
    shared_dir(spark)
    return load_clean_series(spark, folder).checkpoint()


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the clean series of the readings in ``folder``."""
    return load_clean_series(spark, folder)


def quarantine_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Job: every rejected raw row (repeats included) with its reason."""
    t = TelemetryTables(spark, folder)
    staged = stage_readings(t.readings, t.transformers, t.sensor_channels)
    return rejected_from_staged(staged)


def write_clean_series(clean: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the clean series partitioned by month of ds.

    Rows are spread by month, transformer and day of month, so a transformer
    that sends much of the data still writes from many tasks.
    """
    (
        clean.withColumn("month", month_key("ds"))
        .repartition("month", "transformer_id", F.dayofmonth("ds"))
        .write.mode(mode)
        .partitionBy("month")
        .parquet(path)
    )


def write_quarantine(rejected: DataFrame, path: str, mode: str = "append") -> None:
    rejected.write.mode(mode).partitionBy("reason").parquet(path)


def run_ingest(spark: SparkSession, folder: str, clean_path: str, quarantine_path: str) -> None:
    """Batch ingest: write the clean series and the quarantine from one staging pass.

    The staged frame is checkpointed to the cluster's checkpoint folder so the
    two writes read it once instead of re-parsing and re-resolving the raw data.
    """
    shared_dir(spark)
    t = TelemetryTables(spark, folder)
    staged = stage_readings(t.readings, t.transformers, t.sensor_channels).checkpoint()
    write_clean_series(clean_from_staged(staged), clean_path)
    write_quarantine(rejected_from_staged(staged), quarantine_path, mode="overwrite")
