"""Streaming jobs over arriving readings, and the batch merge of late readings.

Every stream reads Parquet files of raw readings as they land in a folder and
processes them in micro-batches with ``foreachBatch``.  The clean series is the
shared state (see ``seriescast.streaming.clean_state``); each job recomputes
its own result only for the keys a batch touched and stores it as a new
version, so results are exact whatever the batch boundaries, and a job stopped
at any point resumes from its checkpoint without loss or duplication.

The jobs take ``work``, the folder holding the job's checkpoint and tables.  A
new folder under the cluster's checkpoint folder is used when none is given;
passing the same ``work`` again resumes the job.
"""

from __future__ import annotations

from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from seriescast.functions.timecols import epoch_seconds, hours_between, month_key
from seriescast.operators import additive, frames
from seriescast.operators.stats import stack_wide
from seriescast.plans.forecast import fit_additive_model_table
from seriescast.plans.ingest import CHANNELS, load_clean_series, prepare_readings, row_reason
from seriescast.plans.loads import latest_forecasts_long
from seriescast.plans.telemetry import substation_hourly
from seriescast.schema import CLEAN_SERIES, FORECAST_MEASURES, LOAD_CHANNELS, READINGS
from seriescast.session import run_folder, shared_dir
from seriescast.sources.tables import TelemetryTables, store
from seriescast.streaming import versioned
from seriescast.streaming.clean_state import CleanState, accepted_rows, kept_rows, resolve_tiers, with_conflicts
from seriescast.streaming.recent_hours import resolved_hours

KEY = "transformer_id"


# --- plumbing ---------------------------------------------------------------------

def reading_stream(spark: SparkSession, landing: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings landing in ``landing``, with the declared schema.

    ``pattern`` names Parquet files or folders of Parquet part files, as large tables are.
    """
    reader = spark.readStream.schema(READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{landing.rstrip('/')}/{pattern}*")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def _ensure_versions(spark: SparkSession, root: str, schema: T.StructType) -> None:
    if not _exists(spark, root):
        versioned.init_versions(spark, root, schema)


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = stream.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class _Job:
    """Shared set-up of the streaming jobs: work folder, static tables, clean state."""

    def __init__(self, spark: SparkSession, folder: str, work: str | None, name: str):
        self.spark = spark
        self.tables = TelemetryTables(spark, folder)
        self.work = work or run_folder(spark, name)
        self.state = CleanState(spark, f"{self.work}/clean_state")
        if not _exists(spark, self.state.root):
            self.state.init()

    @staticmethod
    def state_schema() -> T.StructType:
        from seriescast.streaming.clean_state import TIER_SCHEMA

        return TIER_SCHEMA

    def stage(self, batch: DataFrame) -> DataFrame:
        return prepare_readings(batch, self.tables.transformers, self.tables.sensor_channels)

    def run(self, process, landing: str, pattern: str, max_files: int | None) -> None:
        stream = reading_stream(self.spark, landing, pattern, max_files)
        run_until_caught_up(stream, process, f"{self.work}/checkpoint")

    def touched_rows(self, touched: DataFrame, batch_id: int, by: list[str]) -> DataFrame:
        """Current clean rows sharing ``by`` with a touched key (all hours of touched transformers, say)."""
        tiers = versioned.read_versions(self.spark, self.state.root, self.state_schema(), before=batch_id + 1)
        keys = touched.select(*by).distinct()
        return kept_rows(versioned.newest(tiers.join(keys, by, "left_semi"), [KEY, "ds"]))


def _derived(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    df = spark.read.schema(versioned.with_batch_id(_schema_with_marker(schema))).parquet(root)
    return versioned.newest(df, keys)


def _schema_with_marker(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name != versioned.MARKER]
    return T.StructType([*fields, T.StructField(versioned.MARKER, T.BooleanType())])


# --- clean series table -------------------------------------------------------------

def stream_clean_series(spark: SparkSession, landing: str, folder: str, work: str | None = None,
                        pattern: str = "*.parquet", max_files: int | None = None) -> tuple[str, DataFrame]:
    """Upsert every landing batch into the clean series table; quarantine rejected rows."""
    job = _Job(spark, folder, work, "clean-series")
    quarantine = f"{job.work}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        staged = job.stage(batch).withColumn("reason", row_reason())
        job.state.upsert(accepted_rows(staged), batch_id)
        staged = with_conflicts(staged, job.state.tiers_at(batch_id))
        staged.where(F.col("reason").isNotNull()).select(*READINGS.fieldNames(), "reason").write.mode("overwrite").parquet(
            f"{quarantine}/batch_id={batch_id}"
        )

    job.run(process, landing, pattern, max_files)
    return job.work, job.state.current()


def stream_readings_to_table(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Job: the readings of ``folder`` ingested as a stream into the clean series table."""
    _, table = stream_clean_series(spark, folder, folder, work, pattern="readings.parquet")
    return table


# --- hourly substation totals -----------------------------------------------------------

HOUR_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("substation_id", T.LongType()), T.StructField("ds", T.TimestampNTZType()),
     *[T.StructField(c, T.DoubleType()) for c in CHANNELS], T.StructField(versioned.MARKER, T.BooleanType())]
)


def stream_substation_hourly(spark: SparkSession, folder: str, work: str | None = None, lateness_hours: float = 48.0,
                             landing: str | None = None, pattern: str = "readings.parquet", max_files: int | None = None) -> DataFrame:
    """Job: hourly substation totals maintained from the stream, rows later than 48 hours ignored.

    Readings arrive in order of ``received_at``.  What a correction can still reach is held in Spark's state
    store and leaves it past the lateness limit (see ``streaming.recent_hours``); resolved hours are written as
    each batch changes them, and the totals are those of the hours as they stand.
    """
    job_folder = work or run_folder(spark, "substation-hourly")
    root = f"{job_folder}/hours"
    _ensure_versions(spark, root, HOUR_SCHEMA)
    tables = TelemetryTables(spark, folder)
    stream = reading_stream(spark, landing or folder, pattern, max_files)
    staged = prepare_readings(stream, tables.transformers, tables.sensor_channels)
    on_time = accepted_rows(staged.where(hours_between(F.col("ds_ts"), F.col("received_at")) <= lateness_hours))
    hours = resolved_hours(on_time, lateness_hours).withColumn(versioned.MARKER, ~F.col("kept")).drop("kept")

    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, root, batch_id)

    run_until_caught_up(hours, write, f"{job_folder}/checkpoint", "update")
    return substation_hourly(_derived(spark, root, HOUR_SCHEMA, [KEY, "ds"]))


# --- last known values ------------------------------------------------------------------

LAST_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("channel", T.StringType()),
     T.StructField("ds", T.TimestampNTZType()), T.StructField("value", T.DoubleType())]
)


def last_known_values(clean: DataFrame) -> DataFrame:
    """Per transformer and channel, the latest hour with a non-null value, and that value.

    All channels are aggregated side by side: a task keeps one row per transformer and sorts nothing.
    """
    latest = []
    for c in CHANNELS:
        known = F.when(F.col(c).isNotNull(), F.col("ds"))
        latest += [F.max(known).alias(f"{c}__ds"), F.max_by(c, known).alias(f"{c}__value")]
    wide = clean.groupBy(KEY).agg(*latest)
    return stack_wide(wide, [KEY], "channel", CHANNELS, {"ds": "timestamp_ntz", "value": "double"}).where(F.col("value").isNotNull())


def stream_last_known_values(spark: SparkSession, folder: str, work: str | None = None, landing: str | None = None,
                             pattern: str = "readings.parquet", max_files: int | None = None) -> DataFrame:
    """Job: most recent non-null value per transformer and channel, kept up to date by the stream."""
    job = _Job(spark, folder, work, "last-known")
    root = f"{job.work}/last_known"
    _ensure_versions(spark, root, _schema_with_marker(LAST_SCHEMA))

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = job.state.upsert(accepted_rows(job.stage(batch)), batch_id)
        rows = job.touched_rows(touched, batch_id, [KEY])
        versioned.write_version(versioned.with_markers(last_known_values(rows), touched, [KEY]), root, batch_id)

    job.run(process, landing or folder, pattern, max_files)
    return _derived(spark, root, LAST_SCHEMA, [KEY])


# --- oil limit alerts -------------------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("start_ds", T.TimestampNTZType()), T.StructField("end_ds", T.TimestampNTZType()),
     T.StructField("hours", T.LongType()), T.StructField("peak_ot", T.DoubleType()), T.StructField("oil_limit_c", T.DoubleType())]
)


def limit_episodes(clean: DataFrame, transformers: DataFrame) -> DataFrame:
    """Runs of consecutive hours with oil temperature above the transformer's limit."""
    limits = transformers.where(F.col("oil_limit_c").isNotNull()).select(KEY, "oil_limit_c")
    over = clean.join(limits, KEY).where(F.col("OT") > F.col("oil_limit_c")).select(KEY, "ds", "OT", "oil_limit_c")
    runs = frames.value_runs(over, "OT", [KEY, "oil_limit_c"], same_value=False)
    return runs.select(KEY, "start_ds", "end_ds", "hours", F.col("peak").alias("peak_ot"), "oil_limit_c")


def stream_limit_alerts(spark: SparkSession, folder: str, work: str | None = None, landing: str | None = None,
                        pattern: str = "readings.parquet", max_files: int | None = None) -> DataFrame:
    """Job: oil-limit exceedance alerts opened, extended and merged as readings arrive."""
    job = _Job(spark, folder, work, "limit-alerts")
    root = f"{job.work}/alerts"
    _ensure_versions(spark, root, _schema_with_marker(ALERT_SCHEMA))

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = job.state.upsert(accepted_rows(job.stage(batch)), batch_id)
        rows = job.touched_rows(touched, batch_id, [KEY])
        out = versioned.with_markers(limit_episodes(rows, job.tables.transformers), touched, [KEY])
        versioned.write_version(out, root, batch_id)

    job.run(process, landing or folder, pattern, max_files)
    return _derived(spark, root, ALERT_SCHEMA, [KEY])


# --- anomaly flags against a stored model ---------------------------------------------------

FLAG_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("ds", T.TimestampNTZType()), T.StructField("OT", T.DoubleType()),
     T.StructField("yhat", T.DoubleType()), T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
     T.StructField("is_anomaly", T.BooleanType())]
)


def score_against_model(rows: DataFrame, model: DataFrame, width: float = 0.99) -> DataFrame:
    """Flag rows after each model's training span outside ``yhat -/+ z*s*sigma``."""
    z = NormalDist().inv_cdf((1.0 + width) / 2.0)
    last_train = model.select(KEY, (F.col("t0") + F.col("t_span")).alias("_last"), F.col("y_scale").alias("_s"), F.col("sigma").alias("_sigma"))
    after = rows.join(last_train, KEY).where((epoch_seconds(F.col("ds")) > F.col("_last")) & F.col("OT").isNotNull())
    pred = additive.predict_additive(model, after, [KEY], "ds", additive.AUTO)
    half = F.lit(z) * F.col("_s") * F.col("_sigma")
    return pred.select(
        KEY, "ds", "OT", "yhat", (F.col("yhat") - half).alias("lower"), (F.col("yhat") + half).alias("upper"),
    ).withColumn("is_anomaly", (F.col("OT") < F.col("lower")) | (F.col("OT") > F.col("upper")))


def stream_anomaly_flags(spark: SparkSession, folder: str, work: str | None = None, landing: str | None = None,
                         pattern: str = "readings.parquet", max_files: int | None = None) -> DataFrame:
    """Job: arriving oil temperatures scored against each transformer's stored model."""
    job = _Job(spark, folder, work, "anomaly-flags")
    model_path = f"{job.work}/model"
    if not _exists(spark, model_path):
        fit_additive_model_table(load_clean_series(spark, folder)).write.mode("overwrite").parquet(model_path)
    model = spark.read.parquet(model_path)
    root = f"{job.work}/flags"
    _ensure_versions(spark, root, _schema_with_marker(FLAG_SCHEMA))

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = job.state.upsert(accepted_rows(job.stage(batch)), batch_id)
        rows = job.state.rows_at(batch_id)
        out = versioned.with_markers(score_against_model(rows, model), touched, [KEY, "ds"])
        versioned.write_version(out, root, batch_id)

    job.run(process, landing or folder, pattern, max_files)
    return _derived(spark, root, FLAG_SCHEMA, [KEY, "ds"])


# --- quarantine counts ------------------------------------------------------------------------

COUNT_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType()), T.StructField("received_hour", T.TimestampNTZType()),
     T.StructField("received", T.LongType()), T.StructField("bad_ds", T.LongType()), T.StructField("unknown_transformer", T.LongType())]
)


def stream_quarantine_counts(spark: SparkSession, folder: str, work: str | None = None, landing: str | None = None,
                             pattern: str = "readings.parquet", max_files: int | None = None) -> DataFrame:
    """Job: arriving and rejected readings per feed and arrival hour.

    Counts are additive, so each batch stores its own partial counts (a replay
    overwrites them) and the result sums the partials.
    """
    tables = TelemetryTables(spark, folder)
    work = work or run_folder(spark, "quarantine-counts")
    root = f"{work}/counts"
    _ensure_versions(spark, root, COUNT_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        staged = prepare_readings(batch, tables.transformers, tables.sensor_channels).withColumn("reason", row_reason())
        hour = F.to_timestamp_ntz(F.date_format("received_at", "yyyy-MM-dd HH:00:00"))
        counts = staged.groupBy("feed", hour.alias("received_hour")).agg(
            F.count(F.lit(1)).alias("received"),
            F.count(F.when(F.col("reason") == "bad_ds", 1)).alias("bad_ds"),
            F.count(F.when(F.col("reason") == "unknown_transformer", 1)).alias("unknown_transformer"),
        )
        versioned.write_version(counts, root, batch_id)

    run_until_caught_up(reading_stream(spark, landing or folder, pattern, max_files), process, f"{work}/checkpoint")
    parts = spark.read.schema(versioned.with_batch_id(COUNT_SCHEMA)).parquet(root)
    return parts.groupBy("feed", "received_hour").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("received", "bad_ds", "unknown_transformer")]
    )


# --- load forecast accuracy ------------------------------------------------------------------------

PAIR_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("ds", T.TimestampNTZType()), T.StructField("measure", T.StringType()),
     T.StructField("actual", T.DoubleType()), T.StructField("yhat", T.DoubleType()),
     T.StructField("yhat_lower", T.DoubleType()), T.StructField("yhat_upper", T.DoubleType())]
)


def forecast_pairs(rows: DataFrame, winners: DataFrame, measures=FORECAST_MEASURES) -> DataFrame:
    """Each winning forecast beside the value measured at its hour.

    Joined by hour, as ``rows`` are resolved, so an hour's row isn't repeated and dealt out anew for each channel.
    """
    chosen = winners.where(F.col("measure").isin(*measures)).select(KEY, "ds", "measure", "yhat", "yhat_lower", "yhat_upper")
    actual = F.coalesce(*[F.when(F.col("measure") == m, F.col(m)) for m in measures])
    return rows.select(KEY, "ds", *measures).join(chosen, [KEY, "ds"]).withColumn("actual", actual).select(*PAIR_SCHEMA.fieldNames())


def accuracy_of_pairs(pairs: DataFrame) -> DataFrame:
    ok = F.col("actual").isNotNull() & F.col("yhat").isNotNull()
    err = F.when(ok, F.col("yhat") - F.col("actual"))
    inside = F.coalesce((F.col("yhat_lower") <= F.col("actual")) & (F.col("actual") <= F.col("yhat_upper")), F.lit(False))
    out = pairs.where(ok).groupBy(KEY, "measure").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"), F.avg(inside.cast("double")).alias("coverage"),
    )
    return out


def stream_load_forecast_accuracy(spark: SparkSession, folder: str, work: str | None = None, landing: str | None = None,
                                  pattern: str = "readings.parquet", max_files: int | None = None) -> DataFrame:
    """Job: published load forecasts scored continuously as measured loads arrive."""
    job = _Job(spark, folder, work, "forecast-accuracy")
    winners = latest_forecasts_long(job.tables.load_forecasts)
    root = f"{job.work}/pairs"
    _ensure_versions(spark, root, _schema_with_marker(PAIR_SCHEMA))

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = job.state.upsert(accepted_rows(job.stage(batch)), batch_id)
        rows = job.state.rows_at(batch_id)
        out = versioned.with_markers(forecast_pairs(rows, winners), touched, [KEY, "ds"])
        versioned.write_version(out, root, batch_id)

    job.run(process, landing or folder, pattern, max_files)
    return accuracy_of_pairs(_derived(spark, root, PAIR_SCHEMA, [KEY, "ds"]))


# --- batch merge of late readings -----------------------------------------------------------------

def merge_batch(spark: SparkSession, table: str, batch: DataFrame, transformers: DataFrame, sensor_channels: DataFrame,
                quarantine: str, batch_name: str) -> DataFrame:
    """Merge raw ``batch`` rows into the clean series table at ``table`` in place; report changes.

    Only the month partitions the batch touches are read and rewritten.  The report and
    the new partitions are written elsewhere before the overwrite, so the table is
    never read while it is being replaced.  Rerunning the same batch leaves the
    table as it is.
    """
    shared_dir(spark)
    work = run_folder(spark, "merge-batch")
    staged = store(prepare_readings(batch, transformers, sensor_channels).withColumn("reason", row_reason()), work, "staged")
    cols = [f.name for f in CLEAN_SERIES.fields]
    incoming = accepted_rows(staged)
    arrived = incoming.select(KEY, "ds", month_key("ds").alias("month"))
    months = [row["month"] for row in arrived.select("month").distinct().collect()]  # calendar months, a few at most
    table_schema = T.StructType([*CLEAN_SERIES.fields, T.StructField("month", T.StringType())])
    base = spark.read.schema(table_schema).parquet(table).where(F.col("month").isin(months))
    # The touched hours as they were are few beside their months: later steps read them from here.
    old = store(base.join(arrived, [KEY, "ds", "month"], "left_semi"), work, "old")
    tiers = store(resolve_tiers(old.select(*cols).unionByName(incoming)), work, "tiers")
    rejected = with_conflicts(staged, tiers).where(F.col("reason").isNotNull())
    rejected.select(*READINGS.fieldNames(), "reason").write.mode("overwrite").parquet(f"{quarantine}/batch={batch_name}")

    # Every touched hour has a tier; it has a row in the table if that is a single one.
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    hours = tiers.alias("n").join(old.alias("o"), [KEY, "ds"], "left").groupBy(KEY, "ds").agg(
        F.max(F.col("o.feed").isNotNull()).alias("_had"),
        ((F.count(F.lit(1)) == 1) & F.max(F.col("n.feed").isNotNull())).alias("_has"),
        F.max(same).alias("_same"),
    )
    inserted, deleted = ~F.col("_had") & F.col("_has"), F.col("_had") & ~F.col("_has")
    updated = F.col("_had") & F.col("_has") & ~F.col("_same")
    report = hours.groupBy(KEY).agg(
        F.count(F.when(inserted, 1)).cast("long").alias("inserted"),
        F.count(F.when(updated, 1)).cast("long").alias("updated"),
        F.count(F.when(~inserted & ~updated & ~deleted, 1)).cast("long").alias("unchanged"),
        F.count(F.when(deleted, 1)).cast("long").alias("deleted"),
    ).checkpoint()

    kept_old = base.join(tiers, [KEY, "ds", "month"], "left_anti").select(*cols)
    rewritten = store(kept_old.unionByName(kept_rows(tiers)).withColumn("month", month_key("ds")), work, "months")
    # The overwrite leaves months alone for which it has no row; those that lost every row are written empty.
    emptied = old.select("month").distinct().join(rewritten.select("month").distinct(), "month", "left_anti").collect()
    (
        rewritten.repartition("month", KEY, F.dayofmonth("ds")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("month").parquet(table)
    )
    for row in emptied:
        rewritten.limit(0).drop("month").write.mode("overwrite").parquet(f"{table}/month={row['month']}")
    return report


def merge_late_readings(spark: SparkSession, folder: str, cutoff: str = "2024-01-01 00:00:00", work: str | None = None) -> DataFrame:
    """Job: readings received after ``cutoff`` merged into the clean series built from earlier arrivals."""
    from seriescast.plans.ingest import clean_series, write_clean_series

    t = TelemetryTables(spark, folder)
    work = work or run_folder(spark, "merge-late")
    table = f"{work}/clean"
    ts = F.lit(cutoff).cast("timestamp_ntz")
    if not _exists(spark, table):
        base = clean_series(t.readings.where(F.col("received_at") <= ts), t.transformers, t.sensor_channels)
        write_clean_series(base, table)
    batch = t.readings.where(F.col("received_at") > ts)
    return merge_batch(spark, table, batch, t.transformers, t.sensor_channels, f"{work}/quarantine", cutoff.replace(" ", "T").replace(":", ""))
