"""The clean series maintained from a stream of readings.

State is the *tie tier* of every (transformer, hour): the rows with the best
(received_at, feed) seen so far, one per distinct set of channel values.  The
hour's clean row is the tier's only row; a tier with two different rows is a
conflict and leaves the hour without a row until a better reading arrives.
Because the tier is kept rather than only the winner, the result equals a batch
ingest over all rows whatever the batch boundaries, including ties that
straddle two batches.

Each micro-batch reads the current tiers of just the hours it touches (month
partitions pruned by the join), resolves them together with its own rows, and
writes the resulting tiers as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriescast.functions.timecols import month_key
from seriescast.plans.ingest import _feed_rank, row_reason
from seriescast.schema import CHANNELS, CLEAN_SERIES
from seriescast.session import run_folder
from seriescast.sources.tables import store
from seriescast.streaming import versioned

KEYS = ["transformer_id", "ds"]
TIER_SCHEMA = T.StructType([*CLEAN_SERIES.fields, T.StructField("month", T.StringType())])


def accepted_rows(staged: DataFrame) -> DataFrame:
    """Rows that pass the row-local checks, with validated channel values, as clean columns."""
    return staged.where(row_reason().isNull()).select(
        "transformer_id", "substation_id", F.col("ds_ts").alias("ds"),
        *[F.col(f"v_{c}").alias(c) for c in CHANNELS], "received_at", "feed",
    )


def resolve_tiers(rows: DataFrame) -> DataFrame:
    """Best-priority rows per (transformer, hour), one per distinct channel tuple.

    An hour's rows are sorted best first, with equal readings side by side.  The three windows share this one sort,
    so no task holds a table of its rows besides.
    """
    # Adding zero makes -0.0 a plain 0.0, so that equal readings give the same row whichever comes first.
    rows = rows.select(*KEYS, *[(F.col(c) + F.lit(0.0)).alias(c) for c in CHANNELS], "received_at", "feed", "substation_id")
    priority = [F.col("received_at").desc(), F.col("_feed_rank")]
    reading = [*priority, *CHANNELS, "feed"]
    hour = Window.partitionBy(*KEYS)
    ranked = (
        rows.withColumn("_feed_rank", _feed_rank(F.col("feed")))
        .withColumn("_row", F.row_number().over(hour.orderBy(*reading, F.col("substation_id").asc_nulls_last())))
        .withColumn("_first_equal", F.rank().over(hour.orderBy(*reading)))
        .withColumn("_place", F.rank().over(hour.orderBy(*priority)))
    )
    tiers = ranked.where((F.col("_place") == 1) & (F.col("_row") == F.col("_first_equal")))
    return tiers.select(*[f.name for f in CLEAN_SERIES.fields]).withColumn("month", month_key("ds"))


def kept_rows(tiers: DataFrame) -> DataFrame:
    """The clean row of every hour whose tier holds exactly one row."""
    w = Window.partitionBy(*KEYS)
    return tiers.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1).select(
        *[f.name for f in CLEAN_SERIES.fields]
    )


def with_conflicts(staged: DataFrame, tiers: DataFrame) -> DataFrame:
    """``staged`` rows with reason ``conflict`` where they belong to a tier of disagreeing rows."""
    tied = tiers.groupBy(*KEYS, "received_at", "feed").agg(F.count(F.lit(1)).alias("_tied")).where(F.col("_tied") > 1)
    tied = tied.withColumnRenamed("ds", "ds_ts").withColumn("_accepted", F.lit(True))
    marked = staged.withColumn("_accepted", F.col("reason").isNull())
    joined = marked.join(tied, ["transformer_id", "ds_ts", "received_at", "feed", "_accepted"], "left")
    return joined.withColumn("reason", F.coalesce("reason", F.when(F.col("_tied").isNotNull(), F.lit("conflict")))).drop("_tied", "_accepted")


class CleanState:
    """Versioned tie tiers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def init(self) -> None:
        versioned.init_versions(self.spark, self.root, TIER_SCHEMA, ["month"])

    def tiers(self, before: int | None = None) -> DataFrame:
        return versioned.newest(versioned.read_versions(self.spark, self.root, TIER_SCHEMA, before), KEYS)

    def current(self) -> DataFrame:
        """The clean series as of the last committed batch."""
        return kept_rows(self.tiers())

    def upsert(self, accepted: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch's accepted rows; returns the touched keys ``(transformer_id, ds, month)``.

        The accepted rows are written first, so that they are parsed once; they are resolved once, with the older tiers.
        """
        batch = store(accepted, run_folder(self.spark, "batch-rows"), "accepted")
        touched = batch.select(*KEYS, month_key("ds").alias("month")).distinct()
        old = versioned.read_versions(self.spark, self.root, TIER_SCHEMA, before=batch_id)
        old = old.join(touched, [*KEYS, "month"], "left_semi")
        old = versioned.newest(old, KEYS)
        merged = resolve_tiers(old.drop("month").unionByName(batch))
        versioned.write_version(merged, self.root, batch_id, partition_by=["month"])
        return touched

    def tiers_at(self, batch_id: int) -> DataFrame:
        """Tiers of the keys that batch ``batch_id`` touched, after that batch: all of them are in its version."""
        versions = versioned.read_versions(self.spark, self.root, TIER_SCHEMA)
        return versions.where(F.col("batch_id") == batch_id).drop("batch_id")

    def rows_at(self, batch_id: int) -> DataFrame:
        """Clean rows of the keys that batch ``batch_id`` touched, after that batch."""
        return kept_rows(self.tiers_at(batch_id))
