"""Jobs over the asset register: conformed transformers and the fleet summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.text import normalise_code, title_first
from seriescast.plans.ingest import load_clean_series
from seriescast.sources.tables import TelemetryTables

KEY = "transformer_id"


def conform(transformers: DataFrame, substations: DataFrame) -> DataFrame:
    """Normalised serial numbers and cooling classes, with register checks."""
    known = substations.select("substation_id", F.lit(True).alias("_known")).dropDuplicates(["substation_id"])
    out = transformers.withColumn("serial_no", normalise_code("serial_no")).withColumn("cooling", normalise_code("cooling"))
    out = out.join(known, "substation_id", "left")
    dup = F.count(F.lit(1)).over(Window.partitionBy("serial_no")) > 1
    return out.select(
        KEY, "substation_id", "serial_no", "cooling", "rating_kva", "oil_limit_c", "commissioned",
        (F.col("substation_id").isNotNull() & F.col("_known").isNotNull()).alias("substation_known"),
        (F.col("serial_no").isNotNull() & dup).alias("duplicate_serial"),
    )


def conform_transformers(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the cleaned asset register."""
    t = TelemetryTables(spark, folder)
    return conform(t.transformers, t.substations)


def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per substation: transformers assigned, reporting, clean readings and period."""
    t = TelemetryTables(spark, folder)
    clean = load_clean_series(spark, folder)
    per_tx = clean.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"), F.min("ds").alias("first"), F.max("ds").alias("last"))
    subs = t.substations.select("substation_id", "region")
    ids = subs.select("substation_id", F.lit(True).alias("_known"))
    tx = (
        t.transformers.select(KEY, "substation_id")
        .join(ids, "substation_id", "left")
        .select(KEY, F.when(F.col("_known"), F.col("substation_id")).alias("group_id"))
        .join(per_tx, KEY, "left")
    )
    per_group = tx.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("transformers"),
        F.count(F.when(F.col("rows") > 0, 1)).alias("reporting"),
        F.sum("rows").alias("readings"),
        F.min("first").alias("first_ds"),
        F.max("last").alias("last_ds"),
    )
    groups = subs.select("substation_id", title_first("region").alias("region")).unionByName(
        subs.sparkSession.range(1).select(F.lit(None).cast("long").alias("substation_id"), F.lit(None).cast("string").alias("region"))
    )
    out = groups.join(per_group, groups["substation_id"].eqNullSafe(per_group["group_id"]), "left")
    return out.select(
        "substation_id", "region",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("transformers", "reporting", "readings")],
        "first_ds", "last_ds",
    )
