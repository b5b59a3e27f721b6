"""Readers for the telemetry tables, and a writer for results.

Every table is read with its declared schema, so a malformed file fails at the
scan instead of silently changing column types downstream.  Parquet scans get
column pruning and predicate pushdown from Catalyst for free, so readers never
select or filter themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seriescast.schema import TABLE_SCHEMAS

HOUR_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the declared schema of ``name``."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_series_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a CSV file or folder with a header row.

    With ``schema`` the columns are typed as declared; without one Spark infers
    types, which costs an extra pass over the data and should stay a tool for
    exploration.
    """
    reader = spark.read.option("header", True).option("timestampNTZFormat", HOUR_FORMAT)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_series_csv(series: DataFrame, path: str) -> None:
    """Write a keyed series as a new folder of CSV files, each with a header.

    Hours are wall-clock times without a zone, nulls are empty fields, and doubles have all their digits, so
    ``read_series_csv`` with the schema of ``series`` gives the same rows in any session time zone.
    """
    series.write.option("header", True).option("timestampNTZFormat", HOUR_FORMAT).csv(path)


class TelemetryTables:
    """The telemetry tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @property
    def load_forecasts(self) -> DataFrame:
        return self.table("load_forecasts")

    @property
    def transformers(self) -> DataFrame:
        return self.table("transformers")

    @property
    def substations(self) -> DataFrame:
        return self.table("substations")

    @property
    def sensor_channels(self) -> DataFrame:
        return self.table("sensor_channels")


def store(result: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a job's result as the new table ``name`` in ``folder`` and return the table read back.

    It is an error if the table exists, so a run never takes the place of an earlier one.
    """
    path = f"{folder.rstrip('/')}/{name}"
    result.write.partitionBy(*partition_by).parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path).select(*result.columns)


def write_results(result: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a job's forecasts, models or repaired series as a table; a rerun replaces its rows.

    With ``partition_by`` only the partitions that ``result`` has rows for are replaced.
    """
    writer = result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
