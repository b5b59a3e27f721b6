"""Written intermediate tables, which outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seriescast.session import run_folder


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared checkpoint folder and read it back."""
    spark = frame.sparkSession
    folder = run_folder(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
