"""Append-only tables of per-batch versions, resolved to the newest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_marker"


def with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def init_versions(spark: SparkSession, root: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Create an empty version so that the table can always be read.

    Its folder layout matches versions written with ``partition_by``.
    """
    data = T.StructType([f for f in schema.fields if f.name not in partition_by])
    path = f"{root}/batch_id=-1" + "".join(f"/{p}=none" for p in partition_by)
    spark.createDataFrame([], data).write.mode("overwrite").parquet(path)


def write_version(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one batch's rows; a replay of the same batch replaces them."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={int(batch_id)}")


def read_versions(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All versions (``batch_id`` included); ``before`` keeps only older batches."""
    df = spark.read.schema(with_batch_id(schema)).parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def newest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the newest batch per key, marker rows removed."""
    w = Window.partitionBy(*keys)
    out = df.withColumn("_newest", F.max("batch_id").over(w)).where(F.col("batch_id") == F.col("_newest"))
    if MARKER in df.columns:
        out = out.where(~F.col(MARKER))
    return out.drop("_newest", "batch_id", *([MARKER] if MARKER in df.columns else []))


def with_markers(rows: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one marker row per touched key, so that keys left without rows are recorded too."""
    markers = touched.select(*keys).distinct().withColumn(MARKER, F.lit(True))
    return rows.withColumn(MARKER, F.lit(False)).unionByName(markers, allowMissingColumns=True)
