"""Declared schemas and domain constants of the transformer telemetry tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Sensor channels in their canonical order: high/middle/low voltage side
# useful and useless loads, then top-oil temperature.
CHANNELS = ("HUFL", "HULL", "MUFL", "MULL", "LUFL", "LULL", "OT")
LOAD_CHANNELS = ("HUFL", "HULL", "MUFL", "MULL", "LUFL", "LULL")
# The four load channels that have upstream forecasts, in the order the
# regression uses them.
FORECAST_MEASURES = ("HUFL", "HULL", "LUFL", "LULL")
# Feature order of the collinearity report (variance inflation and PCA).
COLLINEARITY_FEATURES = ("HUFL", "LUFL", "HULL", "LULL")
TARGET = "OT"

# Feed preference when two readings of one hour arrive at the same instant.
FEED_PREFERENCE = ("scada", "manual", "backfill")

READINGS = T.StructType(
    [
        T.StructField("transformer_id", T.LongType()),
        T.StructField("substation_id", T.LongType()),
        T.StructField("ds", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in CHANNELS],
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("feed", T.StringType()),
    ]
)

CLEAN_SERIES = T.StructType(
    [
        T.StructField("transformer_id", T.LongType()),
        T.StructField("substation_id", T.LongType()),
        T.StructField("ds", T.TimestampNTZType()),
        *[T.StructField(c, T.DoubleType()) for c in CHANNELS],
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("feed", T.StringType()),
    ]
)

LOAD_FORECASTS = T.StructType(
    [
        T.StructField("transformer_id", T.LongType()),
        T.StructField("measure", T.StringType()),
        T.StructField("ds", T.TimestampNTZType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("run_id", T.LongType()),
    ]
)

TRANSFORMERS = T.StructType(
    [
        T.StructField("transformer_id", T.LongType()),
        T.StructField("substation_id", T.LongType()),
        T.StructField("serial_no", T.StringType()),
        T.StructField("cooling", T.StringType()),
        T.StructField("rating_kva", T.DoubleType()),
        T.StructField("oil_limit_c", T.DoubleType()),
        T.StructField("commissioned", T.DateType()),
        T.StructField("notes", T.StringType()),
    ]
)

SUBSTATIONS = T.StructType(
    [
        T.StructField("substation_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("opened", T.DateType()),
    ]
)

SENSOR_CHANNELS = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "readings": READINGS,
    "load_forecasts": LOAD_FORECASTS,
    "transformers": TRANSFORMERS,
    "substations": SUBSTATIONS,
    "sensor_channels": SENSOR_CHANNELS,
}
