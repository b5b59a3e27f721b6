"""Table sources (Parquet with declared schemas, CSV) and table sinks."""

from seriescast.sources.tables import TelemetryTables, read_table, read_series_csv

__all__ = ["TelemetryTables", "read_table", "read_series_csv"]
