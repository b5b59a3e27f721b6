"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

``sql/clean_series.sql`` defines the clean series as a list of CTEs; every
other file is a statement over the tables and ``clean``, combined here.  Tests
run them over the same Parquet tables, registered as views, and compare.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("seriescast.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def oracle(name: str) -> str:
    """The full statement for query ``name``."""
    clean = _strip_comments(_read("clean_series"))
    body = _strip_comments(_read(name)).strip().rstrip(";")
    return f"WITH {clean}\nSELECT * FROM (\n{body}\n) AS result"


ORACLE_QUERIES = (
    "ingest_readings", "quarantine_readings", "series_extent", "find_series_gaps", "complete_hourly_grid",
    "channel_profile", "hourly_profile", "split_by_train_fraction", "split_by_test_fraction", "split_boundary",
    "series_head", "latest_readings_per_transformer", "daily_coverage", "substation_hourly_load",
    "oil_limit_exceedances", "stuck_value_runs",
    "conform_transformers", "fleet_summary", "interpolate_linear", "fourier_features",
    "future_frame", "trend_features", "resolve_seasonalities", "channel_correlations",
)


def oracle_queries() -> dict[str, str]:
    return {name: oracle(name) for name in ORACLE_QUERIES}
