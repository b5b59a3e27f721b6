"""Column-expression helpers.  All of them stay inside the JVM (no Python UDF)."""

from seriescast.functions.timecols import (
    epoch_days,
    epoch_seconds,
    hours_between,
    month_key,
    parse_hour_text,
    parse_timestamps,
)
from seriescast.functions.text import normalise_code, title_first

__all__ = [
    "epoch_days",
    "epoch_seconds",
    "hours_between",
    "month_key",
    "normalise_code",
    "parse_hour_text",
    "parse_timestamps",
    "title_first",
]
