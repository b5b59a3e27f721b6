"""Time arithmetic on wall-clock (``TIMESTAMP_NTZ``) columns.

``TIMESTAMP_NTZ`` values carry no zone, so arithmetic on them must not go
through the session time zone: ``unix_seconds`` and ``timestampdiff`` would
follow its daylight-saving rules.  Subtracting an NTZ epoch gives an exact
day-time interval, which casts to decimal seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp, as a double."""
    return (_col(ts) - _epoch()).cast("decimal(20,6)").cast("double")


def epoch_days(ts) -> Column:
    """Fractional days since 1970-01-01 00:00 of a wall-clock timestamp."""
    return epoch_seconds(ts) / F.lit(86400.0)


def hours_between(start, end) -> Column:
    """``end - start`` in (fractional) hours."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def month_key(ts) -> Column:
    """``yyyy-MM`` of a timestamp, the partition value of monthly tables."""
    return F.date_format(_col(ts), "yyyy-MM")


# Accepted spellings of an hour, after trimming white space.
_ISO = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"  # 2023-01-31 05:00:00 or 2023-01-31T05:00:00
_SLASH = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2})$"  # 2023/01/31 05:00
_DOTTED = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$"  # 31.01.2023 05:00


def parse_hour_text(text) -> Column:
    """Parse the telemetry's hour text into ``TIMESTAMP_NTZ``.

    Exactly the forms ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS``,
    ``YYYY/MM/DD HH:MM`` and ``DD.MM.YYYY HH:MM`` are accepted, with
    surrounding white space.  Anything else, or an impossible date or time
    (30 February, hour 24), gives null instead of failing the job.
    """
    s = F.btrim(_col(text), F.lit(" \t\n\v\f\r"))
    canonical = (
        F.when(s.rlike(_ISO), s)
        .when(s.rlike(_SLASH), F.regexp_replace(s, _SLASH, "$1-$2-$3 $4:$5:00"))
        .when(s.rlike(_DOTTED), F.regexp_replace(s, _DOTTED, "$3-$2-$1 $4:$5:00"))
    )
    return canonical.try_cast("timestamp_ntz")


def parse_timestamps(df, column: str = "ds", fmt: str | None = None):
    """Convert a text column to ``TIMESTAMP_NTZ``; timestamp columns pass unchanged.

    Without ``fmt`` the ISO forms Spark casts natively are accepted; with
    ``fmt`` the Spark datetime pattern is used.  Unparseable text gives null.
    """
    dtype = dict(df.dtypes)[column]
    if dtype == "timestamp_ntz":
        return df
    if dtype in ("timestamp", "date"):
        return df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    if fmt is None:
        parsed = F.col(column).try_cast("timestamp_ntz")
    else:
        parsed = F.try_to_timestamp(F.col(column), F.lit(fmt)).cast("timestamp_ntz")
    return df.withColumn(column, parsed)
