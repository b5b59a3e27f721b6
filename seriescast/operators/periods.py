"""Recurring periods of keyed series, read off the peaks of their periodograms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from seriescast.functions.timecols import epoch_seconds

# A series whose distance from its straight line is below this share of its values has no cycle.
FLAT = 1e-9


def periodogram_peaks(hours: np.ndarray, values: np.ndarray, k: int) -> list[tuple[float, float]]:
    """``(period, share)`` of the ``k`` strongest cycles of a series with one value per hour, missing ones left out.

    ``hours`` are distinct whole numbers in ascending order.  Missing hours between known ones are filled
    linearly and the straight line of least squares is taken off.  ``share`` is a cycle's part of the series'
    remaining variance.  Only local peaks count, so a cycle whose power spills into the periods beside it
    isn't listed twice.
    """
    if not len(hours) or hours[-1] - hours[0] < 3:
        return []
    t = np.arange(hours[-1] - hours[0] + 1)
    x = np.interp(t, hours - hours[0], values)
    centred, time = x - x.mean(), t - t.mean()
    x = centred - time * (time @ centred) / (time @ time)
    if np.abs(x).max() <= FLAT * np.abs(values).max():
        return []
    power = np.abs(np.fft.rfft(x)) ** 2
    power[0] = 0.0
    power[1 : (len(x) + 1) // 2] *= 2
    beside = np.append(power, 0.0)
    peaks = 1 + np.flatnonzero((power[1:] > beside[:-2]) & (power[1:] > beside[2:]))
    best = peaks[np.lexsort((peaks, -power[peaks]))][:k]
    return [(len(x) / j, power[j] / power.sum()) for j in best.tolist()]


def dominant_periods(df: DataFrame, values: Sequence[str], keys, ts: str = "ds", k: int = 5) -> DataFrame:
    """The ``k`` strongest periods of each of the columns ``values`` in each series.

    Returns ``(keys…, channel, rank, period_hours, share)``, rank 1 first; ties go to the longer period.
    ``df`` has at most one row per series and whole hour; rows with a null ``ts`` are ignored.  All columns of a
    series are read in one task, which holds as many hours as the series spans.  Columns that are null, span
    fewer than four hours or lie on a straight line have no rows.
    """
    names = [keys] if isinstance(keys, str) else list(keys)
    shape = T.StructType(
        [*[df.schema[name] for name in names], T.StructField("channel", T.StringType()), T.StructField("rank", T.IntegerType()),
         T.StructField("period_hours", T.DoubleType()), T.StructField("share", T.DoubleType())]
    )
    schema, columns = to_arrow_schema(shape), list(values)

    def peaks(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_hour")
        hours = rows["_hour"].to_numpy()
        own = {name: rows[name][0].as_py() for name in names}
        found = []
        for i, channel in enumerate(columns):
            x = rows[f"_v{i}"].to_numpy()
            known = np.isfinite(x)
            for rank, (period, share) in enumerate(periodogram_peaks(hours[known], x[known], k), 1):
                found.append(own | {"channel": channel, "rank": rank, "period_hours": period, "share": share})
        return pa.Table.from_pylist(found, schema)

    hour = F.round(epoch_seconds(F.col(ts)) / 3600).cast("long").alias("_hour")
    series = df.where(F.col(ts).isNotNull()).select(*names, hour, *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)])
    return series.groupBy(*names).applyInArrow(peaks, shape)
