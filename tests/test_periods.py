"""Recurring periods against a direct Fourier sum, on series made up here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from seriescast.operators.periods import dominant_periods

START = dt.datetime(2023, 5, 1)
SHAPE = "key long, ds timestamp_ntz, a double, b double, c double"


def direct(values: dict[int, float], k: int) -> list[tuple[float, float]]:
    """Peaks of the periodogram, every term summed by itself."""
    first, last = min(values), max(values)
    t = np.arange(last - first + 1)
    x = np.interp(t, [h - first for h in sorted(values)], [values[h] for h in sorted(values)])
    x = x - np.polyval(np.polyfit(t, x, 1), t)
    n = len(x)
    power = {j: abs(np.sum(x * np.exp(-2j * np.pi * j * t / n))) ** 2 * (2 if j < n / 2 else 1) for j in range(1, n // 2 + 1)}
    peaks = [j for j in power if power[j] > power.get(j - 1, 0) and power[j] > power.get(j + 1, 0)]
    peaks.sort(key=lambda j: (-power[j], j))
    return [(n / j, power[j] / sum(power.values())) for j in peaks[:k]]


@pytest.mark.parametrize("hours", [4, 5, 167, 240])
def test_equals_a_direct_fourier_sum(spark, hours):
    pick = np.random.default_rng(hours)
    rows, expected = [], {}
    for key in (1, 2):
        values = {h: float(5 * np.sin(2 * np.pi * h / 24) + 0.1 * h + pick.normal()) for h in range(hours)}
        if hours > 100:
            for h in [3, 4, *range(50, 71)]:
                del values[h]  # lost hours: some without a row, some with a null
        rows += [(key, START + dt.timedelta(hours=h), values.get(h), 2.0 + 3 * h, None) for h in range(hours) if h != 4 or h in values]
        expected[key] = direct(values, 3)
    table = spark.createDataFrame(rows, SHAPE)
    got = dominant_periods(table, ["a", "b", "c"], ["key"], k=3).toPandas()
    assert set(got["channel"]) == {"a"}  # a straight line has no period, and neither have nulls
    scaled = dominant_periods(table.selectExpr("key", "ds", "1000 - 7 * a as a"), ["a"], "key", k=3).toPandas()
    for key, found in expected.items():
        for result in (got, scaled):
            mine = result[result["key"] == key].sort_values("rank")
            assert mine["rank"].tolist() == list(range(1, len(found) + 1))
            assert np.allclose(mine[["period_hours", "share"]], found)


def test_short_and_empty_series_have_no_periods(spark):
    rows = [(1, START + dt.timedelta(hours=h), float(h * h), 1.0, None) for h in range(3)] + [(2, None, 1.0, 1.0, 1.0)]
    table = spark.createDataFrame(rows, SHAPE)
    assert dominant_periods(table, ["a", "b"], "key").count() == 0
    assert dominant_periods(table.limit(0), ["a", "b"], "key").count() == 0
