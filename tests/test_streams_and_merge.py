"""Streams over files, folders and several batches, and merges that take rows away, on readings made up here."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seriescast.functions.timecols import hours_between, parse_hour_text
from seriescast.plans import ingest, streams
from seriescast.plans.telemetry import substation_hourly
from seriescast.schema import CHANNELS, CLEAN_SERIES, READINGS
from seriescast.session import run_folder
from seriescast.streaming.clean_state import TIER_SCHEMA, CleanState, kept_rows, resolve_tiers

from .conftest import assert_same_rows


@pytest.fixture()
def tables(spark, data_dir, tmp_path):
    """A folder with real register tables and a folder of several part files of readings."""
    source, folder = f"{data_dir.rstrip('/')}/sf0.001", str(tmp_path / "tables")
    for name in ("transformers", "sensor_channels", "substations", "load_forecasts"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    readings = spark.read.schema(READINGS).parquet(f"{source}/readings.parquet").where("transformer_id % 3 = 0")
    readings.repartition(3).write.parquet(f"{folder}/readings.parquet")
    return folder


def test_streams_read_a_folder_in_several_batches_and_resume(spark, tables, tmp_path):
    work = str(tmp_path / "work")
    expected = ingest.ingest_readings(spark, tables).select(*ingest.CLEAN_COLUMNS).collect()
    assert expected
    _, table = streams.stream_clean_series(spark, tables, tables, work, "readings.parquet", max_files=1)
    assert_same_rows(table.select(*ingest.CLEAN_COLUMNS).collect(), expected)
    _, again = streams.stream_clean_series(spark, tables, tables, work, "readings.parquet", max_files=1)
    assert_same_rows(again.select(*ingest.CLEAN_COLUMNS).collect(), expected)
    assert streams.stream_quarantine_counts(spark, tables).count() > 0


def test_substation_totals_over_batches_with_a_restart(spark, tables, tmp_path):
    """Four files in order of arrival, the last one only after a stop, equal one batch over the readings in time."""
    readings = spark.read.schema(READINGS).parquet(f"{tables}/readings.parquet").toPandas().sort_values("received_at")
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    landing.mkdir()
    size = -(-len(readings) // 4)
    for i in range(4):
        if i == 3:
            streams.stream_substation_hourly(spark, tables, work, landing=str(landing), pattern="*.parquet", max_files=1)
        path = landing / f"part-{i}.parquet"
        readings[i * size : (i + 1) * size].to_parquet(path, coerce_timestamps="us", index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read in order of their time
    got = streams.stream_substation_hourly(spark, tables, work, landing=str(landing), pattern="*.parquet", max_files=1)
    registers = [spark.read.parquet(f"{tables}/{name}.parquet") for name in ("transformers", "sensor_channels")]
    rows = spark.read.schema(READINGS).parquet(f"{tables}/readings.parquet")
    in_time = rows.where(hours_between(parse_hour_text("ds"), F.col("received_at")) <= 48)
    assert_same_rows(got.collect(), substation_hourly(ingest.clean_series(in_time, *registers)).collect())

    # What is left in the state store can still be corrected: two days and the hour of disorder.
    state = spark.read.format("statestore").load(f"{work}/checkpoint").select("value.*").collect()
    assert state
    for row in state:
        binary = next(v for v in row.asDict(recursive=True)["groupState"].values() if v is not None)
        held = pa.ipc.open_stream(binary).read_pandas()
        assert held["seconds"].max() - held["seconds"].min() <= 50 * 3600


def _reading(transformer: int, hour: str, value: float, received: dt.datetime) -> tuple:
    row = dict.fromkeys(READINGS.fieldNames())
    row |= {"transformer_id": transformer, "substation_id": 1, "ds": hour, "received_at": received, "feed": "scada"}
    row |= dict.fromkeys(CHANNELS, value)
    return tuple(row[name] for name in READINGS.fieldNames())


def test_merge_empties_a_month_whose_hours_all_conflict(spark, tables, tmp_path):
    registers = [spark.read.parquet(f"{tables}/{name}.parquet") for name in ("transformers", "sensor_channels")]
    known = registers[0].first()["transformer_id"]
    kind = spark.read.schema(READINGS).parquet(f"{tables}/readings.parquet").schema
    early, late = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 5)
    hours = ["2024-01-02 03:00:00", "2024-02-02 03:00:00"]
    base = spark.createDataFrame([_reading(known, h, 5.0, early) for h in hours], kind)
    table, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    ingest.write_clean_series(ingest.clean_series(base, *registers), table)
    batch = spark.createDataFrame([_reading(known, hours[0], v, late) for v in (6.0, 7.0)], kind)
    report = streams.merge_batch(spark, table, batch, *registers, quarantine, "one").collect()
    assert [tuple(r) for r in report] == [(known, 0, 0, 0, 1)]
    left = spark.read.parquet(table)
    assert [str(r.ds) for r in left.collect()] == [hours[1]]
    assert spark.read.parquet(quarantine).where(F.col("reason") == "conflict").count() == 2


def _counted(rows):
    """The same rows, and the number of times that any of them was passed on."""
    passed = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), passed


def test_a_batch_of_readings_is_resolved_once(spark):
    """Upserting a batch and reading its hours back passes over the arriving rows a single time."""
    names = [f.name for f in CLEAN_SERIES.fields]
    hours = [dt.datetime(2024, 1, 1, h) for h in range(5)]
    rows = [(1, 2, ds, *[float(i)] * len(CHANNELS), ds, "scada") for i, ds in enumerate(hours)]
    arriving, passed = _counted(spark.createDataFrame(rows, CLEAN_SERIES))
    state = CleanState(spark, run_folder(spark, "resolved-once"))
    state.init()
    state.upsert(arriving, 0)
    assert sorted(tuple(r) for r in state.rows_at(0).select(*names).collect()) == rows
    assert passed.value == len(rows)


def test_a_merge_reads_its_batch_once(spark, tables, tmp_path):
    registers = [spark.read.parquet(f"{tables}/{name}.parquet") for name in ("transformers", "sensor_channels")]
    known = registers[0].first()["transformer_id"]
    kind = spark.read.schema(READINGS).parquet(f"{tables}/readings.parquet").schema
    table = str(tmp_path / "clean")
    hour, received = "2024-01-02 03:00:00", [dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 5)]
    before, after = (spark.createDataFrame([_reading(known, hour, v, at)], kind) for v, at in zip((5.0, 6.0), received))
    ingest.write_clean_series(ingest.clean_series(before, *registers), table)
    batch, passed = _counted(after)
    report = streams.merge_batch(spark, table, batch, *registers, str(tmp_path / "quarantine"), "one").collect()
    assert [tuple(r) for r in report] == [(known, 0, 1, 0, 0)]
    assert passed.value == 1


def test_a_merge_reads_only_the_months_of_its_batch(spark, tables, tmp_path):
    """A month without arriving readings isn't opened, and every kind of change is counted."""
    registers = [spark.read.parquet(f"{tables}/{name}.parquet") for name in ("transformers", "sensor_channels")]
    known = registers[0].first()["transformer_id"]
    kind = spark.read.schema(READINGS).parquet(f"{tables}/readings.parquet").schema
    early, late = dt.datetime(2024, 2, 5), dt.datetime(2024, 3, 5)
    hours = [f"2024-01-02 0{h}:00:00" for h in range(6)]
    base = spark.createDataFrame([_reading(known, h, 5.0, early) for h in hours[:4]], kind)
    table, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    ingest.write_clean_series(ingest.clean_series(base, *registers), table)
    other = tmp_path / "clean" / "month=2023-05"
    other.mkdir()
    (other / "part-0.parquet").write_text("made up for this test: reading this file fails")
    changes = [
        _reading(known, hours[0], 5.0, early),  # what the table has
        _reading(known, hours[1], 6.0, late),
        _reading(known, hours[2], 6.0, late), _reading(known, hours[2], 7.0, late),  # a conflict takes the hour away
        _reading(known, hours[4], 6.0, late), _reading(known, hours[4], 6.0, late),  # new, and sent twice
        _reading(known, hours[5], 6.0, late), _reading(known, hours[5], 7.0, late),  # a conflict in a new hour
        _reading(known, None, 6.0, late),
    ]
    report = streams.merge_batch(spark, table, spark.createDataFrame(changes, kind), *registers, quarantine, "one").collect()
    assert [r.asDict() for r in report] == [{"transformer_id": known, "inserted": 1, "updated": 1, "unchanged": 2, "deleted": 1}]
    left = spark.read.parquet(f"{table}/month=2024-01").select("ds", "OT").collect()
    assert sorted((str(r.ds), r.OT) for r in left) == list(zip([hours[0], hours[1], hours[3], hours[4]], (5.0, 6.0, 5.0, 6.0)))

    rejected = spark.createDataFrame([_reading(known, None, 6.0, late)], kind)
    assert streams.merge_batch(spark, table, rejected, *registers, quarantine, "two").collect() == []
    assert spark.read.parquet(f"{table}/month=2024-01").count() == 4


def test_forecasts_meet_the_hours_as_they_are_resolved(spark):
    """Hours are dealt out once, to be resolved and to meet their forecasts; nulls and missing partners pair as in a join."""
    hours = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    values = [(1.0, None), (2.0, 3.0), (4.0, 5.0), (6.0, 7.0)]
    channels = [{**dict.fromkeys(CHANNELS), "HUFL": high, "LULL": low} for high, low in values]
    tiers = [(1, 2, ds, *[c[name] for name in CHANNELS], ds, "scada", "2024-01") for ds, c in zip(hours, channels)]
    tiers.append((1, 2, hours[3], *[0.0] * len(CHANNELS), hours[3], "scada", "2024-01"))  # disagrees with the row before
    issued = [(1, "HUFL", hours[0]), (1, "LULL", hours[0]), (1, "LULL", hours[1]), (1, "HUFL", hours[3]), (2, "HUFL", hours[0]), (1, None, hours[1])]
    winners = spark.createDataFrame(
        [(*key, 9.0, 8.0, None) for key in issued],
        "transformer_id long, measure string, ds timestamp_ntz, yhat double, yhat_lower double, yhat_upper double",
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = streams.forecast_pairs(kept_rows(spark.createDataFrame(tiers, TIER_SCHEMA)), winners)
        plan = _plan(pairs)
        got = {(r.transformer_id, r.ds, r.measure, r.actual, r.yhat, r.yhat_lower, r.yhat_upper) for r in pairs.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == {(1, hours[0], "HUFL", 1.0, 9.0, 8.0, None), (1, hours[0], "LULL", None, 9.0, 8.0, None), (1, hours[1], "LULL", 3.0, 9.0, 8.0, None)}
    assert plan.count("Exchange hashpartitioning") == 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hours_are_resolved_in_one_sort(spark):
    """Ties, copies, nulls and feeds of no preference; a task sorts its rows once and aggregates none."""
    names = [f.name for f in CLEAN_SERIES.fields]
    hours = [dt.datetime(2024, 1, 1, h) for h in range(5)]
    early, late = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)

    def row(hour, value, received, feed, substation=2):
        return (1, substation, hours[hour], *[value] * len(CHANNELS), received, feed)

    best = [
        row(0, 2.0, late, "backfill"), row(1, 1.0, early, "scada"), row(2, 1.0, early, "scada"), row(2, None, early, "scada"),
        row(3, 0.0, early, "scada", 4), row(4, 1.0, None, "drone"), row(4, 1.0, None, None),
    ]
    beaten = [row(0, 1.0, early, "scada"), row(1, 5.0, early, "manual"), row(1, 5.0, None, "scada")]
    copies = [best[0], row(3, -0.0, early, "scada", 7), row(3, 0.0, early, "scada", None), best[3], best[6]]
    tiers = resolve_tiers(spark.createDataFrame([*copies, *beaten, *best], CLEAN_SERIES))
    assert sorted(map(repr, (tuple(r) for r in tiers.select(*names).collect()))) == sorted(map(repr, best))
    plan = _plan(resolve_tiers(spark.createDataFrame(best, CLEAN_SERIES)))
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_last_known_values_sort_no_rows(spark):
    hours = [dt.datetime(2024, 1, 1, h) for h in range(3)]
    values = [{"HUFL": 1.0, "OT": 4.0}, {"HUFL": 2.0, "OT": None}, {"HUFL": None, "OT": None}]
    rows = [(1, 2, ds, *[v.get(c) for c in CHANNELS], ds, "scada") for ds, v in zip(hours, values)]
    rows.append((2, 2, hours[0], *[None] * len(CHANNELS), hours[0], "scada"))
    latest = streams.last_known_values(spark.createDataFrame(rows, CLEAN_SERIES))
    assert sorted(tuple(r) for r in latest.collect()) == [(1, "HUFL", hours[1], 2.0), (1, "OT", hours[0], 4.0)]
    assert "Sort" not in _plan(latest)
