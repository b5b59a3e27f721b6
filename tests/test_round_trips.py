"""Jobs without reference SQL, checked by exact round trips and invariants on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriescast.plans import ingest, streams
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir.rstrip('/')}/{request.param}"


def _cutoff(spark, folder):
    """The median arrival time, so both the base and the late batch hold rows."""
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    return str(readings.select(F.percentile_approx("received_at", 0.5)).first()[0])


def test_merged_table_equals_ingest_of_all_rows(spark, folder, tmp_path):
    work = str(tmp_path / "merge")
    cutoff = _cutoff(spark, folder)
    report = streams.merge_late_readings(spark, folder, cutoff, work=work)
    assert report.columns == ["transformer_id", "inserted", "updated", "unchanged", "deleted"]
    cols = ingest.CLEAN_COLUMNS
    merged = spark.read.parquet(f"{work}/clean").select(*cols)
    expected = ingest.ingest_readings(spark, folder).select(*cols)
    assert_same_rows(merged.collect(), expected.collect())
    # Running the same merge again changes nothing.
    streams.merge_late_readings(spark, folder, cutoff, work=work)
    again = spark.read.parquet(f"{work}/clean").select(*cols)
    assert_same_rows(again.collect(), expected.collect())


def test_streamed_table_equals_batch_ingest(spark, folder, tmp_path):
    got = streams.stream_readings_to_table(spark, folder, work=str(tmp_path / "stream"))
    cols = ingest.CLEAN_COLUMNS
    expected = ingest.ingest_readings(spark, folder).select(*cols)
    assert_same_rows(got.select(*cols).collect(), expected.collect())
