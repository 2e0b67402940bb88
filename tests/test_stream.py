"""The streaming summary equals the batch summary, across batches and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cordon.plans import ingest
from cordon.streaming.summary_stream import SummaryStream
from tests.oracle import assert_same, run_sql


def _split_by_month(src: str, dst: str) -> None:
    """Copy a raw table as one file per monthly file, like files landing over time."""
    table = pq.read_table(src)
    months = sorted(set(table.column("file_month").to_pylist()))
    os.makedirs(dst)
    for m in months:
        part = table.filter(pc.equal(table.column("file_month"), m))
        pq.write_table(part, os.path.join(dst, f"{m}.parquet"))


def test_stream_matches_batch(spark, sf001, scratch_dir):
    assert_same(ingest.stream_hourly_summary(spark, sf001), run_sql(sf001, ingest.STREAM_HOURLY_SUMMARY_SQL), atol=1e-6)


def test_stream_restarts_without_loss_or_double_count(spark, sf0001, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    for t in ("fhvhv_trips", "yellow_trips"):
        _split_by_month(os.path.join(sf0001, f"{t}.parquet"), os.path.join(data, f"{t}.parquet"))
    shutil.copy(os.path.join(sf0001, "taxi_zones.parquet"), data)
    state = os.path.join(scratch_dir, "state")
    first = SummaryStream(spark, data, state, files_per_batch=7)
    first.run()
    assert first.compact() >= 1
    before = first.current()
    assert_same(before, run_sql(sf0001, ingest.STREAM_HOURLY_SUMMARY_SQL), atol=1e-6)
    # a second run over the same files finds nothing new
    again = SummaryStream(spark, data, state, files_per_batch=7)
    again.run()
    got = again.current()
    want = run_sql(sf0001, ingest.STREAM_HOURLY_SUMMARY_SQL)
    assert_same(got, want, atol=1e-6)
    assert got.agg(F.sum("trips")).first()[0] == int(want.trips.sum())
