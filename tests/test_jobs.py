"""Jobs with sinks on small tables written by the tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.operators import coverage
from eventide.plans import bursts
from eventide.sources import sinks

from .helpers import SCHEMA


RESULTS = "window_start bigint, window_end bigint, type string, cnt bigint"


def _windows(spark, path):
    return sorted(r.window_start for r in sinks.read_span(spark, path).collect())


def test_span_keeps_windows_that_reach_outside_it(spark, tmp_path):
    path = str(tmp_path / "results")
    old = spark.createDataFrame([(s, s + 60, "RT", 101) for s in (100, 7150, 7199, 7200, 9000, 10800)], RESULTS)
    sinks.overwrite_span(old, path, 0, 14400)
    new = spark.createDataFrame([(s, s + 60, "RT", 102) for s in (7190, 7300)], RESULTS)
    # Starts in mid-hour: windows 7150 and 7199 begin before 7200 and stay, 7190 is not of the span.
    sinks.overwrite_span(new, path, 7200, 8000)
    assert _windows(spark, path) == [100, 7150, 7199, 7300, 9000, 10800]


def test_a_stray_early_window_adds_one_hour(spark, tmp_path):
    path = str(tmp_path / "results")
    for _ in range(2):
        sinks.overwrite_span(spark.createDataFrame([(s, s + 60, "RT", 101) for s in (-7_200_000, 3600)], RESULTS), path, -7_200_000, 7200)
        assert len([name for name in os.listdir(path) if "span_hour" in name]) == 2
        assert _windows(spark, path) == [-7_200_000, 3600]


def test_span_without_results_is_emptied(spark, tmp_path):
    path = str(tmp_path / "results")
    sinks.overwrite_span(spark.createDataFrame([(s, s + 60, "RT", 101) for s in (0, 3600, 7200)], RESULTS), path, 0, 10800)
    sinks.overwrite_span(spark.createDataFrame([], RESULTS), path, 3600, 7200)
    assert _windows(spark, path) == [0, 7200]


def test_counts_follow_files_added_between_runs(spark, tmp_path):
    """Another process adds a file; the same session must not answer from older thresholds."""
    path = str(tmp_path / "interactions.parquet")
    first = [(i + 1, 1, 2, 60 + i % 50, "RT") for i in range(150)]
    spark.createDataFrame(first, SCHEMA).write.parquet(path)
    count = lambda: [r.cnt for r in bursts.tumbling_bursts(spark.read.parquet(path)).collect()]
    assert count() == [150]
    # Arrived before all others, so every event of the window is late.
    pq.write_table(
        pa.table({"seq": pa.array([0]), "user_a": pa.array([1], "int32"), "user_b": pa.array([2], "int32"), "ts_s": pa.array([500]), "type": ["RT"]}),
        os.path.join(path, "added.parquet"),
    )
    assert count() == []


def test_one_line_with_a_huge_time_does_not_stop_the_job(spark):
    rows = [(i + 1, 1, 2, 60 + i % 50, "RT") for i in range(150)] + [(200, 1, 2, t, "RT") for t in (5 * 10**18, 2**63 - 1)]
    found = bursts.tumbling_bursts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.window_start, r.cnt) for r in found] == [(60, 150)]


def test_late_emissions_cross_range_edges(spark, monkeypatch):
    monkeypatch.setattr(coverage, "RANGE_ROWS", 7)
    ranges = spark.createDataFrame([("a", 1, 20), ("b", 5, 5), ("c", 3, 2)], "k string, lo bigint, hi bigint")
    found = sorted(tuple(r) for r in coverage.expand_ranges(ranges, "lo", "hi", "n").collect())
    assert found == [("a", n) for n in range(1, 21)] + [("b", 5)]
