"""Randomised checks against a record-by-record model of the rules."""

import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.watermark import WatermarkIndex
from eventide.plans import bursts

from .helpers import SCHEMA, events, model_final, model_log, model_watermarks

TYPES = ["RT", "MT", None, "rt"]

arrivals = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 400)), st.sampled_from(TYPES)), min_size=1, max_size=40
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _with_seq(data, ties):
    rows, seq = [], 0
    for ts, kind in data:
        if not (ties and rows and random.random() < 0.3):
            seq += 1
        rows.append((seq, ts, kind))
    return rows


@SETTINGS
@given(arrivals, st.booleans())
def test_watermark_matches_model(spark, data, ties):
    rows = _with_seq(data, ties)
    got = {(r.seq, r.ts_s): r.wm for r in bursts.watermark_trace(events(spark, rows)).collect()}
    want = model_watermarks(rows)
    assert got == {(s, t): want[s] for s, t, _ in rows if t is not None}


@SETTINGS
@given(arrivals, st.sampled_from([(60, 60), (60, 1), (60, 20)]), st.sampled_from([(0, 0), (0, 30), (20, 0), (10, 45)]))
def test_logs_and_finals_match_model(spark, data, window, late):
    size, slide = window
    delay, lateness = late
    rows = _with_seq(data, True)
    ev = events(spark, rows)
    log = bursts.correction_log(ev, size=size, slide=slide, delay=delay, lateness=lateness)
    got = sorted((r.window_start, r.type or "", r.cnt, r.firing) for r in log.collect())
    want = sorted((s, k or "", c, f) for s, k, c, f in model_log(rows, size, slide, delay, lateness))
    assert got == want
    final = bursts.final_counts(ev, size=size, slide=slide, delay=delay, lateness=lateness)
    got_final = {(r.window_start, r.type): r.cnt for r in final.collect()}
    assert got_final == model_final(rows, size=size, slide=slide, delay=delay, lateness=lateness)


@SETTINGS
@given(arrivals)
def test_sliding_counts_laws(spark, data):
    rows = _with_seq(data, False)
    ev = events(spark, rows)
    sliding = {(r.window_start, r.type): r.cnt for r in bursts.sliding_counts(ev, slide=1).collect()}
    timed = [r for r in rows if r[1] is not None]
    assert sum(sliding.values()) == 60 * len(timed)
    tumbling = {(r.window_start, r.type): r.cnt for r in bursts.tumbling_counts(ev).collect()}
    assert {k: v for k, v in sliding.items() if k[0] % 60 == 0} == tumbling


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_results_ignore_partitioning(spark, partitions):
    rng = random.Random(partitions)
    rows = [(i, rng.randint(0, 600), rng.choice(TYPES)) for i in range(1, 300)]
    rng.shuffle(rows)
    ev = events(spark, rows).repartition(partitions)
    got = sorted((r.window_start, r.type or "", r.cnt, r.firing) for r in bursts.correction_log(ev, lateness=30).collect())
    want = sorted((s, k or "", c, f) for s, k, c, f in model_log(rows, lateness=30))
    assert got == want


@pytest.mark.parametrize("records_per_cell", [1, 3, 50])
def test_crowded_cells_give_the_same_watermarks(spark, records_per_cell):
    rng = random.Random(records_per_cell)
    rows = [(i, rng.randint(0, 500), "RT") for i in range(1, 200)]
    ev = events(spark, rows)
    index = WatermarkIndex(ev, records_per_cell=records_per_cell)
    got = {r.seq: r.wm for r in index.attach(ev).collect()}
    assert got == model_watermarks(rows)


def test_unevenly_spread_arrival_numbers(spark):
    # arrival numbers with a quiet stretch and a dense stretch far apart
    rng = random.Random(7)
    seqs = sorted(rng.sample(range(1, 10_000), 150)) + sorted(rng.sample(range(10**12, 10**12 + 400), 150))
    rows = [(s, rng.randint(0, 900), "RT") for s in seqs]
    got = {r.seq: r.wm for r in bursts.watermark_trace(events(spark, rows)).collect()}
    assert got == model_watermarks(rows)


def test_clumped_arrival_numbers_are_cut_again(spark):
    # Two clumps of single steps, far apart, beside a third with wide steps.
    seqs = [2**33 * part + i for part in (0, 1) for i in range(1, 120)] + [2**50 + 2**20 * i for i in range(60)]
    rng = random.Random(5)
    rows = [(s, 10 * i + rng.randint(-40, 10), "RT") for i, s in enumerate(seqs)]
    index = WatermarkIndex(events(spark, rows))
    assert len(index.levels) > 1
    assert {r.seq: r.wm for r in index.attach(events(spark, rows)).collect()} == model_watermarks(rows)


@pytest.mark.parametrize("collectors", [3, 4])
def test_slowest_collector_holds_windows_open(spark, collectors):
    rng = random.Random(collectors)
    rows = [(i, rng.choice([0, 1, 1, 1, 2]), None, 3 * i - 150 * rng.randint(0, 3) - (i > 100) * 2**40, "RT") for i in range(200)]
    marks, counts = {}, Counter()
    for _, sender, _, ts, _ in rows:
        start = ts - ts % 60
        if len(marks) < collectors or min(marks.values()) < start + 60:
            counts[start] += 1
        marks[sender] = max(ts, marks.get(sender, ts))
    found = bursts.parallel_bursts(spark.createDataFrame(rows, SCHEMA), F.col("user_a"), collectors, threshold=0)
    assert {r.window_start: r.cnt for r in found.collect()} == counts
