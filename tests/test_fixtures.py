"""Window, threshold and lateness rules on small hand-written inputs."""

from eventide.plans import bursts

from .helpers import events


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_window_edges(spark):
    df = bursts.tumbling_counts(events(spark, [(0, "RT"), (59, "RT"), (60, "RT")]))
    assert rows(df, "window_start", "window_end", "cnt") == [(0, 60, 2), (60, 120, 1)]


def test_sliding_fan_out(spark):
    df = bursts.sliding_counts(events(spark, [(100, "RT")]), slide=1)
    got = rows(df, "window_start", "cnt")
    assert got == [(s, 1) for s in range(41, 101)]


def test_strict_threshold(spark):
    data = [(10, "MT")] * 100 + [(10, "RT")] * 101
    df = bursts.tumbling_bursts(events(spark, data))
    assert rows(df, "type", "cnt") == [("RT", 101)]


def test_reduce_keeps_first_arrival(spark):
    df = bursts.weighted_reduce(events(spark, [(30, "RT"), (10, "RT")]))
    assert rows(df, "first_ts_s", "weight_sum") == [(30, 2)]


LATENESS_INPUT = [10, 20, 60, 30, 89, 40, 90, 50, 61, 55]


def _log(spark, delay, lateness):
    ev = events(spark, [(t, "RT") for t in LATENESS_INPUT])
    return rows(bursts.correction_log(ev, delay=delay, lateness=lateness), "window_start", "cnt", "firing")


def test_lateness_zero(spark):
    assert _log(spark, 0, 0) == [(0, 2, "on_time"), (60, 4, "on_time")]
    dropped = bursts.dropped_events(events(spark, [(t, "RT") for t in LATENESS_INPUT]))
    assert sorted(r.ts_s for r in dropped.collect()) == [30, 40, 50, 55]


def test_allowed_lateness(spark):
    assert _log(spark, 0, 30) == [(0, 2, "on_time"), (0, 3, "late"), (0, 4, "late"), (60, 4, "on_time")]


def test_watermark_delay(spark):
    assert _log(spark, 30, 0) == [(0, 4, "on_time"), (60, 4, "on_time")]
    dropped = bursts.dropped_events(events(spark, [(t, "RT") for t in LATENESS_INPUT]), delay=30)
    assert sorted(r.ts_s for r in dropped.collect()) == [50, 55]


def test_behind_watermark_but_window_open(spark):
    ev = events(spark, [(10, "RT"), (50, "RT"), (51, "RT"), (20, "RT")])
    assert rows(bursts.final_counts(ev), "window_start", "cnt") == [(0, 4)]
    assert bursts.dropped_events(ev).count() == 0


def test_shared_watermark(spark):
    ev = events(spark, [(10, "RT"), (70, "MT"), (20, "RT"), (30, "RE")])
    assert rows(bursts.final_counts(ev), "type", "cnt") == [("MT", 1), ("RT", 1)]


def test_group_with_only_late_rows(spark):
    ev = events(spark, [(10, "RT"), (70, "MT"), (20, "RT"), (30, "RE")])
    got = rows(bursts.correction_log(ev, lateness=30), "type", "cnt", "firing")
    assert got == [("MT", 1, "on_time"), ("RE", 1, "late"), ("RT", 1, "on_time"), ("RT", 2, "late")]


def test_threshold_crossed_late(spark):
    ev = events(spark, [(10, "RT")] * 100 + [(60, "RT"), (20, "RT"), (21, "RT")])
    got = rows(bursts.correction_log(ev, lateness=30, threshold=100), "window_start", "cnt", "firing")
    assert got == [(0, 101, "late"), (0, 102, "late")]
    alerts = rows(bursts.first_alerts(ev), "window_start", "cnt", "firing")
    assert alerts == [(0, 101, "late")]


def test_partial_sliding_drop(spark):
    ev = events(spark, [(100, "RT"), (130, "RT"), (110, "RT")])
    got = rows(bursts.final_counts(ev, slide=1), "window_start", "cnt")
    assert len(got) == 90 and sum(c for _, c in got) == 160
    counted = {s: c for s, c in got}
    assert all(counted.get(s, 0) == 1 for s in range(51, 71))  # only 100 counts there


def test_null_type_is_its_own_group_and_null_time_is_skipped(spark):
    ev = events(spark, [(10, None), (11, None), (None, "RT"), (12, "RT")])
    got = {r.type: r.cnt for r in bursts.tumbling_counts(ev).collect()}
    assert got == {None: 2, "RT": 1}
    trace = bursts.watermark_trace(ev)
    assert sorted((r.seq, r.wm) for r in trace.collect()) == [(1, None), (2, 10), (4, 11)]


def test_equal_arrival_order_arrives_together(spark):
    # rows sharing a seq do not see each other in the watermark
    ev = events(spark, [(1, 100, "RT"), (1, 10, "RT"), (2, 20, "RT")])
    wm = {(r.seq, r.ts_s): r.wm for r in bursts.watermark_trace(ev).collect()}
    assert wm == {(1, 100): None, (1, 10): None, (2, 20): 100}


def test_window_report_modes(spark):
    ev = events(spark, [(t, "RT") for t in LATENESS_INPUT])
    final = rows(bursts.window_report(ev, threshold=None, lateness=30), "window_start", "cnt")
    assert final == [(0, 4), (60, 4)]
    log = rows(bursts.window_report(ev, threshold=3, lateness=30, emit="log"), "window_start", "cnt", "firing")
    assert log == [(0, 4, "late"), (60, 4, "on_time")]


def test_burst_episodes_across_blocks(spark):
    # Two events a second for 201 seconds around second 3600 (a block edge of
    # the running count), and a second type with two runs split by a quiet gap.
    data = [(t, "RT") for t in range(3500, 3701) for _ in range(2)]
    data += [(t, "MT") for t in list(range(3580, 3640)) + list(range(3700, 3760)) for _ in range(2)]
    data += [(t, None) for t in range(7190, 7260) for _ in range(2)]
    df = bursts.burst_episodes(events(spark, data))
    cols = ("type", "episode_start", "episode_end", "n_windows", "peak_cnt")
    got = sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda r: (r[0] or "", r[1:]))

    per = {}
    for t, kind in data:
        for s in range(t - 59, t + 1):
            per[(kind, s)] = per.get((kind, s), 0) + 1
    hot = sorted(((k, s, c) for (k, s), c in per.items() if c > 100), key=lambda r: (r[0] or "", r[1]))
    expected, run = [], None
    for kind, s, c in hot:
        if run and run[0] == kind and run[2] == s - 1:
            run = [kind, run[1], s, run[3] + 1, max(run[4], c)]
        else:
            if run:
                expected.append(run)
            run = [kind, s, s, 1, c]
    expected.append(run)
    expected = sorted(((k, lo, hi + 60, n, peak) for k, lo, hi, n, peak in expected), key=lambda r: (r[0] or "", r[1:]))
    assert got == expected
    assert len([e for e in expected if e[0] == "MT"]) == 2
