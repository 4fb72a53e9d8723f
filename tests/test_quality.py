"""Data-quality reports on small hand-written inputs, checked against brute force."""

from collections import Counter, defaultdict

from eventide.plans import quality
from eventide.sources import log_lines

from .helpers import SCHEMA


def test_deduplicated_bursts_count_copies_once(spark):
    # 101 distinct interactions in minute 0, one of them sent three times and
    # one with a null target sent twice; a second minute has 100 copies of one
    # interaction; a null time belongs to no window.
    rows = [(i, i, i + 1000, 5, "RT") for i in range(1, 100)]
    rows += [(100, 7, None, 6, "RT"), (101, 7, None, 6, "RT")]
    rows += [(102, 1, 1001, 5, "RT"), (103, 1, 1001, 5, "RT")]
    rows += [(200 + i, 3, 4, 70, "MT") for i in range(101)]
    rows += [(400, 9, 9, None, "RT")]
    df = quality.deduplicated_tumbling_bursts(spark.createDataFrame(rows, SCHEMA))
    got = sorted(tuple(r) for r in df.collect())

    timed = [r for r in rows if r[3] is not None]
    cnt = Counter((r[3] - r[3] % 60, r[4]) for r in timed)
    distinct = Counter((ts - ts % 60, kind) for _, _, ts, kind in {r[1:] for r in timed})
    expected = sorted(
        (s, s + 60, t, n, distinct[(s, t)], n - distinct[(s, t)], distinct[(s, t)] > 100)
        for (s, t), n in cnt.items()
        if n > 100
    )
    assert got == expected
    assert got == [(0, 60, "RT", 103, 100, 3, False), (60, 120, "MT", 101, 1, 100, False)]


def test_collector_lateness_uses_the_log_wide_watermark(spark):
    # Made-up log lines: file b trails file a; the bad line is skipped and
    # does not move the watermark.
    lines = [
        (1, "a.log", "1 2 100 RT"),
        (2, "b.log", "1 2 50 RT"),
        (3, "a.log", "1 2 130 RT"),
        (4, "b.log", "not a line"),
        (5, "b.log", "1 2 125 RT"),
        (6, "a.log", "1 2 200 MT"),
        (7, "b.log", "1 2 119 RT   "),
    ]
    frame = spark.createDataFrame(lines, "line_id bigint, file_name string, value string")
    df = quality.collector_lateness(log_lines.parse_lines(frame))
    got = sorted(tuple(r) for r in df.collect())

    valid = [(i, f, int(v.split()[2])) for i, f, v in lines if v.split()[0].isdigit()]
    stats = defaultdict(lambda: [0, 0, None, 0])
    for i, f, t in valid:
        earlier = [u for j, _, u in valid if j < i]
        wm = max(earlier) if earlier else None
        s = stats[f]
        s[0] += 1
        if wm is not None and t < wm:
            s[1] += 1
            s[2] = max(s[2] or 0, wm - t)
        if wm is not None and wm >= t - t % 60 + 60:
            s[3] += 1
    expected = sorted((f, *s) for f, s in stats.items())
    assert got == expected
    assert got == [("a.log", 3, 0, None, 0), ("b.log", 3, 3, 81, 2)]


def test_burst_share_by_user_breaks_ties_by_smallest_user(spark):
    from eventide.plans import bursts

    # Minute 0: users 9 and 4 send 40 each, 30 other users one each (110);
    # minute 1: one user sends 101; minute 2 stays at 100 and is no burst.
    rows = [(i, 9, 1, 10, "RT") for i in range(40)] + [(100 + i, 4, 1, 20, "RT") for i in range(40)]
    rows += [(200 + i, 1000 + i, 1, 30, "RT") for i in range(30)]
    rows += [(300 + i, 5, 1, 61, "MT") for i in range(101)]
    rows += [(500 + i, 6, 1, 130, "MT") for i in range(100)]
    df = bursts.burst_share_by_user(spark.createDataFrame(rows, SCHEMA))
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(0, 60, "RT", 110, 32, 4, 40, 40 / 110), (60, 120, "MT", 101, 1, 5, 101, 1.0)]


def test_watermark_jumps_count_events_left_behind(spark):
    from eventide.plans import bursts

    # arrival order: a jump of 50 s at seq 3, two events behind it, a small
    # step at seq 6, then a jump of 100 s with one event behind it; a null
    # time never moves the watermark.
    data = [(1, 100), (2, 105), (3, 155), (4, 120), (5, 150), (6, 160), (7, None), (8, 260), (9, 200), (10, 261)]
    rows = [(seq, 1, 2, ts, "RT") for seq, ts in data]
    got = sorted(tuple(r) for r in bursts.watermark_jumps(spark.createDataFrame(rows, SCHEMA)).collect())

    timed = [(s, t) for s, t in data if t is not None]
    expected = []
    for i, (seq, ts) in enumerate(timed):
        if i == 0:
            continue
        wm = max(t for _, t in timed[:i])
        if ts - wm > 30:
            later = []
            for j in range(i + 1, len(timed)):
                wm_j = max(t for _, t in timed[:j])
                if wm_j == ts and timed[j][1] < wm_j:
                    later.append(wm_j - timed[j][1])
            expected.append((seq, ts, "RT", wm, ts - wm, len(later), max(later) if later else None))
    assert got == sorted(expected)
    assert got == [(3, 155, "RT", 105, 50, 2, 35), (8, 260, "RT", 160, 100, 1, 60)]


def test_copies_are_dealt_out_before_they_are_grouped(spark):
    """Grouping first would hold every row of a large input file in one task's memory."""
    rows = spark.createDataFrame([(1, 1, 2, 60, "RT"), (2, 1, 2, 60, "RT")], "seq long, user_a int, user_b int, ts_s long, type string")
    plan = quality.duplicate_interactions(rows)._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
