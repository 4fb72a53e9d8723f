"""Small inputs built by the tests and a record-by-record model of the rules."""

from __future__ import annotations

from collections import defaultdict

SCHEMA = "seq bigint, user_a int, user_b int, ts_s bigint, type string"


def events(spark, rows):
    """rows: list of (ts_s, type) or (seq, ts_s, type) in arrival order."""
    out = []
    for i, r in enumerate(rows):
        if len(r) == 2:
            out.append((i + 1, 1, 2, r[0], r[1]))
        else:
            out.append((r[0], 1, 2, r[1], r[2]))
    return spark.createDataFrame(out, SCHEMA)


def model_log(rows, size=60, slide=60, delay=0, lateness=0):
    """Emission log of the rules, one event at a time: (start, type, cnt, firing) list.

    rows: (seq, ts_s, type); rows with equal seq arrive together.
    """
    timed = sorted([r for r in rows if r[1] is not None], key=lambda r: r[0])
    on = defaultdict(int)
    late_rows = []
    late_n = defaultdict(int)
    for seq, ts, kind in timed:
        earlier = [t for s, t, _ in timed if s < seq]
        wm = (max(earlier) - delay) if earlier else None
        first = ts - ((ts % slide) + slide) % slide
        for start in range(first, ts - size, -slide):
            end = start + size
            if wm is None or wm < end:
                on[(start, kind)] += 1
            elif wm < end + lateness:
                late_n[(start, kind)] += 1
                late_rows.append((start, kind, late_n[(start, kind)]))
    log = [(s, k, c, "on_time") for (s, k), c in on.items()]
    log += [(s, k, on.get((s, k), 0) + n, "late") for s, k, n in late_rows]
    return log


def model_final(rows, **kw):
    best = {}
    for s, k, c, _ in model_log(rows, **kw):
        best[(s, k)] = max(best.get((s, k), 0), c)
    return best


def model_watermarks(rows, delay=0):
    timed = [r for r in rows if r[1] is not None]
    out = {}
    for seq, ts, _ in timed:
        earlier = [t for s, t, _ in timed if s < seq]
        out[seq] = (max(earlier) - delay) if earlier else None
    return out
