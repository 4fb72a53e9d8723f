"""Window counts, bursts and lateness reports over a typed event table.

Every function takes a DataFrame of interactions (``seq``, ``ts_s``, the key
columns) and returns a DataFrame; nothing is collected.  Shared rules:

* rows with a null ``ts_s`` are ignored and never move the watermark;
* repeated rows count each time; keys compare exactly and a null key is a
  group of its own;
* windows are ``[s, s + size)`` with ``s`` a multiple of ``slide``;
* the watermark of an event is the largest ``ts_s`` of earlier arrivals
  (smaller ``seq``, any key) minus ``delay``; the first event has none.

Counting is pushed through map-side partial aggregation, so a hot key or a
hot minute costs no more than a cold one.  Sliding windows are counted from
per-event window ranges (see :mod:`eventide.operators.coverage`), never by
copying each event into every window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import event_ms, event_time, floor_div, window_start
from ..operators.coverage import coverage_segments, coverage_segments_multi, expand_ranges, expand_segments
from ..operators.scan import BROADCAST_TOTALS, keyed_running_sums, running_by_key
from ..session import ensure_checkpoint_dir
from ..operators.watermark import (
    BROADCAST_WINDOW_ROWS,
    arrived_before,
    attach_window_thresholds,
    joint_thresholds,
    saved,
    with_watermark,
    with_window_status,
)
from ..operators.windows import DROPPED, LATE, ON_TIME, status, with_tumbling_window, with_window_ranges
from ..sources.tables import timed_events

SIZE = 60
THRESHOLD = 100


def input_view(interactions: DataFrame) -> DataFrame:
    """The view every window job starts from: seq, ts_s, type, weight, event_time, event_ms."""
    return timed_events(interactions).select(
        "seq",
        "ts_s",
        "type",
        F.lit(1).cast("bigint").alias("weight"),
        event_time("ts_s").alias("event_time"),
        event_ms("ts_s").alias("event_ms"),
    )


def _window_cols(keys: Sequence[str]) -> list:
    return [F.col("window_start"), F.col("window_end"), *[F.col(k) for k in keys]]


def _above(df: DataFrame, threshold: int | None, column: str = "cnt") -> DataFrame:
    return df if threshold is None else df.where(F.col(column) > F.lit(threshold))


# ---------------------------------------------------------------- no dropping


def tumbling_counts(
    events: DataFrame, size: int = SIZE, keys: Sequence[str] = ("type",), threshold: int | None = None
) -> DataFrame:
    """Events per window and key, counting every event; optional ``cnt > threshold``."""
    keys = list(keys)
    counted = (
        timed_events(events)
        .groupBy(window_start("ts_s", size).alias("window_start"), *keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("window_end", F.try_add("window_start", F.lit(size)))
    )
    return _above(counted.select(*_window_cols(keys), "cnt"), threshold)


def _sliding_segments(events: DataFrame, size: int, slide: int, keys: Sequence[str], start: str) -> DataFrame:
    ranged = with_window_ranges(events, size, slide, ts="ts_s", wm="wm")
    return coverage_segments(ranged, keys, start, "k_last")


def _segments_to_windows(segments: DataFrame, size: int, slide: int, keys: Sequence[str]) -> DataFrame:
    rows = expand_segments(segments, keys, pos="k")
    return rows.select(
        (F.col("k") * F.lit(slide)).alias("window_start"),
        F.try_add(F.col("k") * F.lit(slide), F.lit(size)).alias("window_end"),
        *keys,
        F.col("value").cast("bigint").alias("cnt"),
    )


def sliding_count_segments(
    events: DataFrame, size: int = SIZE, slide: int = 1, keys: Sequence[str] = ("type",)
) -> DataFrame:
    """Runs of consecutive window indexes ``k`` sharing a count: keys, seg_lo, seg_hi, value."""
    timed = timed_events(events).withColumn("wm", F.lit(None).cast("bigint"))
    return _sliding_segments(timed, size, slide, keys, "k_first")


def sliding_counts(
    events: DataFrame,
    size: int = SIZE,
    slide: int = 1,
    keys: Sequence[str] = ("type",),
    threshold: int | None = None,
) -> DataFrame:
    """Events per sliding window and key, counting every event."""
    keys = list(keys)
    segments = sliding_count_segments(events, size, slide, keys)
    if threshold is not None:
        segments = segments.where(F.col("value") > F.lit(threshold))
    return _segments_to_windows(segments, size, slide, keys)


def type_breakdown(events: DataFrame, size: int = SIZE) -> DataFrame:
    """Per window and acting user, a histogram of interaction types."""
    return tumbling_counts(events, size, keys=("user_a", "type"))


def burst_share_by_user(events: DataFrame, size: int = SIZE, threshold: int = THRESHOLD) -> DataFrame:
    """Minute bursts per type (every event counted) with the number of acting
    users behind each and the busiest user's count and share.

    A burst carried by one user (``top_share`` near 1) points at an automated
    account; a low share at broad activity.  Ties for the busiest user go to
    the smallest ``user_a``.  Both groupings are partial aggregates, so a hot
    user or type is combined map-side before it moves.
    """
    per_user = tumbling_counts(events, size, keys=("type", "user_a")).withColumnRenamed("cnt", "n")
    rank = F.struct(F.col("n"), (-F.col("user_a").cast("bigint")).alias("u"))
    grouped = per_user.groupBy("window_start", "window_end", "type").agg(
        F.sum("n").alias("cnt"),
        F.count(F.lit(1)).alias("n_users"),
        F.max_by("user_a", rank).alias("top_user"),
        F.max("n").alias("top_user_cnt"),
    )
    return grouped.where(F.col("cnt") > F.lit(threshold)).withColumn(
        "top_share", F.col("top_user_cnt") / F.col("cnt")
    )


def burst_lift(events: DataFrame, size: int = SIZE, threshold: int = THRESHOLD, history: int = 60) -> DataFrame:
    """Minute bursts per type (every event counted) against the average of the
    type's ``history`` windows before.

    ``prior_cnt`` counts those windows' events; ``lift`` is the burst's count
    as a multiple of their average, null when they are empty.  Each window's
    count is copied to its own stretch of ``history`` windows and to the next,
    so looking back never orders more than two stretches in one task.
    """
    stretch = size * history
    counts = tumbling_counts(events, size)
    own = F.floor(F.col("window_start") / F.lit(stretch)).cast("bigint")
    copies = counts.withColumn("own", own).withColumn("stretch", F.explode(F.array("own", F.col("own") + 1)))
    before = Window.partitionBy("type", "stretch").orderBy("window_start").rangeBetween(-stretch, -1)
    found = copies.withColumn("prior_cnt", F.coalesce(F.sum("cnt").over(before), F.lit(0)))
    found = found.where((F.col("own") == F.col("stretch")) & (F.col("cnt") > F.lit(threshold)))
    lift = F.when(F.col("prior_cnt") > 0, F.lit(history) * F.col("cnt") / F.col("prior_cnt"))
    return found.select(*_window_cols(["type"]), "cnt", "prior_cnt", lift.alias("lift"))


def weighted_reduce(events: DataFrame, size: int = SIZE) -> DataFrame:
    """Per window and type: time of the first arrival and the sum of unit weights."""
    view = input_view(events)
    return (
        view.groupBy(window_start("ts_s", size).alias("window_start"), "type")
        .agg(F.min_by("ts_s", "seq").alias("first_ts_s"), F.sum("weight").cast("bigint").alias("weight_sum"))
        .select("window_start", F.try_add("window_start", F.lit(size)).alias("window_end"), "type", "first_ts_s", "weight_sum")
    )


def peak_window_per_type(events: DataFrame, size: int = SIZE, slide: int = 1) -> DataFrame:
    """Per type, the sliding window with the most events (ties: earliest start)."""
    segments = sliding_count_segments(events, size, slide, ("type",))
    best = segments.groupBy("type").agg(F.max(F.struct(F.col("value"), (-F.col("seg_lo")).alias("neg_lo"))).alias("b"))
    start = -F.col("b.neg_lo") * F.lit(slide)
    return best.select(
        "type",
        start.alias("window_start"),
        (start + F.lit(size)).alias("window_end"),
        F.col("b.value").cast("bigint").alias("cnt"),
    )


def top_windows(events: DataFrame, n: int = 10, size: int = SIZE) -> DataFrame:
    """The ``n`` (window, type) pairs with most events; ties by start, then type."""
    counts = tumbling_counts(events, size)
    order = [F.col("cnt").desc(), F.col("window_start").asc(), F.col("type").asc_nulls_last()]
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "window_start", "window_end", "type", "cnt")


def burst_episodes(
    events: DataFrame, size: int = SIZE, slide: int = 1, threshold: int = THRESHOLD
) -> DataFrame:
    """Maximal runs of consecutive sliding burst windows per type.

    Burst segments (runs of window indexes with one count above the
    threshold) do not overlap within a type.  A segment starts an episode
    unless a burst segment of its type ends just before it, found by an
    equi-join on the boundary; episodes are numbered by a block-wise running
    count of starts, so a type with bursts over a long span is spread over
    many tasks rather than ordered in one.  The burst segments (bounded by
    the event-time span times the number of types) are written once to the
    session's checkpoint folder, since the join and the running count each
    read them twice.
    """
    ensure_checkpoint_dir(events.sparkSession)
    segments = (
        sliding_count_segments(events, size, slide, ("type",))
        .where(F.col("value") > F.lit(threshold))
        .checkpoint(eager=True)
    )
    before = segments.select(F.col("type").alias("_p_type"), (F.col("seg_hi") + F.lit(1)).alias("_p_next"))
    joined = segments.join(
        before, F.col("type").eqNullSafe(F.col("_p_type")) & (F.col("seg_lo") == F.col("_p_next")), "left"
    )
    marked = joined.select(
        "type", "seg_lo", "seg_hi", "value", F.when(F.col("_p_next").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("starts")
    )
    numbered = keyed_running_sums(marked, ["type"], "seg_lo", ["starts"], extra=["seg_hi", "value"])
    return numbered.groupBy("type", F.col("starts").alias("episode")).agg(
        (F.min("seg_lo") * F.lit(slide)).alias("episode_start"),
        (F.max("seg_hi") * F.lit(slide) + F.lit(size)).alias("episode_end"),
        F.sum(F.col("seg_hi") - F.col("seg_lo") + F.lit(1)).cast("bigint").alias("n_windows"),
        F.max("value").cast("bigint").alias("peak_cnt"),
    ).drop("episode")


# ------------------------------------------------------- watermark and status


def watermark_trace(events: DataFrame, delay: int = 0) -> DataFrame:
    """Every timed event with the watermark in force when it arrived."""
    return with_watermark(events.select("seq", "ts_s"), delay=delay).select("seq", "ts_s", "wm")


def classified_events(
    events: DataFrame, size: int = SIZE, delay: int = 0, lateness: int = 0, keys: Sequence[str] = ("type",)
) -> DataFrame:
    """Tumbling-window events with wm, window bounds and status."""
    cols = sorted({"seq", "ts_s", *keys})
    marked = with_tumbling_window(with_watermark(events.select(*cols), delay=delay), size)
    return marked.withColumn("status", status("wm", "window_end", lateness))


def dropped_events(events: DataFrame, size: int = SIZE, delay: int = 0, lateness: int = 0) -> DataFrame:
    """Events a windowed job leaves out because their window had expired."""
    return classified_events(events, size, delay, lateness).where(F.col("status") == DROPPED).select(
        "seq", "ts_s", "type", "window_start", "wm"
    )


def window_status_counts(
    events: DataFrame, size: int = SIZE, delay: int = 0, lateness: int = 0, keys: Sequence[str] = ("type",)
) -> DataFrame:
    """Per window and key: events on time, late but accepted, and dropped."""
    keys = list(keys)
    cols = sorted({"seq", "ts_s", *keys})
    marked = with_window_status(events.select(*cols), size, delay, lateness)
    return marked.groupBy("window_start", "window_end", *keys).agg(
        F.count(F.when(F.col("status") == ON_TIME, 1)).alias("n_on_time"),
        F.count(F.when(F.col("status") == LATE, 1)).alias("n_late"),
        F.count(F.when(F.col("status") == DROPPED, 1)).alias("n_dropped"),
    )


def final_counts(
    events: DataFrame,
    size: int = SIZE,
    slide: int | None = None,
    delay: int = 0,
    lateness: int = 0,
    keys: Sequence[str] = ("type",),
    threshold: int | None = None,
) -> DataFrame:
    """Accepted events per window and key once the lateness has passed."""
    keys = list(keys)
    slide = slide or size
    cols = sorted({"seq", "ts_s", *keys})
    if slide == size:
        timed = timed_events(events.select(*cols))
        marked = attach_window_thresholds(timed, size, {"t_acc": delay + lateness})
        accepted = marked.where(arrived_before("t_acc"))
        return tumbling_counts(accepted.select(*cols), size, keys, threshold)
    marked = with_watermark(events.select(*cols), delay=delay)
    ranged = with_window_ranges(marked, size, slide, lateness)
    segments = coverage_segments(ranged, keys, "k_acc", "k_last")
    if threshold is not None:
        segments = segments.where(F.col("value") > F.lit(threshold))
    return _segments_to_windows(segments, size, slide, keys)


def tumbling_bursts(events: DataFrame, size: int = SIZE, delay: int = 0, lateness: int = 0, threshold: int = THRESHOLD) -> DataFrame:
    """Types with more than ``threshold`` accepted events in a tumbling window."""
    return final_counts(events, size, None, delay, lateness, ("type",), threshold)


def sliding_bursts(
    events: DataFrame, size: int = SIZE, slide: int = 1, delay: int = 0, lateness: int = 0, threshold: int = THRESHOLD
) -> DataFrame:
    """Types with more than ``threshold`` accepted events in a sliding window."""
    return final_counts(events, size, slide, delay, lateness, ("type",), threshold)


def lateness_profile(events: DataFrame, size: int = SIZE, keys: Sequence[str] = ("type",)) -> DataFrame:
    """Per key: events, events behind the watermark, largest lag, events dropped.

    The watermark is shared by all keys, so a key's figures say how far its
    events trail everything that arrived before them.
    """
    marked = classified_events(events, size, keys=keys)
    behind = F.col("wm").isNotNull() & (F.col("ts_s") < F.col("wm"))
    return marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(behind, 1)).alias("n_behind"),
        F.max(F.when(behind, F.col("wm") - F.col("ts_s"))).cast("bigint").alias("max_lag"),
        F.count(F.when(F.col("status") == DROPPED, 1)).alias("n_dropped"),
    )


def lateness_sweep(events: DataFrame, latenesses: Sequence[int] = (0, 30, 60, 180), size: int = SIZE) -> DataFrame:
    """Final tumbling counts per type under each allowed lateness, in one pass."""
    names = {f"t{i}": L for i, L in enumerate(latenesses)}
    timed = timed_events(events.select("seq", "ts_s", "type"))
    marked = attach_window_thresholds(timed, size, names)
    aggs = [F.count(F.when(arrived_before(n), 1)).alias(f"c{i}") for i, n in enumerate(names)]
    per_window = marked.groupBy("window_start", "window_end", "type").agg(*aggs)
    stacked = per_window.select(
        "window_start",
        "window_end",
        "type",
        F.explode(
            F.array(*[F.struct(F.lit(L).cast("int").alias("lateness_s"), F.col(f"c{i}").alias("cnt")) for i, L in enumerate(latenesses)])
        ).alias("x"),
    )
    return stacked.select("x.lateness_s", "window_start", "window_end", "type", F.col("x.cnt").cast("bigint").alias("cnt")).where(
        F.col("cnt") > 0
    )


# ------------------------------------------------------------ correction log


def window_emission_counts(
    events: DataFrame,
    size: int = SIZE,
    slide: int | None = None,
    delay: int = 0,
    lateness: int = 30,
    min_total: int | None = None,
) -> DataFrame:
    """Per window and type: on-time events (``on_cnt``) and accepted late events (``late_cnt``).

    With ``min_total``, only windows whose accepted events exceed it are kept
    (filtered before sliding windows are expanded).
    """
    slide = slide or size
    if slide == size:
        marked = with_window_status(events.select("seq", "ts_s", "type"), size, delay, lateness)
        return marked.groupBy(floor_div("window_start", size).alias("k"), "type").agg(
            F.count(F.when(F.col("status") == ON_TIME, 1)).alias("on_cnt"),
            F.count(F.when(F.col("status") == LATE, 1)).alias("late_cnt"),
        )
    marked = with_watermark(events.select("seq", "ts_s", "type"), delay=delay)
    ranged = with_window_ranges(marked, size, slide, lateness)
    late_hi = F.least(F.col("k_last"), F.col("k_on") - F.lit(1))
    segments = coverage_segments_multi(
        ranged, ["type"], [("on_cnt", "k_on", "k_last"), ("late_cnt", "k_acc", late_hi)]
    )
    if min_total is not None:
        segments = segments.where(F.col("on_cnt") + F.col("late_cnt") > F.lit(min_total))
    return segments.select(
        F.explode(F.sequence(F.col("seg_lo"), F.col("seg_hi"))).alias("k"), "type", "on_cnt", "late_cnt"
    )


def correction_log(
    events: DataFrame,
    size: int = SIZE,
    slide: int | None = None,
    delay: int = 0,
    lateness: int = 30,
    threshold: int | None = None,
) -> DataFrame:
    """Emission log: one on-time count per window and type, then one cumulative
    count per accepted late event in arrival order.  Optional ``cnt > threshold``
    applied to each emission alone.

    Late events can only arrive after the window closed, so the on-time
    count is final when the first late emission happens and the late
    emissions carry ``on + 1, on + 2, ..., on + late``.  The log is therefore
    generated from the two counts per window; arrival order decides only
    which event emits which row.
    """
    slide = slide or size
    counts = window_emission_counts(events, size, slide, delay, lateness, min_total=threshold)
    floor = 0 if threshold is None else threshold
    on, late = F.col("on_cnt"), F.col("late_cnt")
    counts = counts.select(
        "k",
        "type",
        on.cast("bigint").alias("on_cnt"),
        F.greatest(on + F.lit(1), F.lit(floor + 1)).cast("bigint").alias("_first"),
        (on + late).cast("bigint").alias("_last"),
    )
    # Read twice below; small, one row per window and type.
    counts = saved(counts)
    on_time = counts.where(on > F.lit(floor)).select("k", "type", on.alias("cnt"), F.lit(ON_TIME).alias("firing"))
    later = expand_ranges(counts.drop("on_cnt"), "_first", "_last", "cnt").withColumn("firing", F.lit(LATE))
    return on_time.unionByName(later).select(
        (F.col("k") * F.lit(slide)).alias("window_start"),
        F.try_add(F.col("k") * F.lit(slide), F.lit(size)).alias("window_end"),
        "type",
        "cnt",
        "firing",
    )


def bursts_of_logs(lines: DataFrame, size: int = SIZE, threshold: int = THRESHOLD) -> DataFrame:
    """Tumbling bursts per type over several logs, each with a zero-delay watermark of its own.

    ``lines`` has file_name, line_no, ts_s and type.  Files in one folder are
    one log in order of name and line.  An event counts unless an earlier
    line of its log lies at or past its window's end.
    """
    log = F.regexp_extract("file_name", "^(.*)/", 1)
    events = lines.select(log.alias("log"), F.struct("file_name", "line_no").alias("place"), "ts_s", "type")
    marked = running_by_key(events, ["log"], "place", {"wm": ("max", "ts_s")}, exclusive=True)
    return _count_above(with_tumbling_window(marked, size), F.col("wm").isNull() | (F.col("wm") < F.col("window_end")), threshold)


def _count_above(events: DataFrame, counts: Column, threshold: int) -> DataFrame:
    """Windows and types with more than ``threshold`` events for which ``counts`` holds."""
    found = events.where(counts).groupBy("window_start", "window_end", "type").agg(F.count(F.lit(1)).alias("cnt"))
    return _above(found, threshold)


def parallel_bursts(
    events: DataFrame, collector: Column, collectors: int, size: int = SIZE, threshold: int = THRESHOLD
) -> DataFrame:
    """Tumbling bursts per type when ``collectors`` senders deliver side by side.

    ``collector`` says who sent an event (null is a sender of its own).  Each
    sender has a running maximum of event time, and the smallest of them is the
    watermark; there is none before every sender has been heard.  A window thus
    stays open for the slowest sender, however far ahead the others are.
    """
    timed = timed_events(events).select("seq", "ts_s", "type", collector.alias("collector"))
    thresholds = saved(joint_thresholds(timed, size, "collector", collectors))
    if thresholds.count() <= BROADCAST_WINDOW_ROWS:
        thresholds = F.broadcast(thresholds)
    windowed = with_tumbling_window(timed, size).join(thresholds, "window_start")
    return _count_above(windowed, F.col("seq") <= F.col("t_all"), threshold)


def running_reduce(events: DataFrame) -> DataFrame:
    """After every event: the time of its type's first arrival and the type's total weight so far."""
    view = input_view(events)
    firsts = saved(view.groupBy(F.col("type").alias("_type")).agg(F.min_by("ts_s", "seq").alias("first_ts_s")))
    if firsts.count() <= BROADCAST_TOTALS:
        firsts = F.broadcast(firsts)
    totals = running_by_key(view.select("seq", "type", "weight"), ["type"], "seq", {"weight_sum": ("sum", "weight")})
    joined = totals.join(firsts, F.col("type").eqNullSafe(F.col("_type")))
    return joined.select("seq", "type", "first_ts_s", "weight_sum")


def first_alerts(events: DataFrame, size: int = SIZE, lateness: int = 30, threshold: int = THRESHOLD) -> DataFrame:
    """The first emission of the correction log above ``threshold`` per window and type.

    The on-time emission counts all on-time events; late emissions then rise
    by one each, so the first late emission above the threshold always carries
    ``threshold + 1``.  No ordering of late events is needed.
    """
    counts = window_status_counts(events, size, lateness=lateness)
    on = F.col("n_on_time")
    total = on + F.col("n_late")
    return counts.where(total > F.lit(threshold)).select(
        "window_start",
        "window_end",
        "type",
        F.when(on > F.lit(threshold), on).otherwise(F.lit(threshold + 1)).cast("bigint").alias("cnt"),
        F.when(on > F.lit(threshold), F.lit(ON_TIME)).otherwise(F.lit(LATE)).alias("firing"),
    )


def window_report(
    events: DataFrame,
    keys: Sequence[str] = ("type",),
    size: int = SIZE,
    slide: int | None = None,
    threshold: int | None = THRESHOLD,
    delay: int = 0,
    lateness: int = 0,
    emit: str = "final",
) -> DataFrame:
    """One call for every windowed burst report.

    ``emit="final"`` gives one row per window and key with its accepted
    events; ``emit="log"`` gives the emission log (on-time row, then one row
    per late event) and is keyed by ``type``.  ``threshold=None`` keeps every
    row.  Events need ``seq`` (arrival order) and ``ts_s``.
    """
    if emit == "final":
        return final_counts(events, size, slide, delay, lateness, keys, threshold)
    if emit == "log":
        if list(keys) != ["type"]:
            raise ValueError("the emission log is keyed by type")
        return correction_log(events, size, slide, delay, lateness, threshold)
    raise ValueError(f"unknown emit mode {emit!r}; streams use eventide.streaming for updates")


# Arrival-lag buckets in seconds behind the watermark: (label, lowest lag, highest lag).
LAG_BUCKETS = (("1-30", 1, 30), ("31-60", 31, 60), ("61-180", 61, 180), ("181+", 181, None))


def watermark_jumps(events: DataFrame, min_jump: int = 30) -> DataFrame:
    """Events that push the shared watermark ahead by more than ``min_jump``
    seconds, and what followed while their time was the watermark.

    The default matches the 30 seconds of delay or allowed lateness the
    jobs use: a larger jump closes windows that events still in flight
    needed.

    ``n_behind`` counts the events that arrived while the jump's time was the
    watermark and lay behind it, ``max_lag`` how far at most.  Watermark
    values only grow, so each value belongs to the one event that set it and
    the follow-up counts join on that value; no range join and no ordering
    of events is needed.  A sender with a skewed clock shows up as a large
    jump with many events behind it.
    """
    marked = with_watermark(events.select("seq", "ts_s", "type"))
    jump = F.col("ts_s") - F.col("wm")
    jumps = marked.where(F.col("wm").isNotNull() & (jump > F.lit(min_jump))).select(
        "seq", "ts_s", "type", F.col("wm").alias("prior_wm"), jump.alias("jump_s")
    )
    behind = (
        marked.where(F.col("ts_s") < F.col("wm"))
        .groupBy(F.col("wm").alias("set_by"))
        .agg(F.count(F.lit(1)).alias("n_behind"), F.max(F.col("wm") - F.col("ts_s")).alias("max_lag"))
    )
    joined = jumps.join(behind, jumps["ts_s"] == behind["set_by"], "left")
    return joined.select(
        "seq", "ts_s", "type", "prior_wm", "jump_s",
        F.coalesce(F.col("n_behind"), F.lit(0)).alias("n_behind"), F.col("max_lag").cast("bigint").alias("max_lag"),
    )


def arrival_lag_histogram(events: DataFrame) -> DataFrame:
    """Per type, events by how far behind the watermark they arrived.

    ``on_pace`` counts events at or ahead of the watermark (and the first
    event); the other buckets are seconds of ``wm - ts_s``.  A delay or an
    allowed lateness of ``x`` seconds keeps the events in buckets up to ``x``.
    """
    marked = with_watermark(events.select("seq", "ts_s", "type"))
    lag = F.col("wm") - F.col("ts_s")
    bucket = F.when(F.col("wm").isNull() | (lag <= 0), F.lit("on_pace"))
    for label, low, high in LAG_BUCKETS:
        cond = lag >= F.lit(low) if high is None else lag.between(low, high)
        bucket = bucket.when(cond, F.lit(label))
    return marked.groupBy("type", bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("n_events"))
