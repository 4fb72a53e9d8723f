"""Data-quality reports on the interaction table and the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ..operators.windows import with_tumbling_window
from ..sources.tables import timed_events
from .bursts import SIZE, THRESHOLD, lateness_profile

CONTENT = ("user_a", "user_b", "ts_s", "type")


def _by_content(interactions: DataFrame) -> GroupedData:
    """Copies of an interaction together; nulls compare equal.

    Rows are dealt out by content before they are grouped.  Nearly all contents
    are distinct, so grouping within each input file first would hold a whole
    file's rows in memory and save nothing.
    """
    return interactions.repartition(*CONTENT).groupBy(*CONTENT)


def duplicate_interactions(interactions: DataFrame) -> DataFrame:
    """Interactions stored more than once: same users, time and type under
    different arrival numbers (collectors re-send rows).

    One row per repeated content with the number of copies and the first and
    last arrival.  Nulls compare equal.  A hot account's rows differ in time or
    target, so they spread over all tasks.
    """
    grouped = _by_content(interactions).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return grouped.where(F.col("n_rows") > 1)


def deduplicated_tumbling_bursts(interactions: DataFrame, size: int = SIZE, threshold: int = THRESHOLD) -> DataFrame:
    """Minute bursts by plain count, next to the count with each repeated
    interaction counted once.

    Every timed event counts (nothing is dropped), so the two counts differ
    only by re-sent rows: ``repeated`` is the number of extra copies and
    ``burst_after_dedup`` tells whether the window is still a burst without
    them.  Nulls compare equal, as in :func:`duplicate_interactions`.

    The first grouping collapses copies per content (the time fixes the window),
    the second counts rows and distinct contents per (window, type).  The second
    combines map-side, so a hot type or a hot minute is reduced before it moves.
    """
    copies = _by_content(timed_events(interactions.select(*CONTENT))).agg(F.count(F.lit(1)).alias("n"))
    per_window = with_tumbling_window(copies, size).groupBy("window_start", "window_end", "type").agg(
        F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("distinct_cnt")
    )
    return per_window.where(F.col("cnt") > F.lit(threshold)).select(
        "window_start",
        "window_end",
        "type",
        "cnt",
        "distinct_cnt",
        (F.col("cnt") - F.col("distinct_cnt")).alias("repeated"),
        (F.col("distinct_cnt") > F.lit(threshold)).alias("burst_after_dedup"),
    )


def collector_lateness(parsed_lines: DataFrame, size: int = SIZE) -> DataFrame:
    """Per source file of the raw log: valid timed lines, lines behind the
    watermark, the largest lag and the lines a zero-lateness minute job drops.

    ``parsed_lines`` is the output of
    :func:`eventide.sources.log_lines.parse_lines`; invalid lines are skipped
    and ``line_id`` is the arrival order.  The watermark runs over the whole
    log, not per file, because that is what closes windows: a file whose
    lines trail the others is a late collector.
    """
    events = parsed_lines.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("seq"), "ts_s", "file_name"
    )
    return lateness_profile(events, size, keys=("file_name",))
