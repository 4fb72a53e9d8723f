"""Counting how many intervals cover each integer position.

A sliding window of ``size / slide`` panes would copy every event into each
window it overlaps.  Instead each event contributes the interval of window
indexes it counts in; ``+w`` at the start and ``-w`` after the end are summed
per (key, position) with map-side partial aggregation, and a running sum per
key (block-wise, see :func:`~eventide.operators.scan.keyed_running_sums`)
turns the deltas into constant-count segments.  Only the output is
expanded, one row per window with a non-zero count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scan import keyed_running_sums


def coverage_segments(
    intervals: DataFrame, keys: Sequence[str], lo: str, hi: str, weight: str | None = None
) -> DataFrame:
    """Segments of constant coverage: keys, seg_lo, seg_hi, value (value != 0).

    ``intervals`` rows carry inclusive integer bounds ``lo <= hi``; rows with
    ``lo > hi`` are ignored.  ``weight`` defaults to 1 per row.
    """
    segments = coverage_segments_multi(intervals, keys, [("value", lo, hi)], weight)
    return segments


def coverage_segments_multi(
    intervals: DataFrame,
    keys: Sequence[str],
    specs: Sequence[tuple[str, str | Column, str | Column]],
    weight: str | None = None,
    cached: list[DataFrame] | None = None,
) -> DataFrame:
    """Coverage counts for several interval kinds at once.

    ``specs`` lists ``(name, lo, hi)``; each row adds its weight (default 1)
    to column ``name`` over its ``[lo, hi]`` (ignored when empty).  Returns
    keys, seg_lo, seg_hi and one column per name, for segments where any
    count is non-zero.  Each input row is read once: its deltas are built as
    one array and exploded before the partial aggregation.

    The running sums read the summed deltas twice, and Spark computes them
    each time from ``intervals``.  With a list in ``cached`` they are cached
    instead and added to it, for the caller to unpersist.
    """
    keys = list(keys)
    names = [name for name, _, _ in specs]
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    entries = []
    for name, lo, hi in specs:
        lo_c = F.col(lo) if isinstance(lo, str) else lo
        hi_c = F.col(hi) if isinstance(hi, str) else hi
        live = lo_c <= hi_c
        for pos, sign in ((lo_c, w), (hi_c + F.lit(1), -w)):
            fields = [F.when(live, pos).alias("pos")]
            fields += [(sign if n == name else zero).alias(n) for n in names]
            entries.append(F.struct(*fields))
    deltas = (
        intervals.select(*keys, F.explode(F.array(*entries)).alias("d"))
        .select(*keys, "d.*")
        .where(F.col("pos").isNotNull())
    )
    summed = deltas.groupBy(*keys, "pos").agg(*[F.sum(n).alias(n) for n in names])
    if cached is not None:
        cached.append(summed.persist())
    running = keyed_running_sums(summed, keys, "pos", names)
    nonzero = None
    for n in names:
        c = F.col(n) != 0
        nonzero = c if nonzero is None else nonzero | c
    return running.where(nonzero & F.col("next_pos").isNotNull()).select(
        *keys, F.col("pos").alias("seg_lo"), (F.col("next_pos") - F.lit(1)).alias("seg_hi"), *names
    )


# Numbers that one row expands to at most.
RANGE_ROWS = 10_000


def expand_ranges(ranges: DataFrame, first: str, last: str, out: str) -> DataFrame:
    """One row per whole number from ``first`` to ``last``, in column ``out``; none if last < first.

    Long ranges are cut into short ones and spread over tasks before they are
    expanded, so one row with millions of numbers is no single task's work.
    """
    tasks = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.expr(f"sequence(`{first}`, `{last}`, {RANGE_ROWS}L)")
    short = ranges.where(F.col(first) <= F.col(last)).withColumn("_from", F.explode(cuts)).repartition(tasks)
    ends = F.least(F.col(last), F.col("_from") + F.lit(RANGE_ROWS - 1))
    return short.withColumn(out, F.explode(F.sequence(F.col("_from"), ends))).drop("_from", first, last)


def expand_segments(segments: DataFrame, keys: Sequence[str], pos: str = "pos") -> DataFrame:
    """One row per covered position: keys, pos, value."""
    return segments.select(
        *keys, F.explode(F.sequence(F.col("seg_lo"), F.col("seg_hi"))).alias(pos), F.col("value")
    )
