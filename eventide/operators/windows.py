"""Event-time window assignment and lateness status.

Windows are ``[s, s + size)`` with ``s`` a multiple of ``slide``; tumbling
windows have ``slide == size``.  Given an event's watermark ``wm`` (already
reduced by any delay) and the allowed lateness ``L``, its status in the
window ending at ``e`` is:

* ``on_time`` when ``wm`` is null or ``wm < e``,
* ``late`` when ``e <= wm < e + L``,
* ``dropped`` when ``wm >= e + L``.

For sliding windows the statuses of one event form three contiguous ranges of
window index ``k`` (``s = k * slide``), so operators work with index ranges
instead of copying each event into every window it overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import floor_div, window_start

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def with_tumbling_window(df: DataFrame, size: int = 60, ts: str = "ts_s") -> DataFrame:
    """Add window_start and window_end of the tumbling window holding ``ts``."""
    start = window_start(ts, size)
    return df.withColumn("window_start", start).withColumn("window_end", F.try_add("window_start", F.lit(size)))


def status(wm: str | Column, end: str | Column, lateness: int = 0) -> Column:
    """Status of an event in the window ending at ``end`` (see module notes)."""
    wm = F.col(wm) if isinstance(wm, str) else wm
    end = F.col(end) if isinstance(end, str) else end
    expiry = F.try_add(end, F.lit(lateness))
    # No time reaches an end, or an expiry, beyond 64 bits.
    return (
        F.when(wm.isNull() | end.isNull() | (wm < end), F.lit(ON_TIME))
        .when(expiry.isNull() | (wm < expiry), F.lit(LATE))
        .otherwise(F.lit(DROPPED))
    )


def with_window_ranges(
    df: DataFrame, size: int, slide: int, lateness: int = 0, ts: str = "ts_s", wm: str = "wm"
) -> DataFrame:
    """Add the window-index ranges of each event.

    * ``k_first .. k_last``: every window that holds the event,
    * ``k_on .. k_last``: windows where it is on time,
    * ``k_acc .. k_last``: windows that accept it (on time or late).

    An empty range has its start above ``k_last``.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    t = F.col(ts)
    w = F.col(wm)

    def after(time: Column, seconds: int) -> Column:
        """The first window that begins later than ``seconds`` before ``time``."""
        earliest = F.coalesce(F.try_subtract(time, F.lit(seconds)), F.lit(-(2**63)))
        return floor_div(earliest, slide) + F.lit(1)

    # Leaves room for the position after the last window.
    k_last = F.least(floor_div(t, slide), F.lit(2**63 - 2))
    k_first = after(t, size)
    # on time in window k iff wm < k*slide + size  <=>  k > (wm - size) / slide
    k_on = F.when(w.isNull(), k_first).otherwise(F.greatest(k_first, after(w, size)))
    k_acc = F.when(w.isNull(), k_first).otherwise(F.greatest(k_first, after(w, size + lateness)))
    return (
        df.withColumn("k_last", k_last)
        .withColumn("k_first", k_first)
        .withColumn("k_on", k_on)
        .withColumn("k_acc", k_acc)
    )
