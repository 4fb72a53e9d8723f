"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Times are whole epoch seconds held in BIGINT columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: str | Column, b: int) -> Column:
    """Integer division rounding toward minus infinity, on BIGINT."""
    a, b = col(a), F.lit(b).cast("bigint")
    return F.call_function("div", a, b) - (a % b < 0).cast("bigint")


def window_start(ts: str | Column, size: int) -> Column:
    """Start of the size-second window aligned to the epoch that holds ts; null if 64 bits cannot hold it."""
    ts = col(ts)
    return F.try_subtract(ts, F.pmod(ts, F.lit(size).cast("bigint")))


def event_time(ts: str | Column) -> Column:
    """Epoch seconds as a TIMESTAMP instant (independent of the session zone)."""
    return F.timestamp_seconds(col(ts))


def event_ms(ts: str | Column) -> Column:
    """Epoch seconds as epoch milliseconds; overflow raises under ANSI mode."""
    return col(ts) * F.lit(1000).cast("bigint")


def report_line(start: str | Column, end: str | Column, cnt: str | Column, kind: str | Column) -> Column:
    """The text form of one result: window bounds in milliseconds, count and type.

    Example: start 60, end 120, count 101, type RT gives
    ``(TimeWindow{start=60000, end=120000},Count=101, Type=RT)``.
    """
    # Wider than BIGINT, because milliseconds may not fit.
    start_ms, end_ms = ((col(c).cast("decimal(19,0)") * 1000).cast("string") for c in (start, end))
    return F.concat(
        F.lit("(TimeWindow{start="),
        start_ms,
        F.lit(", end="),
        end_ms,
        F.lit("},Count="),
        col(cnt).cast("string"),
        F.lit(", Type="),
        F.coalesce(col(kind), F.lit("null")),
        F.lit(")"),
    )
