"""Per-event event-time watermark for a table in arrival order.

The watermark of an event is the largest event time among rows that arrived
before it (smaller ``seq``), minus a delay; it is null for the first row.  A
naive running maximum needs one global ordering of every row.  Instead:

* ``wm(q) = max{ x : M(x) < q }`` where ``M(x)`` is the smallest ``seq`` among
  events at second ``x``.  ``M`` is a partial aggregate whose size is the
  number of distinct event seconds, however many rows there are.
* Only *record* seconds matter: ``x`` whose first arrival precedes every first
  arrival at a later second.  Their ``seq`` and time rise together.
* The arrival-order range is cut into equal cells.  Each cell carries the
  watermark at its start plus the few records inside it, and every event
  finds its watermark with one equi-join on its cell and a short array scan.

So event rows are never shuffled or sorted; the only wide work is on tables
bounded by the event-time span.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import window_start
from ..session import ensure_checkpoint_dir
from .scan import running_aggregate

# Largest lookup table (estimated bytes) shipped to every task as a broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# A cell with more records than this is cut into smaller ones, and these again,
# down to the last level.
MAX_RECORDS_PER_CELL = 32
MAX_LEVELS = 8


def saved(helper: DataFrame) -> DataFrame:
    """A small helper table, computed once and kept in the checkpoint folder.

    Not cached: Spark would match the cache to later reads of the same path
    and answer from it after files have been added.
    """
    ensure_checkpoint_dir(helper.sparkSession)
    return helper.checkpoint(eager=True)


def arrival_by_second(events: DataFrame, time_col: str = "ts_s", order_col: str = "seq") -> DataFrame:
    """First and last arrival per event second (rows with null time skipped)."""
    return (
        events.where(F.col(time_col).isNotNull() & F.col(order_col).isNotNull())
        .groupBy(F.col(time_col).alias("sec"))
        .agg(F.min(order_col).alias("first_seq"), F.max(order_col).alias("last_seq"))
    )


def watermark_records(per_second: DataFrame) -> DataFrame:
    """Seconds that raise the running maximum: (rec_seq, rec_ts)."""
    later = running_aggregate(
        per_second, "sec", "first_seq", "later_first", how="min", exclusive=True, descending=True,
        block_width=3600,
    )
    return later.where(F.col("later_first").isNull() | (F.col("first_seq") < F.col("later_first"))).select(
        F.col("first_seq").alias("rec_seq"), F.col("sec").alias("rec_ts")
    )


class WatermarkIndex:
    """Lookup structure answering ``max ts among rows with seq < q``.

    Arrival numbers need not be evenly spread.  A cell that holds many records
    is cut into as many cells as it has records, which form the next level.
    """

    def __init__(self, events: DataFrame, time_col: str = "ts_s", order_col: str = "seq", records_per_cell: int = 1):
        self.time_col = time_col
        self.order_col = order_col
        # Both tables are bounded by the number of distinct event seconds.
        per_second = saved(arrival_by_second(events, time_col, order_col))
        records = saved(watermark_records(per_second))
        stats = records.agg(F.count(F.lit(1)).alias("n")).crossJoin(
            per_second.agg(F.min("first_seq").alias("lo"), F.max("last_seq").alias("hi"))
        ).first()
        self.n_records = int(stats["n"])
        self.lo = int(stats["lo"] or 0)
        n_cells = max(1, math.ceil(self.n_records / records_per_cell))
        self.width = max(1, (int(stats["hi"] or 0) - self.lo) // n_cells + 1)
        self.levels = []
        self.n_cells = 0
        placed = records.withColumn("cell", F.expr(f"(rec_seq - {self.lo}L) div {self.width}L"))
        while n_cells:
            self.n_cells += n_cells
            crowded, n_inside = self._crowded(placed)
            self.levels.append(self._level(events.sparkSession.range(n_cells).toDF("cell"), placed, crowded))
            if n_inside:
                placed = placed.join(crowded, "cell").select("rec_seq", "rec_ts", _inner_cell("rec_seq").alias("cell"))
            n_cells = n_inside

    def _crowded(self, placed: DataFrame) -> tuple[DataFrame, int]:
        """Cells to be cut further (cell, _start, _step, _parts, _base), and into how many parts in all."""
        sizes = placed.groupBy("cell").agg(
            F.count(F.lit(1)).alias("_parts"), F.min("rec_seq").alias("_start"), F.max("rec_seq").alias("_stop")
        )
        many = sizes.where(F.lit(len(self.levels) < MAX_LEVELS - 1) & (F.col("_parts") > MAX_RECORDS_PER_CELL))
        step = F.expr("(_stop - _start) div _parts + 1")
        many = saved(many.select("cell", "_start", step.alias("_step"), "_parts"))
        inside = many.agg(F.sum("_parts")).first()[0] or 0
        return running_aggregate(many, "cell", "_parts", "_base", how="sum"), inside

    def _level(self, cells: DataFrame, placed: DataFrame, crowded: DataFrame) -> DataFrame:
        """Every cell with the watermark at its start and its records, or how it is cut further."""
        tops = placed.groupBy("cell").agg(F.max("rec_ts").alias("cell_max"))
        listed = placed.join(crowded, "cell", "left_anti").groupBy("cell")
        listed = listed.agg(F.sort_array(F.collect_list(F.struct("rec_seq", "rec_ts"))).alias("recs"))
        cells = cells.join(tops, "cell", "left").join(listed, "cell", "left").join(crowded, "cell", "left")
        cells = running_aggregate(cells, "cell", "cell_max", "prior_wm", how="max", exclusive=True, block_width=4096)
        # The first two records of a cell as plain columns keep the common
        # case inside generated code; the array is kept only for fuller cells.
        recs = F.col("recs")
        return cells.select(
            F.col("cell").alias("_of"),
            "prior_wm",
            F.get(recs, 0)["rec_seq"].alias("r1_seq"),
            F.get(recs, 0)["rec_ts"].alias("r1_ts"),
            F.get(recs, 1)["rec_seq"].alias("r2_seq"),
            F.get(recs, 1)["rec_ts"].alias("r2_ts"),
            F.when(F.size(recs) > 2, F.slice(recs, 3, F.size(recs))).alias("rest"),
            "_start",
            "_step",
            "_parts",
            "_base",
        )

    def estimated_bytes(self) -> int:
        return 32 * self.n_cells + 24 * self.n_records

    def attach(self, events: DataFrame, out_col: str = "wm", delay: int = 0) -> DataFrame:
        """Add ``out_col`` = watermark in force when each row arrived, minus ``delay``."""
        q = F.col(self.order_col)
        marked = events.withColumn("_cell", F.expr(f"(`{self.order_col}` - {self.lo}L) div {self.width}L"))
        marked = marked.withColumn("_wm", F.lit(None).cast("bigint"))
        for cells in self.levels:
            if self.estimated_bytes() <= BROADCAST_LIMIT_BYTES:
                cells = F.broadcast(cells)
            rest = F.when(
                F.col("rest").isNotNull(),
                F.array_max(F.transform(F.filter(F.col("rest"), lambda r: r["rec_seq"] < q), lambda r: r["rec_ts"])),
            )
            wm = F.greatest(
                F.col("_wm"),
                F.col("prior_wm"),
                F.when(F.col("r1_seq") < q, F.col("r1_ts")),
                F.when(F.col("r2_seq") < q, F.col("r2_ts")),
                rest,
            )
            inner = _inner_cell(self.order_col)
            marked = marked.join(cells, F.col("_cell") == F.col("_of"), "left")
            marked = marked.select(*events.columns, wm.alias("_wm"), inner.alias("_cell"))
        wm = F.try_subtract("_wm", F.lit(delay)) if delay else F.col("_wm")
        return marked.withColumn(out_col, wm.cast("bigint")).drop("_cell", "_wm")


def _inner_cell(order_col: str) -> Column:
    """The next level's cell of a row in a crowded cell; null in others."""
    part = F.expr(f"(`{order_col}` - _start) div _step")
    return F.when(F.col("_start").isNotNull(), F.col("_base") + F.greatest(F.lit(0), F.least(part, F.col("_parts") - 1)))


def with_watermark(events: DataFrame, delay: int = 0, time_col: str = "ts_s", order_col: str = "seq", out_col: str = "wm") -> DataFrame:
    """Rows with a non-null time, each with its watermark (see module notes).

    Null-time rows are removed: they belong to no window and never move the
    watermark.
    """
    timed = events.where(F.col(time_col).isNotNull())
    index = WatermarkIndex(timed, time_col, order_col)
    return index.attach(timed, out_col=out_col, delay=delay)


def first_arrival_at_or_after(per_second: DataFrame, points: DataFrame) -> DataFrame:
    """For each query time ``x`` in ``points`` (column ``x`` plus any tags), the
    smallest ``seq`` among events at or after ``x`` (``first_after``; null if none).

    Data seconds and query points are merged into one row per time and a
    running minimum is taken from the latest time backwards.  Points without a
    time (past the largest one that fits) get null.
    """
    data = per_second.select(F.col("sec").alias("_at"), F.col("first_seq").alias("_v"))
    asked = points.select(F.col("x").alias("_at"), F.lit(None).cast("bigint").alias("_v")).where(F.col("_at").isNotNull())
    times = data.unionByName(asked).groupBy("_at").agg(F.min("_v").alias("_v"))
    running = running_aggregate(times, "_at", "_v", "first_after", how="min", exclusive=False, descending=True, block_width=3600)
    return points.join(running.select("_at", "first_after"), F.col("x") == F.col("_at"), "left").drop("_at")


def window_thresholds(events: DataFrame, size: int, offsets: dict[str, int], order_col: str = "seq") -> DataFrame:
    """Per tumbling window start: for each ``name -> offset``, the first arrival
    at or after ``window_end + offset``.

    An event of the window arrived with ``wm < window_end + offset`` exactly
    when its ``seq`` is at most that threshold (or the threshold is null), so
    tumbling-window status needs no per-event watermark.  The table has one
    row per window in the event-time span, however many events there are.
    """
    per_second = saved(arrival_by_second(events, "ts_s", order_col))
    starts = per_second.select(window_start("sec", size).alias("window_start")).distinct()
    points = None
    for name, offset in offsets.items():
        p = starts.select(
            F.try_add("window_start", F.lit(size + offset)).alias("x"), "window_start", F.lit(name).alias("name")
        )
        points = p if points is None else points.unionByName(p)
    found = first_arrival_at_or_after(per_second, points)
    return found.groupBy("window_start").pivot("name", list(offsets)).agg(F.first("first_after"))


def joint_thresholds(events: DataFrame, size: int, collector: str, collectors: int, order_col: str = "seq") -> DataFrame:
    """Per tumbling window start: the arrival by which every collector has passed the window's end.

    Columns window_start and t_all.  The slowest collector decides, so an
    event still counts while its ``seq`` is at most ``t_all``, which is the
    largest number there is if some collector never gets that far.  Both
    tables have one row per collector and window with events.
    """
    firsts = events.groupBy(collector, window_start("ts_s", size).alias("at")).agg(F.min(order_col).alias("first"))
    by_time = Window.partitionBy(collector).orderBy("at")
    onward = by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # From one window with events on, the next one's first arrival is what passes a window's end.
    passed = firsts.select(
        collector,
        F.lag("at", 1, -(2**63)).over(by_time).alias("window_start"),
        F.min("first").over(onward).alias("passes"),
    )
    never = F.lit(2**63 - 1)
    last = firsts.groupBy(collector).agg(F.max("at").alias("window_start"), never.alias("passes"))
    steps = saved(passed.unionByName(last))
    seen = steps.agg(F.count_distinct(F.struct(collector))).first()[0]
    slowest = steps.groupBy("window_start").agg(F.max("passes").alias("passes"))
    found = running_aggregate(slowest, "window_start", "passes", "t_all", how="max", exclusive=False, block_width=4096 * size)
    return found.select("window_start", (F.col("t_all") if seen >= collectors else never).alias("t_all"))


# Largest window-threshold table (rows) joined by broadcast; larger ones shuffle.
BROADCAST_WINDOW_ROWS = 1_000_000


def attach_window_thresholds(
    timed: DataFrame, size: int, offsets: dict[str, int], order_col: str = "seq"
) -> DataFrame:
    """Add window_start, window_end and one threshold column per offset name."""
    thresholds = saved(window_thresholds(timed, size, offsets, order_col))
    if thresholds.count() <= BROADCAST_WINDOW_ROWS:
        thresholds = F.broadcast(thresholds)
    keyed = timed.withColumn("window_start", window_start("ts_s", size)).withColumn("window_end", F.try_add("window_start", F.lit(size)))
    return keyed.join(thresholds, "window_start", "left")


def arrived_before(threshold: str, order_col: str = "seq"):
    """True when the row arrived while the watermark was below the threshold's time."""
    return F.col(threshold).isNull() | (F.col(order_col) <= F.col(threshold))


def with_window_status(
    events: DataFrame, size: int = 60, delay: int = 0, lateness: int = 0, order_col: str = "seq"
) -> DataFrame:
    """Timed events with window_start, window_end and status (on_time, late, dropped)."""
    timed = events.where(F.col("ts_s").isNotNull())
    joined = attach_window_thresholds(timed, size, {"t_on": delay, "t_acc": delay + lateness}, order_col)
    status = (
        F.when(arrived_before("t_on", order_col), F.lit("on_time"))
        .when(arrived_before("t_acc", order_col), F.lit("late"))
        .otherwise(F.lit("dropped"))
    )
    return joined.withColumn("status", status).drop("t_on", "t_acc")
