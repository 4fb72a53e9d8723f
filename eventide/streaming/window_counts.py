"""Window counts over a stream, exact for every event and every 64-bit time.

Spark's own watermark moves only between micro-batches and cannot say which
event of a batch came after a window had closed.  This job applies the rules of
the batch queries: each event is judged by the largest event time among all
events that arrived before it, in its batch or earlier.  Between batches it
carries the counts of the windows still open and the largest time seen, so
where a stream is cut into batches changes nothing.

* A window's on-time count is emitted once, when the watermark passes its end.
* Each accepted late event then emits the count with itself added.  A batch with
  ``n`` late events of a window emits the next ``n`` counts.
* A window leaves the state when its lateness has passed; later events for it
  are dropped, and with ``audit`` every event and line is accounted for.
* ``pause`` tells the job that the log has fallen quiet, or has ended: all open
  windows are emitted and closed.  The same job takes later events.

Every batch writes its own partitions with overwrite, so a batch that is
repeated after a failure reproduces its output.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.coverage import coverage_segments_multi, expand_ranges
from ..operators.watermark import WatermarkIndex, arrived_before, attach_window_thresholds
from ..operators.windows import DROPPED, LATE, ON_TIME, with_window_ranges
from ..sources import log_lines
from ..sources.sinks import merge_results, report_lines
from .batches import write_batch
from .layout import INTERACTION_SCHEMA, LINE_SCHEMA, StreamLayout
from .state import CarriedTable

INVALID = "invalid"
LATEST = 2**63 - 1


def _release(cached: list[DataFrame]) -> None:
    """Drop the cached tables, those made from others first."""
    while cached:
        cached.pop().unpersist()


class WindowCountStream:
    """Restartable window counts of a folder of files in arrival order.

    ``source`` is a folder or glob of Parquet files: typed interactions, or raw
    log lines with ``source_kind="lines"``; invalid lines go to the quarantine
    table.  Windows are ``size`` seconds wide and start every ``slide`` seconds
    (``size`` by default).  ``delay`` holds the watermark back, ``lateness``
    accepts events after a window's on-time count, and only counts above
    ``threshold`` are emitted.

    ``report`` also writes every emission as a text line.  ``live`` keeps a
    table of every window's latest count.  ``audit`` keeps one row per event
    and invalid line with its status, and the dropped events in a table of
    their own; it needs windows that do not overlap.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        out_root: str,
        size: int = 60,
        slide: int | None = None,
        keys: Sequence[str] = ("type",),
        delay: int = 0,
        lateness: int = 0,
        threshold: int = 0,
        source_kind: str = "interactions",
        max_files_per_trigger: int = 1,
        report: bool = False,
        live: bool = False,
        audit: bool = False,
    ):
        self.spark, self.source, self.layout = spark, source, StreamLayout(out_root)
        self.size, self.slide, self.keys = size, slide or size, list(keys)
        if audit and self.slide != size:
            raise ValueError("an audit needs windows that do not overlap")
        self.delay, self.lateness, self.threshold = delay, lateness, threshold
        self.lines = source_kind == "lines"
        self.max_files = max_files_per_trigger
        self.report, self.live, self.audit = report, live, audit
        types = {"type": "STRING", "user_a": "INT", "user_b": "INT"}
        kept = ", ".join(f"{k} {types[k]}" for k in self.keys)
        self.state = CarriedTable(
            spark,
            self._path("state"),
            f"window_start BIGINT, {kept}, on_cnt BIGINT, late_cnt BIGINT, emitted BOOLEAN, clock BIGINT",
        )

    def _path(self, name: str) -> str:
        return os.path.join(self.layout.root, name)

    # one micro-batch -----------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state.before(batch_id)
        clock, last = state.agg(F.max("clock"), F.max("window_start")).first()
        opened = state.where("clock is null").drop("clock")
        # Few rows say whether the log paused, and a column of nulls would take room in the cache.
        batch = batch.fillna(False, "pause")
        # Typed events are read from their files once; raw text takes too much room to keep.
        cached = [] if self.lines else [batch.persist()]
        newest = F.lit(None) if self.lines else F.max("ts_s")
        paused, arrived, latest = batch.agg(F.max("pause"), F.count_if(~F.col("pause")), newest).first()
        emitted = []
        if paused:
            # The pause came after all earlier batches and before this one's events.
            emitted.append(self._pending(opened).withColumn("closed_by_pause", F.lit(True)))
            if clock is not None:
                passed = clock if last is None else last + self.size + self.delay + self.lateness
                clock = min(max(clock, passed), LATEST)
            opened = opened.limit(0)
            if not arrived:
                self._save(emitted, batch_id)
                self._keep(opened, clock, batch_id)
                _release(cached)
                return

        events = self._events(batch.where("not pause"), batch_id)
        if self.lines:
            cached.append(events.persist())
            latest = events.agg(F.max("ts_s")).first()[0]
        added = None
        if latest is not None:
            if self.slide != self.size:
                added = self._sliding(events, clock, cached)
            else:
                added = self._tumbling(events, clock, batch_id)
            clock = latest if clock is None else max(clock, latest)
        merged = self._merge(opened, added).persist()
        cached.append(merged)

        closes, expired = self._passed(clock, 0), self._passed(clock, self.lateness)
        due = (F.col("on_cnt") > 0) & ~F.col("emitted") & closes
        on_time = self._rows(merged.where(due & (F.col("on_cnt") > self.threshold)), F.col("on_cnt"), ON_TIME)
        before = F.col("on_cnt") + F.col("late_cnt") - F.col("new_late")
        late = merged.where("new_late > 0").select(
            "window_start",
            *self.keys,
            F.greatest(before + 1, F.lit(self.threshold + 1)).cast("bigint").alias("_first"),
            (F.col("on_cnt") + F.col("late_cnt")).alias("_last"),
        )
        late = self._rows(expand_ranges(late, "_first", "_last", "cnt"), F.col("cnt"), LATE)
        emitted.append(on_time.unionByName(late).withColumn("closed_by_pause", F.lit(False)))
        self._save(emitted, batch_id)
        if self.live:
            changed = merged.where("changed").select("window_start", *self.keys, (F.col("on_cnt") + F.col("late_cnt")).alias("cnt"))
            merge_results(self._ends(changed).select("window_start", "window_end", *self.keys, "cnt"), self._path("live"), self.keys)

        left = merged.where(~expired).withColumn("emitted", F.col("emitted") | due)
        self._keep(left.select("window_start", *self.keys, "on_cnt", "late_cnt", "emitted"), clock, batch_id)
        _release(cached)

    def _keep(self, opened: DataFrame, clock: int | None, batch_id: int) -> None:
        """Leave the open windows and the largest time seen to the next batch."""
        time = self.spark.range(1).select(F.lit(clock).cast("bigint").alias("clock")).where("clock is not null")
        self.state.keep(opened.unionByName(time, allowMissingColumns=True), batch_id)

    def _events(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's timed events; invalid lines are set aside."""
        if self.lines:
            parsed = log_lines.parse_lines(batch)
            write_batch(log_lines.quarantined_lines(parsed), self.layout.quarantine, batch_id)
            batch = log_lines.as_interactions(log_lines.typed_lines(parsed))
        return batch.where("ts_s is not null").select("seq", "ts_s", *self.keys)

    def _tumbling(self, events: DataFrame, clock: int | None, batch_id: int) -> DataFrame:
        """New counts per window, judged by the first arrival that passes each window.

        No event needs its own watermark for that; ``clock`` is the largest time
        of earlier batches.
        """
        firsts = {"t_on": self.delay, "t_acc": self.delay + self.lateness}
        judged = attach_window_thresholds(events, self.size, firsts)

        def before(threshold: str, lateness: int) -> Column:
            return ~self._passed(clock, lateness) & (F.col("seq").isNull() | arrived_before(threshold))

        fate = F.when(before("t_on", 0), ON_TIME).when(before("t_acc", self.lateness), LATE).otherwise(DROPPED)
        judged = judged.withColumn("status", fate)
        if self.audit:
            judged = judged.select("seq", "ts_s", *self.keys, "window_start", "status")
            write_batch(judged, self._path("events"), batch_id)
            judged = self.spark.read.schema(judged.schema).parquet(self._path(f"events/batch_id={batch_id}"))
            write_batch(judged.where(F.col("status") == DROPPED), self._path("dropped"), batch_id)
        counted = judged.where(F.col("status") != DROPPED).groupBy("window_start", *self.keys)
        return counted.agg(F.count_if(F.col("status") == ON_TIME).alias("new_on"), F.count_if(F.col("status") == LATE).alias("new_late"))

    def _sliding(self, events: DataFrame, clock: int | None, cached: list[DataFrame]) -> DataFrame:
        marked = WatermarkIndex(events).attach(events)
        wm = F.greatest("wm", F.lit(clock).cast("bigint"))
        marked = marked.withColumn("wm", F.try_subtract(wm, F.lit(self.delay)))
        ranged = with_window_ranges(marked, self.size, self.slide, self.lateness)
        last_late = F.least(F.col("k_last"), F.col("k_on") - 1)
        kinds = [("new_on", "k_on", "k_last"), ("new_late", "k_acc", last_late)]
        found = coverage_segments_multi(ranged, self.keys, kinds, cached=cached)
        found = found.withColumn("k", F.explode(F.sequence("seg_lo", "seg_hi")))
        return found.select((F.col("k") * self.slide).alias("window_start"), *self.keys, "new_on", "new_late")

    def _merge(self, opened: DataFrame, added: DataFrame | None) -> DataFrame:
        """Open windows with this batch's events: on_cnt, late_cnt, emitted, new_late, changed."""
        rows = opened
        if added is not None:
            new = added.withColumns({"on_cnt": F.col("new_on"), "late_cnt": F.col("new_late")})
            rows = opened.unionByName(new.drop("new_on").withColumn("changed", F.lit(True)), allowMissingColumns=True)
        else:
            rows = opened.withColumns({"new_late": F.lit(0), "changed": F.lit(False)})
        return rows.groupBy("window_start", *self.keys).agg(
            F.sum("on_cnt").alias("on_cnt"),
            F.sum("late_cnt").alias("late_cnt"),
            F.coalesce(F.max("emitted"), F.lit(False)).alias("emitted"),
            F.coalesce(F.sum("new_late"), F.lit(0)).alias("new_late"),
            F.coalesce(F.max("changed"), F.lit(False)).alias("changed"),
        )

    def _passed(self, clock: int | None, lateness: int) -> Column:
        """Whether the watermark has passed a window's end by ``lateness``; never for ends beyond 64 bits."""
        end = F.try_add("window_start", F.lit(self.size + lateness + self.delay))
        return F.coalesce(F.lit(clock).cast("bigint") >= end, F.lit(False))

    def _ends(self, windows: DataFrame) -> DataFrame:
        return windows.withColumn("window_end", F.try_add("window_start", F.lit(self.size)))

    def _rows(self, windows: DataFrame, count: Column, firing: str) -> DataFrame:
        rows = self._ends(windows.withColumn("cnt", count)).withColumn("firing", F.lit(firing))
        return rows.select("window_start", "window_end", *self.keys, "cnt", "firing")

    def _pending(self, opened: DataFrame) -> DataFrame:
        waiting = opened.where(~F.col("emitted") & (F.col("on_cnt") > self.threshold))
        return self._rows(waiting, F.col("on_cnt"), ON_TIME)

    def _save(self, emitted: list[DataFrame], batch_id: int) -> None:
        rows = emitted[0] if len(emitted) == 1 else emitted[0].unionByName(emitted[1])
        write_batch(rows, self.layout.results, batch_id)
        if self.report:
            written = self.spark.read.schema(rows.schema).parquet(f"{self.layout.results}/batch_id={batch_id}")
            report_lines(written).write.mode("overwrite").text(self._path(f"report/batch_id={batch_id}"))

    # driving the stream --------------------------------------------------
    def run(self) -> None:
        """Process every file that has arrived, then stop; resumes from the checkpoint."""
        schema = LINE_SCHEMA if self.lines else INTERACTION_SCHEMA
        self.spark.createDataFrame([], "pause BOOLEAN").write.mode("ignore").parquet(self.layout.control)
        events = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", self.max_files).parquet(self.source)
        pauses = self.spark.readStream.schema("pause BOOLEAN").parquet(self.layout.control)
        arrivals = events.unionByName(pauses, allowMissingColumns=True)
        if not self.lines:
            arrivals = arrivals.select("seq", "ts_s", *self.keys, "pause")
        stream = arrivals.writeStream.foreachBatch(self.process)
        stream = stream.option("checkpointLocation", self.layout.checkpoint("counts")).trigger(availableNow=True)
        stream.start().awaitTermination()

    def pause(self) -> None:
        """The log is quiet or has ended: process what has arrived, then emit and close all open windows."""
        self.run()
        self.spark.createDataFrame([(True,)], "pause BOOLEAN").write.mode("append").parquet(self.layout.control)
        self.run()

    # results -------------------------------------------------------------
    def emissions(self) -> DataFrame:
        """window_start, window_end, the keys, cnt, firing (on_time or late), closed_by_pause."""
        return self.spark.read.parquet(self.layout.results).drop("batch_id")

    def live_counts(self) -> DataFrame:
        """The latest count of every window: window_start, window_end, the keys, cnt."""
        return self.spark.read.parquet(self._path("live")).drop("span_hour")

    def judged_events(self) -> DataFrame:
        """Every event with its status (on_time, late, dropped) and window, and every invalid line."""
        found = self.spark.read.parquet(self._path("events")).drop("batch_id")
        if not self.lines:
            return found
        bad = self.spark.read.parquet(self.layout.quarantine).select(F.col("line_id").alias("seq"), F.lit(INVALID).alias("status"))
        return found.unionByName(bad, allowMissingColumns=True)
