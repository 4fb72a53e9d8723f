"""Streaming jobs that write whole micro-batches with ``foreachBatch``.

Each micro-batch is written to its own ``batch_id=<n>`` partition with
overwrite, so a batch that is replayed after a failure replaces its own
output instead of adding to it; with the stream checkpoint this makes the
tables exactly-once across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ready
from ..sources import log_lines
from ..sources.growing_log import PART_BYTES, read_growing_log
from ..sources.text_log import LINE_SEPARATOR, with_positions
from .layout import LINE_SCHEMA, StreamLayout
from .state import CarriedTable


def write_batch(df: DataFrame, table: str, batch_id: int | str) -> None:
    """Write one micro-batch to its own partition of ``table``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def stream_text_log(
    spark: SparkSession, folder: str, out_root: str, max_files_per_trigger: int = 1
) -> str:
    """Ingest log files under ``folder`` as they arrive: file_name, line_no, value.

    A file is never split across micro-batches, so lines are numbered within
    each batch.  Returns the table path.
    """
    layout = StreamLayout(out_root)
    table = layout.results
    raw = (
        spark.readStream.option("lineSep", LINE_SEPARATOR)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(with_positions(batch, folder), table, batch_id)

    q = (
        raw.writeStream.foreachBatch(each)
        .option("checkpointLocation", layout.checkpoint("text"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table


def ingest_log_stream(
    spark: SparkSession, source: str, out_root: str, glob: str | None = None, max_files_per_trigger: int = 1
) -> StreamLayout:
    """Parse raw log lines as they arrive into a typed table and a quarantine table.

    ``source`` is a folder of Parquet files with columns line_id, file_name,
    value; ``glob`` optionally restricts the file names read.
    """
    layout = StreamLayout(out_root)
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = log_lines.parse_lines(batch).persist()
        write_batch(log_lines.typed_lines(parsed), layout.results, batch_id)
        write_batch(log_lines.quarantined_lines(parsed), layout.quarantine, batch_id)
        parsed.unpersist()

    q = (
        raw.writeStream.foreachBatch(each)
        .option("checkpointLocation", layout.checkpoint("ingest"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return layout


# Parts of files in one micro-batch whose offsets are sent to every task.
BROADCAST_PARTS = 1_000_000


def follow_log_stream(spark: SparkSession, folder: str, out_root: str, part_bytes: int = PART_BYTES) -> StreamLayout:
    """Turn what collectors have added to the log files under ``folder`` into typed events.

    Files may keep growing between and during calls; a last line without its
    newline waits for a later call.  Typed events (file_name, line_no, user_a,
    user_b, ts_s, type) go to the results table, invalid lines with their text
    and reason to the quarantine table.  ``line_no`` counts all lines of a
    file from 1; how many each file has had is carried between micro-batches.
    """
    layout = StreamLayout(out_root)
    carried = CarriedTable(spark, os.path.join(out_root, "line-counts"), "file_name STRING, n_lines BIGINT")
    raw = read_growing_log(ready(spark), folder, part_bytes)

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        seen = carried.before(batch_id)
        parts = lines.groupBy("file_name", "part").agg(F.count(F.lit(1)).alias("n")).persist()
        earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        offset = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.coalesce("n_lines", F.lit(0))
        offsets = parts.join(seen, "file_name", "left").select("file_name", "part", offset.alias("before"))
        if parts.count() <= BROADCAST_PARTS:
            offsets = F.broadcast(offsets)
        numbered = lines.join(offsets, ["file_name", "part"]).withColumn("line_no", F.col("before") + F.col("line") + 1)
        parsed = log_lines.parse_lines(numbered)
        typed = parsed.where("reason is null").select("file_name", "line_no", "user_a", "user_b", "ts_s", "type")
        write_batch(typed, layout.results, batch_id)
        invalid = parsed.where("reason is not null").select("file_name", "line_no", "value", "reason")
        write_batch(invalid, layout.quarantine, batch_id)
        added = parts.select("file_name", F.col("n").alias("n_lines"))
        carried.keep(seen.unionByName(added).groupBy("file_name").agg(F.sum("n_lines").alias("n_lines")), batch_id)
        parts.unpersist()
        lines.unpersist()

    q = (
        raw.writeStream.foreachBatch(each)
        .option("checkpointLocation", layout.checkpoint("follow"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return layout
