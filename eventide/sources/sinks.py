"""Result sinks: tables, hour-partitioned result tables and text reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import report_line
from ..session import ensure_checkpoint_dir, path_exists, remove_path, stored, work_path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table; a failed job commits nothing.

    By default the path must not exist yet, so no earlier data is replaced;
    ``mode="append"`` adds to an existing table.
    """
    df.write.mode(mode).parquet(path)


def _hour(second: str) -> Column:
    return F.col(second) - F.pmod(F.col(second), F.lit(3600))


def read_span(spark: SparkSession, path: str) -> DataFrame:
    """Results written by :func:`overwrite_span`."""
    return spark.read.parquet(path).where(F.col("window_start").isNotNull()).drop("span_hour")


def overwrite_span(df: DataFrame, path: str, start: int, end: int) -> None:
    """Replace the windows of a results table that lie wholly in ``[start, end)``.

    ``df`` has window_start and window_end and may hold further windows, which
    are left out.  The table is partitioned by hour of window start; windows
    of the span's edge hours that reach outside it are written back.  Hours
    that hold results keep a row without a window, so they are emptied if they
    have none any more.
    """
    spark = df.sparkSession
    first_hour = start - start % 3600
    inside = (F.col("window_start") >= start) & (F.col("window_end") <= end)
    fresh = df.where(inside).withColumn("span_hour", _hour("window_start"))
    if path_exists(spark, path):
        ensure_checkpoint_dir(spark)
        old = spark.read.parquet(path).where((F.col("span_hour") >= first_hour) & (F.col("span_hour") < end))
        kept = old.where(F.col("window_start").isNotNull() & ~inside)
        kept = kept.unionByName(old.select("span_hour").distinct(), allowMissingColumns=True)
        # Saved first, because the write below replaces the files it comes from.
        fresh = fresh.unionByName(kept.checkpoint(eager=True))
    else:  # one row, so that even an empty table has columns
        fresh = fresh.unionByName(spark.range(first_hour, first_hour + 1).toDF("span_hour"), allowMissingColumns=True)
    _write_hours(fresh, path)


def _write_hours(df: DataFrame, path: str) -> None:
    """Write the hours ``df`` has rows for and leave the table's other hours alone."""
    (
        df.repartition("span_hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("span_hour")
        .parquet(path)
    )


def create_results(df: DataFrame, path: str) -> None:
    """Start a results table, partitioned by hour of window start, at a new ``path``."""
    df.withColumn("span_hour", _hour("window_start")).write.mode("errorifexists").partitionBy("span_hour").parquet(path)


def update_hours(changes: DataFrame, path: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``changes`` into a results table, rewriting only the hours they touch.

    ``merge`` takes those hours' rows and the changes, and returns the rows
    that replace them.
    """
    changes = stored(changes, "changes")
    hours = changes.select(_hour("window_start").alias("span_hour")).distinct()
    touched = changes.sparkSession.read.parquet(path).join(hours, "span_hour", "left_semi").drop("span_hour")
    # Saved first, because the write below replaces the files it comes from.
    merged = stored(merge(touched.where(F.col("window_start").isNotNull()), changes), "merged")
    _write_hours(merged.withColumn("span_hour", _hour("window_start")), path)


def merge_results(changes: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Put changed windows into a table with one row per window start and ``keys``.

    The table is started if ``path`` is new.  Only the hours of changed
    windows are rewritten, and merging the same changes again changes nothing.
    """
    spark = changes.sparkSession
    fresh = changes.withColumn("span_hour", _hour("window_start"))
    if not path_exists(spark, path):
        _write_hours(fresh, path)
        return
    hours = fresh.select(F.col("span_hour").alias("_hour")).distinct()
    old = spark.read.schema(fresh.schema).parquet(path)
    old = old.join(hours, F.col("span_hour").eqNullSafe(F.col("_hour")), "left_semi")
    key = ["window_start", *keys]
    new = fresh.select(*[F.col(k).alias(f"_{k}") for k in key])
    kept = old.join(new, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], "left_anti")
    # Saved first, because the last write replaces the files it comes from.
    merged = work_path(spark, "merged")
    kept.unionByName(fresh).write.parquet(merged)
    _write_hours(spark.read.schema(fresh.schema).parquet(merged), path)
    remove_path(spark, merged)


def report_lines(results: DataFrame) -> DataFrame:
    """Results rendered as report lines, one ``value`` per row."""
    return results.select(report_line("window_start", "window_end", "cnt", "type").alias("value"))


def write_report(results: DataFrame, folder: str) -> None:
    """Write the report lines of ``results`` as text files in a new ``folder``."""
    report_lines(results).write.mode("errorifexists").text(folder)
