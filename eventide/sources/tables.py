"""Readers for the stored tables.

Every reader takes the table's path, selects only the columns the caller
names and leaves filters to the caller, so Catalyst can prune columns and
push predicates into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the typed interaction table, in arrival order ``seq``.
INTERACTION_COLUMNS = ("seq", "user_a", "user_b", "ts_s", "type")
PUBLISHED_COLUMNS = ("window_start", "window_end", "type", "cnt", "firing", "written_at")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_interactions(spark: SparkSession, path: str, columns=INTERACTION_COLUMNS) -> DataFrame:
    """Typed interactions: seq, user_a, user_b, ts_s, type."""
    return read_table(spark, path, columns)


def timed_events(df: DataFrame) -> DataFrame:
    """Rows that have an event time.

    Rows with a null ``ts_s`` belong to no window and do not move the
    watermark, so every window job starts by leaving them out.  The filter is
    pushed into the Parquet scan.
    """
    return df.where(F.col("ts_s").isNotNull())


def read_activity_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines: line_id (arrival order), file_name, value."""
    return read_table(spark, path, ("line_id", "file_name", "value"))


def read_published_bursts(spark: SparkSession, path: str) -> DataFrame:
    """The published burst results table."""
    return read_table(spark, path, PUBLISHED_COLUMNS)
