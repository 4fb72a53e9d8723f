"""Helpers the document operators share."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.stores import open_store

# Blanks are the space and the characters from tab to carriage return; a word
# is a run of anything else.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def literal_table(spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]) -> DataFrame:
    """A small table written out in the program, as literals of the query plan."""
    fields = [F.struct(*[F.lit(v).alias(c) for c, v in zip(columns, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*fields)))


class _Notes(threading.local):
    """Lists that take note of the intermediate folders this thread makes while they are here."""

    def __init__(self):
        self.lists: list[list[str]] = []


_notes = _Notes()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the session's shared work folder for intermediate data."""
    path = work_path(spark, name)
    for made in _notes.lists:
        made.append(path)
    return path


@contextmanager
def noting_scratch(made: list[str]) -> Iterator[None]:
    """Add every intermediate folder that operators make inside to ``made``."""
    _notes.lists.append(made)
    try:
        yield
    finally:
        _notes.lists.pop()


def remove_scratch(made: list[str]) -> None:
    """Delete noted folders; only once all results that read them are saved."""
    while made:
        store, path = open_store(made.pop())
        if store.get_file_info(path).type == fs.FileType.Directory:
            store.delete_dir(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` saved in the session's shared work folder and read back.

    Cuts the lineage, fixes values that depend on how rows were dealt out, and
    survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Every row of ``df`` as struct ``row`` with a unique ``row_id``, saved.

    Operators then tell rows apart even when ids repeat or are null, and
    columns of any name pass through untouched.
    """
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    return written(rows.withColumn("row_id", F.monotonically_increasing_id()), name)


def with_rank(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``rank``, the 0-based place of each row among rows equal in ``group``.

    ``order`` breaks ties within the group and should make rows distinct.  Rows
    are dealt out by range over (group, order), so a group of any size spans
    many tasks; the places before each task come from one small row per task
    and group.
    """
    keys = [group, *order]
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = written(dealt.withColumn("_row", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("_task", F.shiftright("_row", 33))
    runs = rows.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_run")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy("_group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    joined = rows.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_run")))
    return joined.withColumn("rank", F.col("_row") - F.col("_first") + F.col("_before")).select(*df.columns, "rank")
