"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
kept and ``folder`` holds the tables as ``<name>.parquet``.  Save a stage's
result before calling the next one in the same thread: it deletes the
intermediate data of the stage before.  Stages set how many rows the session
sends to Python at once.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.exact_duplicates import drop_duplicates
from eventide.llm.mixing import mixed_documents
from eventide.llm.near_duplicates import drop_near_duplicates
from eventide.llm.packing import pack_documents
from eventide.llm.shared import noting_scratch, remove_scratch
from eventide.llm.token_files import token_counts
from eventide.llm.toxicity import drop_toxic
from eventide.session import ready, work_path
from eventide.sources.tables import read_table, table_path

# Whole texts that a task sends to Python at once.  Spark's default of 10,000
# takes every task hundreds of megabytes outside the heap.
TEXTS_AT_ONCE = 1_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Intermediate folders of the calls in this thread, by stage.
_made = threading.local()


def stage(function: Stage) -> Stage:
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        order = [step for _, step in STAGES]
        before = order[: order.index(run_stage)]
        if before:
            remove_scratch(vars(_made).get(before[-1].__name__, []))
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
        with noting_scratch(vars(_made).setdefault(function.__name__, [])):
            return function(ready(spark), docs, folder)

    return run_stage


@stage
def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below their language's toxicity threshold."""
    return drop_toxic(docs, read_table(spark, table_path(folder, "labels")))


@stage
def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


@stage
def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


@stage
def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixed_documents(docs)


@stage
def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return pack_documents(token_counts(docs), length_col="n_tokens")


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each saved before the next reads it.

    Only the result's table is left in the end.
    """
    docs, saved = read_table(ready(spark), table_path(folder, "documents")), None
    for name, function in STAGES:
        made, path = [], work_path(spark, name.replace(" ", "-"))
        with noting_scratch(made):
            kept = function(spark, docs, folder)
            kept.write.parquet(path)
        remove_scratch(made + ([saved] if saved else []))
        docs, saved = spark.read.schema(kept.schema).parquet(path), path
    return docs
