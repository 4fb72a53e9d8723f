"""Helpers the trained text classifiers share."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from copy import deepcopy
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import written

WORDS = re.compile(r"\w+")
# Labelled documents that learn one after the other; parts learn side by side.
PART_ROWS = 8_000
# Documents in one gradient step.
BATCH = 32
# Labels sent to every task; more of them are joined by shuffle.
BROADCAST_LABELS = 1_000_000
# Parameters that travel in one row.
ROW = 12


def bucket(word: str, buckets: int) -> int:
    """Bucket of a word by a hash that is the same on every machine."""
    return zlib.crc32(word.encode()) % buckets


class WordBuckets(dict):
    """Remembers the buckets of words."""

    def __init__(self, buckets: int, remembered: int = 500_000):
        super().__init__()
        self.buckets, self.remembered = buckets, remembered

    def __missing__(self, word: str) -> int:
        if len(self) >= self.remembered:
            self.clear()
        self[word] = found = bucket(word, self.buckets)
        return found

    def of(self, text: str) -> np.ndarray:
        """Buckets of a text's words, lower-cased, in order."""
        return np.fromiter(map(self.__getitem__, WORDS.findall(text.lower())), np.int32)


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, usable: Column) -> DataFrame:
    """Every document with a label that ``usable`` admits, saved: the columns of ``docs``, ``label`` and ``part``.

    Parts hold about ``PART_ROWS`` documents each, dealt out by a hash of the
    id, and stay together when the table is read.
    """
    chosen = labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = chosen.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    n_labels = chosen.count()
    if n_labels <= BROADCAST_LABELS:
        chosen = F.broadcast(chosen)
    parts = -(-n_labels // PART_ROWS) or 1
    found = docs.join(chosen, "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    # A second hash mixes the documents within a part.
    ordered = found.repartition(parts, "part").sortWithinPartitions("part", F.hash("doc_id"), "doc_id")
    return written(ordered, "labelled-documents")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adagrad:
    """Gradient steps that shrink with what each parameter has already moved."""

    def __init__(self, rate: float, values: dict[str, np.ndarray]):
        self.rate, self.values = rate, values
        self.seen = {name: np.full_like(v, 1e-8) for name, v in values.items()}

    def step(self, name: str, gradient: np.ndarray) -> None:
        seen = self.seen[name]
        seen += gradient * gradient
        self.values[name] -= self.rate * gradient / np.sqrt(seen)

    def step_rows(self, name: str, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Move only some (distinct) rows of a parameter."""
        values, seen = self.values[name], self.seen[name]
        seen[rows] += gradient * gradient
        values[rows] -= self.rate * gradient / np.sqrt(seen[rows])

    def table(self) -> np.ndarray:
        """All parameters and what they have moved, side by side in rows of ``ROW`` each."""
        sides = []
        for arrays in (self.values, self.seen):
            flat = np.concatenate([a.ravel() for a in arrays.values()])
            sides.append(np.pad(flat, (0, -len(flat) % ROW)).reshape(-1, ROW))
        return np.concatenate(sides, axis=1)

    def load(self, table: np.ndarray) -> None:
        """Set everything from a changed ``table``."""
        for arrays, side in ((self.values, table[:, :ROW]), (self.seen, table[:, ROW:])):
            flat, at = side.ravel(), 0
            for array in arrays.values():
                array[...] = flat[at : at + array.size].reshape(array.shape)
                at += array.size


class Trainable(Protocol):
    """A model whose parameters are numpy arrays that ``learn`` moves."""

    def parameters(self) -> dict[str, np.ndarray]:
        """The arrays by name."""

    def learn(self, *given) -> None:
        """Learn from columns of inputs, labels, the steps to take and the number of epochs."""


def fit_in_parts(model: Trainable, examples: DataFrame, inputs: Sequence[str], epochs: Sequence[int]) -> None:
    """Train ``model`` on every row of ``examples`` (see :func:`labelled_documents`).

    The first part learns alone, so that all parts start from a model that tells
    the labels apart.  In each further round all parts learn side by side from
    the same parameters, and every parameter moves by the mean of its moves in
    the parts that changed it.  ``epochs`` says how often a part goes through
    its documents in each round.  Only parameters travel, so the driver and each
    task hold the same amount for any number of documents.
    """
    steps = Adagrad(0.05, model.parameters())
    examples = examples.select("part", *inputs, "label")
    columns = [f"c{i}" for i in range(2 * ROW)]
    schema = ", ".join(["place INT", *[f"{c} FLOAT" for c in columns]])
    for turn, times in enumerate(epochs):
        shared = examples.sparkSession.sparkContext.broadcast((model, steps))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
            for _, part in groupby(rows, key=itemgetter(0)):
                own, moved = deepcopy(shared.value)
                before = moved.table()
                _, *given, labels = zip(*part)
                own.learn(*given, np.array(labels), moved, times)
                change = moved.table() - before
                places = np.flatnonzero(change.any(axis=1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(places), *map(pa.array, change[places].T)], ["place", *columns])

        chosen = examples if turn else examples.where("part = 0")
        moves = chosen.mapInArrow(learn, schema).groupBy("place")
        mean = moves.agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
        table = steps.table()
        table[mean["place"].to_numpy()] += np.stack([mean[c].to_numpy() for c in columns], axis=1)
        steps.load(table)
        shared.unpersist()
