"""Quality scores from a factorisation machine over words, structure and metadata.

Every feature has a weight and a short vector, and the product of two
features' vectors weighs their interaction.  All pairs together cost linear
time: half of (sum of vectors) squared minus the sum of squared vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .training import BATCH, Adagrad, WordBuckets, fit_in_parts, labelled_documents, sigmoid

BUCKETS = 1 << 15
FACTORS = 8
LEVELS = 24
# Shares of the text that each kind of character takes, then the other statistics.
KINDS = ("upper", "lower", "digit", "blank", "line end", "symbol", "other")
STATISTICS = (*KINDS, "words", "word length", "distinct words", "recorded length")
# Epochs of the first part alone, then of all parts side by side.
EPOCHS = (6, 2)
WORDS_AT_ONCE = 200_000


def _character_kinds() -> np.ndarray:
    kinds = np.full(256, KINDS.index("symbol"), np.uint8)
    for byte in range(256):
        char = chr(byte)
        if byte >= 128:
            kinds[byte] = KINDS.index("other")
        elif char in "\n\r":
            kinds[byte] = KINDS.index("line end")
        elif char.isspace():
            kinds[byte] = KINDS.index("blank")
        elif char.isdigit():
            kinds[byte] = KINDS.index("digit")
        elif char.isalpha():
            kinds[byte] = KINDS.index("upper" if char.isupper() else "lower")
    return kinds


CHARACTER_KINDS = _character_kinds()


def structure(text: str, words: np.ndarray, recorded: float | None) -> np.ndarray:
    """One feature per statistic: its level among ``LEVELS``, numbered after the word buckets.

    Shares are spaced by square root, so small ones are told apart; counts by
    logarithm.  ``recorded`` is the table's own length of the text, if any.
    """
    raw = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(CHARACTER_KINDS[raw], minlength=len(KINDS)) / max(1, len(raw))
    distinct = len(np.unique(words)) / max(1, len(words)) ** 0.8
    known = recorded is not None and recorded == recorded
    counts = [len(words), len(raw) / max(1, len(words)), 0, max(0.0, recorded) if known else 0]
    levels = np.concatenate([np.sqrt(shares) * (LEVELS - 1), np.log2(1 + np.array(counts)) * (1, 4, 0, 1)])
    levels[STATISTICS.index("distinct words")] = distinct * 8
    levels = np.clip(levels, 0, LEVELS - 2).astype(np.int64)
    if not known:
        levels[-1] = LEVELS - 1
    return BUCKETS + np.arange(len(STATISTICS)) * LEVELS + levels


class FactorisationMachine:
    """Logistic factorisation machine over weighted features."""

    def __init__(self, features: int, seed: int = 5):
        self.weights = np.zeros(features, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (features, FACTORS)).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def parameters(self) -> dict[str, np.ndarray]:
        return {"factors": self.factors, "weights": self.weights, "offset": self.offset}

    def learn(self, texts: list[str | None], recorded: list[float | None], labels: np.ndarray, steps: Adagrad, epochs: int) -> None:
        """Gradient steps over some documents, in a new order each time."""
        draw, buckets, rows = np.random.default_rng(5), WordBuckets(BUCKETS), []
        for text, length in zip(texts, recorded):
            words, weight, others = features(text, length, buckets)
            values = np.concatenate([np.full(len(words), weight), np.ones(len(others))]).astype(np.float32)
            rows.append((np.concatenate([words, others]), values))
        for _ in range(epochs):
            order = draw.permutation(len(rows))
            for at in range(0, len(order), BATCH):
                batch = order[at : at + BATCH]
                self._step([rows[i] for i in batch], labels[batch], steps)

    def _step(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: Adagrad) -> None:
        features, values = (np.concatenate(side) for side in zip(*rows))
        lengths = np.array([len(f) for f, _ in rows])
        starts = np.cumsum(lengths) - lengths
        spread = self.factors[features] * values[:, None]
        sums = np.add.reduceat(spread, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(spread**2, starts)).sum(axis=1)
        linear = np.add.reduceat(self.weights[features] * values, starts)
        error = (sigmoid(linear + pairs + self.offset) - labels) / len(labels)
        each = np.repeat(error, lengths) * values
        size = len(self.weights)
        steps.step("weights", np.bincount(features, each, size).astype(np.float32))
        change = each[:, None] * (np.repeat(sums, lengths, axis=0) - spread)
        change = np.stack([np.bincount(features, c, size) for c in change.T], axis=1).astype(np.float32)
        steps.step("factors", change)
        steps.step("offset", error.sum(keepdims=True))

    def score(self, words: np.ndarray, weight: float, others: np.ndarray) -> float:
        """Score of a text whose words all have one weight and whose other features weigh 1."""
        linear = self.weights[others].sum()
        sums, squares = self.factors[others].sum(axis=0), (self.factors[others] ** 2).sum(axis=0)
        for at in range(0, len(words), WORDS_AT_ONCE):
            piece = words[at : at + WORDS_AT_ONCE]
            spread = self.factors[piece]
            linear += weight * self.weights[piece].sum()
            sums += weight * spread.sum(axis=0)
            squares += weight**2 * np.einsum("nf,nf->f", spread, spread)
        return float(sigmoid(linear + 0.5 * (sums**2 - squares).sum() + self.offset)[0])


def features(text: str | None, recorded: float | None, buckets: WordBuckets) -> tuple[np.ndarray, float, np.ndarray]:
    """Word features, the weight of each, and the structure and metadata features of a text.

    Weights make the words' squares add up to one, whatever the length.
    """
    text = text or ""
    words = buckets.of(text)
    return words, 1 / max(1, len(words)) ** 0.5, structure(text, words, recorded)


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> FactorisationMachine:
    """Fit on ``labels.quality`` of all documents that ``usable`` (a test of doc_id) admits."""
    usable = F.lit(True) if usable is None else usable
    known = labelled_documents(docs.select("doc_id", "text", F.col("n_chars").cast("double")), labels, "quality", usable)
    machine = FactorisationMachine(BUCKETS + len(STATISTICS) * LEVELS)
    fit_in_parts(machine, known, ["text", "n_chars"], EPOCHS)
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine, id_col: str = "doc_id") -> DataFrame:
    """Every document's id and score (0 to 1, higher is better).

    Null and empty texts are scored from their structure alone, a null
    n_chars as unknown; rows with repeated or null ids are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def scores(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        buckets, machine = WordBuckets(BUCKETS), shared.value
        for texts, recorded in batches:
            yield pd.Series([machine.score(*features(t, n, buckets)) for t, n in zip(texts, recorded)], dtype="float64")

    score = scores.asNondeterministic()("text", F.col("n_chars").cast("double"))  # so that Spark evaluates it once
    return docs.select(id_col, score.alias("score"))
