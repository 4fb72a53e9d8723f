"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's embedding is the sum of hashed ones for the word and its beginnings,
so rare forms of a stem are recognised.  Filters one, two and three words wide
slide over the whole text, and the strongest response of each filter feeds a
logistic layer.  Every language has its own threshold, set on labelled
documents that the training did not see.  All labelled documents serve one of
the two.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .training import BATCH, Adagrad, fit_in_parts, labelled_documents, sigmoid

BUCKETS = 1 << 16
# Beginnings of a word, in letters, that have embeddings of their own.
BEGINNINGS = (3, 4, 5, 6, 7)
DIMENSIONS, FILTERS, WIDTHS = 12, 12, (1, 2, 3)
# Epochs of the first part alone, then of all parts side by side.
EPOCHS = (8, 3)
# One in this many labelled documents is kept from training to set the thresholds.
THRESHOLD_FOLDS = 5
# A language needs this many labelled documents of each kind for its own threshold.
LEAST_PER_KIND = 10
WORDS_AT_ONCE = 50_000
# Bytes of text whose words are hashed together.
BYTES_AT_ONCE = 1 << 18
REACH = max(WIDTHS) - 1
BLANK = ord(" ")
# Blanks for the ASCII characters that are not part of a word.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() or chr(b) == "_" else BLANK for b in range(256))
# The most bytes that the longest beginning and the letter after it take.
FIRST_BYTES = 4 * (max(BEGINNINGS) + 1)


def plain_words(text: str | None) -> bytes:
    """A text's lower-cased words (``\\w+``) in UTF-8, with blanks between them."""
    text = (text or "").lower()
    if not text.isascii():
        for char in set(text):
            if char > "\x7f" and not char.isalnum():
                text = text.replace(char, " ")
    return text.encode().translate(WORD_BYTES)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(0xEDB88320)
    return table


CRC_TABLE = _crc_table()
# Column of ``word_parts`` for the beginning with so many letters; 0 for none.
BEGINNING_COLUMNS = np.array([BEGINNINGS.index(n) + 1 if n in BEGINNINGS else 0 for n in range(FIRST_BYTES + 1)])


def _next_crc(crc: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return CRC_TABLE[(crc ^ byte) & 255] ^ (crc >> 8)


def word_parts(words: bytes) -> np.ndarray:
    """A row for each of the words between blanks: buckets of the word and of its beginnings.

    A bucket is a CRC-32 modulo ``BUCKETS``; a hyphen ends a beginning.  All
    words take their next byte together, so a word costs no Python call.
    """
    text = np.frombuffer(b" %b " % words, np.uint8)
    inside = text != BLANK
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    at, ends = edges[::2], edges[1::2]
    found = np.full((len(at), 1 + len(BEGINNINGS)), BUCKETS, np.int32)
    row, byte = np.arange(len(at)), text[at]
    crc, letters = np.full(len(at), 0xFFFFFFFF, np.uint32), np.zeros(len(at), np.uint8)
    for _ in range(FIRST_BYTES):
        starts_letter = byte & 0xC0 != 0x80
        column = BEGINNING_COLUMNS[letters] * starts_letter
        begun = np.flatnonzero(column)
        found[row[begun], column[begun]] = ~_next_crc(crc[begun], ord("-")) % BUCKETS
        crc, letters, at = _next_crc(crc, byte), letters + starts_letter, at + 1
        byte = text[at]
        over = byte == BLANK
        found[row[over], 0] = ~crc[over] % BUCKETS
        row, at, byte, crc, letters = (x[~over] for x in (row, at, byte, crc, letters))
    for i, start, end in zip(row, edges[::2][row], ends[row]):
        found[i, 0] = zlib.crc32(text[start:end]) % BUCKETS
    return found


class ConvolutionalClassifier:
    """Probability that a word sequence belongs to the positive class."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.embedding = draw.normal(0, 0.3, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        self.embedding[BUCKETS] = 0  # stands for "no word"
        self.filters = {w: draw.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.bias = {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}
        self.output = draw.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def parameters(self) -> dict[str, np.ndarray]:
        filters = {f"filters{w}": self.filters[w] for w in WIDTHS} | {f"bias{w}": self.bias[w] for w in WIDTHS}
        return {"embedding": self.embedding, **filters, "output": self.output, "offset": self.offset}

    def embedded(self, parts: np.ndarray) -> np.ndarray:
        """Embedding of every word whose parts are a row of ``parts``."""
        return sum(self.embedding.take(column, axis=0) for column in parts.T)

    def learn(self, texts: list[str | None], labels: np.ndarray, steps: Adagrad, epochs: int) -> None:
        """Gradient steps over some documents, in a new order each time."""
        draw, labels = np.random.default_rng(5), labels.astype(np.float32)
        # Numbers distinct words as they come; 0 stands for "no word".
        numbers = defaultdict(count(1).__next__, {"": 0})
        rows = []
        for text in texts:
            # Enough blanks for the widest filter to start at each word.
            words = (plain_words(text).decode().split() or [""]) + [""] * REACH
            rows.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        buckets = np.concatenate([np.full((1, 1 + len(BEGINNINGS)), BUCKETS), word_parts(" ".join(numbers).encode())])
        for _ in range(epochs):
            order = draw.permutation(len(rows))
            for at in range(0, len(order), BATCH):
                batch = order[at : at + BATCH]
                self._step([rows[i] for i in batch], buckets, labels[batch], steps)

    def _step(self, texts: list[np.ndarray], parts: np.ndarray, labels: np.ndarray, steps: Adagrad) -> None:
        words = np.concatenate(texts)
        starts = np.cumsum([0, *map(len, texts)])
        used, words = np.unique(words, return_inverse=True)
        parts = parts.take(used, axis=0)
        seen = self.embedded(parts).take(words, axis=0)
        places, pooled = {}, []
        for width in WIDTHS:
            last = len(words) - width + 1
            response = sum(seen[j : last + j] @ self.filters[width][j] for j in range(width)) + self.bias[width]
            best = [a + response[a : b - REACH].argmax(axis=0) for a, b in zip(starts, starts[1:])]
            places[width] = np.array(best)
            pooled.append(np.take_along_axis(response, places[width], axis=0))
        hidden = np.concatenate(pooled, axis=1)
        active = np.maximum(hidden, 0)
        error = (sigmoid(active @ self.output + self.offset) - labels) / len(labels)
        back = error[:, None] * self.output * (hidden > 0)
        pushed, pushes = [], []
        for i, width in enumerate(WIDTHS):
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            change = np.empty_like(self.filters[width])
            for j in range(width):
                at = places[width] + j
                change[j] = np.einsum("nf,nfd->df", own, seen[at])
                pushed.append(words[at].ravel())
                pushes.append((own[:, :, None] * self.filters[width][j].T).reshape(-1, DIMENSIONS))
            steps.step(f"filters{width}", change)
            steps.step(f"bias{width}", own.sum(axis=0))
        self._embed(parts.take(np.concatenate(pushed), axis=0), np.concatenate(pushes), steps)
        steps.step("output", error @ active)
        steps.step("offset", error.sum(keepdims=True))

    def _embed(self, parts: np.ndarray, pushes: np.ndarray, steps: Adagrad) -> None:
        """Move the embeddings of all parts of each pushed word, and no others."""
        real = np.flatnonzero(parts != BUCKETS)
        buckets = parts.ravel()[real]
        # Sorting 16-bit numbers takes a fraction of the time.
        order = np.argsort(buckets.astype(np.uint16), kind="stable")
        buckets = buckets[order]
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        change = np.add.reduceat(pushes.take(real[order] // parts.shape[1], axis=0), starts)
        steps.step_rows("embedding", buckets[starts], change)


class Scorer:
    """Scores texts by a fitted classifier."""

    def __init__(self, model: ConvolutionalClassifier):
        self.model = model
        # What a word adds to every filter that it stands first under, then second, then third.
        self.filters = np.concatenate([model.filters[w][j] for j in range(max(WIDTHS)) for w in WIDTHS if w > j], axis=1)
        self.bias = np.concatenate([model.bias[width] for width in WIDTHS])

    def scores(self, texts: Sequence[str | None]) -> list[float]:
        """Score of every whole text."""
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(plain_words(text))
            size += len(waiting[-1])
            if size >= BYTES_AT_ONCE:
                found += self._together(waiting)
                waiting, size = [], 0
        return found + self._together(waiting)

    def _together(self, texts: list[bytes]) -> list[float]:
        """Scores of texts from :func:`plain_words`, hashed in one go."""
        ends = np.cumsum([len(words.split()) for words in texts], dtype=np.int64)
        parts = word_parts(b" ".join(texts))
        return [self._score(own) for own in np.split(parts, ends[:-1])] if texts else []

    def _score(self, parts: np.ndarray) -> float:
        """Score of a text's words, taken in pieces that overlap by a filter's width."""
        pooled = np.full(len(self.bias), -np.inf if len(parts) else 0, np.float32)
        for at in range(0, len(parts), WORDS_AT_ONCE):
            piece = parts[at : at + WORDS_AT_ONCE + REACH]
            seen = self.model.embedded(piece) @ self.filters
            column = len(self.bias)
            response = seen[:WORDS_AT_ONCE, :column]
            for j in range(1, max(WIDTHS)):
                wider = FILTERS * sum(width > j for width in WIDTHS)
                after = seen[j : WORDS_AT_ONCE + j, column : column + wider]
                response[: len(after), -wider:] += after
                column += wider
            np.maximum(pooled, response.max(axis=0), out=pooled)
        return float(sigmoid(np.maximum(pooled + self.bias, 0) @ self.model.output + self.model.offset)[0])


def language_thresholds(scored: DataFrame) -> dict[str | None, float]:
    """Threshold with the best F1 of each language with enough examples; ``None`` holds the one for all others.

    ``scored`` has lang, label and score.  Scores count in 10,000 levels, and a
    threshold lies halfway between the scores of the levels it separates.
    """
    everything = F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("lang"))
    groups = F.array(everything, F.struct(F.lit(False).alias("all"), F.col("lang")))
    rows = scored.select(F.inline(groups), "label", "score").where("all or lang is not null")
    levels = rows.groupBy("all", "lang", F.round("score", 4).alias("level")).agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"), F.min("score").alias("low"), F.max("score").alias("high")
    )
    group = Window.partitionBy("all", "lang")
    down = group.orderBy(F.desc("level"))
    found, taken, toxic = F.sum("toxic").over(down), F.sum("n").over(down), F.sum("toxic").over(group)
    cuts = levels.select(
        "all",
        "lang",
        F.least(toxic, F.sum("n").over(group) - toxic).alias("fewest"),
        (2 * found / (taken + toxic)).alias("quality"),
        ((F.col("low") + F.coalesce(F.lead("high").over(down), F.lit(0))) / 2).alias("cut"),
    )
    best = cuts.where(F.col("fewest") >= LEAST_PER_KIND).groupBy("all", "lang").agg(F.max(F.struct("quality", "cut")).alias("best"))
    return {None: 0.5} | {row["lang"]: row["best"]["cut"] for row in best.collect()}


class ToxicityModel:
    """A fitted classifier with its thresholds; ``score`` is a column expression."""

    def __init__(self, classifier: ConvolutionalClassifier, thresholds: dict[str | None, float]):
        self.classifier, self.thresholds = classifier, thresholds

    def score(self, spark, text: str) -> Column:
        """Score from 0 to 1 of a text column; a null text counts as empty."""
        shared = spark.sparkContext.broadcast(self.classifier)

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            scorer = Scorer(shared.value)
            for texts in batches:
                yield pd.Series(scorer.scores(texts), dtype="float64")

        return scores.asNondeterministic()(text)  # so that Spark evaluates it once

    def threshold(self, language: str) -> Column:
        """The threshold for a language column."""
        known = [F.lit(x) for pair in self.thresholds.items() if pair[0] is not None for x in pair]
        if not known:
            return F.lit(self.thresholds[None])
        return F.coalesce(F.try_element_at(F.create_map(*known), F.coalesce(language, F.lit(""))), F.lit(self.thresholds[None]))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Fit on ``labels.toxic`` of all documents that ``usable`` (a test of doc_id) admits.

    One in ``THRESHOLD_FOLDS`` is kept from training to set the thresholds.
    Without labels of both kinds the model scores every text below 0.5.
    """
    usable = F.lit(True) if usable is None else usable
    known = labelled_documents(docs.select("doc_id", "text", "lang"), labels, "toxic", usable)
    kept = F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(THRESHOLD_FOLDS)) == 0
    classifier = ConvolutionalClassifier()
    if known.select("label").distinct().count() < 2:
        classifier.output[:], classifier.offset[:] = 0, -3
        return ToxicityModel(classifier, {None: 0.5})
    fit_in_parts(classifier, known.where(~kept), ["text"], EPOCHS)
    model = ToxicityModel(classifier, {None: 0.5})
    scored = known.where(kept).select("lang", "label", model.score(docs.sparkSession, "text").alias("score"))
    return ToxicityModel(classifier, language_thresholds(scored))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id") -> DataFrame:
    """Every document's id, score (0 to 1) and toxic (its language's threshold is reached).

    Null and empty texts are scored like a text without words; rows with
    repeated or null ids are each scored.
    """
    scored = docs.select(F.col(id_col), "lang", model.score(docs.sparkSession, "text").alias("score"))
    return scored.select(id_col, "score", (F.col("score") >= model.threshold("lang")).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the fitted model finds toxic for their language."""
    model = train_toxicity(docs, labels)
    scored = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), model.score(docs.sparkSession, "text").alias("score")
    )
    return scored.where(F.col("score") < model.threshold("row.lang")).select("row.*")
