"""Exact top-k inner-product search with ball trees.

Vectors are dealt into shards and each shard's ball tree is saved in shared
storage.  A task holds one block of queries, goes through the shards one after
another and keeps each query's k-th best score so far, which prunes the trees
still to come.  A ball's bound on the inner product is the query's product
with the centre plus the query's length times the radius.
"""

from __future__ import annotations

import heapq
import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.stores import open_store
from .shared import scratch_path, written

LEAF = 512
SHARD_ROWS = 50_000
QUERIES_PER_TASK = 512
# Whole numbers up to this are exact as 64-bit floats.
EXACT = 2.0**53
# The score of a place that no vector has taken yet, and the highest there is.
NONE, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class BallTree:
    """Vectors in leaf order with the centre, radius and span of every ball."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        centres, radii, spans, children = [], [], [], []
        waiting = [(0, len(ids), -1, 0)]
        while waiting:
            start, stop, parent, side = waiting.pop()
            ball = vectors[order[start:stop]]
            centre = ball.mean(axis=0)
            away = np.linalg.norm(ball - centre, axis=1)
            node = len(centres)
            centres.append(centre)
            radii.append(away.max())
            spans.append((start, stop))
            children.append([-1, -1])
            if parent >= 0:
                children[parent][side] = node
            if stop - start > LEAF:
                # Halve along the line between two far points; equal vectors are halved too.
                far = ball[away.argmax()]
                other = ball[np.linalg.norm(ball - far, axis=1).argmax()]
                half = (stop - start) // 2
                order[start:stop] = order[start:stop][np.argpartition(ball @ (far - other), half)]
                waiting += [(start, start + half, node, 0), (start + half, stop, node, 1)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.spans, self.children = np.array(spans), np.array(children)

    def save(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()

    @classmethod
    def load(cls, saved: bytes) -> BallTree:
        tree = cls.__new__(cls)
        with np.load(io.BytesIO(saved)) as parts:
            vars(tree).update({name: parts[name] for name in parts.files})
        return tree


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact products of whole components; those beyond 64 bits become the nearest number within."""
    largest = np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
    if largest < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    if largest < HIGHEST / 2:
        return queries.astype(np.int64) @ vectors.astype(np.int64).T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries) @ whole(vectors).T, NONE + 1, HIGHEST).astype(np.int64)


class Best:
    """The k best (score, smallest id) of each query in a block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), NONE)
        # The score to beat; any will do until k are found.
        self.least = np.full(len(queries), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def search(self, tree: BallTree) -> None:
        """Take in a shard, following the balls in order of their upper bound."""

        def reach(node: int, active: np.ndarray) -> None:
            bound = self.queries[active] @ tree.centres[node] + self.lengths[active] * tree.radii[node]
            # Slack for rounding; equal scores may still win by a smaller id.
            bound += 1e-9 * (1 + np.abs(bound)) + 1e-9 * self.lengths[active] * np.linalg.norm(tree.centres[node])
            open_to = bound >= self.least[active]
            if open_to.any():
                heapq.heappush(waiting, (-bound[open_to].max(), node, active[open_to], bound[open_to]))

        waiting: list[tuple[float, int, np.ndarray, np.ndarray]] = []
        reach(0, np.arange(len(self.queries)))
        while waiting:
            _, node, active, bound = heapq.heappop(waiting)
            active = active[bound >= self.least[active]]
            if not len(active):
                continue
            if tree.children[node][0] >= 0:
                for child in tree.children[node]:
                    reach(int(child), active)
            else:
                start, stop = tree.spans[node]
                self._take(active, tree.ids[start:stop], tree.vectors[start:stop])

    def _take(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = inner_products(self.queries[active], vectors)
        better = (scores >= self.scores[active, -1:]) & (self.query_ids[active][:, None] != ids)
        for row in np.flatnonzero(better.any(axis=1)):
            query, new = active[row], np.flatnonzero(better[row])
            all_scores = np.concatenate([self.scores[query], scores[row, new]])
            all_ids = np.concatenate([self.ids[query], ids[new]])
            first = np.lexsort((all_ids, ~all_scores))[: self.k]
            self.scores[query], self.ids[query] = all_scores[first], all_ids[first]
            if self.scores[query, -1] != NONE:
                self.least[query] = self.scores[query, -1]


def whole_components(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component x as double."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width))
    lengths = column.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(column)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[rows, places] = column.flatten().to_numpy()
    return out


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id") -> DataFrame:
    """Each query's k best rows by inner product: query_id, rank, id, score.

    ``queries`` selects the query rows; candidates are all rows but the
    query's own id.  Components become floor(scale * x), so scores are whole
    and exact; equal scores go to the smaller id.  Rows with a null id, a null
    vector, or a null or non-finite component take no part.  Shorter vectors
    count as filled up with zeros.  Components and scores beyond 64 bits count
    as the nearest number within.  Fewer than k candidates give fewer rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col("embedding").isNotNull() & finite)
    usable = written(
        usable.select(F.col(id_col).alias("id"), whole_components("embedding", scale).alias("v"), queries.alias("asks")), "vectors"
    )
    rows, width = usable.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    width = width or 0
    folder = scratch_path(spark, "ball-trees")

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if own:
            shard = pa.Table.from_batches(own).combine_chunks()
            tree = BallTree(shard["id"].to_numpy(), matrix(shard["v"].combine_chunks(), width))
            store, base = open_store(folder)
            name = f"{uuid.uuid4().hex}.npz"
            store.create_dir(base, recursive=True)
            with store.open_output_stream(f"{base}/{name}", compression=None) as sink:
                sink.write(tree.save())
            yield pa.RecordBatch.from_pydict({"file": [name]})

    shards = max(1, -(-rows // SHARD_ROWS))
    # One short name per shard of 50,000 vectors.
    trees = [r.file for r in usable.select("id", "v").repartition(shards).mapInArrow(plant, "file string").collect()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if not own:
            return
        asked = pa.Table.from_batches(own).combine_chunks()
        store, base = open_store(folder)
        ids, block = asked["id"].to_numpy(), matrix(asked["v"].combine_chunks(), width)
        for at in range(0, len(ids), QUERIES_PER_TASK):
            best = Best(ids[at : at + QUERIES_PER_TASK], block[at : at + QUERIES_PER_TASK], k)
            for name in trees:
                with store.open_input_file(f"{base}/{name}") as source:
                    best.search(BallTree.load(source.read()))
            query, place = np.nonzero(best.scores != NONE)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(best.query_ids[query], pa.int64()),
                    pa.array(place + 1, pa.int32()),
                    pa.array(best.ids[query, place], pa.int64()),
                    pa.array(best.scores[query, place], pa.int64()),
                ],
                ["query_id", "rank", "id", "score"],
            )

    asking = usable.where("asks").select("id", "v")
    blocks = max(1, -(-asking.count() // QUERIES_PER_TASK))
    found = asking.repartition(blocks).mapInArrow(search, "query_id bigint, rank int, id bigint, score bigint")
    return found.withColumnRenamed("id", id_col)
