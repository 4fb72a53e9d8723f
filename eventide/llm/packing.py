"""Pack documents into training sequences of several permitted lengths.

Variable-capacity best fit: the longest pieces go first, each into the open
sequence it fills best; where none has room, a new one of the length that
costs least for the room it gives is opened.  At the end every sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import word_count, written

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# Pieces packed together by one task; larger tables get more tasks.
PIECES_PER_TASK = 50_000


def sequence_cost(capacity: int, quadratic_at: int = 16_384) -> float:
    """Training cost of a sequence: linear work plus attention, equal at ``quadratic_at``."""
    return capacity * (1 + capacity / quadratic_at)


def best_fit(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray]:
    """Bin of every length and final capacity of every bin.

    Lengths are at least 1 and at most the largest capacity.  Equal lengths
    keep their order.
    """
    sizes = sorted(capacities)
    cost = {c: sequence_cost(c) for c in sizes}
    rate = min(cost[c] / c for c in sizes)
    order = np.argsort(-lengths, kind="stable")
    ascending = lengths[order[::-1]]
    words_upto = np.concatenate([[0], np.cumsum(ascending)])
    bins = np.empty(len(lengths), np.int64)
    filled: list[int] = []
    room: dict[int, list[int]] = {}
    rooms: list[int] = []
    for done, item in enumerate(order):
        length = int(lengths[item])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            free = rooms[at]
            chosen = room[free].pop()
            if not room[free]:
                del room[free], rooms[at]
        else:
            # Room left over is worth what the pieces still to come can use of it.
            def price(capacity: int) -> float:
                spare = capacity - length
                waiting = min(len(lengths) - done - 1, int(np.searchsorted(ascending, spare, "right")))
                return cost[capacity] - rate * min(spare, int(words_upto[waiting]))

            free = min((c for c in sizes if c >= length), key=lambda c: (price(c) / length, c))
            chosen = len(filled)
            filled.append(0)
        bins[item] = chosen
        filled[chosen] += length
        if free > length:
            if free - length not in room:
                room[free - length] = []
                insort(rooms, free - length)
            room[free - length].append(chosen)
    final = np.array([sizes[bisect_left(sizes, n)] for n in filled], np.int64)
    return bins, final


def pack_documents(
    docs: DataFrame, capacities: Sequence[int] = CAPACITIES, id_col: str = "doc_id", length_col: str | None = None
) -> DataFrame:
    """Place of every piece of every document: id, piece, start, length, bin, position, capacity.

    A document counts its words plus one end mark, or has the length that
    ``length_col`` gives (null or below 1: 1).  Longer ones than the largest
    capacity are cut into full pieces and a rest, so nothing is dropped;
    ``start`` is a piece's first unit in its document and ``position`` its
    first in the sequence.  Empty and null texts are one end mark.  Repeated
    rows and null ids are packed like any others.  Pieces are spread evenly
    over tasks, each packing its own; ``bin`` is unique across tasks.
    """
    longest = max(capacities)
    length = F.greatest(F.coalesce(F.col(length_col), F.lit(1)), F.lit(1)) if length_col else word_count("text") + 1
    sized = docs.select(F.col(id_col).alias("id"), length.cast("bigint").alias("total"))
    pieces = written(
        sized.withColumn("piece", F.explode(F.expr(f"sequence(0L, (total - 1) div {longest}L)"))).select(
            "id",
            F.col("piece").cast("int").alias("piece"),
            (F.col("piece") * longest).alias("start"),
            F.least(F.lit(longest), F.col("total") - F.col("piece") * longest).alias("length"),
        ),
        "pieces",
    )
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if not own:
            return
        part = pa.Table.from_batches(own).sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
        length = part["length"].to_numpy()
        bins, final = best_fit(length, capacities)
        by_bin = np.argsort(bins, kind="stable")
        ends = np.cumsum(length[by_bin])
        opens = np.searchsorted(bins[by_bin], bins)
        position = np.empty(len(bins), np.int64)
        position[by_bin] = ends - length[by_bin]
        position -= (ends - length[by_bin])[opens]
        for name, values in (
            ("bin", (TaskContext.get().partitionId() << 33) + bins),
            ("position", position),
            ("capacity", final[bins]),
        ):
            part = part.append_column(name, pa.array(values, pa.int64()))
        yield from part.to_batches()

    kind = pieces.schema["id"].dataType.simpleString()
    out = f"id {kind}, piece int, start bigint, length bigint, bin bigint, position bigint, capacity bigint"
    return pieces.repartition(tasks).mapInArrow(pack, out).withColumnRenamed("id", id_col)
