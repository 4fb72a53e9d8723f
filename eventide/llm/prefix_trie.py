"""The trie of conversations that begin with the same turns.

A node stands for a distinct beginning of conversations: the turns on the way
to it.  The trie shows how much of a conversation set is shared, where
conversations branch, and how many words a model need not read twice when it
reuses a common beginning.

Every turn becomes an id, and conversations are dealt out by range over their
lists of ids, so each shard holds neighbours in the trie and any number of
equal conversations may span several shards.  In a shard, numpy sorts padded
matrices of turn ids, marks where columns change from row to row, and adds up
each depth's nodes.  All figures are sums over conversations that need only the
conversation before: each shard gets its predecessor's last one as a guest, and
nodes that reach over a shard's edge are added together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .near_duplicates import whole_runs
from .shared import word_count, written

# Turns that one matrix holds; longer conversations take several.
WIDTH = 64
BROADCAST_ROWS = 1_000_000
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = (
    "shard int, depth bigint, key binary, parent_key binary, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>"
)


def padded(ids: np.ndarray, first: np.ndarray, length: np.ndarray, at: int) -> np.ndarray:
    """Ids of turns ``at`` to ``at + WIDTH`` of each conversation: shape (rows, turns, 2), -1 beyond the end."""
    place = at + np.arange(min(WIDTH, int(length.max()) - at))
    inside = place < length[:, None]
    return np.where(inside[..., None], ids[np.where(inside, first[:, None] + place, 0)], -1)


def path_order(ids: np.ndarray, first: np.ndarray, length: np.ndarray, conv: np.ndarray) -> np.ndarray:
    """Row order by list of turn ids, shorter lists first, then by conversation."""
    n = len(conv)
    rank = np.empty(n, np.int64)
    rank[np.argsort(conv, kind="stable")] = np.arange(n)
    for at in reversed(range(0, int(length.max(initial=0)), WIDTH)):
        rows = np.flatnonzero(length > at)
        columns = padded(ids, first[rows], length[rows], at).reshape(len(rows), -1).T
        # What comes after these turns is ranked already; nothing ranks lowest.
        rank[rows[np.lexsort((rank[rows], *columns[::-1]))]] = n + np.arange(len(rows))
    return np.argsort(rank)


def shared_turns(ids: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many turns each ordered row shares with the row before it; -1 for the first."""
    shared = np.zeros(len(first), np.int64)
    changed = np.zeros(len(first), bool)
    for at in range(0, int(length.max(initial=0)), WIDTH):
        rows = np.flatnonzero(length > at)
        turns = padded(ids, first[rows], length[rows], at)
        change = np.ones(turns.shape[:2], bool)
        change[1:] = (turns[1:] != turns[:-1]).any(axis=2)
        change[:, 0] |= changed[rows]
        starts = np.logical_or.accumulate(change, axis=1)
        inside = at + np.arange(starts.shape[1]) < length[rows][:, None]
        shared[rows] += (~starts & inside).sum(axis=1)
        changed[rows] = starts[:, -1]
    shared[:1] = -1
    return shared


def prefix_keys(ids: np.ndarray) -> list[bytes]:
    """A digest of each beginning of one conversation, from the empty one on."""
    digest = hashlib.sha256()
    keys = [digest.digest()]
    for turn in ids:
        digest.update(turn.tobytes())
        keys.append(digest.copy().digest())
    return keys


def shard_nodes(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, by depth.  Those that may go on in another shard have a key."""
    listed = shard["ids"].combine_chunks()
    ids = listed.flatten().to_numpy().reshape(-1, 2)
    length = np.diff(listed.offsets.to_numpy()) // 2
    first = np.concatenate([[0], np.cumsum(length)[:-1]])
    total = np.concatenate([[0], np.cumsum(shard["words"].combine_chunks().flatten().to_numpy())])
    conv, guest = shard["conv_id"].to_numpy(), shard["guest"].to_numpy()

    order = path_order(ids, first, length, conv)
    first, length, conv, own = first[order], length[order], conv[order], ~guest[order]
    shared = shared_turns(ids, first, length)
    before = np.concatenate([[-1], length[:-1]])
    # Nodes of the guest and of the last row may go on in other shards.
    outer = {len(conv) - 1} if own[0] else {0, len(conv) - 1}
    edges = {row: prefix_keys(ids[first[row] : first[row] + length[row]]) for row in outer}

    parent, parent_key = np.zeros(len(conv), np.int64), np.full(len(conv), None, object)
    for depth in range(int(length.max()) + 1):
        rows = np.flatnonzero(length >= depth)
        common, mine = shared[rows], own[rows]
        starts = np.flatnonzero(common < depth)
        size = np.diff(np.append(starts, len(rows)))

        def sums(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(mine, values, 0), starts)

        known = common >= depth
        again = total[first[rows] + np.maximum(common, 0)] - total[first[rows] + max(depth - 1, 0)]
        # A new list of turns is a leaf, and what it extends is one no more.
        leaves = np.where(length[rows] > common, 1 - (known & (before[rows] == common)), 0)
        ending = length[rows] == depth
        figures = [
            sums(np.ones(len(rows), np.int64)),
            sums((common <= depth) & ~ending),
            sums(leaves),
            sums(np.where(known, again, 0)),
        ]
        least = np.minimum.reduceat(np.where(mine, conv[rows], np.iinfo(np.int64).max), starts)
        opened = rows[starts]
        key = np.full(len(starts), None, object)
        for row, keys in edges.items():
            if length[row] >= depth:
                key[np.searchsorted(opened, row, side="right") - 1] = keys[depth]
        ends = np.concatenate([[0], np.cumsum(sums(ending))])
        columns = [
            pa.array(np.full(len(starts), shard["shard"][0].as_py()), pa.int32()),
            pa.array(np.full(len(starts), depth), pa.int64()),
            pa.array(key, pa.binary()),
            pa.array(parent_key[opened], pa.binary()),
            pa.array(least, pa.int64()),
            pa.array(parent[opened], pa.int64(), mask=np.full(len(starts), depth == 0)),
            *[pa.array(f, pa.int64()) for f in figures],
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(conv[rows[ending & mine]], pa.int64())),
        ]
        names = [c.split()[0] for c in NODES.split(", ")]
        yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(figures[0] > 0))
        parent[rows], parent_key[rows] = np.repeat(least, size), np.repeat(key, size)


def turn_lists(turns: DataFrame, everyone: DataFrame | None) -> DataFrame:
    """One row per conversation: conv_id, ids (two numbers a turn) and words of its turns in order."""
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    # Two 63-bit hashes tell turns apart, and no id is negative.
    ids = [F.shiftrightunsigned(F.xxhash64(F.lit(salt), *content), 1) for salt in (1, 2)]
    turn = F.struct("turn", ids[0].alias("a"), ids[1].alias("b"), word_count("text").alias("words"))
    rows = turns.select(F.col("conv_id").cast("bigint"), turn.alias("turn"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
        F.col("turns.words").alias("words"),
    )


def prefix_trie(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends.

    ``turns`` has conv_id (a whole number), turn, role and text; null roles and
    texts count as empty.  Turns come in order, null first; rows that share a
    turn number come in an order that only their contents decide.  ``everyone``
    may list conversations that have no turns: they are members of the root,
    the node of depth 0.  Rows without a conv_id belong to no conversation and
    are left out; without any conversation there is no node.

    A node's members are the conversations that begin with its turns; conv_id
    is the smallest of them, and depth and conv_id name the node.
    ``saved_tokens`` adds up, over the node and all below it, the words of the
    last turn times all members but one.  ``ends`` lists the members that have
    no further turn, ascending: eight bytes for each copy of one conversation.
    """
    dealt = turn_lists(turns, everyone).repartitionByRange("ids", "conv_id")
    dealt = written(dealt.withColumn("shard", F.spark_partition_id()), "turn-lists")
    last = dealt.groupBy("shard").agg(F.max(F.struct("ids", "conv_id", "words")).alias("last"))
    # One row per shard.
    guests = last.select("last.*", F.lead("shard").over(Window.orderBy("shard")).alias("shard")).where("shard is not null")
    shards = dealt.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_runs(batches, "shard"):
            numbers = shard["shard"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for a, b in zip(cuts, cuts[1:]):
                yield from shard_nodes(shard.slice(a, b - a))

    nodes = written(shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(work, NODES), "shard-nodes")
    parts = nodes.where("key is not null").groupBy("depth", "key").agg(
        F.max("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(f).alias(f) for f in FIGURES],
        F.flatten(F.sort_array(F.collect_list(F.struct("shard", "ends")))["ends"]).alias("ends"),
    )
    parts = written(parts, "joined-nodes")
    parents = parts.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    if parts.count() <= BROADCAST_ROWS:
        parents = F.broadcast(parents)
    every = nodes.where("key is null").unionByName(parts, allowMissingColumns=True).join(parents, "parent_key", "left")
    return every.select(
        "conv_id", "depth", F.coalesce("found", "parent_conv_id").alias("parent_conv_id"), *FIGURES, "ends"
    )
