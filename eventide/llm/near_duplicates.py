"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint; fingerprints within a few bits of each
other are linked, and linked documents form groups.  Two fingerprints that
differ in at most ``radius`` bits agree on whole blocks of bits, so
fingerprints meet only in shards that share those blocks.  Each shard is a
BK-tree whose children are keyed by their Hamming distance to the parent, and
a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .shared import numbered, written

BITS = 64
HASH_SEED = 42
# Blocks beyond the radius on which linked fingerprints agree: 5 blocks of 12
# or 13 bits for a radius of 3, so a shard's members share 25 bits or more.
SHARED_BLOCKS = 2
# Fingerprints in one tree; larger shards are split and their trees sent to
# every task that holds a part of the shard.
TREE_SIZE = 8_192
# Shingles hashed at a time, which bounds the memory a long text takes.
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are runs of non-blank characters with A-Z lower-cased; a text with
    fewer words than a shingle is one shingle, and one without words gets 0.
    A bit is set when more than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    ends = ends[min(shingle, len(words)) - 1 :]
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id") -> DataFrame:
    """Columns id and fp for every row."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), fingerprints("text").alias("fp"))


class BKTree:
    """A Burkhard-Keller tree over distinct unsigned 64-bit integers.

    Nodes are positions in ``values``; ``children[n]`` maps a Hamming distance
    to the child that roots all values at that distance from node ``n``.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: dict[int, dict[int, int]] = {}
        waiting = [np.arange(len(values))] if len(values) else []
        while waiting:
            node, rest = waiting[-1][0], waiting.pop()[1:]
            edges = self.children[int(node)] = {}
            if len(rest):
                away = np.bitwise_count(values[rest] ^ values[node])
                order = np.argsort(away, kind="stable")
                cuts = np.flatnonzero(np.diff(away[order])) + 1
                for group in np.split(rest[order], cuts):
                    edges[int(np.bitwise_count(values[group[0]] ^ values[node]))] = int(group[0])
                    waiting.append(group)

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each node reached, the positions of the queries within ``radius`` of it."""
        waiting = [(0, np.arange(len(queries)))] if len(self.values) else []
        while waiting:
            node, active = waiting.pop()
            away = np.bitwise_count(queries[active] ^ self.values[node]).astype(np.int64)
            yield node, active[away <= radius]
            for edge, child in self.children[node].items():
                within = active[np.abs(away - edge) <= radius]
                if len(within):
                    waiting.append((child, within))


def shard_links(tree: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what ``radius`` joins between a tree and queries.

    Each value that has a neighbour is linked to one value of its group, so
    there are never more links than values.
    """
    values = np.unique(np.concatenate([tree, queries]))
    own, other = np.searchsorted(values, tree), np.searchsorted(values, queries)
    group = np.arange(len(values))
    # Unsigned, because numpy counts the bits of a signed number's absolute value.
    for node, near in BKTree(tree.view(np.uint64)).search(queries.view(np.uint64), radius):
        met = group[other[near]]
        if len(met) and (met != group[own[node]]).any():
            joined = np.unique(np.append(met, group[own[node]]))
            group[np.isin(group, joined)] = joined[0]
    linked = group != np.arange(len(values))
    return values[linked], values[group[linked]]


def fingerprint_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) whose connected groups are those of all pairs within ``radius`` bits."""
    blocks = np.array_split(np.arange(BITS), radius + SHARED_BLOCKS)
    masks = [sum(1 << int(bit) for block in kept for bit in block) for kept in combinations(blocks, SHARED_BLOCKS)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    shards = distinct.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("kept", "bits")
    )
    # Most shards hold one fingerprint and need no search.
    members = shards.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("kept", "bits"))).where("members > 1")
    parts = F.ceil(F.col("members") / F.lit(TREE_SIZE)).cast("int")
    placed = (
        members.withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
        .withColumn("met", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(
            F.xxhash64("kept", "bits", F.least("part", "met"), F.greatest("part", "met")).alias("cell"),
            (F.col("part") <= F.col("met")).alias("in_tree"),
            (F.col("part") >= F.col("met")).alias("asks"),
            "fp",
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_runs(batches, "cell"):
            cell, fp = cells["cell"].to_numpy(), cells["fp"].to_numpy()
            in_tree, asks = (cells[c].to_numpy(zero_copy_only=False) for c in ("in_tree", "asks"))
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
            found = [
                shard_links(fp[a:b][in_tree[a:b]], fp[a:b][asks[a:b]], radius) for a, b in zip(cuts, cuts[1:])
            ]
            yield pa.RecordBatch.from_arrays([np.concatenate(side) for side in zip(*found)], ["a", "b"])

    dealt = placed.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(search, "a bigint, b bigint")


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted batches regrouped so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and keys[0] != held[-1][key][-1].as_py():
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def near_duplicate_groups(docs: DataFrame, radius: int = 3, shingle: int = 3, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that links of at most ``radius``
    differing bits reach; a document without a neighbour has its own.  Null
    and blank texts share fingerprint 0 and are linked like any other.  Rows
    with a null id are grouped, but a null is never a component's id unless
    the whole group has none.
    """
    rows = written(with_fingerprint(docs, shingle, id_col), "fingerprints")
    distinct = written(rows.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    links = written(fingerprint_links(distinct.select("fp"), radius).distinct(), "fingerprint-links")
    linked = connected_components(links, partial(written, name="components"))
    grouped = distinct.join(linked, distinct["fp"] == linked["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    )
    grouped = written(grouped, "grouped-fingerprints")
    smallest = written(grouped.groupBy("component").agg(F.min("least").alias("component_id")), "smallest-ids")
    named = written(grouped.join(smallest, "component").select("fp", "component_id"), "named-fingerprints")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of every near-duplicate group, the smallest doc_id's."""
    rows = numbered(docs, "documents-to-compare")
    order = F.struct(F.col("row.doc_id").isNull().alias("nameless"), "row.doc_id", "row_id")
    groups = near_duplicate_groups(rows.select(order.alias("id"), "row.text"), radius, shingle, id_col="id")
    dropped = groups.where("id.row_id <> component_id.row_id").select("id.row_id")
    return rows.join(dropped, "row_id", "left_anti").select("row.*")
