"""Benchmark passages inside documents, found by a prefix-filtered set join.

Every run of ``window`` consecutive words of a benchmark item is looked for in
the documents.  A window is a set of overlapping word shingles, and a document
can only contain the window if it contains all of them.  So one shingle of each
window is enough to find every candidate: the rarest one, counted over all
documents.  The place of that shingle gives the place of the whole window,
which must fit into the document; then shingles that cover the window word for
word prove that it is really there.

Documents are read once.  Only places of shingles that some item has leave that
scan, so neither texts nor the documents' other shingles are ever shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import written

# Words are runs of digits, letters and anything beyond ASCII, with A-Z lower-cased.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
SHINGLE = 5
# Shingles sent to every task at a time; more of them take further scans.
BROADCAST_SHINGLES = 1_000_000


def words(text: str | Column) -> Column:
    """The words of a text in order; none for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), NOT_WORD), "")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Columns item_id and window: every run of ``window`` words, or all words of a shorter item."""
    split = items.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    runs = split.select("item_id", "words", F.explode(starts).alias("first"))
    return runs.select("item_id", F.slice("words", F.col("first"), window).alias("window")).distinct()


def window_shingles(windows: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Columns window_id, length, size, offset, shingle: the shingles of each window.

    A window shorter than ``shingle`` words is one shingle, of ``size`` words.
    """
    sized = windows.withColumn("length", F.size("window")).withColumn("size", F.least("length", F.lit(shingle)))
    placed = sized.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))))
    text = F.array_join(F.slice("window", F.col("offset") + 1, F.col("size")), " ")
    return placed.select("window_id", "length", "size", "offset", text.alias("shingle"))


def shingle_places(docs: DataFrame, wanted: DataFrame, id_col: str) -> DataFrame:
    """Where documents have wanted shingles: row_id, id, n_words, at, shingle_id.

    ``wanted`` has shingle_id, size and shingle.  Every document also gets a
    row without a shingle_id unless its first words are a wanted shingle.
    """
    sizes = sorted(r["size"] for r in wanted.select("size").distinct().collect()) or [1]
    scans = -(-wanted.count() // BROADCAST_SHINGLES) or 1
    rows = docs.select(F.col(id_col).alias("id"), "text", F.monotonically_increasing_id().alias("row_id"))
    if scans > 1:  # row ids must be the same in every scan
        rows = written(rows, "numbered-documents")
    rows = rows.select("id", "row_id", words("text").alias("words")).withColumn("n_words", F.size("words"))
    placed = rows.withColumn("at", F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0)))))
    texts = [
        F.when(F.col("at") + n <= F.col("n_words"), F.concat_ws(" ", *[F.get("words", F.col("at") + i) for i in range(n)]))
        for n in sizes
    ]
    text = texts[0] if len(texts) == 1 else F.explode(F.array(*texts))
    shingles = placed.select("row_id", "id", "n_words", "at", text.alias("shingle"))
    found = None
    for scan in range(scans):
        part = wanted.where(F.col("shingle_id") % scans == scan).select("shingle_id", "shingle")
        met = shingles.join(F.broadcast(part), "shingle", "left").where("shingle_id is not null or at = 0").drop("shingle")
        found = met if found is None else found.unionByName(met)
    return found


def _bounded(table: DataFrame) -> DataFrame:
    """``table`` sent to every task if it is small enough, else left to be shuffled."""
    return F.broadcast(table) if table.count() <= BROADCAST_SHINGLES else table


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE, id_col: str = "doc_id"
) -> DataFrame:
    """One row per document: id, n_words, spans, item_ids.

    ``spans`` holds the document's words that lie in benchmark windows, as
    disjoint runs (first word from 0, number of words) in order; ``item_ids``
    the items whose windows occur, in no order.  Both are empty for a clean
    document.  Null and blank texts have no words; items without words are
    never found.  Documents that repeat an id, or have none, each get a row of
    their own.  An item without an id marks words but is not listed, and items
    that share an id count as one.
    """
    owned = written(item_windows(items, window), "item-windows")
    windows = owned.select("window").distinct().withColumn("window_id", F.monotonically_increasing_id())
    windows = written(windows, "windows")
    owned = written(owned.join(windows, "window").select("window_id", "item_id"), "window-items")
    parts = window_shingles(windows, shingle)
    wanted = parts.groupBy("shingle").agg(F.first("size").alias("size")).withColumn("shingle_id", F.monotonically_increasing_id())
    wanted = written(wanted, "shingles")
    parts = written(parts.join(wanted.drop("size"), "shingle").drop("shingle"), "window-shingles")

    places = written(shingle_places(docs, wanted, id_col), "shingle-places")
    hits = places.where("shingle_id is not null").select("row_id", "n_words", "at", "shingle_id")
    counts = hits.groupBy("shingle_id").agg(F.count(F.lit(1)).alias("places"))
    # The rarest shingle of each window; a window with one that is nowhere drops out.
    rarity = F.struct(F.coalesce("places", F.lit(0)), "shingle_id", "offset")
    ordered = parts.join(counts, "shingle_id", "left").groupBy("window_id", "length")
    rarest = written(ordered.agg(F.min(rarity).alias("rarest")).select("window_id", "length", "rarest.*"), "rarest-shingles")
    met = hits.join(_bounded(rarest), "shingle_id").withColumn("start", F.col("at") - F.col("offset"))
    candidates = met.where("start >= 0 and start + length <= n_words").select("row_id", "start", "length", "window_id")

    # Every size-th shingle and the last one cover the whole window.
    cover = parts.where("offset % size = 0 or offset = length - size").select("window_id", "offset", "shingle_id")
    needed = cover.groupBy("window_id").agg(F.count(F.lit(1)).alias("needed"), F.collect_list(F.struct("offset", "shingle_id")).alias("cover"))
    asked = candidates.join(_bounded(written(needed, "covers")), "window_id").select("*", F.inline("cover")).drop("cover")
    asked = asked.withColumn("at", F.col("start") + F.col("offset"))
    proven = asked.join(hits.drop("n_words"), ["row_id", "at", "shingle_id"]).groupBy("row_id", "start", "length", "window_id", "needed")
    matches = written(proven.agg(F.count(F.lit(1)).alias("proven")).where("proven = needed"), "matches")

    by_start = Window.partitionBy("row_id").orderBy("start")
    ends = matches.groupBy("row_id", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = ends.withColumn("opens", (reached.isNull() | (F.col("start") > reached)).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(by_start)).groupBy("row_id", "run")
    span = F.struct(F.col("start"), (F.col("end") - F.col("start")).alias("length"))
    runs = runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).select("row_id", span.alias("span"))
    spans = runs.groupBy("row_id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    listed = matches.select("row_id", "window_id").join(_bounded(owned), "window_id").groupBy("row_id")
    listed = listed.agg(F.collect_set("item_id").alias("item_ids"))

    every = places.groupBy("row_id").agg(F.first("id").alias(id_col), F.first("n_words").cast("bigint").alias("n_words"))
    found = every.join(spans, "row_id", "left").join(listed, "row_id", "left")
    return found.select(
        id_col,
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
        F.coalesce("item_ids", F.array().cast(listed.schema["item_ids"].dataType)).alias("item_ids"),
    )
