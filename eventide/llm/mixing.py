"""Mix sources to target weights by systematic sampling.

A source's documents are lined up by size, the copies expected of each are
summed along the line from one random offset, and a document is emitted once
for every whole number its share crosses.  Lining up by size keeps the words
taken close to the target, not only the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import numbered, with_rank, word_count, written

# Offsets are multiples of one over this, so adding them to long sums is exact.
OFFSETS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``limit`` times its source's
    size; what is above goes to the others by weight.  Sources fill up in
    order of limit per weight, so the common level of the rest follows from
    running sums.
    """
    totals = written(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    totals = totals.withColumn("place", place).withColumn("weight", F.get(turn, F.pmod("place", F.lit(len(weights)))))
    totals = totals.withColumn("top", F.col("source_size") * F.lit(float(limit)))
    everything = Window.partitionBy()
    line = Window.orderBy(F.col("top") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("top").over(line), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(line), F.lit(0.0))
    totals = totals.withColumn("level", left / weight_left)
    # The first source that does not fill up sets the level of all after it.
    open_level = F.when(F.col("level") * F.col("weight") < F.col("top"), F.struct("place_in_line", "level"))
    totals = totals.withColumn("place_in_line", F.row_number().over(Window.orderBy(F.col("top") / F.col("weight"), "place")))
    totals = totals.withColumn("common", F.min(open_level).over(everything)["level"])
    target = F.least("top", F.coalesce(F.col("common") * F.col("weight"), F.col("top")))
    return totals.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    limit: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
) -> DataFrame:
    """Copies of each document in the mix: id, source, size, source_size, target, copies, taken.

    ``size`` counts words (0 for a null or blank text), ``taken`` is copies
    times size.  Every row is its own document, also when ids repeat; a null
    source is a source of its own, and a source without words is not taken.
    The same rows and ``seed`` give the same mix however rows are stored.
    """
    sizes = written(
        docs.select(
            F.col(id_col).alias("id"), F.col("source").cast("string").alias("source"), word_count("text").alias("size")
        ).withColumn("shuffled", F.xxhash64(F.lit(seed), "id")),
        "document-sizes",
    )
    targets = written(source_targets(sizes, weights, share, limit), "source-targets").withColumnRenamed("source", "of")
    placed = with_rank(sizes, "source", ("size", "shuffled", "id"), "documents-in-line")
    rows = placed.join(F.broadcast(targets) if targets.count() <= 100_000 else targets, F.col("source").eqNullSafe(F.col("of")))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), F.lit("offset")), F.lit(OFFSETS)) / F.lit(OFFSETS)
    crossed = F.floor((F.col("rank") + 1) * F.col("each") + F.col("offset")) - F.floor(
        F.col("rank") * F.col("each") + F.col("offset")
    )
    return (
        rows.withColumn("each", each)
        .withColumn("offset", offset)
        .withColumn("copies", crossed.cast("int"))
        .select(
            F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix_sources` takes it."""
    rows = numbered(docs, "documents-to-mix")
    plain = rows.select("row_id", "row.text", "row.source")
    taken = mix_sources(plain, id_col="row_id", **settings).where("copies > 0").select("row_id", "copies")
    return rows.join(taken, "row_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
