"""Exact duplicates through a stream that remembers every text it has seen.

Documents are digested and landed in shared storage.  A Structured Streaming
job keeps one state row per digest in RocksDB, without expiry: the smallest
identifier seen, the row where its content lies, and the number of copies.
Before a row counts as a copy, its whole text is compared with the content the
state points at; rows whose digest matches but whose text does not go through
again among themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import path_exists
from .shared import BLANKS, numbered, scratch_path, written

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: str) -> Column:
    """A text with each run of blanks replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " ")


def remember(arrivals: DataFrame, landed: str, job: str) -> DataFrame:
    """State after all rows landed under ``landed``: digest, keep (batch, nameless, id, row_id), copies.

    ``arrivals`` gives the schema.  ``job`` holds the stream's progress and
    state: calling again with the same folder reads only what has landed
    since.  A session of its own keeps the caller's settings untouched.
    """
    session = arrivals.sparkSession.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Else every state partition reserves 4 MB of disk, however little it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keep = F.min(F.struct("batch", F.col("id").isNull().alias("nameless"), "id", "row_id")).alias("keep")
    rows = session.readStream.schema(arrivals.schema).parquet(f"{landed}/*")
    seen = rows.groupBy("digest").agg(keep, F.count(F.lit(1)).alias("copies"))

    def save(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{job}/changes/number={number}")

    stream = seen.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{job}/progress")
    stream.trigger(availableNow=True).start().awaitTermination()
    changes = arrivals.sparkSession.read.schema(seen.schema).parquet(f"{job}/changes")
    # Later changes of a digest only lower what is kept and raise the count.
    return changes.groupBy("digest").agg(F.min("keep").alias("keep"), F.max("copies").alias("copies"))


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", digest_bits: int = 256, memory: str | None = None, batch: int = 0
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after each run of blanks becomes one space;
    null counts as empty.  Of equal texts the smallest id stays (null ids last;
    of repeated ids, one row).  ``digest_bits`` shortens the digest that finds
    candidates; results do not depend on it.

    Documents that arrive over time are numbered in batches, in rising order,
    and share a ``memory`` folder.  A text of an earlier batch then keeps its
    row there, so no later copy stays.  ``group_size`` counts copies in this
    batch.  Repeating a batch, after a failure for instance, gives the rows
    that first landed and the same result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.sha2(normalised("text"), 256).alias("sha")
    )
    digest = F.substring("sha", 1, digest_bits // 4)
    arriving = rows.withColumns({"digest": digest, "row_id": F.monotonically_increasing_id(), "batch": F.lit(batch)})
    settled, level = None, 0
    while arriving is not None:
        folder = f"{memory}/level-{level}" if memory else scratch_path(spark, "texts")
        path = f"{folder}/landed/{batch}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            arriving.write.mode("overwrite").parquet(path)
        landed = spark.read.schema(arriving.schema).parquet(path)
        state = remember(landed.select("id", "digest", "row_id", "batch"), f"{folder}/landed", f"{folder}/seen")
        met = landed.join(written(state, "seen"), "digest").select(
            "id", "row_id", "sha", "digest", "keep", F.when(F.col("copies") > 1, F.col("text")).alias("text")
        )
        met = written(met, "met")
        hits = met.where(F.col("text").isNotNull())
        own = (F.col("keep.batch") == batch) & (F.col("row_id") == F.col("keep.row_id"))
        first = hits.where(own).select("digest", F.col("text").alias("content"))
        if memory:
            # Where the state says that the content of earlier batches lies.
            places = hits.where(F.col("keep.batch") < batch).select("digest", "keep.batch", "keep.row_id").distinct()
            earlier = spark.read.schema(arriving.schema).parquet(f"{folder}/landed/*").select("batch", "row_id", "text")
            first = first.unionByName(earlier.join(places, ["batch", "row_id"]).select("digest", F.col("text").alias("content")))
        checked = hits.join(written(first, "first-content"), "digest")
        checked = checked.withColumn("same", normalised("text") == normalised("content"))
        checked = written(checked.drop("content"), "checked")
        sure = met.where(F.col("text").isNull()).unionByName(checked.where("same").drop("same")).drop("text", "digest")
        sure = sure.withColumn("level", F.lit(level))
        settled = sure if settled is None else settled.unionByName(sure)
        others = checked.where("not same").drop("same", "keep").withColumn("batch", F.lit(batch))
        arriving, level = None if others.isEmpty() else others, level + 1
    settled = settled.withColumn("keeper", F.struct("level", "keep.batch", "keep.row_id"))
    sizes = settled.groupBy("keeper").agg(F.count(F.lit(1)).alias("group_size"))
    sizes = written(sizes, "group-sizes")
    return settled.join(sizes, "keeper").select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        ((F.col("keep.batch") == batch) & (F.col("row_id") == F.col("keep.row_id"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, the smallest doc_id's."""
    rows = numbered(docs, "documents-to-deduplicate")
    order = F.struct(F.col("row.doc_id").isNull().alias("nameless"), "row.doc_id", "row_id")
    groups = duplicate_groups(rows.select(order.alias("id"), "row.text"), id_col="id")
    dropped = groups.where("not kept").select("id.row_id")
    return rows.join(dropped, "row_id", "left_anti").select("row.*")
