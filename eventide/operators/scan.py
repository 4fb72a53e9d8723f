"""Running aggregates over ordered tables without a single-task window.

A plain ``Window.orderBy(...)`` moves every row to one task.  These helpers
cut the order into fixed-width blocks, run the window inside each block in
parallel, carry each block's total across blocks on the (much smaller) table
of block totals, and join that carry back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

# Block totals (rows) sent to every task; more of them are joined by shuffle.
BROADCAST_TOTALS = 1_000_000
# Rows in one block of a running aggregate by key.
BLOCK_ROWS = 250_000

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "max":
        return F.greatest(a, b)
    if how == "min":
        return F.least(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def running_aggregate(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    how: str = "max",
    exclusive: bool = True,
    descending: bool = False,
    block_width: int = 4096,
) -> DataFrame:
    """Add ``out_col``: the running ``how`` of ``value_col`` in ``order_col`` order.

    With ``exclusive`` the current row is left out (rows strictly before it);
    nulls are skipped, and a row with nothing before it gets null (0 for
    ``sum``).  ``order_col`` must be an integer column with unique values.
    """
    agg = _AGGS[how]
    # Every bit reversed: the opposite order, without an overflow.
    key = F.bitwise_not(F.col(order_col)) if descending else F.col(order_col)
    blocked = df.withColumn("_blk", F.floor(key / F.lit(block_width)).cast("bigint")).withColumn("_ord", key)
    frame_end = -1 if exclusive else Window.currentRow
    inner = Window.partitionBy("_blk").orderBy("_ord").rowsBetween(Window.unboundedPreceding, frame_end)
    blocked = blocked.withColumn("_inner", agg(value_col).over(inner))
    totals = blocked.groupBy("_blk").agg(agg(value_col).alias("_tot"))
    carry_w = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select("_blk", agg("_tot").over(carry_w).alias("_carry"))
    carries = carries.withColumnRenamed("_blk", "_of")
    # Null-safe, so that no filter keeps Spark from sharing the shuffle below both sides.
    joined = blocked.join(carries, F.col("_blk").eqNullSafe(F.col("_of")), "left").drop("_of")
    return joined.withColumn(out_col, _combine(how, F.col("_inner"), F.col("_carry"))).drop(
        "_blk", "_ord", "_inner", "_carry"
    )


def keyed_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    block_width: int = 3600,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Per key, inclusive running sums of ``value_cols`` in ``order_col`` order,
    plus ``next_pos``: the next ``order_col`` value of the same key (null for the last).

    Rows are windowed per (key, block of ``block_width`` order values), so a
    key spanning a long order range is spread over many tasks; each block's
    totals and first position are carried across blocks on the small table
    of blocks.  ``order_col`` must be unique per key; keys may be null.
    Columns named in ``extra`` are passed through unchanged.
    """
    keys = list(keys)
    values = list(value_cols)
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_width)).cast("bigint"))
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = blocked.select(
        *keys,
        "_blk",
        order_col,
        *extra,
        *[F.sum(v).over(upto).alias(f"_in_{v}") for v in values],
        F.lead(order_col).over(inner).alias("_next_in"),
    )
    totals = blocked.groupBy(*keys, "_blk").agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in values], F.min(order_col).alias("_first")
    )
    across = Window.partitionBy(*keys).orderBy("_blk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_blk").alias("_k_blk"),
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_carry_{v}") for v in values],
        F.lead("_first").over(across).alias("_next_blk"),
    )
    cond = [local[k].eqNullSafe(carries[f"_k_{k}"]) for k in keys] + [local["_blk"].eqNullSafe(carries["_k_blk"])]
    joined = local.join(carries, cond, "inner")
    return joined.select(
        *keys,
        order_col,
        *extra,
        *[(F.col(f"_in_{v}") + F.col(f"_carry_{v}")).alias(v) for v in values],
        F.coalesce(F.col("_next_in"), F.col("_next_blk")).alias("next_pos"),
    )


def running_by_key(
    df: DataFrame, keys: Sequence[str], order_col: str, values: dict[str, tuple[str, str]], exclusive: bool = False
) -> DataFrame:
    """Per key, running aggregates over every row of a table of any size.

    ``values`` maps each new column to (max, min or sum; value column).  Rows
    are dealt out by range of ``order_col``, which may be a struct: blocks hold
    about ``BLOCK_ROWS`` rows however unevenly the order is filled, and a key
    with most of the rows spreads over all of them.  Larger tables have more
    blocks, so a task's memory does not grow with them; values should be numbers,
    because Spark sorts all rows to aggregate others.  ``exclusive`` leaves out
    the row itself; a row with nothing before it then gets null (0 for ``sum``).
    Keys may be null; rows that tie in ``order_col`` come in any order.
    """
    keys = list(keys)
    blocks = -(-df.count() // BLOCK_ROWS) or 1
    dealt = stored(df.repartitionByRange(blocks, order_col).withColumn("_blk", F.spark_partition_id()), "blocks")
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    inner = inner.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    # As many partitions as blocks, which Spark would otherwise join to fewer, larger ones.
    spread = dealt.repartition(blocks, *keys, "_blk")
    local = spread.select("*", *[_AGGS[how](value).over(inner).alias(f"_in_{out}") for out, (how, value) in values.items()])
    totals = dealt.groupBy(*keys, "_blk").agg(*[_AGGS[how](value).alias(out) for out, (how, value) in values.items()])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = stored(
        totals.select(
            *[F.col(k).alias(f"_k_{k}") for k in keys],
            F.col("_blk").alias("_of"),
            *[_AGGS[how](out).over(before).alias(f"_carry_{out}") for out, (how, _) in values.items()],
        ),
        "carries",
    )
    if carries.count() <= BROADCAST_TOTALS:
        carries = F.broadcast(carries)
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = local.join(carries, [F.col("_blk") == F.col("_of"), *same])
    results = [_combine(how, F.col(f"_in_{out}"), F.col(f"_carry_{out}")).alias(out) for out, (how, _) in values.items()]
    return joined.select(*df.columns, *results)
