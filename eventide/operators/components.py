"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(links: DataFrame, save: Callable[[DataFrame], DataFrame] = stored) -> DataFrame:
    """Component of every linked node: node, component (the same for all that links reach).

    ``links`` has columns a and b of one type that can be ordered, a struct
    for instance; pass a stored table, since it is read several times.  Each
    round hangs every node under its smallest neighbour, shortens the way to
    the root twice, and replaces both ends of each link by their roots, so
    links inside a component vanish.  ``save`` stores a table and reads it
    back: joins then start from stored tables only, which lets Spark split a
    node that a large share of the links names.
    """
    found = None
    while not links.isEmpty():
        both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = links.select(F.explode(both).alias("e"))
        parents = ends.groupBy(F.col("e.a").alias("node")).agg(F.min("e.b").alias("other"))
        parents = save(parents.select("node", F.least("node", "other").alias("parent")))
        for _ in range(2):
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            parents = save(parents.join(above, "parent").select("node", F.col("above").alias("parent")))
        if found is None:
            found = parents.withColumnRenamed("parent", "component")
        else:
            higher = parents.withColumnRenamed("node", "component")
            found = found.join(higher, "component", "left")
            found = save(found.select("node", F.coalesce("parent", "component").alias("component")))
        roots = save(links.join(parents.toDF("a", "root"), "a").select(F.col("root").alias("a"), "b"))
        links = roots.join(parents.toDF("b", "root"), "b").select("a", F.col("root").alias("b"))
        links = save(links.where("a <> b").distinct())
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found
