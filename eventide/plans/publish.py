"""Keeping the published burst table in step with recomputed results.

The published table has one row per (window_start, type).  Recomputed
bursts use minute windows with 30 seconds of allowed lateness; a window's
final count is its on-time plus accepted late events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import bursts

LATENESS = 30
KEY = ("window_start", "type")


def recomputed_bursts(events: DataFrame, lateness: int = LATENESS, threshold: int = bursts.THRESHOLD) -> DataFrame:
    """Final counts above the threshold; firing is ``late`` if any late event was accepted."""
    counts = bursts.window_status_counts(events, lateness=lateness)
    total = F.col("n_on_time") + F.col("n_late")
    return counts.where(total > F.lit(threshold)).select(
        "window_start",
        "window_end",
        "type",
        total.cast("bigint").alias("cnt"),
        F.when(F.col("n_late") > 0, F.lit("late")).otherwise(F.lit("on_time")).alias("firing"),
    )


def published_once(published: DataFrame, columns=("window_end", "cnt", "firing", "written_at")) -> DataFrame:
    """One row per key with ``columns`` of its most recently written copy."""
    columns = list(columns)
    return (
        published.groupBy(*KEY)
        .agg(F.max_by(F.struct(*columns), "written_at").alias("r"))
        .select(*KEY, *[F.col(f"r.{c}").alias(c) for c in columns])
    )


def merge_bursts(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """The published table after an upsert by (window_start, type).

    Recomputed rows replace or add their key with a new ``written_at``;
    published rows with other keys are kept unchanged.  Keys match exactly,
    a null type included.
    """
    current = published_once(published)
    fresh = recomputed.select(*KEY, "window_end", "cnt", "firing").withColumn("written_at", F.current_timestamp())
    kept = current.join(fresh.select(*KEY), [current[k].eqNullSafe(fresh[k]) for k in KEY], "left_anti")
    cols = ["window_start", "window_end", "type", "cnt", "firing", "written_at"]
    return kept.select(*cols).unionByName(fresh.select(*cols))


def reconcile(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per key in either table: published and computed counts and a status.

    ``same`` and ``changed`` for keys in both, ``new`` for recomputed only,
    ``missing`` for published only.  A null type never matches a published row.
    """
    pub = published_once(published, ["cnt"]).select(*KEY, F.col("cnt").alias("published_cnt"))
    comp = recomputed.select(*KEY, F.col("cnt").alias("computed_cnt"))
    joined = pub.join(comp, list(KEY), "full_outer")
    status = (
        F.when(F.col("published_cnt").isNull(), F.lit("new"))
        .when(F.col("computed_cnt").isNull(), F.lit("missing"))
        .when(F.col("published_cnt") == F.col("computed_cnt"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(*KEY, "published_cnt", "computed_cnt", status.alias("status"))
