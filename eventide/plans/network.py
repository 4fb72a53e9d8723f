"""Reports on who interacts with whom: conversations, influence, cores and adoption.

Users appear as ``user_a`` (acting) and ``user_b`` (target, may be null); an
id means the same user in both columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import window_start
from ..operators.components import connected_components
from ..operators.scan import keyed_running_sums
from ..session import remove_path, stored, work_path
from ..sources.tables import timed_events
from .bursts import SIZE, THRESHOLD, tumbling_counts


def burst_conversations(interactions: DataFrame, size: int = SIZE, threshold: int = THRESHOLD) -> DataFrame:
    """Minute bursts per type (every event counted) with their users and the
    groups these form when each event links its two users.

    One large group is a conversation that spreads; many small ones are
    unrelated interactions.  An event without a target links nobody, and a
    user linked to no other is a group alone.  All bursts are grouped at once,
    each user marked with the burst, so neither a burst nor a group has to fit
    in one task.
    """
    bursts = tumbling_counts(interactions, size, threshold=threshold)
    bursts = stored(bursts.withColumn("burst", F.monotonically_increasing_id()))
    named = bursts.select("burst", F.col("window_start").alias("start"), F.col("type").alias("kind"))
    events = timed_events(interactions).select(
        window_start("ts_s", size).alias("at"), "type", "user_a", "user_b"
    )
    inside = events.join(named, (F.col("at") == F.col("start")) & F.col("type").eqNullSafe(F.col("kind")))
    pairs = stored(inside.select("burst", "user_a", "user_b").distinct())

    def node(user: str):
        return F.struct("burst", F.col(user).alias("user"))

    links = pairs.where("user_a <> user_b").select(node("user_a").alias("a"), node("user_b").alias("b"))
    users = pairs.select(F.explode(F.array(node("user_a"), node("user_b"))).alias("node"))
    users = users.where("node.user is not null").distinct()
    grouped = users.join(connected_components(links), "node", "left")
    groups = grouped.groupBy(F.coalesce("component", "node").alias("component")).agg(F.count(F.lit(1)).alias("n"))
    per_burst = groups.groupBy("component.burst").agg(
        F.sum("n").alias("n_users"), F.count(F.lit(1)).alias("n_groups"), F.max("n").alias("largest_group")
    )
    return bursts.join(per_burst, "burst").select(
        "window_start", "window_end", "type", "cnt", "n_users", "n_groups", "largest_group"
    )


def influence_rank(interactions: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """PageRank of every user over all interactions: user_id, score (summing to 1).

    Each interaction passes attention from ``user_a`` to ``user_b``; repeated
    ones weigh more and users without targets spread theirs evenly.  Spreading
    evenly only scales all scores alike, so the rounds leave it out: a user
    starts with 1, each round passes on what the last one brought, damped, and
    the sums are scaled at the end.  The rounds stop once what is still to
    come is below ``tolerance`` of every user's score.

    Interactions are first counted per pair of users.  A user's own row
    travels as a link to itself, so a round is one join and one partial
    aggregate over stored tables, where Spark can split a hot account.
    """
    pairs = interactions.where(F.col("user_b").isNotNull()).groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n"))
    pairs = stored(pairs)
    sent = pairs.groupBy("user_a").agg(F.sum("n").alias("sent"))
    links = pairs.join(sent, "user_a").select(
        F.col("user_a").alias("user_id"),
        F.col("user_b").alias("target"),
        (F.lit(damping) * F.col("n") / F.col("sent")).alias("share"),
    )
    users = interactions.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    users = stored(users.where(F.col("user_id").isNotNull()).distinct())
    own = users.select("user_id", F.col("user_id").alias("target"), F.lit(None).cast("double").alias("share"))
    links = stored(links.unionByName(own))

    scores = users.select("user_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("gain"))
    # What later rounds add is at most about damping / (1 - damping) times the
    # last gain; half of that is kept as a margin.
    enough = tolerance * (1 - damping) / damping / 2
    spark, last, largest = interactions.sparkSession, None, 1.0
    while largest is not None and largest > enough:
        gain = F.coalesce(F.sum(F.col("share") * F.col("gain")), F.lit(0.0))
        total = F.sum(F.when(F.col("share").isNull(), F.col("total")))
        passed = links.join(scores, "user_id").groupBy(F.col("target").alias("user_id"))
        passed = passed.agg(total.alias("before"), gain.alias("gain"))
        passed = passed.select("user_id", (F.col("before") + F.col("gain")).alias("total"), "gain")
        path = work_path(spark, "scores")
        passed.write.parquet(path)
        scores = spark.read.schema(passed.schema).parquet(path)
        if last:
            remove_path(spark, last)
        last = path
        largest = scores.agg(F.max(F.col("gain") / F.col("total"))).first()[0]
    whole = scores.agg(F.sum("total").alias("whole"))
    return scores.join(F.broadcast(whole)).select("user_id", (F.col("total") / F.col("whole")).alias("score"))


def user_cores(interactions: DataFrame) -> DataFrame:
    """How deep each user sits in the network: user_id, n_neighbours, core.

    ``core`` is the largest k for which some set of users contains this one and
    gives each member at least k neighbours inside the set.  Every user starts
    with the number of neighbours; then k is lowered to the largest number for
    which k neighbours still hold k or more, until nobody's falls.  After the
    first round only users next to one that fell are looked at again.

    A user's neighbours are counted by the number they hold, so a user linked
    to a large share of all others is never one task's list.  The rounds follow
    a chain of users from its ends inwards.
    """
    ends = F.least("user_a", "user_b").alias("a"), F.greatest("user_a", "user_b").alias("b")
    pairs = interactions.where("user_a <> user_b").select(*ends).distinct()
    ways = [F.struct(F.col(x).alias("user_id"), F.col(y).alias("other")) for x, y in ("ab", "ba")]
    links = stored(pairs.select(F.inline(F.array(*ways))), "neighbours")
    degrees = stored(links.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_neighbours")), "degrees")

    cores, asked = degrees.withColumnRenamed("n_neighbours", "core"), links
    downwards = Window.partitionBy("user_id").orderBy(F.desc("held"))
    while True:
        held = asked.join(cores.toDF("other", "held"), "other").groupBy("user_id", "held").agg(F.count(F.lit(1)).alias("n"))
        enough = held.withColumn("n", F.sum("n").over(downwards)).groupBy("user_id").agg(F.max(F.least("held", "n")).alias("left"))
        fell = stored(enough.join(cores, "user_id").where("left < core").drop("core"), "lowered-cores")
        if fell.isEmpty():
            break
        cores = stored(cores.join(fell, "user_id", "left").select("user_id", F.coalesce("left", "core").alias("core")), "cores")
        beside = links.join(fell.select(F.col("user_id").alias("other")), "other", "left_semi").select("user_id").distinct()
        asked = links.join(beside, "user_id", "left_semi")

    users = interactions.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    users = users.where(F.col("user_id").isNotNull()).distinct()
    return users.join(degrees, "user_id", "left").join(cores, "user_id", "left").select(
        "user_id",
        F.coalesce("n_neighbours", F.lit(0)).cast("bigint").alias("n_neighbours"),
        F.coalesce("core", F.lit(0)).cast("int").alias("core"),
    )


def spread_tree(interactions: DataFrame) -> DataFrame:
    """Who drew each acting user in: user_id, first_ts_s, parent_id, root_id, depth.

    A user's parent is the target of the user's first event (by time, then
    arrival), if that target had acted before; other users are roots, with no
    parent and depth 0.  Following parents from user to user would take as many
    joins as the longest chain has steps; here every user's way up doubles in
    each round, so a chain of a million takes twenty.
    """
    order = F.struct("ts_s", "seq", "user_b")
    firsts = stored(timed_events(interactions).groupBy("user_a").agg(F.min(order).alias("first")), "first-events")
    when = F.struct("first.ts_s", "first.seq")
    others = firsts.select(F.col("user_a").alias("other"), when.alias("acted"))
    drawn = firsts.join(others, (F.col("first.user_b") == F.col("other")) & (F.col("acted") < when), "left")
    users = drawn.select(
        F.col("user_a").alias("user_id"), F.col("first.ts_s").alias("first_ts_s"), F.col("other").alias("parent_id")
    )
    users = stored(users, "parents")
    depth = F.col("parent_id").isNotNull().cast("int").alias("depth")
    ways = users.select("user_id", F.coalesce("parent_id", "user_id").alias("root_id"), depth)
    added = 1
    while added:
        above = ways.select(F.col("user_id").alias("root_id"), F.col("root_id").alias("higher"), F.col("depth").alias("more"))
        longer = ways.join(above, "root_id").select(
            "user_id", F.col("higher").alias("root_id"), (F.col("depth") + F.col("more")).alias("depth"), "more"
        )
        ways = stored(longer, "ways")
        added = ways.agg(F.max("more")).first()[0]
        ways = ways.drop("more")
    return users.join(ways, "user_id").select("user_id", "first_ts_s", "parent_id", "root_id", "depth")


def adoption_curve(interactions: DataFrame, size: int = SIZE) -> DataFrame:
    """Per minute and type: acting users, those acting for the first time, and
    all who have acted so far.

    A user is new in the minute of the first event of that type.  Users are
    made distinct per minute before anything is counted, and the running total
    adds up minutes, not users.
    """
    acting = timed_events(interactions).select(window_start("ts_s", size).alias("window_start"), "type", "user_a")
    acting = acting.distinct()
    first = acting.groupBy("type", "user_a").agg(F.min("window_start").alias("window_start"))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    marks = acting.select("window_start", "type", one.alias("acts"), none.alias("starts")).unionByName(
        first.select("window_start", "type", none.alias("acts"), one.alias("starts"))
    )
    minutes = marks.groupBy("window_start", "type").agg(F.sum("acts").alias("n_users"), F.sum("starts").alias("n_new"))
    minutes = minutes.withColumn("total_users", F.col("n_new"))
    curve = keyed_running_sums(
        minutes, ["type"], "window_start", ["total_users"], block_width=1440 * size, extra=["n_users", "n_new"]
    )
    return curve.select(
        "window_start",
        (F.col("window_start") + F.lit(size)).alias("window_end"),
        "type",
        "n_users",
        "n_new",
        "total_users",
    )
