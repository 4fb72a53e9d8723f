"""Forecast of the next minute's events per type."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import timed_events
from .bursts import SIZE, THRESHOLD, tumbling_counts

DAY = 86_400
# Minutes before the forecast one whose average level it is made from.
LOOK_BACK = (1, 5, 60)


def burst_forecast(events: DataFrame, first_day: int, size: int = SIZE, threshold: int = THRESHOLD) -> DataFrame:
    """Each minute of the day after ``first_day`` with its count and the count
    expected from the minutes before.

    Covers the types with more than ``threshold`` events on the first day, quiet
    minutes included.  Counts are compared as ln(1 + count), so that a burst
    weighs no more than the growth that leads to it.  The forecast is a weighted
    sum of the average levels in LOOK_BACK; the weights are fitted on the first
    day alone, one set for all types.

    Events are counted before anything is ordered, so a task orders two days of
    minutes of a type, however many events they hold.
    """
    second_day = first_day + DAY
    inside = timed_events(events).where(F.col("ts_s").between(first_day, second_day + DAY - 1))
    counts = stored(tumbling_counts(inside, size), "minute-counts")
    busy = counts.where(F.col("window_start") < second_day).groupBy("type").agg(F.sum("cnt").alias("events"))
    starts = F.sequence(*[F.lit(n).cast("bigint") for n in (first_day, second_day + DAY - size, size)])
    minutes = busy.where(F.col("events") > threshold).select(F.col("type").alias("kind"), F.explode(starts).alias("start"))
    same = (F.col("window_start") == F.col("start")) & F.col("type").eqNullSafe(F.col("kind"))
    minutes = minutes.join(counts, same, "left").select("start", "kind", F.coalesce("cnt", F.lit(0)).alias("cnt"))

    before = Window.partitionBy("kind").orderBy("start")
    levels = {f"level_{n}": F.avg(F.log1p("cnt")).over(before.rowsBetween(-n, -1)) for n in LOOK_BACK}
    known = minutes.withColumns(levels).where(F.col("start") >= first_day + max(LOOK_BACK) * size)
    known = stored(VectorAssembler(inputCols=list(levels), outputCol="levels").transform(known), "minute-levels")
    known = known.withColumn("level", F.log1p("cnt"))
    learned, asked = known.where(F.col("start") < second_day), known.where(F.col("start") >= second_day)
    if learned.isEmpty():
        expected = asked.withColumn("prediction", F.lit(0.0))
    else:
        expected = LinearRegression(featuresCol="levels", labelCol="level").fit(learned).transform(asked)
    return expected.select(
        F.col("start").alias("window_start"),
        (F.col("start") + size).alias("window_end"),
        F.col("kind").alias("type"),
        "cnt",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast"),
    )
