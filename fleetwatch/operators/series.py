"""Irregular readings turned into values at regular times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import MEASURES
from fleetwatch.functions.columns import finite

SECOND_US = 1_000_000


def _points(readings: DataFrame) -> DataFrame:
    """One row for each device and time; differing values of a measure become their mean."""
    sets = readings.groupBy("device_id", F.unix_micros("event_time").alias("at")).agg(
        *[F.array_sort(F.collect_set(finite(m))).alias(m) for m in MEASURES])
    mean = lambda m: F.when(F.size(m) > 0, F.aggregate(m, F.lit(0.0), lambda total, x: total + x) / F.size(m))
    return sets.select("device_id", "at", *[mean(m).alias(m) for m in MEASURES])


def regular_series(readings: DataFrame, step_seconds: int = 10, max_gap_seconds: int = 300) -> DataFrame:
    """Each device's measures at every multiple of ``step_seconds``, on straight lines between its readings.

    Lines join neighbouring readings less than ``max_gap_seconds`` apart;
    longer silences stay empty, and nothing goes beyond the first or last
    reading.  Neighbours are looked up within pieces of an hour or more, so a
    busy device spreads over many tasks.  Each piece also sees the readings
    that follow its end within the longest gap.
    """
    step, gap = step_seconds * SECOND_US, max_gap_seconds * SECOND_US
    piece = max(gap, 3_600 * SECOND_US)
    points = _points(readings).withColumn("piece", F.floor(F.col("at") / F.lit(piece)).cast("long"))
    following = points.where(F.col("at") - F.col("piece") * piece < gap).withColumns(
        {"piece": F.col("piece") - 1, "own": F.lit(False)})
    later = Window.partitionBy("device_id", "piece").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    point = lambda m: F.when(F.col(m).isNotNull(), F.struct("at", F.col(m).alias("value")))
    lines = points.withColumn("own", F.lit(True)).unionByName(following).select(
        "device_id", "own", "at", F.array(*[F.struct(F.lit(i).alias("measure"), F.col(m).alias("value"),
                                                     F.last(point(m), ignorenulls=True).over(later).alias("next"))
                                            for i, m in enumerate(MEASURES)]).alias("lines"))
    each = lines.where("own").select("device_id", "at", F.inline("lines")).where("value is not null")
    first = F.ceil(F.col("at") / F.lit(step)).cast("long")
    joined = F.col("next").isNotNull() & (F.col("next.at") - F.col("at") < gap)
    last = F.when(joined, F.ceil(F.col("next.at") / F.lit(step)).cast("long") - 1).otherwise(
        F.floor(F.col("at") / F.lit(step)).cast("long"))
    grid = each.withColumns({"first": first, "last": last}).where("first <= last").select(
        "*", F.explode(F.sequence(F.col("first") * step, F.col("last") * step, F.lit(step))).alias("grid"))
    share = (F.col("grid") - F.col("at")) / (F.col("next.at") - F.col("at"))
    value = F.when(F.col("grid") == F.col("at"), F.col("value")).otherwise(
        F.col("value") + (F.col("next.value") - F.col("value")) * share)
    return grid.withColumn("value", value).groupBy("device_id", F.timestamp_micros("grid").alias("grid_time")).agg(
        *[F.max(F.when(F.col("measure") == i, F.col("value"))).alias(m) for i, m in enumerate(MEASURES)])
