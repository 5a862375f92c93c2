"""Slow changes of devices: drift over days, levels around a repair, and the hours before a fault."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import MEASURES
from fleetwatch.functions.columns import finite, match_device_id, utc_day
from fleetwatch.operators.incidents import HOUR_US, without_copies
from fleetwatch.operators.sequence import prefix_aggregates

#: Output prefix of each measure.
PREFIXES = dict(zip(MEASURES, ("temp", "vib", "pressure")))


def _median_slope(days: Column) -> Column:
    """Median change per day over all pairs of (day, mean) entries sorted by day."""
    slopes = F.flatten(F.transform(days, lambda x, i: F.transform(
        F.filter(days, lambda y: y["day"] > x["day"]), lambda y: (y["mean"] - x["mean"]) / F.datediff(y["day"], x["day"]))))
    ordered = F.array_sort(slopes)
    n = F.size(ordered)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def drift(readings: DataFrame) -> DataFrame:
    """Trend of each device's daily means: the median slope over all pairs of days, per measure.

    A few wrong days, such as those of a clock years ahead, do not decide the
    median.  Readings are reduced to one row for each device and day before a
    device's days meet, so memory follows the number of days.
    """
    daily = readings.groupBy("device_id", utc_day("event_time").alias("day")).agg(
        *[F.avg(finite(m)).alias(m) for m in MEASURES])
    found = daily.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.collect_list(F.when(F.col(m).isNotNull(), F.struct("day", F.col(m).alias("mean")))).alias(m) for m in MEASURES])
    return found.select("device_id", "days", *[_median_slope(F.col(m)).alias(f"{p}_trend") for m, p in PREFIXES.items()])


def _hour(c: str | Column) -> Column:
    return F.floor(F.unix_micros(c) / F.lit(HOUR_US)).cast("long")


def _after(c: str, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(c) + F.lit(hours * HOUR_US))


def repair_effect(incidents: DataFrame, readings: DataFrame, hours: int = 24) -> DataFrame:
    """Mean measures of each closed incident's device before, during and after the fault.

    Whole hours inside a period are answered from hourly totals, and only its
    first and last hour from single readings, so a fault that stays open for
    weeks copies no weeks of readings.
    """
    closed = incidents.where("closed_at > opened_at")
    spans = [("before", _after("opened_at", -hours), F.col("opened_at")), ("during", F.col("opened_at"), F.col("closed_at")),
             ("after", F.col("closed_at"), _after("closed_at", hours))]
    periods = closed.select("incident_id", "kind", match_device_id("device_id").alias("dev"), F.inline(F.array(
        *[F.struct(F.lit(name).alias("period"), low.alias("low"), high.alias("high")) for name, low, high in spans])))
    touched = periods.select("incident_id", "period", "dev", "low", "high", F.explode(F.sequence(
        _hour("low"), _hour(F.timestamp_micros(F.unix_micros("high") - 1)))).alias("hour"))
    whole = (F.col("hour") * HOUR_US >= F.unix_micros("low")) & ((F.col("hour") + 1) * HOUR_US <= F.unix_micros("high"))
    rows = readings.select(match_device_id("device_id").alias("dev"), _hour("event_time").alias("hour"), "event_time",
                           *[finite(m).alias(m) for m in MEASURES])
    totals = [F.count(F.lit(1)).alias("n")] + [f(m).alias(f"{k}_{m}") for m in MEASURES for k, f in (("sum", F.sum), ("n", F.count))]
    names = ["n"] + [f"{k}_{m}" for m in MEASURES for k in ("sum", "n")]
    inner = touched.where(whole).join(rows.groupBy("dev", "hour").agg(*totals), ["dev", "hour"])
    edges = touched.where(~whole).join(rows, ["dev", "hour"]).where("event_time >= low and event_time < high").groupBy(
        "incident_id", "period").agg(*totals)
    summed = inner.select("incident_id", "period", *names).union(edges.select("incident_id", "period", *names)).groupBy(
        "incident_id", "period").agg(*[F.sum(c).alias(c) for c in names])
    means = [F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(f"{p}_mean") for m, p in PREFIXES.items()]
    return periods.select("incident_id", "period", "kind").join(summed, ["incident_id", "period"], "left").select(
        "incident_id", "period", "kind", F.coalesce("n", F.lit(0)).cast("long").alias("readings"), *means)


def _deviations(readings: DataFrame) -> DataFrame:
    """Readings with each finite measure as a number of deviations from its device's mean."""
    rows = readings.select(match_device_id("device_id").alias("dev"), F.unix_micros("event_time").alias("at"),
                           *[finite(m).alias(m) for m in MEASURES])
    usual = rows.groupBy("dev").agg(*[
        F.when(F.min(m) < F.max(m), F.struct(F.avg(m).alias("mean"), F.stddev_samp(m).alias("std"))).alias(f"usual_{m}")
        for m in MEASURES])
    return rows.join(usual, "dev").select("dev", "at", *[
        ((F.col(m) - F.col(f"usual_{m}.mean")) / F.col(f"usual_{m}.std")).alias(m) for m in MEASURES])


def fault_signatures(incidents: DataFrame, readings: DataFrame, hours: int = 24) -> DataFrame:
    """How far each measure lies from its device's usual level in each of the ``hours`` before a kind of fault.

    Every incident counts once, however many readings its device sends.  The
    sums of an hour are the difference of two running totals, taken where the
    hour begins and ends.  Each reading is thus visited once, also where many
    incidents follow it.
    """
    marks = without_copies(incidents).select(
        match_device_id("device_id").alias("dev"), "incident_id", "kind", F.unix_micros("opened_at").alias("opened"),
        F.explode(F.sequence(F.lit(0), F.lit(hours))).alias("hours_before"))
    marks = marks.withColumn("at", F.col("opened") - F.col("hours_before") * HOUR_US).drop("opened")
    # a mark comes before the readings of its own instant: an hour holds its start, not its end
    rows = _deviations(readings).withColumns({"is_reading": F.lit(1), "n": F.lit(1)} | {f"n_{m}": F.col(m).isNotNull().cast("int") for m in MEASURES})
    scanned = rows.unionByName(marks.withColumn("is_reading", F.lit(0)), allowMissingColumns=True).withColumn(
        "hour", F.floor(F.col("at") / F.lit(HOUR_US)).cast("long"))
    sums = ["n", *MEASURES, *[f"n_{m}" for m in MEASURES]]
    totals = prefix_aggregates(scanned, ["dev"], ["hour"], ["at", "is_reading"], {f"to_{c}": ("sum", c) for c in sums}).where("is_reading = 0")
    nearer = Window.partitionBy("incident_id").orderBy("hours_before")
    spans = totals.select("incident_id", "kind", "hours_before", *[
        (F.lag(F.coalesce(f"to_{c}", F.lit(0))).over(nearer) - F.coalesce(f"to_{c}", F.lit(0))).alias(c) for c in sums])
    return spans.where("n > 0").groupBy("kind", "hours_before").agg(
        F.count(F.lit(1)).alias("incidents"),
        *[F.avg(F.when(F.col(f"n_{m}") > 0, F.col(m) / F.col(f"n_{m}"))).alias(f"{p}_deviation") for m, p in PREFIXES.items()])
