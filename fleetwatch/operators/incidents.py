"""Maintenance reports joined with alerts and readings.

Incident device ids are typed by hand, so they match alert and reading ids
after trimming and lower-casing.  Time-range joins ("an alert within an hour
before the incident") are equi-joins on (device, hour bucket) followed by the
exact range test: each incident is expanded into the few hour buckets its
range touches, so no device's rows are ever paired wholesale with its
incidents.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import GRADED
from fleetwatch.functions.columns import floor_time, match_device_id, seconds_between

HOUR_US = 3_600 * 1_000_000
MINUTE_US = 60 * 1_000_000
BACKTEST_Z = (2.0, 2.5, 3.0, 3.5, 4.0)


def _hour(ts):
    return F.floor(F.unix_micros(ts) / F.lit(HOUR_US)).cast("long")


def _hours_between(start, end_inclusive):
    """Array of the hour buckets touched by the closed range [start, end_inclusive]."""
    return F.sequence(_hour(start), _hour(end_inclusive))


def _alert_starts(alerts: DataFrame, non_normal: bool = True) -> DataFrame:
    """Distinct (matched device, window start) of alert rows, with the start's hour bucket."""
    src = alerts.where(F.col("alert_severity") != "normal") if non_normal else alerts
    return (src.select(match_device_id("device_id").alias("_dev"), F.col("window.start").alias("_start"))
            .distinct().withColumn("_hb", _hour("_start")))


def incident_copies(incidents: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Reports submitted again: same device, kind, reporter and notes, opened soon after.

    Reports with equal content are ordered by (opened_at, incident_id); a
    report is a copy when the one before it is at most ``within_seconds``
    earlier, and a chain of copies points back to the first report.
    """
    group = [match_device_id("device_id").alias("_dev"), F.col("kind"), F.col("reported_by"), F.col("notes")]
    base = incidents.select("incident_id", "opened_at", *group)
    keys = ["_dev", "kind", "reported_by", "notes"]
    w = Window.partitionBy(*keys).orderBy("opened_at", "incident_id")
    prev = F.lag("opened_at").over(w)
    marked = base.withColumn("_first", F.when(
        prev.isNull() | (F.unix_micros("opened_at") - F.unix_micros(prev) > within_seconds * 1_000_000),
        F.col("incident_id")))
    chained = marked.withColumn("_orig_key", F.max(F.when(F.col("_first").isNotNull(),
                                                          F.struct("opened_at", "incident_id")))
                                .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    copies = chained.where(F.col("_first").isNull())
    return copies.select("incident_id", F.col("_orig_key.incident_id").alias("original_id"),
                         seconds_between("opened_at", "_orig_key.opened_at").alias("seconds_after"))


def without_copies(incidents: DataFrame) -> DataFrame:
    """Incidents without the reports that were submitted again."""
    return incidents.join(incident_copies(incidents).select("incident_id"), "incident_id", "left_anti")


def alert_lead_time(incidents: DataFrame, alerts: DataFrame, lookback_hours: int = 6) -> DataFrame:
    """Per incident, the first non-normal window start in the hours before it, and the lead in minutes."""
    inc = incidents.select("incident_id", "device_id", "opened_at",
                           match_device_id("device_id").alias("_dev"))
    lo = F.col("opened_at") - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")
    probe = inc.select("incident_id", "_dev", "opened_at", lo.alias("_lo"),
                       F.explode(_hours_between(lo, F.col("opened_at") - F.expr("INTERVAL 1 MICROSECOND")))
                       .alias("_hb"))
    hits = (probe.join(_alert_starts(alerts), ["_dev", "_hb"])
            .where((F.col("_start") >= F.col("_lo")) & (F.col("_start") < F.col("opened_at")))
            .groupBy("incident_id").agg(F.min("_start").alias("first_alert")))
    out = inc.join(hits, "incident_id", "left")
    return out.select("incident_id", "device_id", "opened_at", "first_alert",
                      (seconds_between("opened_at", "first_alert") / F.lit(60.0)).alias("lead_minutes"))


def _span_end():
    closed = F.col("closed_at")
    return F.when(closed.isNotNull() & (closed > F.col("opened_at")), closed).otherwise(
        F.col("opened_at") + F.expr("INTERVAL 1 HOUR"))


def alert_coverage(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per incident kind: incidents, those with a non-normal window during their span, the share."""
    inc = incidents.select("incident_id", "kind", "opened_at", _span_end().alias("_end"),
                           match_device_id("device_id").alias("_dev"))
    probe = inc.select("incident_id", "_dev", "opened_at", "_end",
                       F.explode(_hours_between(F.col("opened_at"), F.col("_end") - F.expr("INTERVAL 1 MICROSECOND")))
                       .alias("_hb"))
    covered = (probe.join(_alert_starts(alerts), ["_dev", "_hb"])
               .where((F.col("_start") >= F.col("opened_at")) & (F.col("_start") < F.col("_end")))
               .select("incident_id").distinct().withColumn("_covered", F.lit(1)))
    per = inc.join(covered, "incident_id", "left").groupBy("kind").agg(
        F.count(F.lit(1)).alias("incidents"), F.count("_covered").alias("covered"))
    return per.withColumn("coverage", F.col("covered") / F.col("incidents"))


def context_readings(incidents: DataFrame, readings: DataFrame, before_seconds: int = 3_600,
                     after_seconds: int = 3_600) -> DataFrame:
    """Readings of each incident's device from ``before`` to ``after`` its opening (both ends included)."""
    inc = incidents.select("incident_id", "kind", "opened_at", match_device_id("device_id").alias("_dev"))
    lo = F.col("opened_at") - F.expr(f"INTERVAL {int(before_seconds)} SECONDS")
    hi = F.col("opened_at") + F.expr(f"INTERVAL {int(after_seconds)} SECONDS")
    probe = inc.select("incident_id", "kind", "_dev", "opened_at", lo.alias("_lo"), hi.alias("_hi"),
                       F.explode(_hours_between(lo, hi)).alias("_hb"))
    rows = readings.select("device_id", "event_time", "temperature_c", "vibration_mm_s", "pressure_psi",
                           match_device_id("device_id").alias("_dev"), _hour("event_time").alias("_hb"))
    hits = probe.join(rows, ["_dev", "_hb"]).where(
        (F.col("event_time") >= F.col("_lo")) & (F.col("event_time") <= F.col("_hi")))
    return hits.select("incident_id", "kind", "device_id", "event_time", "temperature_c", "vibration_mm_s",
                       "pressure_psi", seconds_between("event_time", "opened_at").alias("offset_seconds"))


def backtest_incidents(alerts: DataFrame, incidents: DataFrame, thresholds=BACKTEST_Z,
                       before_hours: int = 1) -> DataFrame:
    """Per threshold: incidents, those preceded by a flagged window, flagged rows, false alarms.

    A gold row is flagged at z when either measure passes the window rule.
    Flagged rows are first reduced to (z, device, window start) with a count,
    since whether a row is a hit depends only on that key; the range tests
    then run as bucketed equi-joins.
    """
    zs = F.array(*[F.lit(float(z)) for z in thresholds])
    g = alerts.select(match_device_id("device_id").alias("_dev"), F.col("window.start").alias("_start"),
                      "temp_mean", "temp_std", "vib_mean", "vib_std", F.explode(zs).alias("z"))
    std_t, std_v = F.col("temp_std"), F.col("vib_std")
    hit = (F.coalesce(std_t.isNotNull() & (F.abs("temp_mean") > F.col("z") * std_t), F.lit(False))
           | F.coalesce(std_v.isNotNull() & (F.abs("vib_mean") > F.col("z") * std_v), F.lit(False)))
    # flagged (z, device, window start) keys feed four branches below; written once, read four times
    keys = (g.where(hit).groupBy("z", "_dev", "_start").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_hb", _hour("_start"))).checkpoint()
    inc = incidents.select("incident_id", "opened_at", match_device_id("device_id").alias("_dev"))
    window = F.expr(f"INTERVAL {int(before_hours)} HOURS")
    lo = F.col("opened_at") - window
    probe = inc.select("incident_id", "_dev", "opened_at", lo.alias("_lo"),
                       F.explode(_hours_between(lo, F.col("opened_at") - F.expr("INTERVAL 1 MICROSECOND")))
                       .alias("_hb"))
    detected = (probe.join(keys, ["_dev", "_hb"])
                .where((F.col("_start") >= F.col("_lo")) & (F.col("_start") < F.col("opened_at")))
                .select("z", "incident_id").distinct()
                .groupBy("z").agg(F.count(F.lit(1)).alias("detected")))
    opened = inc.select("_dev", "opened_at", _hour("opened_at").alias("_hb"))
    ahead = keys.select("z", "_dev", "_start", "_n",
                        F.explode(_hours_between(F.col("_start") + F.expr("INTERVAL 1 MICROSECOND"),
                                                 F.col("_start") + window)).alias("_hb"))
    matched = (ahead.join(opened, ["_dev", "_hb"])
               .where((F.col("opened_at") > F.col("_start")) & (F.col("opened_at") <= F.col("_start") + window))
               .select("z", "_dev", "_start").distinct())
    flagged = keys.groupBy("z").agg(F.sum("_n").alias("flagged_rows"))
    false_alarms = (keys.join(matched, ["z", "_dev", "_start"], "left_anti")
                    .groupBy("z").agg(F.sum("_n").alias("false_alarm_rows")))
    total = incidents.agg(F.count(F.lit(1))).scalar()
    z_table = alerts.sparkSession.createDataFrame([(float(z),) for z in thresholds], "z double")
    out = (z_table.join(flagged, "z", "left").join(detected, "z", "left").join(false_alarms, "z", "left"))
    return out.select("z", total.alias("incidents"),
                      F.coalesce("detected", F.lit(0)).cast("long").alias("detected"),
                      F.coalesce("flagged_rows", F.lit(0)).cast("long").alias("flagged_rows"),
                      F.coalesce("false_alarm_rows", F.lit(0)).cast("long").alias("false_alarm_rows"))


def _level(fires, thresholds):
    """At how many of the thresholds a rule fires; with ascending ones, these are the first."""
    return F.size(F.filter(F.array(*[F.lit(float(z)) for z in thresholds]), fires))


def rule_levels(readings: DataFrame, thresholds=BACKTEST_Z) -> DataFrame:
    """Device minutes with the number of ``thresholds`` at which each alert rule fires, from one aggregation.

    ``window_mean`` compares a minute's mean with its deviation; ``reading``
    fires when any reading lies too far from the minute's mean, which the
    least and greatest value decide.  Minutes with NaN or infinite values of a
    measure never fire for it.
    """
    stats = readings.groupBy("device_id", floor_time("event_time", 60).alias("start")).agg(*[
        F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"), F.min(c).alias("low"), F.max(c).alias("high")).alias(p)
        for p, c in GRADED])

    def by_mean(z):
        return reduce(or_, [F.coalesce(F.abs(f"{p}.mean") > z * F.col(f"{p}.std"), F.lit(False)) for p, _ in GRADED])

    def by_reading(z):
        far = []
        for p, _ in GRADED:
            s = F.col(p)
            score = F.greatest((s["high"] - s["mean"]) / s["std"], (s["mean"] - s["low"]) / s["std"])
            far.append(F.coalesce((s["std"] > 0) & ~F.isnan(score) & (score > z), F.lit(False)))
        return reduce(or_, far)

    return stats.select(match_device_id("device_id").alias("dev"), F.floor(F.unix_micros("start") / F.lit(MINUTE_US)).cast("long").alias("minute"),
                        _level(by_mean, thresholds).alias("window_mean"), _level(by_reading, thresholds).alias("reading"))


def compare_rules(levels: DataFrame, incidents: DataFrame, thresholds=BACKTEST_Z, before_minutes: int = 60) -> DataFrame:
    """Both alert rules at each threshold: incidents they announced, minutes they flagged, and false alarms.

    An incident is detected when its device has a flagged minute in the
    ``before_minutes`` before it; a flagged minute is a false alarm when no
    incident follows within them.  Minutes start on whole minutes, so both
    hold for the same pairs of an incident, rounded up to its minute, and a
    flagged minute.  One equality join finds them, for all thresholds at once.
    """
    rules = ("window_mean", "reading")
    flagged = levels.where("window_mean > 0 or reading > 0").checkpoint()
    ends = incidents.groupBy(match_device_id("device_id").alias("dev"), F.ceil(F.unix_micros("opened_at") / F.lit(MINUTE_US)).cast("long").alias("opened")).agg(
        F.count(F.lit(1)).alias("incidents"))
    ahead = ends.select("*", F.explode(F.sequence(F.col("opened") - before_minutes, F.col("opened") - 1)).alias("minute"))
    by_rule = lambda *others: F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("level"), *others) for r in rules]))
    announced = ahead.join(flagged, ["dev", "minute"]).groupBy("dev", "opened", "incidents").agg(*[F.max(r).alias(r) for r in rules])
    detected = announced.select(by_rule(F.col("incidents").alias("detected"))).withColumns({"flagged": F.lit(0), "false_alarms": F.lit(0)})
    followed = ahead.select("dev", "minute", F.lit(0).alias("alone")).distinct()
    alarms = flagged.join(followed, ["dev", "minute"], "left").select(
        by_rule(F.lit(0).alias("detected"), F.lit(1).alias("flagged"), F.coalesce("alone", F.lit(1)).alias("false_alarms")))
    none = levels.sparkSession.createDataFrame([(r, len(thresholds), 0, 0, 0) for r in rules], "rule string, level int, detected long, flagged int, false_alarms int")
    reached = none.unionByName(detected).unionByName(alarms).groupBy("rule", "level").agg(
        *[F.sum(c).alias(c) for c in ("detected", "flagged", "false_alarms")])
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(float(z)).alias("z")) for i, z in enumerate(thresholds)])
    at = lambda c: F.sum(F.when(F.col("level") >= F.col("step"), F.col(c)).otherwise(0)).cast("long")
    total = incidents.agg(F.count(F.lit(1))).scalar()
    return reached.select("*", F.inline(steps)).groupBy("rule", "z").agg(
        at("detected").alias("detected"), at("flagged").alias("flagged_windows"), at("false_alarms").alias("false_alarm_windows")).select(
        "rule", "z", total.alias("incidents"), "detected", "flagged_windows", "false_alarm_windows")
