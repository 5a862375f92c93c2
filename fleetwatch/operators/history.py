"""Per-device history over the reading and alert tables.

Aggregations here are hash aggregates with map-side combining.  Orderings
over a device's readings (sessions) use the bucketed scan of
:mod:`fleetwatch.operators.sequence`; orderings over alert rows use a window
per device, whose size is bounded by one collapsed row per device-minute.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import MEASURES
from fleetwatch.functions.columns import floor_time, utc_day
from fleetwatch.functions.rules import severity_rank
from fleetwatch.operators.cleaning import READING_COLUMNS
from fleetwatch.operators.sequence import sessions_by_gap


def _rank_to_severity():
    r = F.col("_rank")
    return F.when(r == 3, "critical").when(r == 2, "warning").when(r == 1, "normal")


def _nonfinite(c):
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def any_copy(df: DataFrame, keys, columns) -> DataFrame:
    """One row per key with the values of one of its rows.

    The least row (as a struct) is taken, so the choice is deterministic, a
    key whose rows all agree gets exactly those values (NaN equal to NaN), and
    running it again changes nothing.
    """
    rest = [c for c in columns if c not in keys]
    best = F.min(F.struct(*rest)).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(
        *columns)


def dedup_history(silver: DataFrame) -> DataFrame:
    """One reading per (device_id, event_time)."""
    return any_copy(silver, ["device_id", "event_time"], list(READING_COLUMNS))


def latest_reading(silver: DataFrame, as_of=None) -> DataFrame:
    """Each device's last reading at or before ``as_of`` (no limit when None)."""
    src = silver if as_of is None else silver.where(F.col("event_time") <= F.lit(as_of).cast("timestamp"))
    rest = [c for c in READING_COLUMNS if c != "device_id"]
    last = F.max(F.struct(*rest)).alias("_row")
    return src.groupBy("device_id").agg(last).select("device_id", *[F.col(f"_row.{c}").alias(c) for c in rest])


def device_inventory(silver: DataFrame) -> DataFrame:
    """First and last reading, volume, active UTC days and spike share per device id."""
    labelled = F.count("injected_anomaly")
    return silver.groupBy("device_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(utc_day("event_time")).alias("active_days"),
        F.try_divide(F.count_if(F.col("injected_anomaly")).cast("double"), labelled).alias("spike_share"),
    )


def spike_label_rate(silver: DataFrame) -> DataFrame:
    """Readings, labelled readings, spikes and spike rate per UTC day and device."""
    agg = silver.groupBy(utc_day("event_time").alias("day"), "device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("injected_anomaly").alias("labelled"),
        F.count_if(F.col("injected_anomaly")).alias("spikes"),
    )
    return agg.withColumn("spike_rate", F.try_divide(F.col("spikes").cast("double"), F.col("labelled")))


def nonfinite_measures(silver: DataFrame) -> DataFrame:
    """Readings with a NaN or infinite measure, naming the bad fields in schema order."""
    bad = F.concat_ws(",", *[F.when(_nonfinite(F.col(m)), F.lit(m)) for m in MEASURES])
    cond = F.lit(False)
    for m in MEASURES:
        cond = cond | _nonfinite(F.col(m))
    return silver.where(cond).select(*READING_COLUMNS, bad.alias("bad_fields"))


def conflicting_duplicates(silver: DataFrame) -> DataFrame:
    """Keys with copies that disagree in a measure (NaN equal to NaN).

    Copies disagree exactly when some measure's least and greatest differ, so
    one aggregation with min and max answers it.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    for m in MEASURES:
        aggs += [F.min(m).alias(f"_min_{m}"), F.max(m).alias(f"_max_{m}")]
    g = silver.groupBy("device_id", "event_time").agg(*aggs)
    differ = F.lit(False)
    for m in MEASURES:
        differ = differ | ~F.col(f"_min_{m}").eqNullSafe(F.col(f"_max_{m}"))
    return g.where(differ).select("device_id", "event_time", "copies",
                                  F.col("_min_temperature_c").alias("temp_min"),
                                  F.col("_max_temperature_c").alias("temp_max"))


def stuck_windows(silver: DataFrame, min_readings: int = 3, seconds: int = 60) -> DataFrame:
    """Windows of at least ``min_readings`` where temperature or vibration never changes."""
    g = silver.groupBy(floor_time("event_time", seconds).alias("window_start"), "device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature_c").alias("_tmin"), F.max("temperature_c").alias("_tmax"),
        F.min("vibration_mm_s").alias("_vmin"), F.max("vibration_mm_s").alias("_vmax"),
    )
    flagged = g.select("window_start", "device_id", "readings",
                       (F.col("_tmin") == F.col("_tmax")).alias("stuck_temperature"),
                       (F.col("_vmin") == F.col("_vmax")).alias("stuck_vibration"))
    return flagged.where((F.col("readings") >= min_readings) & (F.col("stuck_temperature") | F.col("stuck_vibration")))


def reading_rate(silver: DataFrame, expected_per_minute: float = 60, seconds: int = 60) -> DataFrame:
    """Readings and distinct times per device-minute, and their share of the expected rate."""
    g = silver.groupBy(floor_time("event_time", seconds).alias("window_start"), "device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("event_time").alias("distinct_times"))
    return g.withColumn("rate_ratio", F.col("readings").cast("double") / F.lit(float(expected_per_minute)))


def device_daily_summary(silver: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per UTC day and device: reading profile from silver, alerted minutes from gold."""
    readings = silver.groupBy(utc_day("event_time").alias("day"), "device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature_c").alias("temp_min"), F.max("temperature_c").alias("temp_max"),
        F.avg("temperature_c").alias("temp_mean"), F.avg("vibration_mm_s").alias("vib_mean"),
        F.avg("pressure_psi").alias("pressure_mean"),
        F.count_if(F.col("injected_anomaly")).alias("spikes"),
    )
    alerted = F.when(F.col("alert_severity") != "normal", F.col("window.start"))
    minutes = alerts.groupBy(utc_day("window.start").alias("day"), "device_id").agg(
        F.count_distinct(alerted).alias("alert_minutes"))
    return readings.join(minutes, ["day", "device_id"], "full_outer").select(
        "day", "device_id", "readings", "temp_min", "temp_max", "temp_mean", "vib_mean", "pressure_mean",
        "spikes", "alert_minutes")


def activity_sessions(silver: DataFrame, gap_seconds: int = 300, bucket_seconds: int = 3_600) -> DataFrame:
    """Reporting sessions per device: a silence of ``gap_seconds`` or more starts a new one.

    Sessions are found per (device, hour) and stitched across hours, so a
    device with a third of all readings still spreads over many tasks.
    """
    base = silver.select("device_id", "injected_anomaly", F.unix_micros("event_time").alias("_t"))
    aggs = {"readings": (F.count(F.lit(1)), F.sum), "spikes": (F.count_if(F.col("injected_anomaly")), F.sum)}
    found = sessions_by_gap(base, ["device_id"], "_t", gap_seconds * 1_000_000, bucket_seconds * 1_000_000, aggs)
    return found.select("device_id", F.timestamp_micros("_first").alias("session_start"),
                        F.timestamp_micros("_last").alias("session_end"),
                        F.col("readings").cast("long").alias("readings"), F.col("spikes").cast("long").alias("spikes"))


def collapse_alerts(alerts: DataFrame) -> DataFrame:
    """One row per (window, device_id) with the most severe of its severities."""
    return (alerts.groupBy("window", "device_id").agg(F.max(severity_rank("alert_severity")).alias("_rank"))
            .select("window", "device_id", _rank_to_severity().alias("severity")))


def severity_transitions(alerts: DataFrame) -> DataFrame:
    """Changes of a device's severity between consecutive windows."""
    w = Window.partitionBy("device_id").orderBy("window.start")
    c = collapse_alerts(alerts).select(
        "device_id", F.col("window.start").alias("window_start"), "severity",
        F.lag("severity").over(w).alias("_prev_sev"), F.lag("window.start").over(w).alias("_prev_start"))
    gap = F.floor((F.unix_micros("window_start") - F.unix_micros("_prev_start")) / F.lit(60_000_000))
    return c.where(F.col("_prev_start").isNotNull() & ~F.col("severity").eqNullSafe(F.col("_prev_sev"))).select(
        "device_id", "window_start", F.col("_prev_sev").alias("from_severity"),
        F.col("severity").alias("to_severity"), gap.cast("long").alias("gap_minutes"))


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Runs of adjacent non-normal windows per device, with their length and worst grade."""
    hot = collapse_alerts(alerts).where(F.col("severity").isin("critical", "warning"))
    w = Window.partitionBy("device_id").orderBy("window.start")
    marked = hot.select(
        "device_id", "window", "severity",
        F.when(F.lag("window.end").over(w) == F.col("window.start"), 0).otherwise(1).alias("_new"))
    run = marked.withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = run.groupBy("device_id", "_episode").agg(
        F.min("window.start").alias("episode_start"), F.max("window.end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"), F.count_if(F.col("severity") == "critical").alias("critical_windows"))
    worst = F.when(F.col("critical_windows") > 0, "critical").otherwise("warning")
    return g.select("device_id", "episode_start", "episode_end", "windows", "critical_windows",
                    worst.alias("worst"))


def rerun_conflicts(alerts: DataFrame) -> DataFrame:
    """Alert keys stored more than once, split into exact repeats and reruns that disagree.

    ``rows`` counts the stored rows of the key, ``versions`` its distinct
    (flags, severity) combinations; ``conflicting`` is true when the copies
    disagree on the grade, which is what a rerun with another threshold leaves.
    """
    grade = F.struct("is_temp_anomaly", "is_vibration_anomaly", "alert_severity")
    g = alerts.groupBy("window", "device_id").agg(F.count(F.lit(1)).alias("rows"),
                                                  F.count_distinct(grade).alias("versions"),
                                                  F.max(severity_rank("alert_severity")).alias("_rank"))
    return g.where(F.col("rows") > 1).select(
        "window", "device_id", "rows", "versions", (F.col("versions") > 1).alias("conflicting"),
        _rank_to_severity().alias("worst_severity"))


def daily_uptime(silver: DataFrame) -> DataFrame:
    """Per UTC day and device: minutes with at least one reading, and their share of the day."""
    minutes = silver.select(utc_day("event_time").alias("day"), "device_id",
                            floor_time("event_time", 60).alias("_minute"))
    g = minutes.groupBy("day", "device_id").agg(F.count_distinct("_minute").alias("reporting_minutes"))
    return g.withColumn("uptime_share", F.col("reporting_minutes") / F.lit(1440.0))


def alert_flapping(alerts: DataFrame, min_changes: int = 4) -> DataFrame:
    """Device-hours whose grade changes at least ``min_changes`` times between consecutive windows.

    A device that flips between grades minute after minute is noisy rather
    than broken; flagging it points at thresholds to tune.
    """
    changes = severity_transitions(alerts)
    per_hour = changes.groupBy("device_id", floor_time("window_start", 3_600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("to_severity") == "critical").alias("to_critical"))
    return per_hour.where(F.col("changes") >= min_changes)


def window_completeness(silver: DataFrame, alerts: DataFrame, seconds: int = 60) -> DataFrame:
    """Per device and window: readings in silver against rows in gold.

    ``status`` is ``missing_in_gold`` (readings but no alert row: a window
    lost to lateness or never emitted), ``no_readings`` (an alert row without
    readings) or ``present``.  Both sides are aggregated before the join, so
    it compares one row per (window, device) from each.
    """
    readings = silver.groupBy(floor_time("event_time", seconds).alias("window_start"), "device_id").agg(
        F.count(F.lit(1)).alias("readings"))
    rows = alerts.groupBy(F.col("window.start").alias("window_start"), "device_id").agg(
        F.count(F.lit(1)).alias("gold_rows"))
    both = readings.join(rows, ["window_start", "device_id"], "full_outer")
    status = F.when(F.col("gold_rows").isNull(), "missing_in_gold").when(
        F.col("readings").isNull(), "no_readings").otherwise("present")
    return both.select("window_start", "device_id", F.coalesce("readings", F.lit(0)).alias("readings"),
                       F.coalesce("gold_rows", F.lit(0)).alias("gold_rows"), status.alias("status"))
