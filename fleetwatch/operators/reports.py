"""The fleet report over the alert table, computed where the data lives.

The latest window is the greatest ``window.end`` in the whole table, one global
value.  It is found with a scalar subquery (one aggregate over a single pruned
column), and the rows of that window with a filter against it: no join, no
collection of the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import floor_time
from fleetwatch.functions.rules import severity_rank

STATUS_COLUMNS = ("device_id", "temp_mean", "vib_mean", "alert_severity")


def latest_end(alerts: DataFrame):
    """Scalar subquery: the greatest window end in the table."""
    return alerts.agg(F.max("window.end")).scalar()


def latest_window(alerts: DataFrame) -> DataFrame:
    """All rows of the single latest window, unchanged, repeats included."""
    return alerts.where(F.col("window.end") == latest_end(alerts))


def fleet_kpis(alerts: DataFrame) -> DataFrame:
    """Devices reporting, critical and warning rows in the latest window; no row when empty."""
    latest = latest_window(alerts)
    return (latest.groupBy(F.col("window.end").alias("window_end"))
            .agg(F.count_distinct("device_id").alias("devices_reporting"),
                 F.count_if(F.col("alert_severity") == "critical").alias("critical_alerts"),
                 F.count_if(F.col("alert_severity") == "warning").alias("warning_alerts")))


def device_status(alerts: DataFrame, order: str = "label") -> DataFrame:
    """Status table of the latest window.

    ``order="label"`` sorts by severity text descending (warning, normal,
    critical), ``order="urgency"`` puts critical first, then warning, normal
    and any other value; ties by device id.
    """
    rows = latest_window(alerts).select(*STATUS_COLUMNS)
    if order == "label":
        return rows.orderBy(F.col("alert_severity").desc(), F.col("device_id").asc())
    if order == "urgency":
        return rows.orderBy(severity_rank("alert_severity").desc(), F.col("device_id").asc(),
                            F.col("alert_severity").asc())
    raise ValueError(f"unknown order {order!r}")


def alert_timeline(alerts: DataFrame) -> DataFrame:
    """Every alert row as a point: window end, device and severity."""
    return alerts.select(F.col("window.end").alias("window_end"), "device_id", "alert_severity")


def silent_devices(alerts: DataFrame) -> DataFrame:
    """Devices with history but no row in the latest window, and how long they have been quiet."""
    latest = latest_end(alerts)
    last = alerts.groupBy("device_id").agg(F.max("window.end").alias("last_window_end"))
    quiet = last.where(F.col("last_window_end") < latest)
    minutes = F.floor((F.unix_micros(latest) - F.unix_micros("last_window_end")) / F.lit(60_000_000))
    return quiet.select("device_id", "last_window_end", minutes.cast("long").alias("minutes_silent"))


def hourly_severity_counts(alerts: DataFrame) -> DataFrame:
    """Alert rows per hour of window start by severity, and devices reporting."""
    sev = F.col("alert_severity")
    return (alerts.groupBy(floor_time("window.start", 3_600).alias("hour_start"))
            .agg(F.count_if(sev == "critical").alias("critical"),
                 F.count_if(sev == "warning").alias("warning"),
                 F.count_if(sev == "normal").alias("normal"),
                 F.count_distinct("device_id").alias("devices")))


def dashboard_snapshot(alerts: DataFrame) -> DataFrame:
    """One refresh of the fleet report as a single table of tiles, status lines and timeline points.

    ``part`` tells the three sections apart: ``kpi`` (one row), ``status``
    (one per alert row of the latest window; the highest ``urgency`` comes
    first, then the device id) and ``timeline`` (one per alert row).
    """
    kpis = fleet_kpis(alerts).select(
        F.lit("kpi").alias("part"), F.col("window_end"), F.lit(None).cast("string").alias("device_id"),
        F.lit(None).cast("string").alias("alert_severity"),
        F.col("devices_reporting"), F.col("critical_alerts"), F.col("warning_alerts"),
        F.lit(None).cast("double").alias("temp_mean"), F.lit(None).cast("double").alias("vib_mean"))
    status = latest_window(alerts).select(
        F.lit("status").alias("part"), F.col("window.end").alias("window_end"), "device_id", "alert_severity",
        F.lit(None).cast("long").alias("devices_reporting"), F.lit(None).cast("long").alias("critical_alerts"),
        F.lit(None).cast("long").alias("warning_alerts"), "temp_mean", "vib_mean",
        severity_rank("alert_severity").cast("int").alias("urgency"))
    timeline = alert_timeline(alerts).select(
        F.lit("timeline").alias("part"), "window_end", "device_id", "alert_severity",
        F.lit(None).cast("long").alias("devices_reporting"), F.lit(None).cast("long").alias("critical_alerts"),
        F.lit(None).cast("long").alias("warning_alerts"), F.lit(None).cast("double").alias("temp_mean"),
        F.lit(None).cast("double").alias("vib_mean"))
    return kpis.unionByName(status, allowMissingColumns=True).unionByName(timeline, allowMissingColumns=True)
