"""The fleet report and alert-history jobs over the alert table."""

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import history, reports
from fleetwatch.plans.common import load
from fleetwatch.schemas import GOLD_SCHEMA
from fleetwatch.sources.tables import read_table_or_empty, table_path


def latest_window_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alert rows of the single latest window."""
    return reports.latest_window(load(spark, root, "gold_alerts"))


def fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Devices reporting, critical alerts and warnings in the latest window."""
    return reports.fleet_kpis(load(spark, root, "gold_alerts"))


def device_status_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Status table of the latest window, sorted by severity text descending."""
    return reports.device_status(load(spark, root, "gold_alerts"), order="label")


def device_status_by_urgency(spark: SparkSession, root: str) -> DataFrame:
    """Status table of the latest window, critical first."""
    return reports.device_status(load(spark, root, "gold_alerts"), order="urgency")


def alert_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every alert row as a point in time."""
    return reports.alert_timeline(load(spark, root, "gold_alerts"))


def silent_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices with history but no row in the latest window."""
    return reports.silent_devices(load(spark, root, "gold_alerts"))


def hourly_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows per hour by severity, and devices reporting."""
    return reports.hourly_severity_counts(load(spark, root, "gold_alerts"))


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One refresh of the fleet report: tiles, status lines and the alert timeline.

    An alert table that does not exist yet gives an empty report.
    """
    alerts = read_table_or_empty(spark, table_path(root, "gold_alerts"), GOLD_SCHEMA)
    return reports.dashboard_snapshot(alerts)


def severity_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Changes of severity between a device's consecutive windows."""
    return history.severity_transitions(load(spark, root, "gold_alerts"))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of adjacent non-normal windows per device."""
    return history.alert_episodes(load(spark, root, "gold_alerts"))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

LATEST_WINDOW_ALERTS_SQL = """
SELECT * FROM gold_alerts WHERE "window"."end" = (SELECT max("window"."end") FROM gold_alerts)
"""

FLEET_KPIS_SQL = """
SELECT "window"."end" AS window_end, count(DISTINCT device_id) AS devices_reporting,
       count(*) FILTER (WHERE alert_severity = 'critical') AS critical_alerts,
       count(*) FILTER (WHERE alert_severity = 'warning') AS warning_alerts
FROM gold_alerts WHERE "window"."end" = (SELECT max("window"."end") FROM gold_alerts)
GROUP BY 1
"""

DEVICE_STATUS_SQL = """
SELECT device_id, temp_mean, vib_mean, alert_severity FROM gold_alerts
WHERE "window"."end" = (SELECT max("window"."end") FROM gold_alerts)
"""

ALERT_TIMELINE_SQL = """
SELECT "window"."end" AS window_end, device_id, alert_severity FROM gold_alerts
"""

SILENT_DEVICES_SQL = """
WITH last AS (SELECT device_id, max("window"."end") AS last_window_end FROM gold_alerts GROUP BY 1),
     top AS (SELECT max("window"."end") AS latest FROM gold_alerts)
SELECT device_id, last_window_end,
       CAST(floor((epoch_us(latest) - epoch_us(last_window_end)) / 60000000) AS BIGINT) AS minutes_silent
FROM last, top WHERE last_window_end < latest
"""

HOURLY_SEVERITY_COUNTS_SQL = """
SELECT make_timestamp(epoch_us("window"."start") // 3600000000 * 3600000000) AS hour_start,
       count(*) FILTER (WHERE alert_severity = 'critical') AS critical,
       count(*) FILTER (WHERE alert_severity = 'warning') AS warning,
       count(*) FILTER (WHERE alert_severity = 'normal') AS normal,
       count(DISTINCT device_id) AS devices
FROM gold_alerts GROUP BY 1
"""

_COLLAPSED_SQL = """
collapsed AS (
  SELECT "window" AS w, device_id,
         CASE max(CASE alert_severity WHEN 'critical' THEN 3 WHEN 'warning' THEN 2 WHEN 'normal' THEN 1 ELSE 0 END)
              WHEN 3 THEN 'critical' WHEN 2 THEN 'warning' WHEN 1 THEN 'normal' END AS severity
  FROM gold_alerts GROUP BY 1, 2)
"""

SEVERITY_TRANSITIONS_SQL = "WITH " + _COLLAPSED_SQL + """,
ordered AS (
  SELECT device_id, w.start AS window_start, severity,
         lag(severity) OVER (PARTITION BY device_id ORDER BY w.start) AS prev_sev,
         lag(w.start) OVER (PARTITION BY device_id ORDER BY w.start) AS prev_start
  FROM collapsed)
SELECT device_id, window_start, prev_sev AS from_severity, severity AS to_severity,
       CAST(floor((epoch_us(window_start) - epoch_us(prev_start)) / 60000000) AS BIGINT) AS gap_minutes
FROM ordered WHERE prev_start IS NOT NULL AND severity IS DISTINCT FROM prev_sev
"""

ALERT_EPISODES_SQL = "WITH " + _COLLAPSED_SQL + """,
hot AS (
  SELECT device_id, w, severity,
         CASE WHEN lag(w."end") OVER (PARTITION BY device_id ORDER BY w.start) = w.start THEN 0 ELSE 1 END AS new_ep
  FROM collapsed WHERE severity IN ('critical', 'warning')),
numbered AS (
  SELECT *, sum(new_ep) OVER (PARTITION BY device_id ORDER BY w.start ROWS UNBOUNDED PRECEDING) AS ep FROM hot)
SELECT device_id, min(w.start) AS episode_start, max(w."end") AS episode_end, count(*) AS windows,
       count(*) FILTER (WHERE severity = 'critical') AS critical_windows,
       CASE WHEN count(*) FILTER (WHERE severity = 'critical') > 0 THEN 'critical' ELSE 'warning' END AS worst
FROM numbered GROUP BY device_id, ep
"""


def gold_rerun_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Alert keys stored more than once: exact repeats versus reruns that changed the grade."""
    return history.rerun_conflicts(load(spark, root, "gold_alerts"))


GOLD_RERUN_CONFLICTS_SQL = """
SELECT "window", device_id, count(*) AS rows,
       count(DISTINCT (is_temp_anomaly, is_vibration_anomaly, alert_severity)) AS versions,
       count(DISTINCT (is_temp_anomaly, is_vibration_anomaly, alert_severity)) > 1 AS conflicting,
       CASE max(CASE alert_severity WHEN 'critical' THEN 3 WHEN 'warning' THEN 2 WHEN 'normal' THEN 1 ELSE 0 END)
            WHEN 3 THEN 'critical' WHEN 2 THEN 'warning' WHEN 1 THEN 'normal' END AS worst_severity
FROM gold_alerts GROUP BY 1, 2 HAVING count(*) > 1
"""


def alert_flapping(spark: SparkSession, root: str) -> DataFrame:
    """Device-hours with four or more grade changes between consecutive windows."""
    return history.alert_flapping(load(spark, root, "gold_alerts"))


ALERT_FLAPPING_SQL = "WITH " + _COLLAPSED_SQL + """,
ordered AS (
  SELECT device_id, w.start AS window_start, severity,
         lag(severity) OVER (PARTITION BY device_id ORDER BY w.start) AS prev_sev,
         lag(w.start) OVER (PARTITION BY device_id ORDER BY w.start) AS prev_start
  FROM collapsed),
t AS (SELECT * FROM ordered WHERE prev_start IS NOT NULL AND severity IS DISTINCT FROM prev_sev)
SELECT device_id, make_timestamp(epoch_us(window_start) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS changes, count(*) FILTER (WHERE severity = 'critical') AS to_critical
FROM t GROUP BY 1, 2 HAVING count(*) >= 4
"""
