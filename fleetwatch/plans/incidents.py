"""Jobs that score the alert layer against technicians' incident reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import cleaning, incidents, trends
from fleetwatch.plans.common import load


def incident_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Reports submitted twice, each pointing to the first report of its chain."""
    return incidents.incident_copies(load(spark, root, "incidents"))


def incident_alert_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per incident, the first non-normal window in the six hours before it."""
    return incidents.alert_lead_time(load(spark, root, "incidents"), load(spark, root, "gold_alerts"))


def incident_alert_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per kind, the share of incidents with a non-normal window during them."""
    return incidents.alert_coverage(load(spark, root, "incidents"), load(spark, root, "gold_alerts"))


def incident_context_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each incident's device readings from an hour before to an hour after it opened."""
    return incidents.context_readings(load(spark, root, "incidents"), load(spark, root, "silver_readings"))


def backtest_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Alert thresholds replayed over stored statistics and scored against incidents."""
    return incidents.backtest_incidents(load(spark, root, "gold_alerts"), load(spark, root, "incidents"))


def incident_repair_effect(spark: SparkSession, root: str) -> DataFrame:
    """Device levels before, during and after each closed incident, to see whether the repair helped."""
    return trends.repair_effect(load(spark, root, "incidents"), load(spark, root, "silver_readings"))


def fault_signatures(spark: SparkSession, root: str) -> DataFrame:
    """How the measures move in the 24 hours before each kind of fault, to learn which warns of which."""
    return trends.fault_signatures(load(spark, root, "incidents"), load(spark, root, "silver_readings"))


def replay_rules_on_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Raw history cleaned again and graded by both alert rules, scored against the incidents of its time range."""
    bronze = load(spark, root, "bronze_readings")
    span = bronze.agg(F.min("kafka_timestamp").alias("first"), F.max("kafka_timestamp").alias("last"))
    reported = incidents.without_copies(load(spark, root, "incidents")).where(
        F.col("opened_at").between(span.select("first").scalar(), span.select("last").scalar()))
    readings = cleaning.deduplicate(cleaning.valid_readings(bronze), watermark=None)
    return incidents.compare_rules(incidents.rule_levels(readings), reported)


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

_MATCH = "lower(trim({c}))"

INCIDENT_ALERT_LEAD_TIME_SQL = f"""
WITH a AS (SELECT DISTINCT {_MATCH.format(c='device_id')} AS dev, "window".start AS st
           FROM gold_alerts WHERE alert_severity <> 'normal'),
hit AS (
  SELECT i.incident_id, min(a.st) AS first_alert
  FROM incidents i JOIN a ON a.dev = {_MATCH.format(c='i.device_id')}
   AND a.st >= i.opened_at - INTERVAL 6 HOUR AND a.st < i.opened_at
  GROUP BY 1)
SELECT i.incident_id, i.device_id, i.opened_at, h.first_alert,
       (epoch_us(i.opened_at) - epoch_us(h.first_alert)) / 60000000.0 AS lead_minutes
FROM incidents i LEFT JOIN hit h USING (incident_id)
"""

INCIDENT_ALERT_COVERAGE_SQL = f"""
WITH a AS (SELECT DISTINCT {_MATCH.format(c='device_id')} AS dev, "window".start AS st
           FROM gold_alerts WHERE alert_severity <> 'normal'),
i AS (SELECT incident_id, kind, opened_at, {_MATCH.format(c='device_id')} AS dev,
             CASE WHEN closed_at IS NOT NULL AND closed_at > opened_at THEN closed_at
                  ELSE opened_at + INTERVAL 1 HOUR END AS span_end
      FROM incidents),
c AS (SELECT DISTINCT i.incident_id FROM i JOIN a ON a.dev = i.dev AND a.st >= i.opened_at AND a.st < i.span_end)
SELECT kind, count(*) AS incidents, count(c.incident_id) AS covered, count(c.incident_id) / count(*) AS coverage
FROM i LEFT JOIN c USING (incident_id) GROUP BY kind
"""

INCIDENT_CONTEXT_READINGS_SQL = f"""
SELECT i.incident_id, i.kind, s.device_id, s.event_time, s.temperature_c, s.vibration_mm_s, s.pressure_psi,
       (epoch_us(s.event_time) - epoch_us(i.opened_at)) / 1e6 AS offset_seconds
FROM incidents i JOIN silver_readings s ON {_MATCH.format(c='s.device_id')} = {_MATCH.format(c='i.device_id')}
 AND s.event_time >= i.opened_at - INTERVAL 1 HOUR AND s.event_time <= i.opened_at + INTERVAL 1 HOUR
"""

INCIDENT_DEDUP_SQL = f"""
WITH o AS (
  SELECT incident_id, opened_at,
         lag(opened_at) OVER g AS prev
  FROM incidents
  WINDOW g AS (PARTITION BY {_MATCH.format(c='device_id')}, kind, reported_by, notes ORDER BY opened_at, incident_id)),
m AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(opened_at) - epoch_us(prev) > 120000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY {_MATCH.format(c='device_id')}, kind, reported_by, notes
                  ORDER BY opened_at, incident_id ROWS UNBOUNDED PRECEDING) AS chain,
         {_MATCH.format(c='device_id')} AS dev, kind, reported_by, notes
  FROM o JOIN incidents USING (incident_id, opened_at)),
f AS (
  SELECT *, first_value(incident_id) OVER c AS original_id, first_value(opened_at) OVER c AS original_at
  FROM m WINDOW c AS (PARTITION BY dev, kind, reported_by, notes, chain ORDER BY opened_at, incident_id))
SELECT incident_id, original_id, (epoch_us(opened_at) - epoch_us(original_at)) / 1e6 AS seconds_after
FROM f WHERE incident_id <> original_id
"""

BACKTEST_INCIDENTS_SQL = f"""
WITH z AS (SELECT * FROM (VALUES (2.0), (2.5), (3.0), (3.5), (4.0)) AS t(z)),
f AS (
  SELECT CAST(z.z AS DOUBLE) AS z, {_MATCH.format(c='g.device_id')} AS dev, g."window".start AS st
  FROM gold_alerts g, z
  WHERE coalesce(g.temp_std IS NOT NULL AND abs(g.temp_mean) > z.z * g.temp_std, false)
     OR coalesce(g.vib_std IS NOT NULL AND abs(g.vib_mean) > z.z * g.vib_std, false)),
i AS (SELECT incident_id, opened_at, {_MATCH.format(c='device_id')} AS dev FROM incidents),
det AS (SELECT f.z, count(DISTINCT i.incident_id) AS detected FROM f JOIN i ON f.dev = i.dev
        AND f.st >= i.opened_at - INTERVAL 1 HOUR AND f.st < i.opened_at GROUP BY 1),
fl AS (SELECT z, count(*) AS flagged_rows,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.dev = f.dev AND i.opened_at > f.st
                                                  AND i.opened_at <= f.st + INTERVAL 1 HOUR)) AS false_alarm_rows
       FROM f GROUP BY 1)
SELECT CAST(z.z AS DOUBLE) AS z, (SELECT count(*) FROM incidents) AS incidents, coalesce(det.detected, 0) AS detected,
       coalesce(fl.flagged_rows, 0) AS flagged_rows, coalesce(fl.false_alarm_rows, 0) AS false_alarm_rows
FROM z LEFT JOIN det ON det.z = CAST(z.z AS DOUBLE) LEFT JOIN fl ON fl.z = CAST(z.z AS DOUBLE)
"""

INCIDENT_REPAIR_EFFECT_SQL = f"""
WITH p AS (
  SELECT incident_id, kind, {_MATCH.format(c='device_id')} AS dev, unnest([
    {{'period': 'before', 'lo': opened_at - INTERVAL 24 HOUR, 'hi': opened_at}},
    {{'period': 'during', 'lo': opened_at, 'hi': closed_at}},
    {{'period': 'after', 'lo': closed_at, 'hi': closed_at + INTERVAL 24 HOUR}}], recursive := true)
  FROM incidents WHERE closed_at > opened_at)
SELECT p.incident_id, p.period, p.kind, count(s.device_id) AS readings,
       avg(s.temperature_c) FILTER (WHERE isfinite(s.temperature_c)) AS temp_mean,
       avg(s.vibration_mm_s) FILTER (WHERE isfinite(s.vibration_mm_s)) AS vib_mean,
       avg(s.pressure_psi) FILTER (WHERE isfinite(s.pressure_psi)) AS pressure_mean
FROM p LEFT JOIN silver_readings s
  ON {_MATCH.format(c='s.device_id')} = p.dev AND s.event_time >= p.lo AND s.event_time < p.hi
GROUP BY ALL
"""

FAULT_SIGNATURES_SQL = f"""
WITH i AS (SELECT incident_id, kind, opened_at, {_MATCH.format(c='device_id')} AS dev FROM incidents
           WHERE incident_id NOT IN (SELECT incident_id FROM ({INCIDENT_DEDUP_SQL}))),
r AS (SELECT {_MATCH.format(c='device_id')} AS dev, event_time,
             CASE WHEN isfinite(temperature_c) THEN temperature_c END AS t,
             CASE WHEN isfinite(vibration_mm_s) THEN vibration_mm_s END AS v,
             CASE WHEN isfinite(pressure_psi) THEN pressure_psi END AS p
      FROM silver_readings),
u AS (SELECT dev, avg(t) AS tm, CASE WHEN min(t) < max(t) THEN stddev_samp(t) END AS ts,
             avg(v) AS vm, CASE WHEN min(v) < max(v) THEN stddev_samp(v) END AS vs,
             avg(p) AS pm, CASE WHEN min(p) < max(p) THEN stddev_samp(p) END AS ps
      FROM r GROUP BY dev),
h AS (SELECT i.incident_id, i.kind, g.h AS hours_before, avg((t - tm) / ts) AS t, avg((v - vm) / vs) AS v, avg((p - pm) / ps) AS p
      FROM i CROSS JOIN range(1, 25) AS g(h) JOIN r ON r.dev = i.dev
       AND r.event_time >= i.opened_at - to_hours(g.h) AND r.event_time < i.opened_at - to_hours(g.h - 1)
      JOIN u ON u.dev = r.dev GROUP BY ALL)
SELECT kind, CAST(hours_before AS INTEGER) AS hours_before, count(*) AS incidents,
       avg(t) AS temp_deviation, avg(v) AS vib_deviation, avg(p) AS pressure_deviation
FROM h GROUP BY kind, hours_before
"""
