"""Jobs over the cleaned readings: statistics, rules, history, labels and sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_Z, MEASURES
from fleetwatch.functions.columns import canonical_device_id
from fleetwatch.operators import approx, evaluation, history, rules, series, stats, trends
from fleetwatch.plans.common import load


def grade_windows_batch(spark: SparkSession, root: str, z: float = DEFAULT_Z) -> DataFrame:
    """Batch alert grading of every reading: one-minute statistics and severity, no watermark."""
    return rules.detect(load(spark, root, "silver_readings"), z=z, watermark=None)


def pressure_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-minute pressure statistics per device."""
    return stats.minute_profile(load(spark, root, "silver_readings"), "pressure_psi", "pres")


def multi_resolution_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and vibration statistics per minute, hour and day in one table."""
    return stats.multi_resolution(load(spark, root, "silver_readings"))


def window_zscore_flags(spark: SparkSession, root: str, z: float = DEFAULT_Z) -> DataFrame:
    """Per reading: z-score within its device-minute and the flags."""
    return rules.window_zscore(load(spark, root, "silver_readings"), z=z)


def rolling_zscore_flags(spark: SparkSession, root: str, lookback_seconds: int = 3_600,
                         z: float = DEFAULT_Z) -> DataFrame:
    """Per reading: z-score against the device's previous hour and the flags."""
    return rules.rolling_zscore(load(spark, root, "silver_readings"), lookback_seconds, z)


def device_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Reporting sessions per device split by silences of five minutes or more."""
    return history.activity_sessions(load(spark, root, "silver_readings"))


def reading_rate_per_window(spark: SparkSession, root: str, expected_per_minute: float = 60) -> DataFrame:
    """Readings per device-minute against the expected rate."""
    return history.reading_rate(load(spark, root, "silver_readings"), expected_per_minute)


def device_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily reading profile and alerted minutes per device."""
    return history.device_daily_summary(load(spark, root, "silver_readings"), load(spark, root, "gold_alerts"))


def device_drift_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change per day of each device's measures, robust against single wrong days."""
    return trends.drift(load(spark, root, "silver_readings"))



def device_inventory(spark: SparkSession, root: str) -> DataFrame:
    """First and last reading, volume, active days and spike share per device id."""
    return history.device_inventory(load(spark, root, "silver_readings"))


def spike_label_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of spike-labelled readings per device and day."""
    return history.spike_label_rate(load(spark, root, "silver_readings"))


def latest_reading_per_device(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each device's last reading as of a time (no limit by default)."""
    return history.latest_reading(load(spark, root, "silver_readings"), as_of)


def nonfinite_measures(spark: SparkSession, root: str) -> DataFrame:
    """Readings carrying NaN or infinite measures."""
    return history.nonfinite_measures(load(spark, root, "silver_readings"))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered more than once with different measures."""
    return history.conflicting_duplicates(load(spark, root, "silver_readings"))


def stuck_sensor_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows where temperature or vibration stays constant over three or more readings."""
    return history.stuck_windows(load(spark, root, "silver_readings"))


def inject_spikes(spark: SparkSession, root: str, prob: float = 0.01, factor=(2.5, 4.0),
                  seed: int = 7) -> DataFrame:
    """Labelled test data: a keyed-random share of readings scaled into spikes."""
    return evaluation.inject_spikes(load(spark, root, "silver_readings"), prob, factor, seed)


def backtest_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision and recall of the window z rule per threshold."""
    return evaluation.backtest(load(spark, root, "silver_readings"))


def threshold_sweep_best_z(spark: SparkSession, root: str) -> DataFrame:
    """The threshold from 1.0 to 5.0 with the best F1 against the spike label."""
    return evaluation.best_threshold(load(spark, root, "silver_readings"))


def approx_device_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of temperature and vibration per device."""
    return approx.device_quantiles(load(spark, root, "silver_readings"))


def heavy_hitter_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices producing at least one percent of all readings."""
    return approx.heavy_hitters(load(spark, root, "silver_readings"))


def approx_distinct_devices(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct senders per broker hour."""
    return approx.distinct_senders_per_hour(load(spark, root, "sensor_messages"))


def approx_lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery-delay quantiles per topic partition."""
    return approx.lateness_quantiles(load(spark, root, "sensor_messages"))


def device_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Device ids written in more than one way across readings and incidents."""
    silver = load(spark, root, "silver_readings").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("silver_rows"))
    incidents = load(spark, root, "incidents").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("incident_rows"))
    forms = (silver.join(incidents, "device_id", "full_outer")
             .select(canonical_device_id("device_id").alias("canonical"), F.col("device_id").alias("variant"),
                     F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
                     F.coalesce("incident_rows", F.lit(0)).alias("incident_rows")))
    multi = forms.groupBy("canonical").agg(F.count(F.lit(1)).alias("_forms")).where(F.col("_forms") >= 2)
    return forms.join(multi, "canonical", "left_semi")


def regular_device_series(spark: SparkSession, root: str) -> DataFrame:
    """Each device's measures at regular ten-second times, on straight lines between its readings."""
    return series.regular_series(load(spark, root, "silver_readings"))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

def _minute_sql(col: str = "event_time", micros: int = 60_000_000) -> str:
    return f"make_timestamp(epoch_us({col}) // {micros} * {micros})"


GRADE_WINDOWS_BATCH_SQL = f"""
WITH s AS (
  SELECT {_minute_sql()} AS ws, device_id,
         avg(temperature_c) AS temp_mean, stddev_samp(temperature_c) AS temp_std,
         avg(vibration_mm_s) AS vib_mean, stddev_samp(vibration_mm_s) AS vib_std
  FROM silver_readings GROUP BY 1, 2),
f AS (
  SELECT *, coalesce(temp_std IS NOT NULL AND abs(temp_mean) > 3.0 * temp_std, false) AS is_temp_anomaly,
            coalesce(vib_std IS NOT NULL AND abs(vib_mean) > 3.0 * vib_std, false) AS is_vibration_anomaly
  FROM s)
SELECT {{'start': ws, 'end': ws + INTERVAL 1 MINUTE}} AS "window", device_id, temp_mean, temp_std, vib_mean, vib_std,
       is_temp_anomaly, is_vibration_anomaly,
       CASE WHEN is_temp_anomaly AND is_vibration_anomaly THEN 'critical'
            WHEN is_temp_anomaly OR is_vibration_anomaly THEN 'warning' ELSE 'normal' END AS alert_severity
FROM f
"""

PRESSURE_WINDOW_STATS_SQL = f"""
SELECT {_minute_sql()} AS window_start, device_id, count(*) AS readings, avg(pressure_psi) AS pres_mean,
       stddev_samp(pressure_psi) AS pres_std, min(pressure_psi) AS pres_min, max(pressure_psi) AS pres_max
FROM silver_readings GROUP BY 1, 2
"""

MULTI_RESOLUTION_ROLLUP_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS resolution, {_minute_sql(micros=secs * 1_000_000)} AS period_start, device_id,
       count(*) AS readings, avg(temperature_c) AS temp_mean, stddev_samp(temperature_c) AS temp_std,
       avg(vibration_mm_s) AS vib_mean, stddev_samp(vibration_mm_s) AS vib_std
FROM silver_readings GROUP BY 2, 3
""" for name, secs in (("minute", 60), ("hour", 3600), ("day", 86400)))

WINDOW_ZSCORE_FLAGS_SQL = f"""
WITH g AS (
  SELECT device_id, event_time, {_minute_sql()} AS window_start, temperature_c, vibration_mm_s,
         avg(temperature_c) OVER w AS tm, stddev_samp(temperature_c) OVER w AS ts,
         avg(vibration_mm_s) OVER w AS vm, stddev_samp(vibration_mm_s) OVER w AS vs
  FROM silver_readings
  WINDOW w AS (PARTITION BY device_id, {_minute_sql()})),
z AS (
  SELECT device_id, event_time, window_start,
         CASE WHEN ts IS NOT NULL AND ts <> 0 THEN (temperature_c - tm) / ts END AS temp_z,
         CASE WHEN vs IS NOT NULL AND vs <> 0 THEN (vibration_mm_s - vm) / vs END AS vib_z
  FROM g)
SELECT *, coalesce(NOT isnan(temp_z) AND abs(temp_z) > 3.0, false) AS temp_flag,
          coalesce(NOT isnan(vib_z) AND abs(vib_z) > 3.0, false) AS vib_flag
FROM z
"""

ROLLING_ZSCORE_FLAGS_SQL = """
WITH g AS (
  SELECT device_id, event_time, temperature_c, vibration_mm_s,
         count(*) OVER w AS history_n,
         avg(temperature_c) OVER w AS tm, stddev_samp(temperature_c) OVER w AS ts,
         avg(vibration_mm_s) OVER w AS vm, stddev_samp(vibration_mm_s) OVER w AS vs
  FROM silver_readings
  WINDOW w AS (PARTITION BY device_id ORDER BY event_time
               RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP)),
z AS (
  SELECT device_id, event_time, history_n,
         CASE WHEN ts IS NOT NULL AND ts <> 0 THEN (temperature_c - tm) / ts END AS temp_z,
         CASE WHEN vs IS NOT NULL AND vs <> 0 THEN (vibration_mm_s - vm) / vs END AS vib_z
  FROM g)
SELECT *, coalesce(NOT isnan(temp_z) AND abs(temp_z) > 3.0, false) AS temp_flag,
          coalesce(NOT isnan(vib_z) AND abs(vib_z) > 3.0, false) AS vib_flag
FROM z
"""

DEVICE_ACTIVITY_SESSIONS_SQL = """
WITH o AS (
  SELECT device_id, event_time, injected_anomaly,
         lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS prev
  FROM silver_readings),
m AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS s
  FROM o)
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS readings,
       count(*) FILTER (WHERE injected_anomaly) AS spikes
FROM m GROUP BY device_id, s
"""

READING_RATE_PER_WINDOW_SQL = f"""
SELECT {_minute_sql()} AS window_start, device_id, count(*) AS readings,
       count(DISTINCT event_time) AS distinct_times, count(*) / 60.0 AS rate_ratio
FROM silver_readings GROUP BY 1, 2
"""

_DAY_SQL = "CAST(make_timestamp(epoch_us({c}) // 86400000000 * 86400000000) AS DATE)"

DEVICE_DAILY_SUMMARY_SQL = f"""
WITH r AS (
  SELECT {_DAY_SQL.format(c='event_time')} AS day, device_id, count(*) AS readings,
         min(temperature_c) AS temp_min, max(temperature_c) AS temp_max, avg(temperature_c) AS temp_mean,
         avg(vibration_mm_s) AS vib_mean, avg(pressure_psi) AS pressure_mean,
         count(*) FILTER (WHERE injected_anomaly) AS spikes
  FROM silver_readings GROUP BY 1, 2),
a AS (
  SELECT {_DAY_SQL.format(c='"window".start')} AS day, device_id,
         count(DISTINCT CASE WHEN alert_severity <> 'normal' THEN "window".start END) AS alert_minutes
  FROM gold_alerts GROUP BY 1, 2)
SELECT coalesce(r.day, a.day) AS day, coalesce(r.device_id, a.device_id) AS device_id, readings, temp_min,
       temp_max, temp_mean, vib_mean, pressure_mean, spikes, alert_minutes
FROM r FULL OUTER JOIN a ON r.day = a.day AND r.device_id = a.device_id
"""

DEVICE_INVENTORY_SQL = f"""
SELECT device_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS readings,
       count(DISTINCT {_DAY_SQL.format(c='event_time')}) AS active_days,
       CASE WHEN count(injected_anomaly) > 0
            THEN (count(*) FILTER (WHERE injected_anomaly)) / count(injected_anomaly) END AS spike_share
FROM silver_readings GROUP BY 1
"""

SPIKE_LABEL_RATE_SQL = f"""
SELECT {_DAY_SQL.format(c='event_time')} AS day, device_id, count(*) AS readings,
       count(injected_anomaly) AS labelled, count(*) FILTER (WHERE injected_anomaly) AS spikes,
       CASE WHEN count(injected_anomaly) > 0
            THEN (count(*) FILTER (WHERE injected_anomaly)) / count(injected_anomaly) END AS spike_rate
FROM silver_readings GROUP BY 1, 2
"""

NONFINITE_MEASURES_SQL = """
SELECT *, concat_ws(',', CASE WHEN NOT isfinite(temperature_c) THEN 'temperature_c' END,
                         CASE WHEN NOT isfinite(vibration_mm_s) THEN 'vibration_mm_s' END,
                         CASE WHEN NOT isfinite(pressure_psi) THEN 'pressure_psi' END) AS bad_fields
FROM silver_readings
WHERE NOT (isfinite(temperature_c) AND isfinite(vibration_mm_s) AND isfinite(pressure_psi))
"""

CONFLICTING_DUPLICATES_SQL = """
SELECT device_id, event_time, count(*) AS copies, min(temperature_c) AS temp_min, max(temperature_c) AS temp_max
FROM silver_readings GROUP BY 1, 2
HAVING min(temperature_c) IS DISTINCT FROM max(temperature_c)
    OR min(vibration_mm_s) IS DISTINCT FROM max(vibration_mm_s)
    OR min(pressure_psi) IS DISTINCT FROM max(pressure_psi)
"""

STUCK_SENSOR_WINDOWS_SQL = f"""
SELECT * FROM (
  SELECT {_minute_sql()} AS window_start, device_id, count(*) AS readings,
         min(temperature_c) = max(temperature_c) AS stuck_temperature,
         min(vibration_mm_s) = max(vibration_mm_s) AS stuck_vibration
  FROM silver_readings GROUP BY 1, 2)
WHERE readings >= 3 AND (stuck_temperature OR stuck_vibration)
"""

INJECT_SPIKES_SQL = """
WITH u AS (
  SELECT *,
    CAST(('0x' || substr(md5('7|spike|' || device_id || '|' || CAST(epoch_us(event_time) AS VARCHAR)), 1, 13))
         AS BIGINT) / 4503599627370496.0 AS u1,
    CAST(('0x' || substr(md5('7|factor|' || device_id || '|' || CAST(epoch_us(event_time) AS VARCHAR)), 1, 13))
         AS BIGINT) / 4503599627370496.0 AS u2
  FROM silver_readings)
SELECT device_id, event_time,
       CASE WHEN u1 < 0.01 THEN temperature_c * (2.5 + 1.5 * u2) ELSE temperature_c END AS temperature_c,
       CASE WHEN u1 < 0.01 THEN vibration_mm_s * (2.5 + 1.5 * u2) ELSE vibration_mm_s END AS vibration_mm_s,
       pressure_psi, u1 < 0.01 AS injected_anomaly
FROM u
"""

BACKTEST_THRESHOLDS_SQL = f"""
WITH g AS (
  SELECT injected_anomaly AS label, temperature_c, vibration_mm_s,
         avg(temperature_c) OVER w AS tm, stddev_samp(temperature_c) OVER w AS ts,
         avg(vibration_mm_s) OVER w AS vm, stddev_samp(vibration_mm_s) OVER w AS vs
  FROM silver_readings
  WINDOW w AS (PARTITION BY device_id, {_minute_sql()})),
z AS (
  SELECT label,
         CASE WHEN ts IS NOT NULL AND ts <> 0 THEN (temperature_c - tm) / ts END AS tz,
         CASE WHEN vs IS NOT NULL AND vs <> 0 THEN (vibration_mm_s - vm) / vs END AS vz
  FROM g WHERE label IS NOT NULL),
s AS (
  SELECT label, greatest(CASE WHEN NOT isnan(tz) THEN abs(tz) END, CASE WHEN NOT isnan(vz) THEN abs(vz) END) AS score
  FROM z),
c AS (
  SELECT t AS threshold,
         count(*) FILTER (WHERE coalesce(score > t, false) AND label) AS tp,
         count(*) FILTER (WHERE coalesce(score > t, false) AND NOT label) AS fp,
         count(*) FILTER (WHERE NOT coalesce(score > t, false) AND label) AS fn,
         count(*) FILTER (WHERE NOT coalesce(score > t, false) AND NOT label) AS tn
  FROM s, (VALUES (2.0), (2.5), (3.0), (3.5), (4.0)) AS th(t) GROUP BY t)
SELECT CAST(threshold AS DOUBLE) AS threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""

HEAVY_HITTER_DEVICES_SQL = """
SELECT device_id, count(*) AS est_rows, count(*) / (SELECT count(*) FROM silver_readings) AS share
FROM silver_readings GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_readings)
"""

DEVICE_ID_VARIANTS_SQL = """
WITH forms AS (
  SELECT coalesce(s.device_id, i.device_id) AS variant, coalesce(s.n, 0) AS silver_rows,
         coalesce(i.n, 0) AS incident_rows
  FROM (SELECT device_id, count(*) AS n FROM silver_readings GROUP BY 1) s
  FULL OUTER JOIN (SELECT device_id, count(*) AS n FROM incidents GROUP BY 1) i ON s.device_id = i.device_id),
c AS (
  SELECT regexp_replace(lower(regexp_replace(variant, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')), '\\p{Pd}', '-', 'g')
           AS canonical, variant, silver_rows, incident_rows
  FROM forms)
SELECT canonical, variant, silver_rows, incident_rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY 1 HAVING count(*) >= 2)
"""


def device_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per UTC day in which each device reported, and their share of the day."""
    return history.daily_uptime(load(spark, root, "silver_readings"))


DEVICE_UPTIME_DAILY_SQL = f"""
SELECT {_DAY_SQL.format(c='event_time')} AS day, device_id,
       count(DISTINCT epoch_us(event_time) // 60000000) AS reporting_minutes,
       count(DISTINCT epoch_us(event_time) // 60000000) / 1440.0 AS uptime_share
FROM silver_readings GROUP BY 1, 2
"""

THRESHOLD_SWEEP_BEST_Z_SQL = f"""
WITH g AS (
  SELECT injected_anomaly AS label, temperature_c, vibration_mm_s,
         avg(temperature_c) OVER w AS tm, stddev_samp(temperature_c) OVER w AS ts,
         avg(vibration_mm_s) OVER w AS vm, stddev_samp(vibration_mm_s) OVER w AS vs
  FROM silver_readings
  WINDOW w AS (PARTITION BY device_id, {_minute_sql()})),
z AS (
  SELECT label,
         CASE WHEN ts IS NOT NULL AND ts <> 0 THEN (temperature_c - tm) / ts END AS tz,
         CASE WHEN vs IS NOT NULL AND vs <> 0 THEN (vibration_mm_s - vm) / vs END AS vz
  FROM g WHERE label IS NOT NULL),
s AS (
  SELECT label, greatest(CASE WHEN NOT isnan(tz) THEN abs(tz) END, CASE WHEN NOT isnan(vz) THEN abs(vz) END) AS score
  FROM z),
c AS (
  SELECT t AS threshold,
         count(*) FILTER (WHERE coalesce(score > t, false) AND label) AS tp,
         count(*) FILTER (WHERE coalesce(score > t, false) AND NOT label) AS fp,
         count(*) FILTER (WHERE NOT coalesce(score > t, false) AND label) AS fn
  FROM s, (SELECT round(1.0 + i / 10.0, 1) AS t FROM range(0, 41) AS r(i)) AS th GROUP BY t),
f AS (
  SELECT CAST(threshold AS DOUBLE) AS best_z,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM c)
SELECT best_z, f1, precision, recall FROM f ORDER BY f1 DESC NULLS LAST, best_z ASC LIMIT 1
"""


def gold_window_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per device-minute: readings in silver against alert rows in gold, with a status."""
    return history.window_completeness(load(spark, root, "silver_readings"), load(spark, root, "gold_alerts"))


GOLD_WINDOW_COMPLETENESS_SQL = f"""
WITH r AS (SELECT {_minute_sql()} AS window_start, device_id, count(*) AS readings FROM silver_readings GROUP BY 1, 2),
g AS (SELECT make_timestamp(epoch_us("window".start)) AS window_start, device_id, count(*) AS gold_rows
      FROM gold_alerts GROUP BY 1, 2)
SELECT coalesce(r.window_start, g.window_start) AS window_start, coalesce(r.device_id, g.device_id) AS device_id,
       coalesce(readings, 0) AS readings, coalesce(gold_rows, 0) AS gold_rows,
       CASE WHEN gold_rows IS NULL THEN 'missing_in_gold' WHEN readings IS NULL THEN 'no_readings'
            ELSE 'present' END AS status
FROM r FULL OUTER JOIN g ON r.window_start = g.window_start AND r.device_id = g.device_id
"""

DEVICE_DRIFT_TREND_SQL = """
WITH d AS (
  SELECT device_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
         avg(temperature_c) FILTER (WHERE isfinite(temperature_c)) AS t,
         avg(vibration_mm_s) FILTER (WHERE isfinite(vibration_mm_s)) AS v,
         avg(pressure_psi) FILTER (WHERE isfinite(pressure_psi)) AS p
  FROM silver_readings GROUP BY ALL),
s AS (
  SELECT a.device_id, median((b.t - a.t) / (b.day - a.day)) AS temp_trend,
         median((b.v - a.v) / (b.day - a.day)) AS vib_trend, median((b.p - a.p) / (b.day - a.day)) AS pressure_trend
  FROM d a JOIN d b ON a.device_id = b.device_id AND a.day < b.day GROUP BY 1)
SELECT device_id, n AS days, temp_trend, vib_trend, pressure_trend
FROM (SELECT device_id, count(*) AS n FROM d GROUP BY 1) LEFT JOIN s USING (device_id)
"""


def _series_sql(measure: str) -> str:
    return f"""
  SELECT device_id, make_timestamptz(g * 10000000) AS grid_time, '{measure}' AS measure,
         CASE WHEN g * 10000000 = us THEN v ELSE v + (next_v - v) * (g * 10000000 - us) / (next_us - us) END AS v
  FROM (SELECT *, unnest(range((us + 9999999) // 10000000,
                               CASE WHEN next_us - us < 300000000 THEN (next_us + 9999999) // 10000000
                                    ELSE us // 10000000 + 1 END)) AS g
        FROM (SELECT *, lead(us) OVER w AS next_us, lead(v) OVER w AS next_v
              FROM (SELECT device_id, epoch_us(event_time) AS us, avg(DISTINCT {measure}) AS v
                    FROM silver_readings WHERE isfinite({measure}) GROUP BY ALL)
              WINDOW w AS (PARTITION BY device_id ORDER BY us)))"""


REGULAR_DEVICE_SERIES_SQL = f"""
WITH l AS ({" UNION ALL ".join(_series_sql(m) for m in MEASURES)})
SELECT device_id, grid_time, {", ".join(f"max(v) FILTER (WHERE measure = '{m}') AS {m}" for m in MEASURES)}
FROM l GROUP BY device_id, grid_time
"""
