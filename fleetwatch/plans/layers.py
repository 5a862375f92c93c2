"""Layer jobs (capture, cleaning, detection) and table repairs, run over given tables.

Streaming jobs run bounded (``availableNow``) on fresh tables and checkpoints
under the session's shared work folder and return the table they appended to,
read back.  Repairs write a new table and never touch their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_Z, WATERMARK_DELAY
from fleetwatch.functions.columns import utc_day
from fleetwatch.operators import cleaning, history, latency, rules, stats, topic
from fleetwatch.operators.messages import capture_raw
from fleetwatch.operators.notifications import NOTIFICATION_SCHEMA
from fleetwatch.operators.past_hour import PAST_ALERT_SCHEMA
from fleetwatch.operators.sequence import row_at_rank
from fleetwatch.plans.common import load, source_path
from fleetwatch.plans.raw import stats_differ
from fleetwatch.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from fleetwatch.sources.ranges import read_ranges, replace_range
from fleetwatch.sources.tables import (
    read_table,
    read_table_stream,
    run_bounded,
    write_table,
)
from fleetwatch.sources.workspace import new_work_dir
from fleetwatch.streaming import jobs


def ingest_messages_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Capture every message of the topic into a new bronze table with its log position."""
    out = new_work_dir(spark, "ingest")
    jobs.ingest(spark, source_path(root, "sensor_messages"), f"{out}/bronze", f"{out}/_checkpoints/bronze",
                source_format="parquet", available_now=True)
    return read_table(spark, f"{out}/bronze")


def resume_ingest_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Restart the capture from bronze's committed positions; return the rows it appended.

    The given bronze table is left untouched: the resumed capture appends to
    a new table under the work folder.
    """
    out = new_work_dir(spark, "resume-ingest")
    jobs.resume_ingest(spark, source_path(root, "sensor_messages"), load(spark, root, "bronze_readings"),
                       f"{out}/bronze_appended", source_format="parquet")
    return read_table(spark, f"{out}/bronze_appended")


def merge_messages_into_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze after an idempotent merge of the topic keyed by log position.

    Only the messages that bronze lacks are written, to a table of their own;
    the result reads both, so a merge costs what it adds.
    """
    out = new_work_dir(spark, "merge-bronze")
    bronze = load(spark, root, "bronze_readings")
    write_table(topic.missing_from_bronze(load(spark, root, "sensor_messages"), bronze), f"{out}/added")
    return bronze.unionByName(read_table(spark, f"{out}/added"))


def repair_positions(spark: SparkSession, bronze: DataFrame, out: str) -> dict:
    """Write bronze with one row per log position to ``out``, and a one-row report beside it.

    The report (``out/_report``) counts the rows before and after and the
    repeated rows removed.
    """
    write_table(topic.dedup_positions(bronze), f"{out}/bronze")
    written = read_table(spark, f"{out}/bronze")
    before = bronze.agg(F.count(F.lit(1))).scalar()
    after = written.agg(F.count(F.lit(1))).scalar()
    report = spark.range(1).select(before.alias("rows_before"), after.alias("rows_after"),
                                   (before - after).alias("removed"))
    write_table(report, f"{out}/_report")
    return read_table(spark, f"{out}/_report").first().asDict()


def dedup_bronze_positions(spark: SparkSession, root: str) -> DataFrame:
    """Bronze with one row per log position, written as a new table with a report of removed rows."""
    out = new_work_dir(spark, "dedup-bronze")
    repair_positions(spark, load(spark, root, "bronze_readings"), out)
    return read_table(spark, f"{out}/bronze")


def refine_bronze_to_silver(spark: SparkSession, root: str, watermark: str = WATERMARK_DELAY) -> DataFrame:
    """Stream bronze through parsing, validation and watermarked dedup into a new silver table.

    Rejected rows are kept in a dead-letter table beside silver.
    """
    out = new_work_dir(spark, "refine")
    jobs.refine(spark, source_path(root, "bronze_readings"), f"{out}/silver", f"{out}/_checkpoints/silver",
                dead_letter_path=f"{out}/dead_letters", dead_letter_checkpoint=f"{out}/_checkpoints/dead_letters",
                watermark=watermark, available_now=True)
    return read_table(spark, f"{out}/silver")


def stream_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """One bronze stream feeding silver and a dead-letter table; returns the dead letters."""
    out = new_work_dir(spark, "dead-letters")
    jobs.refine(spark, source_path(root, "bronze_readings"), f"{out}/silver", f"{out}/_checkpoints/silver",
                dead_letter_path=f"{out}/dead_letters", dead_letter_checkpoint=f"{out}/_checkpoints/dead_letters",
                available_now=True)
    return read_table(spark, f"{out}/dead_letters", recursive=True)


def detect_silver_to_gold(spark: SparkSession, root: str, z: float = DEFAULT_Z) -> DataFrame:
    """Stream silver through one-minute statistics and grading into a new gold table."""
    out = new_work_dir(spark, "detect")
    jobs.detect(spark, source_path(root, "silver_readings"), f"{out}/gold", f"{out}/_checkpoints/gold", z=z,
                available_now=True)
    return read_table(spark, f"{out}/gold", schema=GOLD_SCHEMA)


def run_all_layers(spark: SparkSession, root: str, z: float = DEFAULT_Z) -> DataFrame:
    """Topic to bronze to silver to gold with one checkpoint per layer; returns gold."""
    out = new_work_dir(spark, "pipeline")
    result = jobs.run_pipeline(spark, source_path(root, "sensor_messages"), out, source_format="parquet", z=z,
                               available_now=True)
    return read_table(spark, result["paths"]["gold"], schema=GOLD_SCHEMA)


def live_detection_with_clock_guard(spark: SparkSession, root: str, z: float = DEFAULT_Z) -> DataFrame:
    """All three jobs from nothing on an arriving topic, one delivery for each UTC day; returns the alert table.

    Each delivery is new files in the source folder, and a bounded run on the
    same checkpoints takes them through all layers before the next arrives.
    Readings from clocks ahead of their arrival are set aside, so that they
    cannot make the readings of all other devices late.
    """
    out = new_work_dir(spark, "live-detection")
    messages = load(spark, root, "sensor_messages")
    days = [r[0] for r in messages.select(utc_day("timestamp").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        write_table(messages.where(utc_day("timestamp") == F.lit(day)), f"{out}/topic", mode="append")
        jobs.run_pipeline(spark, f"{out}/topic", out, source_format="parquet", z=z, available_now=True, clock_guard=True)
    return read_table(spark, f"{out}/gold", schema=GOLD_SCHEMA) if days else spark.createDataFrame([], GOLD_SCHEMA)


def stream_alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """Detection latency of live alerts over the topic: from the moment a window could close to its emission."""
    valid = cleaning.valid_readings(capture_raw(load(spark, root, "sensor_messages")))
    return latency.alert_latency(valid.select("device_id", "event_time", "kafka_timestamp").checkpoint())


def correct_late_alerts(spark: SparkSession, root: str, z: float = DEFAULT_Z) -> DataFrame:
    """Alert rows regraded with the readings that came after their emission.

    The table as live detection left it is written first; merging the
    corrections replaces outdated rows and adds missing ones.  Merging them
    again changes nothing.
    """
    out = new_work_dir(spark, "correct-alerts")
    valid = cleaning.valid_readings(load(spark, root, "bronze_readings")).where(~latency.clock_ahead())
    readings = cleaning.deduplicate(
        valid, watermark=None, columns=(*cleaning.READING_COLUMNS, "kafka_timestamp")).checkpoint()
    write_table(latency.alerts_on_time(readings, z), f"{out}/gold")
    corrections = latency.regraded_windows(readings, z).where("late_readings > 0").checkpoint()
    write_table(merge_alerts(read_table(spark, f"{out}/gold"), corrections.select(*rules.GOLD_COLUMNS)), f"{out}/gold_corrected")
    return corrections


def alert_notifications(spark: SparkSession, root: str, repeat_seconds: int = 3_600) -> DataFrame:
    """Notifications for technicians from the stream of alert rows: once for each problem, again when it worsens or lasts."""
    out = new_work_dir(spark, "notifications")
    jobs.notify(spark, source_path(root, "gold_alerts"), f"{out}/notifications", f"{out}/_checkpoints/notifications",
                repeat_seconds=repeat_seconds, available_now=True)
    return read_table(spark, f"{out}/notifications", schema=NOTIFICATION_SCHEMA, recursive=True)


def live_rolling_alerts(spark: SparkSession, root: str, z: float = DEFAULT_Z) -> DataFrame:
    """Alert rows graded live against each device's own past hour, for minutes closed by the watermark."""
    out = new_work_dir(spark, "rolling-alerts")
    jobs.detect_against_past(spark, source_path(root, "silver_readings"), f"{out}/alerts", f"{out}/_checkpoints/alerts",
                             z=z, available_now=True)
    return read_table(spark, f"{out}/alerts", schema=PAST_ALERT_SCHEMA, recursive=True)


def stream_dedup_restart(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning stopped after the first half of bronze and restarted on its checkpoint with the rest.

    Bronze is split at its median broker time; each half arrives as new files
    in the stream's input folder and is processed as one batch.  Returns the
    final silver table.
    """
    out = new_work_dir(spark, "dedup-restart")
    bronze = load(spark, root, "bronze_readings")
    n = bronze.count()
    if n == 0:
        return spark.createDataFrame([], SILVER_SCHEMA)
    lower = row_at_rank(bronze, "kafka_timestamp", (n - 1) // 2)["kafka_timestamp"]
    upper = row_at_rank(bronze, "kafka_timestamp", n // 2)["kafka_timestamp"]
    median = lower + (upper - lower) / 2
    early = F.col("kafka_timestamp") <= F.lit(median)
    write_table(bronze.where(early), f"{out}/input", mode="append")
    jobs.refine(spark, f"{out}/input", f"{out}/silver", f"{out}/_checkpoints/silver", available_now=True)
    write_table(bronze.where(~early), f"{out}/input", mode="append")
    jobs.refine(spark, f"{out}/input", f"{out}/silver", f"{out}/_checkpoints/silver", available_now=True)
    return read_table(spark, f"{out}/silver").select(*cleaning.READING_COLUMNS)


def _bounded_stream(spark: SparkSession, root: str, job: str, transform) -> DataFrame:
    out = new_work_dir(spark, job)
    silver = read_table_stream(spark, source_path(root, "silver_readings"), SILVER_SCHEMA)
    run_bounded(transform(silver), f"{out}/result", f"{out}/_checkpoints/result")
    return read_table(spark, f"{out}/result")


def stream_window_zscore(spark: SparkSession, root: str, z: float = DEFAULT_Z) -> DataFrame:
    """Streaming window form of the per-reading z rule, for windows closed by the watermark."""
    return _bounded_stream(spark, root, "stream-window-zscore", lambda s: rules.window_spread(s, z=z))


def stream_sliding_stats(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute sliding statistics every minute, closed by the watermark."""
    return _bounded_stream(spark, root, "stream-sliding", stats.sliding_stats)


def stream_device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions from the reading stream (five-minute gap), closed by the watermark."""
    return _bounded_stream(spark, root, "stream-sessions", stats.sessions)


def stream_batch_parity(spark: SparkSession, root: str, tolerance: float = 1e-9) -> DataFrame:
    """Windows where the stream detector and the batch detector disagree (closed windows only)."""
    streamed = detect_silver_to_gold(spark, root)
    silver = load(spark, root, "silver_readings")
    horizon = silver.agg(F.max("event_time")).scalar() - F.expr(f"INTERVAL {WATERMARK_DELAY}")
    batch = rules.detect(silver, watermark=None).where(F.col("window.end") <= horizon)
    cols = ("temp_mean", "temp_std", "vib_mean", "vib_std")
    flags = ("is_temp_anomaly", "is_vibration_anomaly", "alert_severity")
    s = streamed.select("window", "device_id", *[F.col(c).alias(f"s_{c}") for c in cols + flags],
                        F.lit(True).alias("_s"))
    b = batch.select("window", "device_id", *[F.col(c).alias(f"b_{c}") for c in cols + flags],
                     F.lit(True).alias("_b"))
    j = s.join(b, ["window", "device_id"], "full_outer")
    differ = F.lit(False)
    for c in cols:
        differ = differ | stats_differ(f"s_{c}", f"b_{c}", tolerance)
    for c in flags:
        differ = differ | ~F.col(f"s_{c}").eqNullSafe(F.col(f"b_{c}"))
    side = F.when(F.col("_b").isNull(), "stream_only").when(F.col("_s").isNull(), "batch_only").when(differ, "both")
    return j.select("window", "device_id", side.alias("side")).where(F.col("side").isNotNull())


def stream_fleet_kpis(spark: SparkSession, root: str, watermark: str = "10 minutes") -> DataFrame:
    """Fleet headline counts kept current as alert rows stream in; returns the newest window's counts.

    A streaming aggregation per window end in update mode; each micro-batch
    writes its updated windows, tagged with the batch id, to its own folder
    of a KPI table, and the report reads the newest window's latest version.  The device set per
    window is bounded by the fleet size.
    """
    out = new_work_dir(spark, "stream-kpis")
    alerts = read_table_stream(spark, source_path(root, "gold_alerts"), GOLD_SCHEMA)
    kpis = (alerts.select(F.col("window.end").alias("window_end"), "device_id", "alert_severity")
            .withWatermark("window_end", watermark)
            .groupBy("window_end")
            .agg(F.size(F.collect_set("device_id")).cast("long").alias("devices_reporting"),
                 F.count_if(F.col("alert_severity") == "critical").alias("critical_alerts"),
                 F.count_if(F.col("alert_severity") == "warning").alias("warning_alerts")))
    path = f"{out}/kpis"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # one folder per micro-batch, overwritten when a batch is replayed after a failure
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{path}/batch-{batch_id:012d}"))

    query = (kpis.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{out}/_checkpoints/kpis").trigger(availableNow=True).start())
    query.awaitTermination()
    table = read_table(spark, path, recursive=True)
    newest = table.where(F.col("window_end") == table.agg(F.max("window_end")).scalar())
    return newest.where(F.col("batch_id") == newest.agg(F.max("batch_id")).scalar()).drop("batch_id")


# -- repairs, exports and backfills ----------------------------------------------------


def dedup_silver_history(spark: SparkSession, root: str) -> DataFrame:
    """Silver with one reading per device and event time, written as a new table."""
    out = new_work_dir(spark, "dedup-silver")
    write_table(history.dedup_history(load(spark, root, "silver_readings")), f"{out}/silver")
    return read_table(spark, f"{out}/silver")


def merge_alerts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Alert table after merging ``updates`` keyed on (window, device_id): updates win, one row stays for each key."""
    keys = ["window", "device_id"]
    current = history.any_copy(updates, keys, list(rules.GOLD_COLUMNS))
    kept = existing.join(current.select(*keys), keys, "left_anti")
    return history.any_copy(kept, keys, list(rules.GOLD_COLUMNS)).unionByName(current)


def upsert_gold_reruns(spark: SparkSession, root: str) -> DataFrame:
    """One current alert row per window and device: rows of keys stored again are merged into the alert table."""
    out = new_work_dir(spark, "upsert-gold")
    gold = load(spark, root, "gold_alerts")
    repeated = gold.groupBy("window", "device_id").count().where("count > 1")
    reruns = gold.join(repeated.select("window", "device_id"), ["window", "device_id"], "left_semi")
    write_table(merge_alerts(gold, reruns), f"{out}/gold")
    return read_table(spark, f"{out}/gold")


def regrade_alerts(spark: SparkSession, root: str, z: float = 2.5) -> DataFrame:
    """Stored window statistics re-graded under a new threshold, written as a new table."""
    out = new_work_dir(spark, "regrade")
    write_table(rules.regrade(load(spark, root, "gold_alerts"), z), f"{out}/gold")
    return read_table(spark, f"{out}/gold")


def export_daily_partitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Silver written to one folder per UTC day; rerunning replaces only the days it holds."""
    out = out or new_work_dir(spark, "export-daily")
    silver = load(spark, root, "silver_readings").withColumn("day", utc_day("event_time"))
    write_table(silver.hint("rebalance", F.col("day")), out, mode="overwrite", partition_by=["day"], dynamic_overwrite=True)
    return read_table(spark, out, schema=silver.schema).select(*cleaning.READING_COLUMNS, "day")


def target_file_count(spark: SparkSession, path: str, target_bytes: int) -> int:
    """Files needed to hold the table at ``path`` in files of about ``target_bytes``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(hpath).getLength()
    return max(1, -(-int(size) // int(target_bytes)))


def compact(spark: SparkSession, source: str, target: str, target_bytes: int = 128 * 1024 * 1024,
            sort_by=("topic", "partition", "offset")) -> str:
    """Rewrite a table into files of about ``target_bytes`` at a new location.

    Rows are range-partitioned on ``sort_by`` so each output file covers a
    contiguous key range (good min/max statistics for later pruning).  The
    source is read, never modified, and stays readable until callers switch
    to ``target``.
    """
    df = read_table(spark, source)
    n = target_file_count(spark, source, target_bytes)
    keys = [c for c in sort_by if c in df.columns]
    shaped = df.repartitionByRange(n, *keys) if keys else df.repartition(n)
    write_table(shaped.sortWithinPartitions(*keys) if keys else shaped, target)
    return target


def compact_table(spark: SparkSession, root: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Bronze rewritten into fewer, larger files at a new location; rows unchanged."""
    out = new_work_dir(spark, "compact")
    compact(spark, source_path(root, "bronze_readings"), f"{out}/bronze", target_bytes)
    return read_table(spark, f"{out}/bronze")


def _minute_floor(ts_micros: int) -> int:
    return ts_micros - ts_micros % 60_000_000


def backfill(spark: SparkSession, bronze: DataFrame, silver_path: str, gold_path: str, start, end,
             z: float = DEFAULT_Z) -> None:
    """Recompute silver and gold from bronze for the whole minutes in ``[start, end)``.

    Batch, no watermark.  Only the range is replaced, also where it now holds
    no readings, and a rerun gives identical rows.  Read both tables with
    ``sources.read_ranges``.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    inside = (F.col("event_time") >= lo) & (F.col("event_time") < hi)
    valid = cleaning.valid_readings(bronze).where(inside)
    replace_range(cleaning.deduplicate(valid, watermark=None), silver_path, "event_time", lo, hi)
    # gold comes from the silver just written, so bronze is parsed once
    silver = read_ranges(spark, silver_path, SILVER_SCHEMA, "event_time").where(inside)
    replace_range(rules.detect(silver, z=z, watermark=None), gold_path, "window.start", lo, hi)


def backfill_time_range(spark: SparkSession, root: str, start=None, end=None, z: float = DEFAULT_Z) -> DataFrame:
    """Backfill silver and gold from bronze for ``[start, end)``; by default every whole minute bronze holds.

    Returns the gold rows of the range.
    """
    out = new_work_dir(spark, "backfill")
    bronze = load(spark, root, "bronze_readings")
    if start is None or end is None:
        times = cleaning.valid_readings(bronze).agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi"))
        row = times.select(F.unix_micros("lo").alias("lo"), F.unix_micros("hi").alias("hi")).first()
        if row["lo"] is None:
            return spark.createDataFrame([], GOLD_SCHEMA)
        start = F.timestamp_micros(F.lit(_minute_floor(row["lo"])))
        end = F.timestamp_micros(F.lit(_minute_floor(row["hi"]) + 60_000_000))
    backfill(spark, bronze, f"{out}/silver", f"{out}/gold", start, end, z)
    return read_ranges(spark, f"{out}/gold", GOLD_SCHEMA, "window.start")


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.
# A bounded stream emits exactly the windows the watermark has closed: those ending at or
# before the greatest event time minus the five-minute delay.

_CLOSED = "(SELECT max(event_time) - INTERVAL 5 MINUTE FROM silver_readings)"

DETECT_SILVER_TO_GOLD_SQL = f"""
WITH s AS (
  SELECT make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS ws, device_id,
         avg(temperature_c) AS temp_mean, stddev_samp(temperature_c) AS temp_std,
         avg(vibration_mm_s) AS vib_mean, stddev_samp(vibration_mm_s) AS vib_std
  FROM silver_readings GROUP BY 1, 2),
f AS (
  SELECT *, coalesce(temp_std IS NOT NULL AND abs(temp_mean) > 3.0 * temp_std, false) AS is_temp_anomaly,
            coalesce(vib_std IS NOT NULL AND abs(vib_mean) > 3.0 * vib_std, false) AS is_vibration_anomaly
  FROM s WHERE ws + INTERVAL 1 MINUTE <= {_CLOSED})
SELECT {{'start': ws, 'end': ws + INTERVAL 1 MINUTE}} AS "window", device_id, temp_mean, temp_std, vib_mean, vib_std,
       is_temp_anomaly, is_vibration_anomaly,
       CASE WHEN is_temp_anomaly AND is_vibration_anomaly THEN 'critical'
            WHEN is_temp_anomaly OR is_vibration_anomaly THEN 'warning' ELSE 'normal' END AS alert_severity
FROM f
"""

STREAM_SLIDING_STATS_SQL = f"""
WITH e AS (
  SELECT make_timestamp(epoch_us(event_time) // 60000000 * 60000000 - k * 60000000) AS ws, device_id,
         temperature_c, vibration_mm_s
  FROM silver_readings, range(0, 5) AS r(k))
SELECT {{'start': ws, 'end': ws + INTERVAL 5 MINUTE}} AS "window", device_id, count(*) AS readings,
       avg(temperature_c) AS temp_mean, max(temperature_c) AS temp_max,
       avg(vibration_mm_s) AS vib_mean, max(vibration_mm_s) AS vib_max
FROM e WHERE ws + INTERVAL 5 MINUTE <= {_CLOSED} GROUP BY ws, device_id
"""

STREAM_WINDOW_ZSCORE_SQL = f"""
WITH s AS (
  SELECT make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS ws, device_id, count(*) AS readings,
         avg(temperature_c) AS tm, stddev_samp(temperature_c) AS ts, min(temperature_c) AS tmin,
         max(temperature_c) AS tmax, avg(vibration_mm_s) AS vm, stddev_samp(vibration_mm_s) AS vs,
         min(vibration_mm_s) AS vmin, max(vibration_mm_s) AS vmax
  FROM silver_readings GROUP BY 1, 2),
p AS (
  SELECT ws, device_id, readings,
         CASE WHEN ts IS NOT NULL AND ts <> 0 THEN greatest(tmax - tm, tm - tmin) / ts END AS temp_spread,
         CASE WHEN vs IS NOT NULL AND vs <> 0 THEN greatest(vmax - vm, vm - vmin) / vs END AS vib_spread
  FROM s WHERE ws + INTERVAL 1 MINUTE <= {_CLOSED})
SELECT {{'start': ws, 'end': ws + INTERVAL 1 MINUTE}} AS "window", device_id, readings, temp_spread, vib_spread,
       coalesce(temp_spread > 3.0, false) AS temp_outlier, coalesce(vib_spread > 3.0, false) AS vib_outlier
FROM p
"""

STREAM_DEVICE_SESSIONS_SQL = f"""
WITH o AS (
  SELECT device_id, event_time, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS prev
  FROM silver_readings),
m AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS s
  FROM o),
g AS (
  SELECT device_id, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
         count(*) AS readings
  FROM m GROUP BY device_id, s)
SELECT * FROM g WHERE session_end <= {_CLOSED}
"""

STREAM_BATCH_PARITY_SQL = """
SELECT {'start': TIMESTAMP '2000-01-01', 'end': TIMESTAMP '2000-01-01'} AS "window", 'none' AS device_id,
       'none' AS side
WHERE false
"""

DEDUP_SILVER_HISTORY_KEYS_SQL = """
SELECT DISTINCT device_id, event_time FROM silver_readings
"""

REGRADE_ALERTS_SQL = """
WITH f AS (
  SELECT "window", device_id, temp_mean, temp_std, vib_mean, vib_std,
         coalesce(temp_std IS NOT NULL AND abs(temp_mean) > 2.5 * temp_std, false) AS is_temp_anomaly,
         coalesce(vib_std IS NOT NULL AND abs(vib_mean) > 2.5 * vib_std, false) AS is_vibration_anomaly
  FROM gold_alerts)
SELECT *, CASE WHEN is_temp_anomaly AND is_vibration_anomaly THEN 'critical'
               WHEN is_temp_anomaly OR is_vibration_anomaly THEN 'warning' ELSE 'normal' END AS alert_severity
FROM f
"""

EXPORT_DAILY_PARTITIONS_SQL = """
SELECT *, CAST(make_timestamp(epoch_us(event_time) // 86400000000 * 86400000000) AS DATE) AS day FROM silver_readings
"""

COMPACT_TABLE_SQL = """
SELECT * FROM bronze_readings
"""

LIVE_ROLLING_ALERTS_SQL = """
WITH r AS (
  SELECT device_id, date_trunc('minute', event_time) AS st,
         CASE WHEN isfinite(temperature_c) THEN temperature_c END AS t,
         CASE WHEN isfinite(vibration_mm_s) THEN vibration_mm_s END AS v
  FROM silver_readings),
m AS (SELECT device_id, st, avg(t) AS temp_mean, avg(v) AS vib_mean, min(t) AS t0, max(t) AS t1, min(v) AS v0, max(v) AS v1
      FROM r GROUP BY ALL
      HAVING st + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM silver_readings) - INTERVAL 5 MINUTE),
b AS (SELECT m.device_id, m.st, avg(r.t) AS temp_base, stddev_samp(r.t) AS temp_base_std, min(r.t) < max(r.t) AS t_varies,
             avg(r.v) AS vib_base, stddev_samp(r.v) AS vib_base_std, min(r.v) < max(r.v) AS v_varies
      FROM m LEFT JOIN r ON r.device_id = m.device_id AND r.st >= m.st - INTERVAL 1 HOUR AND r.st < m.st
      GROUP BY ALL),
f AS (SELECT *, coalesce(t_varies AND greatest(t1 - temp_base, temp_base - t0) > 3 * temp_base_std, false) AS tf,
             coalesce(v_varies AND greatest(v1 - vib_base, vib_base - v0) > 3 * vib_base_std, false) AS vf
      FROM m JOIN b USING (device_id, st))
SELECT {'start': st, 'end': st + INTERVAL 1 MINUTE} AS "window", device_id, temp_mean, temp_base, temp_base_std,
       vib_mean, vib_base, vib_base_std, tf AS is_temp_anomaly, vf AS is_vibration_anomaly,
       CASE WHEN tf AND vf THEN 'critical' WHEN tf OR vf THEN 'warning' ELSE 'normal' END AS alert_severity
FROM f
"""
