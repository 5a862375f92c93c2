"""Jobs over the message topic and the raw bronze table: parsing, rejects, log health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import WATERMARK_SECONDS
from fleetwatch.functions.columns import floor_time, seconds_between
from fleetwatch.operators import cleaning, repair, topic
from fleetwatch.operators.messages import WIRE_DECIMALS, encode_messages, order_for_publish, payload_json
from fleetwatch.operators.rules import detect
from fleetwatch.operators.sequence import prefix_aggregate
from fleetwatch.plans.common import load
from fleetwatch.sources.tables import read_table, write_messages, write_table
from fleetwatch.sources.workspace import new_work_dir

BRONZE_COLUMNS = list(cleaning.BRONZE_COLUMNS)


def parse_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed view of every bronze row next to its log position; nothing dropped."""
    return cleaning.parse_payload(load(spark, root, "bronze_readings"), keep=("partition", "offset")).select(
        "partition", "offset", *cleaning.READING_COLUMNS)


def finite_only_refine(spark: SparkSession, root: str) -> DataFrame:
    """Batch cleaning that also rejects NaN and infinite measures; earliest copy per key."""
    return cleaning.clean(load(spark, root, "bronze_readings"), finite_only=True, watermark=None)


def dead_letter_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split bronze into silver and a dead-letter table of rejected rows with their first reason.

    The payload is parsed once: the annotated rows are staged under ``out``
    partitioned by outcome (raw text kept only for rejected rows), and both
    tables are derived from the stage.  Returns the dead letters, read back.
    """
    out = out or new_work_dir(spark, "dead-letter-split")
    annotated = cleaning.annotate(load(spark, root, "bronze_readings"))
    valid = F.col("reason").isNull()
    staged = annotated.select(
        *[F.when(~valid, F.col(c)).alias(c) for c in ("device_key", "raw_payload")],
        "topic", "partition", "offset", "kafka_timestamp", *cleaning.READING_COLUMNS, "reason",
        F.when(valid, "valid").otherwise("rejected").alias("_outcome"))
    write_table(staged, f"{out}/_staged", partition_by=["_outcome"])
    stage = read_table(spark, f"{out}/_staged", schema=staged.schema)
    write_table(cleaning.deduplicate(stage.where(F.col("_outcome") == "valid"), watermark=None), f"{out}/silver")
    rejects = stage.where(F.col("_outcome") == "rejected").select(*BRONZE_COLUMNS, "reason")
    write_table(rejects, f"{out}/dead_letters")
    return read_table(spark, f"{out}/dead_letters", schema=rejects.schema)


def validation_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze row accounted for: kept, duplicate, or rejected with a reason.

    One parse and one aggregation by reason; for valid rows the same
    aggregation counts the distinct keys that cleaning keeps.
    """
    annotated = cleaning.annotate(load(spark, root, "bronze_readings"))
    key = F.when(F.col("reason").isNull(), F.struct("device_id", "event_time"))
    per = annotated.groupBy("reason").agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct(key).alias("_keys"))
    outcomes = F.when(F.col("reason").isNull(), F.array(
        F.struct(F.lit("kept").alias("outcome"), F.col("_keys").alias("rows")),
        F.struct(F.lit("duplicate").alias("outcome"), (F.col("_rows") - F.col("_keys")).alias("rows")),
    )).otherwise(F.array(F.struct(F.col("reason").alias("outcome"), F.col("_rows").alias("rows"))))
    return per.select(F.inline(outcomes))


def requeue_dead_letters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair rejected bronze rows and publish them again; the others stay in a dead-letter table.

    Under ``out``, ``messages`` holds the repaired readings as keyed messages
    and ``dead_letters`` the rows that no repair makes valid.  Returns the
    repaired rows.
    """
    out = out or new_work_dir(spark, "requeue")
    annotated = cleaning.annotate(load(spark, root, "bronze_readings")).where(F.col("reason").isNotNull())
    write_table(annotated, f"{out}/rejected")
    rejected = read_table(spark, f"{out}/rejected", schema=annotated.schema)
    write_table(repair.repair_rejects(rejected), f"{out}/repaired")
    repaired = read_table(spark, f"{out}/repaired")
    write_messages(encode_messages(repaired).select("key", "value", "topic"), f"{out}/messages", format="parquet")
    position = ["topic", "partition", "offset"]
    write_table(rejected.join(repaired.select(*position), position, "left_anti").select(*BRONZE_COLUMNS, "reason"),
                f"{out}/dead_letters")
    return repaired


def clock_skew_readings(spark: SparkSession, root: str, late_after: int = 300, ahead_after: int = 60) -> DataFrame:
    """Valid bronze rows whose event time is far from broker time: late arrivals and clocks ahead."""
    valid = cleaning.valid_readings(load(spark, root, "bronze_readings"))
    skew = seconds_between("kafka_timestamp", "event_time")
    rows = valid.select("partition", "offset", "device_id", "event_time", "kafka_timestamp",
                        skew.alias("skew_seconds"))
    kind = F.when(F.col("skew_seconds") > late_after, "late").when(F.col("skew_seconds") < -ahead_after, "ahead")
    return rows.withColumn("kind", kind).where(F.col("kind").isNotNull())


def out_of_order_per_device(spark: SparkSession, root: str, offsets_per_bucket: int = 1 << 16) -> DataFrame:
    """Per device: readings, those behind an earlier-positioned later reading, and the largest lag."""
    # Parse once and keep four typed columns: the ordered scan reads them twice (rows and
    # bucket totals), and re-reading a checkpoint is far cheaper than re-parsing JSON.
    valid = cleaning.valid_readings(load(spark, root, "bronze_readings")).select(
        "device_id", "partition", "offset", F.unix_micros("event_time").alias("_t"),
        F.floor(F.col("offset") / F.lit(offsets_per_bucket)).cast("long").alias("_ob")).checkpoint()
    prior = prefix_aggregate(valid, ["device_id"], ["partition", "_ob"], ["offset"], "_t", "_max_before", "max")
    late = F.col("_t") < F.col("_max_before")
    return prior.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(late).alias("out_of_order"),
        F.coalesce(F.max(F.when(late, (F.col("_max_before") - F.col("_t")).cast("double") / F.lit(1e6))),
                   F.lit(0.0)).alias("max_lag_seconds"))


def event_time_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Bronze payloads counted by the form of their event_time field."""
    return topic.event_time_profile(load(spark, root, "bronze_readings"))


def unexpected_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Payload fields outside the agreed schema, how often they occur and their longest value."""
    return topic.unexpected_fields(load(spark, root, "bronze_readings"))


def silver_bronze_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Keys only in a fresh cleaning of bronze or only in stored silver, within bronze's time range."""
    # parsed once: the bounds and the key comparison both read these two typed columns
    fresh = cleaning.valid_readings(load(spark, root, "bronze_readings")).select(
        "device_id", "event_time").checkpoint()
    lo, hi = fresh.agg(F.min("event_time")).scalar(), fresh.agg(F.max("event_time")).scalar()
    in_range = (F.col("event_time") >= lo) & (F.col("event_time") <= hi)
    fresh_keys = fresh.where(in_range).distinct().withColumn("_fresh", F.lit(True))
    stored = (load(spark, root, "silver_readings").select("device_id", "event_time").where(in_range)
              .distinct().withColumn("_stored", F.lit(True)))
    both = fresh_keys.join(stored, ["device_id", "event_time"], "full_outer")
    side = F.when(F.col("_stored").isNull(), "missing_in_silver").when(F.col("_fresh").isNull(), "extra_in_silver")
    return both.select("device_id", "event_time", side.alias("side")).where(F.col("side").isNotNull())


def stats_differ(a: str, b: str, tolerance: float):
    """Whether two statistics differ; the relative tolerance applies to finite numbers only, and NaN equals NaN."""
    a, b = F.col(a), F.col(b)
    largest = F.greatest(F.abs(a), F.abs(b))  # NaN is above infinity
    close = (largest < F.lit(float("inf"))) & (F.abs(a - b) <= F.lit(tolerance) * largest)
    return ~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))


def gold_silver_consistency(spark: SparkSession, root: str, tolerance: float = 1e-6) -> DataFrame:
    """Each stored alert key checked against a recomputation from stored readings."""
    fresh = detect(load(spark, root, "silver_readings"), watermark=None)
    stats = ("temp_mean", "temp_std", "vib_mean", "vib_std")
    renamed = fresh.select("window", "device_id", *[F.col(s).alias(f"_r_{s}") for s in stats],
                           F.col("alert_severity").alias("_r_sev"), F.lit(True).alias("_found"))
    gold = load(spark, root, "gold_alerts")
    joined = gold.join(renamed, ["window", "device_id"], "left")
    differ = F.lit(False)
    for s in stats:
        differ = differ | stats_differ(s, f"_r_{s}", tolerance)
    rank = (F.when(F.col("_found").isNull(), 1).when(differ, 2)
            .when(~F.col("alert_severity").eqNullSafe(F.col("_r_sev")), 3).otherwise(4))
    names = F.when(F.col("_rank") == 1, "no_readings").when(F.col("_rank") == 2, "stats_differ").when(
        F.col("_rank") == 3, "severity_differs").otherwise("match")
    return (joined.groupBy("window", "device_id").agg(F.min(rank).alias("_rank"))
            .select("window", "device_id", names.alias("status")))


def roundtrip_encode_parse(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose message encoding does not parse back to the same (rounded) values."""
    originals = [F.col(c).alias(f"_o_{c}") for c in cleaning.READING_COLUMNS]
    encoded = load(spark, root, "silver_readings").select(*originals, payload_json().alias("raw_payload"))
    parsed = cleaning.parse_payload(encoded, keep=tuple(f"_o_{c}" for c in cleaning.READING_COLUMNS))

    def changed(name, original):
        return ~F.col(name).eqNullSafe(original)

    checks = [(c, changed(c, F.col(f"_o_{c}"))) for c in ("device_id", "event_time")]
    checks += [(m, changed(m, F.bround(F.col(f"_o_{m}"), d))) for m, d in WIRE_DECIMALS.items()]
    checks.append(("injected_anomaly", changed("injected_anomaly", F.col("_o_injected_anomaly"))))
    fields = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return parsed.select(F.col("_o_device_id").alias("device_id"), F.col("_o_event_time").alias("event_time"),
                         F.explode(fields).alias("field"))


def publish_readings_as_messages(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Readings as keyed messages, one device per partition, in event-time order per device.

    ``partitions`` defaults to the session's number of shuffle partitions.
    """
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    messages = order_for_publish(encode_messages(load(spark, root, "silver_readings")), partitions)
    return messages.select("key", "value", "topic")


def stream_late_rows_dropped(spark: SparkSession, root: str, batch_seconds: int = 60,
                             delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Readings a stream would drop as late if bronze arrived in broker-time order, per device.

    One micro-batch per broker minute: a batch's watermark is the greatest
    valid event time of all earlier batches minus the delay (see
    ``cleaning.late_rows``; ``streaming.replay_by_batch`` runs the same
    replay through the engine and reports its own per-batch drop counts).
    """
    # parsed once, kept as three typed columns for the two uses below
    valid = cleaning.valid_readings(load(spark, root, "bronze_readings")).select(
        "device_id", "event_time", floor_time("kafka_timestamp", batch_seconds).alias("_batch")).checkpoint()
    late = cleaning.late_rows(valid, "_batch", delay_seconds).withColumnRenamed("watermark", "_wm")
    return late.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(seconds_between("_wm", "event_time")).alias("max_lateness_seconds"))


# -- message-log health ---------------------------------------------------------------


def partition_load(spark: SparkSession, root: str) -> DataFrame:
    """Load and skew per topic partition."""
    return topic.partition_load(load(spark, root, "sensor_messages"))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return topic.offset_gaps(load(spark, root, "sensor_messages"))


def redelivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """How often messages were delivered more than once, per partition."""
    return topic.redelivery_stats(load(spark, root, "sensor_messages"))


def key_payload_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose key does not name the payload's device."""
    return topic.key_payload_mismatch(load(spark, root, "sensor_messages"))


def oversize_payloads(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Messages with payloads longer than ``limit`` bytes."""
    return topic.oversize_payloads(load(spark, root, "sensor_messages"), limit)


def message_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Message rate per partition and broker minute."""
    return topic.message_rate(load(spark, root, "sensor_messages"))


def top_devices_by_messages(spark: SparkSession, root: str) -> DataFrame:
    """The ten keys sending the most messages."""
    return topic.top_senders(load(spark, root, "sensor_messages"), 10)


def ingest_lag_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """How far bronze trails the topic per partition."""
    return topic.ingest_lag(load(spark, root, "sensor_messages"), load(spark, root, "bronze_readings"))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

PARTITION_LOAD_SQL = """
SELECT topic, partition, count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS payload_bytes,
       count(DISTINCT key) AS devices, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(*) / (SELECT count(*) FROM sensor_messages) AS share
FROM sensor_messages GROUP BY 1, 2
"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM sensor_messages),
n AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM d)
SELECT topic, partition, prev AS gap_after, "offset" AS gap_before, "offset" - prev - 1 AS missing
FROM n WHERE "offset" - prev > 1
"""

REDELIVERY_STATS_SQL = """
WITH c AS (SELECT partition, key, value, count(*) AS n FROM sensor_messages GROUP BY 1, 2, 3)
SELECT partition, sum(n) AS messages, count(*) AS distinct_messages, sum(n) - count(*) AS redelivered,
       max(n) AS max_copies
FROM c GROUP BY 1
"""

OVERSIZE_PAYLOADS_SQL = """
SELECT partition, "offset", decode(key) AS key_text, CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM sensor_messages WHERE octet_length(value) > 1024
"""

MESSAGE_RATE_PER_MINUTE_SQL = """
SELECT partition, make_timestamp(epoch_us(timestamp) // 60000000 * 60000000) AS minute_start, count(*) AS messages,
       sum(coalesce(octet_length(value), 0)) AS payload_bytes, count(*) / 60.0 AS per_second
FROM sensor_messages GROUP BY 1, 2
"""

TOP_DEVICES_BY_MESSAGES_SQL = """
WITH g AS (
  SELECT decode(key) AS key_text, count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS bytes
  FROM sensor_messages GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key_text ASC NULLS LAST) AS INTEGER) AS rank, key_text,
       messages, bytes, messages / (SELECT count(*) FROM sensor_messages) AS share
FROM g ORDER BY messages DESC, key_text ASC NULLS LAST LIMIT 10
"""

INGEST_LAG_PER_PARTITION_SQL = """
WITH b AS (SELECT topic, partition, max("offset") AS captured_end, max(kafka_timestamp) AS cts
           FROM bronze_readings GROUP BY 1, 2)
SELECT m.topic, m.partition, max(m."offset") AS topic_end, max(b.captured_end) AS captured_end,
       count(*) FILTER (WHERE b.captured_end IS NULL OR m."offset" > b.captured_end) AS pending,
       (epoch_us(max(m.timestamp)) - epoch_us(max(b.cts))) / 1e6 AS lag_seconds
FROM sensor_messages m LEFT JOIN b ON m.topic = b.topic AND m.partition = b.partition
GROUP BY 1, 2
"""

DEDUP_BRONZE_POSITIONS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") * FROM bronze_readings
"""

MERGE_MESSAGES_INTO_BRONZE_SQL = """
SELECT * FROM bronze_readings
UNION ALL
SELECT decode(key) AS device_key, decode(value) AS raw_payload, topic, partition, "offset", timestamp AS kafka_timestamp
FROM sensor_messages m
WHERE NOT EXISTS (SELECT 1 FROM bronze_readings b
                  WHERE b.topic = m.topic AND b.partition = m.partition AND b."offset" = m."offset")
"""

RESUME_INGEST_AFTER_STOP_SQL = """
WITH c AS (SELECT topic, partition, max("offset") AS committed FROM bronze_readings GROUP BY 1, 2)
SELECT decode(key) AS device_key, decode(value) AS raw_payload, m.topic, m.partition, m."offset",
       m.timestamp AS kafka_timestamp
FROM sensor_messages m LEFT JOIN c ON c.topic = m.topic AND c.partition = m.partition
WHERE c.committed IS NULL OR m."offset" > c.committed
"""

INGEST_MESSAGES_TO_BRONZE_SQL = """
SELECT decode(key) AS device_key, decode(value) AS raw_payload, topic, partition, "offset",
       timestamp AS kafka_timestamp
FROM sensor_messages
"""

KEY_PAYLOAD_MISMATCH_SQL = """
WITH d AS (
  SELECT partition, "offset", decode(key) AS key_text,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN json_extract_string(decode(value), '$.device_id') END AS device_id
  FROM sensor_messages)
SELECT * FROM d WHERE key_text IS NULL OR device_id IS NULL OR key_text <> device_id
"""

GOLD_SILVER_CONSISTENCY_SQL = """
WITH s AS (
  SELECT make_timestamp(epoch_us(event_time) // 60000000 * 60000000) AS ws, device_id,
         avg(temperature_c) AS temp_mean, stddev_samp(temperature_c) AS temp_std,
         avg(vibration_mm_s) AS vib_mean, stddev_samp(vibration_mm_s) AS vib_std
  FROM silver_readings GROUP BY 1, 2),
r AS (
  SELECT ws, device_id, temp_mean, temp_std, vib_mean, vib_std,
         CASE WHEN coalesce(temp_std IS NOT NULL AND abs(temp_mean) > 3.0 * temp_std, false)
               AND coalesce(vib_std IS NOT NULL AND abs(vib_mean) > 3.0 * vib_std, false) THEN 'critical'
              WHEN coalesce(temp_std IS NOT NULL AND abs(temp_mean) > 3.0 * temp_std, false)
                OR coalesce(vib_std IS NOT NULL AND abs(vib_mean) > 3.0 * vib_std, false) THEN 'warning'
              ELSE 'normal' END AS sev
  FROM s),
j AS (
  SELECT g."window", g.device_id,
         CASE WHEN r.ws IS NULL THEN 1
              WHEN NOT (g.temp_mean IS NOT DISTINCT FROM r.temp_mean
                        OR coalesce(isfinite(g.temp_mean) AND isfinite(r.temp_mean) AND abs(g.temp_mean - r.temp_mean) <= 1e-6 * greatest(abs(g.temp_mean), abs(r.temp_mean)), false))
                OR NOT (g.temp_std IS NOT DISTINCT FROM r.temp_std
                        OR coalesce(isfinite(g.temp_std) AND isfinite(r.temp_std) AND abs(g.temp_std - r.temp_std) <= 1e-6 * greatest(abs(g.temp_std), abs(r.temp_std)), false))
                OR NOT (g.vib_mean IS NOT DISTINCT FROM r.vib_mean
                        OR coalesce(isfinite(g.vib_mean) AND isfinite(r.vib_mean) AND abs(g.vib_mean - r.vib_mean) <= 1e-6 * greatest(abs(g.vib_mean), abs(r.vib_mean)), false))
                OR NOT (g.vib_std IS NOT DISTINCT FROM r.vib_std
                        OR coalesce(isfinite(g.vib_std) AND isfinite(r.vib_std) AND abs(g.vib_std - r.vib_std) <= 1e-6 * greatest(abs(g.vib_std), abs(r.vib_std)), false))
              THEN 2
              WHEN g.alert_severity IS DISTINCT FROM r.sev THEN 3 ELSE 4 END AS rank
  FROM gold_alerts g LEFT JOIN r ON r.ws = make_timestamp(epoch_us(g."window".start)) AND r.device_id = g.device_id
   AND make_timestamp(epoch_us(g."window"."end")) = r.ws + INTERVAL 1 MINUTE)
SELECT "window", device_id,
       CASE min(rank) WHEN 1 THEN 'no_readings' WHEN 2 THEN 'stats_differ' WHEN 3 THEN 'severity_differs'
            ELSE 'match' END AS status
FROM j GROUP BY 1, 2
"""
