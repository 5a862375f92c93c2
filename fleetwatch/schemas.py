"""Schemas of the message topic and the three table layers."""

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

BRONZE_SCHEMA = T.StructType([
    T.StructField("device_key", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
])

SILVER_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("vibration_mm_s", T.DoubleType()),
    T.StructField("pressure_psi", T.DoubleType()),
    T.StructField("injected_anomaly", T.BooleanType()),
])

WINDOW_TYPE = T.StructType([
    T.StructField("start", T.TimestampType()),
    T.StructField("end", T.TimestampType()),
])

GOLD_SCHEMA = T.StructType([
    T.StructField("window", WINDOW_TYPE),
    T.StructField("device_id", T.StringType()),
    T.StructField("temp_mean", T.DoubleType()),
    T.StructField("temp_std", T.DoubleType()),
    T.StructField("vib_mean", T.DoubleType()),
    T.StructField("vib_std", T.DoubleType()),
    T.StructField("is_temp_anomaly", T.BooleanType()),
    T.StructField("is_vibration_anomaly", T.BooleanType()),
    T.StructField("alert_severity", T.StringType()),
])

INCIDENT_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("reported_by", T.StringType()),
    T.StructField("notes", T.StringType()),
])

# The payload as the cleaning job reads it.  Measures stay text so that both
# 42.5 and "42.5" reach the numeric check; event time and label are typed.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("temperature_c", T.StringType()),
    T.StructField("vibration_mm_s", T.StringType()),
    T.StructField("pressure_psi", T.StringType()),
    T.StructField("injected_anomaly", T.BooleanType()),
])

PAYLOAD_FIELDS = tuple(f.name for f in PAYLOAD_SCHEMA.fields)

# The same fields all read as text: presence checks and format profiling.
PAYLOAD_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in PAYLOAD_FIELDS])

TABLES = {
    "sensor_messages": MESSAGE_SCHEMA,
    "bronze_readings": BRONZE_SCHEMA,
    "silver_readings": SILVER_SCHEMA,
    "gold_alerts": GOLD_SCHEMA,
    "incidents": INCIDENT_SCHEMA,
}
