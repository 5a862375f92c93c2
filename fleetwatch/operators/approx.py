"""Sketch-based summaries: quantiles, distinct counts and heavy hitters.

All are single aggregations whose per-group state is a fixed-size sketch
(Greenwald-Khanna for quantiles, HyperLogLog++ for distinct counts), merged
map-side, so a hot device costs no more memory than a quiet one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import floor_time, seconds_between
from fleetwatch.operators.cleaning import valid_readings
from fleetwatch.operators.messages import capture_raw

# Relative rank error 1 / accuracy: 1e-4, well inside a 1% rank tolerance.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation.
DISTINCT_RSD = 0.01


def _finite(c):
    col = F.col(c)
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def device_quantiles(silver: DataFrame) -> DataFrame:
    """Readings and approximate median and 95th percentile of finite temperature and vibration."""
    qs = F.array(F.lit(0.5), F.lit(0.95))
    g = silver.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(_finite("temperature_c"), qs, QUANTILE_ACCURACY).alias("_t"),
        F.percentile_approx(_finite("vibration_mm_s"), qs, QUANTILE_ACCURACY).alias("_v"),
    )
    return g.select("device_id", "readings", F.col("_t")[0].alias("temp_p50"), F.col("_t")[1].alias("temp_p95"),
                    F.col("_v")[0].alias("vib_p50"), F.col("_v")[1].alias("vib_p95"))


def distinct_senders_per_hour(messages: DataFrame) -> DataFrame:
    """Messages (exact) and distinct non-NULL keys (approximate) per broker hour."""
    return (messages.groupBy(floor_time("timestamp", 3_600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("key", DISTINCT_RSD).alias("devices")))


def heavy_hitters(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices with at least ``share`` of all readings, with their counts.

    Counting by device is one hash aggregation combined map-side; its output
    has one row per device, so exact counts cost no more than a sketch would.
    """
    total = silver.agg(F.count(F.lit(1))).scalar()
    per = silver.groupBy("device_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return (per.where(F.col("est_rows") >= F.lit(float(share)) * total)
            .select("device_id", "est_rows", (F.col("est_rows") / total).alias("share")))


def lateness_quantiles(messages: DataFrame) -> DataFrame:
    """Per topic partition: valid readings and approximate delivery-delay quantiles in seconds."""
    valid = valid_readings(capture_raw(messages))
    delay = seconds_between("kafka_timestamp", "event_time")
    qs = F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))
    g = valid.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx(delay, qs, QUANTILE_ACCURACY).alias("_q"))
    return g.select("topic", "partition", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))
