"""Parsing, validation, rejection reasons and deduplication of readings.

A bronze row is valid when its payload is a JSON object whose device id,
event time and three measures all parse.  Invalid rows get the first failing
reason, in a fixed order, so that valid plus rejected always equals the input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import MEASURES, WATERMARK_DELAY
from fleetwatch.functions.payload import (
    device_id_value,
    ends_with_object,
    event_time_value,
    is_json_object,
    measure_value,
    parse_payload_column,
    parse_payload_text,
)

READING_COLUMNS = ("device_id", "event_time", *MEASURES, "injected_anomaly")
POSITION_COLUMNS = ("topic", "partition", "offset", "kafka_timestamp")
BRONZE_COLUMNS = ("device_key", "raw_payload", *POSITION_COLUMNS)

# Rejection reasons, in the order they are tested.
REASONS = (
    "malformed_json",
    "missing_device_id",
    "invalid_event_time",
    "invalid_temperature_c",
    "invalid_vibration_mm_s",
    "invalid_pressure_psi",
)
NONFINITE_REASONS = tuple(f"nonfinite_{m}" for m in MEASURES)


def parse_payload(df: DataFrame, column: str = "raw_payload", keep=BRONZE_COLUMNS) -> DataFrame:
    """Parse the payload once and flatten it next to the ``keep`` columns.

    Measures come out as doubles (NULL when not a number), the other fields
    typed.  The parsed struct is emitted through a generator
    (``inline(array(...))``): predicates on the parsed fields then stay above
    it, whereas through a plain projection the optimizer would push them
    into the scan and repeat the JSON parse once per referenced field.  The
    checks of the parsed values leave through a second generator for the same reason.
    """
    kept = [c for c in keep if c in df.columns]
    parsed = df.select(*kept, F.col(column).alias("_raw"), F.inline(F.array(parse_payload_column(column))))
    fields = {
        "device_id": device_id_value("_raw", "device_id"),
        "event_time": event_time_value("_raw", "event_time"),
        **{m: measure_value(F.col(m)) for m in MEASURES},
        "injected_anomaly": F.col("injected_anomaly"),
    }
    judged = F.struct(*[value.alias(name) for name, value in fields.items()])
    return parsed.select(*kept, F.inline(F.array(F.when(ends_with_object("_raw"), judged))))


def _nonfinite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def _all_fields_absent(payload: Column) -> Column:
    """Every schema field is absent or JSON null: the fields read as raw text serialize to ``{}``."""
    return F.to_json(parse_payload_text(payload)) == F.lit("{}")


def reject_reason(payload: str = "raw_payload", finite_only: bool = False) -> Column:
    """First failing check of a parsed row, or NULL when the row is valid.

    Must be evaluated on the output of :func:`parse_payload`.  The parse only
    fills fields from a JSON object, so a row with any typed field is an
    object; the object check and the raw-text re-parse behind
    ``malformed_json`` only run for rows whose typed fields are all NULL,
    which are rare.
    """
    p = F.col(payload)
    typed_all_null = F.lit(True)
    for name in READING_COLUMNS:
        typed_all_null = typed_all_null & F.col(name).isNull()
    reason = (
        F.when(p.isNull() | (F.trim(p) == ""), F.lit("malformed_json"))
        .when(typed_all_null & (~is_json_object(p) | _all_fields_absent(p)), F.lit("malformed_json"))
        .when(F.col("device_id").isNull(), F.lit("missing_device_id"))
        .when(F.col("event_time").isNull(), F.lit("invalid_event_time"))
    )
    for m in MEASURES:
        reason = reason.when(F.col(m).isNull(), F.lit(f"invalid_{m}"))
    if finite_only:
        for m, r in zip(MEASURES, NONFINITE_REASONS):
            reason = reason.when(_nonfinite(F.col(m)), F.lit(r))
    return reason


def annotate(bronze: DataFrame, finite_only: bool = False) -> DataFrame:
    """Bronze columns, parsed fields and ``reason`` (NULL for valid rows)."""
    return parse_payload(bronze).withColumn("reason", reject_reason(finite_only=finite_only))


def is_valid(finite_only: bool = False) -> Column:
    """Validity predicate over parsed columns: identity and all measures present."""
    cond = F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull()
        if finite_only:
            cond = cond & ~_nonfinite(F.col(m))
    return cond


def require_fields(df: DataFrame, fields) -> DataFrame:
    """Drop rows where any of ``fields`` is NULL (NaN is kept, unlike ``dropna``)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def coerce_measures(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Measure text to double; text that is not a number becomes NULL."""
    return df.withColumns({m: measure_value(F.col(m)) for m in measures})


def valid_readings(bronze: DataFrame, finite_only: bool = False, keep=BRONZE_COLUMNS) -> DataFrame:
    """Parsed valid rows, log position kept, repeats kept."""
    return parse_payload(bronze, keep=keep).where(is_valid(finite_only))


def split_rejects(bronze: DataFrame, finite_only: bool = False):
    """``(valid, rejects)`` from one parse: valid parsed rows and rejected bronze rows.

    Both sides come from the same annotated frame, so on a stream a single
    source feeds the silver and the dead-letter sinks.
    """
    annotated = annotate(bronze, finite_only)
    valid = annotated.where(F.col("reason").isNull()).drop("reason")
    rejects = annotated.where(F.col("reason").isNotNull()).select(*BRONZE_COLUMNS, "reason")
    return valid, rejects


def deduplicate(df: DataFrame, keys=("device_id", "event_time"),
                order_by=("kafka_timestamp", "partition", "offset"),
                watermark: str | None = WATERMARK_DELAY, time_column: str = "event_time",
                columns=READING_COLUMNS) -> DataFrame:
    """One row per key.

    On a stream: Spark's stateful ``dropDuplicates`` behind an event-time
    watermark, so state expires and rows at or before the watermark are
    dropped as late; the first copy seen wins.  In batch: the copy that is
    first in ``order_by`` wins, found with one aggregation (``min`` of a
    struct led by the ordering columns).  Spark runs it as a sort aggregate
    with a map-side partial step, so a key's copies are combined before the
    shuffle and never gathered in one place.
    """
    if df.isStreaming:
        src = df.withWatermark(time_column, watermark) if watermark else df
        return src.dropDuplicates(list(keys)).select(*columns)
    rest = [c for c in columns if c not in keys]
    order = [c for c in order_by if c in df.columns]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest if c not in order])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in rest]
    ).select(*columns)


def clean(bronze: DataFrame, finite_only: bool = False, watermark: str | None = WATERMARK_DELAY) -> DataFrame:
    """Bronze to silver: parse, validate, deduplicate; log position dropped."""
    return deduplicate(valid_readings(bronze, finite_only), watermark=watermark)


def late_rows(valid: DataFrame, batch_column: str, delay_seconds: int) -> DataFrame:
    """Valid rows a stream would drop as late when each ``batch_column`` value is one micro-batch.

    A batch's watermark is the greatest event time of all earlier batches
    minus the delay; a row at or before it is late.  The per-batch table has
    one row per batch (a broker minute, say), so its running maximum is an
    ordered window over a table whose size follows the time span, not the
    data.  Adds ``watermark`` to each late row.
    """
    per_batch = valid.groupBy(batch_column).agg(F.max("event_time").alias("_bmax"))
    earlier = Window.orderBy(batch_column).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(batch_column, (F.max("_bmax").over(earlier)
                                            - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("watermark"))
    return valid.join(marks, batch_column).where(F.col("event_time") <= F.col("watermark"))
