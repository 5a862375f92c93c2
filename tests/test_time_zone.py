"""Results do not depend on the session time zone: timestamps are instants, days are UTC days."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.plans import layers, raw, readings, reports

JOBS = [readings.grade_windows_batch, readings.device_daily_summary, readings.spike_label_rate,
        readings.multi_resolution_rollup, readings.device_activity_sessions, reports.hourly_severity_counts,
        raw.parse_payload_fields, raw.event_time_format_profile, raw.stream_late_rows_dropped,
        raw.message_rate_per_minute, layers.backfill_time_range, layers.detect_silver_to_gold]


def _portable(df):
    """Timestamps as epoch microseconds and dates as text, so collected rows carry no zone."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(f.dataType, T.StructType):
            c = F.to_json(F.struct(*[F.unix_micros(c[s.name]) if isinstance(s.dataType, T.TimestampType)
                                     else c[s.name] for s in f.dataType.fields]))
        cols.append(c.alias(f.name))
    rows = [tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.select(*cols).collect()]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_zone(spark, data_dir, job):
    root = f"{data_dir}/odd"
    utc = _portable(job(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _portable(job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
