"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from fleetwatch.functions.columns import (
    canonical_device_id,
    floor_time,
    match_device_id,
    seconds_between,
    utc_day,
    utf8_text,
)
from fleetwatch.functions.payload import (
    is_json_object,
    measure_value,
    parse_payload_column,
)
from fleetwatch.functions.rules import mean_ratio_flag, severity_of, severity_rank

__all__ = [
    "canonical_device_id",
    "floor_time",
    "is_json_object",
    "match_device_id",
    "mean_ratio_flag",
    "measure_value",
    "parse_payload_column",
    "seconds_between",
    "severity_of",
    "severity_rank",
    "utc_day",
    "utf8_text",
]
