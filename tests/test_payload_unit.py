"""Payload parsing, validation and rejection reasons on hand-written payloads.

All payloads below are made up for the test.
"""

import datetime as dt
import math

import pytest

from fleetwatch.operators import cleaning

OK = '"device_id": "device-007", "event_time": "2024-01-01T00:00:01.123456+00:00"'
MEAS = '"temperature_c": 51.37, "vibration_mm_s": 1.204, "pressure_psi": 98.42'

# (payload, expected reason, expected parsed fields subset)
CASES = [
    ("{" + OK + ", " + MEAS + ', "injected_anomaly": false}', None, {"temperature_c": 51.37}),
    ('{"device_id": "device-0', "malformed_json", {}),
    ("<html>502 Bad Gateway</html>", "malformed_json", {}),
    ("{}", "malformed_json", {}),
    ("null", "malformed_json", {}),
    ("[1, 2]", "malformed_json", {}),
    ("", "malformed_json", {}),
    (None, "malformed_json", {}),
    ('{"fw": "1.2.3"}', "malformed_json", {}),
    ('{"device_id": null, "event_time": null}', "malformed_json", {}),
    ('{"event_time": "bad"}', "missing_device_id", {}),
    ("{'device_id': 'device-000005'}", "invalid_event_time", {"device_id": "device-000005"}),
    ('{"device_id": 7, "event_time": 1704067200, ' + MEAS + '}', None,
     {"device_id": "7", "event_time": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)}),
    ('{' + OK + ', "temperature_c": " 42.5 ", "vibration_mm_s": "1e3", "pressure_psi": 2}', None,
     {"temperature_c": 42.5, "vibration_mm_s": 1000.0, "pressure_psi": 2.0}),
    ('{' + OK + ', "temperature_c": "n/a", "vibration_mm_s": 1, "pressure_psi": 2}', "invalid_temperature_c", {}),
    ('{' + OK + ', "temperature_c": "", "vibration_mm_s": 1, "pressure_psi": 2}', "invalid_temperature_c", {}),
    ('{' + OK + ', "temperature_c": true, "vibration_mm_s": 1, "pressure_psi": 2}', "invalid_temperature_c", {}),
    ('{' + OK + ', "Temperature_C": 5, "vibration_mm_s": 1, "pressure_psi": 2}', "invalid_temperature_c", {}),
    ('{' + OK + ', "temperature_c": 5, "pressure_psi": 2}', "invalid_vibration_mm_s", {}),
    ('{' + OK + ', "temperature_c": 5, "vibration_mm_s": 1, "pressure_psi": null}', "invalid_pressure_psi", {}),
    ('{' + OK + ', "temperature_c": "NaN", "vibration_mm_s": "-Infinity", "pressure_psi": 2}', None,
     {"vibration_mm_s": float("-inf")}),
    ('{' + OK + ', ' + MEAS + ', "injected_anomaly": "yes"}', None, {"injected_anomaly": None}),
    ('{"device_id": "a", "event_time": "2026-02-03T09:37:51.5065+02:00", ' + MEAS + '}', None,
     {"event_time": dt.datetime(2026, 2, 3, 7, 37, 51, 506500, tzinfo=dt.timezone.utc)}),
    ('{"device_id": "a", "event_time": "2026-02-03T13:51:00.027123", ' + MEAS + '}', None,
     {"event_time": dt.datetime(2026, 2, 3, 13, 51, 0, 27123, tzinfo=dt.timezone.utc)}),
    ('{"device_id": "a", "event_time": "2026-13-45T99:00:00", ' + MEAS + '}', "invalid_event_time", {}),
    ('{"device_id": "", "event_time": "2026-02-03T13:51:00Z", ' + MEAS + '}', None, {"device_id": ""}),
    ("{" + OK + ", " + MEAS + "} junk", "malformed_json", {"device_id": None}),
    ("{" + OK + ", " + MEAS + '}{"x": 1}', "malformed_json", {"temperature_c": None}),
    ("{" + OK + ", " + MEAS + '} x}', "malformed_json", {}),
    ("{" + OK + ", " + MEAS + ', "note": "} not the end {"}', None, {"temperature_c": 51.37}),
    ("{" + OK + ", " + MEAS + ', "more": {"a": [{"b": 1}, {"c": 2}]}}\n', None, {"temperature_c": 51.37}),
    ('{"device_id": true, "event_time": "2026-02-03T13:51:00Z", ' + MEAS + '}', "missing_device_id", {}),
    ('{"device_id": {"a": 1}, "event_time": "2026-02-03T13:51:00Z", ' + MEAS + '}', "missing_device_id", {}),
    ('{"device_id": "true", "event_time": "2026-02-03T13:51:00Z", ' + MEAS + '}', None, {"device_id": "true"}),
    ('{"device_id": "a", "event_time": "12:34:56", ' + MEAS + '}', "invalid_event_time", {"event_time": None}),
    ('{"device_id": "a", "event_time": "2026", ' + MEAS + '}', "invalid_event_time", {"event_time": None}),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(f"k{i}", p, "sensor-readings", 0, i, dt.datetime(2024, 1, 1)) for i, (p, _, _) in enumerate(CASES)]
    bronze = spark.createDataFrame(rows, "device_key string, raw_payload string, topic string, partition int, "
                                         "offset bigint, kafka_timestamp timestamp")
    return {r["offset"]: r for r in cleaning.annotate(bronze).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason_and_fields(parsed, i):
    payload, reason, fields = CASES[i]
    row = parsed[i]
    assert row["reason"] == reason, payload
    for name, value in fields.items():
        got = row[name]
        if isinstance(value, dt.datetime):
            got = got.replace(tzinfo=dt.timezone.utc) if got.tzinfo is None else got
        if isinstance(value, float) and math.isnan(value):
            assert math.isnan(got)
        else:
            assert got == value, (payload, name)


def test_quoted_nan_passes_as_nan(parsed):
    i = next(j for j, c in enumerate(CASES) if '"NaN"' in (c[0] or ""))
    assert math.isnan(parsed[i]["temperature_c"])
