"""Live detection and its delays against plain loops over the same readings."""

import datetime as dt
import json
from collections import defaultdict
from statistics import fmean, stdev

import pytest

from fleetwatch.operators import cleaning
from fleetwatch.schemas import BRONZE_SCHEMA
from fleetwatch.sources.tables import read_table

MINUTE = dt.timedelta(minutes=1)


def floor(time, seconds):
    return time - dt.timedelta(seconds=time.second % seconds if seconds < 60 else time.second, microseconds=time.microsecond)


def first_copies(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r[3], r[4]), r)
    return list(seen.values())


def emission(rows, start):
    """When the window from ``start`` could close, and when its alert rows were emitted."""
    arrivals = [r[0] for r in rows if r[4] >= start + 6 * MINUTE]
    if arrivals:
        return min(arrivals), floor(min(arrivals), 15) + dt.timedelta(seconds=30)


def severity(values):
    fired = [len(v) > 1 and abs(fmean(v)) > 3 * stdev(v) for v in values]
    return ("normal", "warning", "critical")[sum(fired)]


def by_window(rows):
    windows = defaultdict(list)
    for r in rows:
        windows[floor(r[4], 60), r[3]].append(r)
    return windows


def reading(device, time, offset, arrived):
    """A made-up bronze row."""
    payload = {"device_id": device, "event_time": time.isoformat() + "+00:00", "temperature_c": 20.0 + offset,
               "vibration_mm_s": 1.0, "pressure_psi": 30.0, "injected_anomaly": False}
    return device, json.dumps(payload), "sensor-readings", 0, offset, arrived


@pytest.mark.parametrize("extra, device", [
    ({"meta": {"event_time": "soon"}}, "a"), ({"meta": {"device_id": "x"}}, "a"), ({"device_id": {"device_id": "x"}}, None),
    ({"device_id": "true"}, "true"), ({"device_id": True}, None), ({"event_time": "12:30", "meta": {"event_time": "2026-01-01"}}, None)])
def test_only_the_payloads_own_fields_count(spark, extra, device):
    row = list(reading("a", dt.datetime(2026, 2, 2), 0, dt.datetime(2026, 2, 2)))
    row[1] = json.dumps(json.loads(row[1]) | extra)
    found = cleaning.valid_readings(spark.createDataFrame([tuple(row)], BRONZE_SCHEMA)).collect()
    assert [r["device_id"] for r in found] == ([device] if device else [])
