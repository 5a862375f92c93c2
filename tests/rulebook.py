"""Plain-Python statements of the cleaning rules, row by row, used as brute-force checks."""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
MEASURES = ("temperature_c", "vibration_mm_s", "pressure_psi")
FIELDS = ("device_id", "event_time", *MEASURES, "injected_anomaly")
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def as_utc(t):
    if t is None:
        return None
    return t.astimezone(UTC) if t.tzinfo else t.replace(tzinfo=UTC)


def json_object(text, allow_single_quotes=True):
    """The payload as a dict, or None when it is not a JSON object."""
    if text is None or not text.strip():
        return None
    decoder = json.JSONDecoder()
    for candidate in (text, text.replace("'", '"') if allow_single_quotes else None):
        if candidate is None:
            continue
        try:
            obj = decoder.decode(candidate)
        except ValueError:
            continue
        return obj if isinstance(obj, dict) else None
    return None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_device(v):
    if isinstance(v, str):
        return v
    if _is_number(v):
        return str(v)
    return None


def parse_time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime.fromtimestamp(v, UTC)
    if isinstance(v, str) and re.match(r"\d{4}-\d{2}-\d{2}", v):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        return as_utc(t)
    return None


def parse_measure(v):
    if _is_number(v):
        return float(v)
    if isinstance(v, str):
        t = v.strip(" \t\n\r\f")
        if NUMBER.match(t) or t in ("NaN", "Infinity", "-Infinity"):
            return float(t)
    return None


def parse(text):
    """Typed fields of a payload (all None when it is not a JSON object)."""
    obj = json_object(text)
    if obj is None:
        return dict.fromkeys(FIELDS), None
    out = {
        "device_id": parse_device(obj.get("device_id")),
        "event_time": parse_time(obj.get("event_time")),
        **{m: parse_measure(obj.get(m)) for m in MEASURES},
        "injected_anomaly": obj.get("injected_anomaly") if isinstance(obj.get("injected_anomaly"), bool) else None,
    }
    return out, obj


def reason(text, finite_only=False):
    fields, obj = parse(text)
    if obj is None or all(obj.get(f) is None for f in FIELDS):
        return "malformed_json"
    if fields["device_id"] is None:
        return "missing_device_id"
    if fields["event_time"] is None:
        return "invalid_event_time"
    for m in MEASURES:
        if fields[m] is None:
            return f"invalid_{m}"
    if finite_only:
        for m in MEASURES:
            if not math.isfinite(fields[m]):
                return f"nonfinite_{m}"
    return None


def clean(bronze_rows, finite_only=False):
    """Valid rows reduced to the earliest copy per (device_id, event_time)."""
    best = {}
    for r in bronze_rows:
        if reason(r["raw_payload"], finite_only) is not None:
            continue
        fields, _ = parse(r["raw_payload"])
        key = (fields["device_id"], fields["event_time"])
        order = (as_utc(r["kafka_timestamp"]), r["partition"], r["offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, fields)
    return [f for _, f in best.values()]
