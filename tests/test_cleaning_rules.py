"""Cleaning jobs checked row by row against the plain-Python statement of the rules."""

import collections
import math

import pytest

from fleetwatch.plans import layers, raw
from tests import rulebook as ref


def _key(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if hasattr(v, "tzinfo"):
        return ("t", ref.as_utc(v).isoformat())
    return ("v", v)


def bag(records, columns):
    return collections.Counter(tuple(_key(r[c]) for c in columns) for r in records)


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def bronze(odd):
    return ref.rows(odd, "bronze_readings")


def test_parse_payload_fields(spark, odd, bronze):
    got = [r.asDict() for r in raw.parse_payload_fields(spark, odd).collect()]
    want = []
    for r in bronze:
        fields, _ = ref.parse(r["raw_payload"])
        want.append({"partition": r["partition"], "offset": r["offset"], **fields})
    cols = ["partition", "offset", *ref.FIELDS]
    assert bag(got, cols) == bag(want, cols)


def test_refine_stream_matches_rules(spark, odd, bronze):
    got = [r.asDict() for r in layers.refine_bronze_to_silver(spark, odd).collect()]
    assert bag(got, ref.FIELDS) == bag(ref.clean(bronze), ref.FIELDS)


def test_finite_only_refine(spark, odd, bronze):
    got = [r.asDict() for r in raw.finite_only_refine(spark, odd).collect()]
    assert bag(got, ref.FIELDS) == bag(ref.clean(bronze, finite_only=True), ref.FIELDS)


@pytest.mark.parametrize("job", [raw.dead_letter_split, layers.stream_dead_letters])
def test_dead_letters(spark, odd, bronze, job):
    got = [r.asDict() for r in job(spark, odd).collect()]
    want = [{**r, "reason": ref.reason(r["raw_payload"])} for r in bronze if ref.reason(r["raw_payload"])]
    cols = ["device_key", "raw_payload", "topic", "partition", "offset", "kafka_timestamp", "reason"]
    assert bag(got, cols) == bag(want, cols)


def test_validation_reconciliation(spark, odd, bronze):
    got = {r["outcome"]: r["rows"] for r in raw.validation_reconciliation(spark, odd).collect()}
    reasons = collections.Counter(ref.reason(r["raw_payload"]) for r in bronze)
    kept = len(ref.clean(bronze))
    want = {k: v for k, v in reasons.items() if k is not None}
    want.update({"kept": kept, "duplicate": reasons[None] - kept})
    assert got == want
    assert sum(got.values()) == len(bronze)


def test_clock_skew(spark, odd, bronze):
    got = [r.asDict() for r in raw.clock_skew_readings(spark, odd).collect()]
    want = []
    for r in bronze:
        if ref.reason(r["raw_payload"]) is None:
            f, _ = ref.parse(r["raw_payload"])
            skew = (ref.as_utc(r["kafka_timestamp"]) - f["event_time"]).total_seconds()
            kind = "late" if skew > 300 else "ahead" if skew < -60 else None
            if kind:
                want.append({"partition": r["partition"], "offset": r["offset"], "device_id": f["device_id"],
                             "event_time": f["event_time"], "kind": kind})
    cols = ["partition", "offset", "device_id", "event_time", "kind"]
    assert bag(got, cols) == bag(want, cols)


def test_out_of_order(spark, odd, bronze):
    got = {r["device_id"]: (r["readings"], r["out_of_order"], round(r["max_lag_seconds"], 6))
           for r in raw.out_of_order_per_device(spark, odd).collect()}
    per = collections.defaultdict(list)
    for r in bronze:
        if ref.reason(r["raw_payload"]) is None:
            f, _ = ref.parse(r["raw_payload"])
            per[f["device_id"]].append((r["partition"], r["offset"], f["event_time"]))
    want = {}
    for dev, items in per.items():
        items.sort(key=lambda x: (x[0], x[1]))
        # rows at one position are copies; order among them does not matter
        top, late, lag = None, 0, 0.0
        for _, _, t in items:
            if top is not None and t < top:
                late += 1
                lag = max(lag, (top - t).total_seconds())
            top = t if top is None or t > top else top
        want[dev] = (len(items), late, round(lag, 6))
    assert got == want


def test_event_time_forms(spark, odd, bronze):
    got = {r["form"]: r["rows"] for r in raw.event_time_format_profile(spark, odd).collect()}
    forms = collections.Counter()
    for r in bronze:
        obj = ref.json_object(r["raw_payload"])
        v = None if obj is None else obj.get("event_time")
        if obj is None:
            forms["not_json"] += 1
        elif v is None:
            forms["null_or_missing"] += 1
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            forms["epoch_number"] += 1
        elif not isinstance(v, str) or ref.parse_time(v) is None or "T" not in v:
            forms["unparseable"] += 1
        elif v.endswith("Z") or v.endswith("+00:00"):
            forms["utc_offset"] += 1
        elif v[-6] in "+-" and v[-3] == ":":
            forms["other_offset"] += 1
        else:
            forms["no_offset"] += 1
    assert got == dict(forms)


def test_silver_bronze_reconcile(spark, odd, bronze):
    got = [r.asDict() for r in raw.silver_bronze_reconcile(spark, odd).collect()]
    fresh = {(f["device_id"], f["event_time"]) for f in ref.clean(bronze)}
    lo, hi = min(k[1] for k in fresh), max(k[1] for k in fresh)
    stored = {(r["device_id"], ref.as_utc(r["event_time"])) for r in ref.rows(odd, "silver_readings")}
    stored = {k for k in stored if lo <= k[1] <= hi}
    want = [{"device_id": d, "event_time": t, "side": "missing_in_silver"} for d, t in fresh - stored]
    want += [{"device_id": d, "event_time": t, "side": "extra_in_silver"} for d, t in stored - fresh]
    cols = ["device_id", "event_time", "side"]
    assert bag(got, cols) == bag(want, cols)


def test_stream_late_rows(spark, odd, bronze):
    got = {r["device_id"]: (r["late_rows"], round(r["max_lateness_seconds"], 6))
           for r in raw.stream_late_rows_dropped(spark, odd).collect()}
    batches = collections.defaultdict(list)
    for r in bronze:
        if ref.reason(r["raw_payload"]) is None:
            f, _ = ref.parse(r["raw_payload"])
            minute = ref.as_utc(r["kafka_timestamp"]).replace(second=0, microsecond=0)
            batches[minute].append(f)
    top, per = None, collections.defaultdict(lambda: [0, 0.0])
    import datetime as dt
    for minute in sorted(batches):
        mark = None if top is None else top - dt.timedelta(minutes=5)
        for f in batches[minute]:
            if mark is not None and f["event_time"] <= mark:
                per[f["device_id"]][0] += 1
                per[f["device_id"]][1] = max(per[f["device_id"]][1], (mark - f["event_time"]).total_seconds())
        batch_top = max(f["event_time"] for f in batches[minute])
        top = batch_top if top is None else max(top, batch_top)
    want = {d: (n, round(s, 6)) for d, (n, s) in per.items()}
    assert got == want


def test_unexpected_fields(spark, odd, bronze):
    import json

    got = {r["field"]: (r["rows"], r["max_value_chars"]) for r in raw.unexpected_payload_fields(spark, odd).collect()}
    want = {}
    for r in bronze:
        obj = ref.json_object(r["raw_payload"])
        for k, v in (obj or {}).items():
            if k not in ref.FIELDS:
                n, m = want.get(k, (0, 0))
                want[k] = (n + 1, max(m, len(json.dumps(v, ensure_ascii=False, separators=(",", ":")))))
    assert got == want


def test_roundtrip_has_no_differences(spark, odd):
    assert raw.roundtrip_encode_parse(spark, odd).count() == 0


def test_stream_keeps_the_earliest_of_conflicting_copies(spark):
    import datetime as dt
    import json

    from fleetwatch.schemas import BRONZE_SCHEMA
    from fleetwatch.sources.workspace import new_work_dir

    # made-up readings: one device and time, two temperatures, the later copy stored first
    def row(offset, temperature):
        payload = json.dumps({"device_id": "d", "event_time": "2026-02-02T10:00:00+00:00", "temperature_c": temperature,
                              "vibration_mm_s": 1.0, "pressure_psi": 30.0})
        values = {"device_key": "d", "raw_payload": payload, "topic": "t", "partition": 0, "offset": offset,
                  "kafka_timestamp": dt.datetime(2026, 2, 2, 10, 0, offset)}
        return tuple(values[name] for name in BRONZE_SCHEMA.fieldNames())

    root = new_work_dir(spark, "test-conflict")
    rows = [row(offset, 20.0 + offset) for offset in (9, 5, 2, 7)]
    spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.parquet(f"{root}/bronze_readings.parquet")
    assert [r["temperature_c"] for r in layers.refine_bronze_to_silver(spark, root).collect()] == [22.0]


def test_split_rejects_accounts_for_every_row(spark, odd, bronze):
    from fleetwatch.operators import cleaning

    valid, rejects = cleaning.split_rejects(spark.read.parquet(f"{odd}/bronze_readings.parquet"))
    assert valid.count() + rejects.count() == len(bronze)
    assert rejects.where("reason IS NULL").count() == 0
