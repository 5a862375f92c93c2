"""Repair of rejected messages. All payloads are made up."""

import datetime as dt
import json

from fleetwatch.operators.cleaning import annotate
from fleetwatch.plans import raw

GOOD = {"device_id": "a", "event_time": "2026-02-02T00:00:00+00:00", "temperature_c": 20.5, "vibration_mm_s": "1.5",
        "pressure_psi": 30, "injected_anomaly": True}


def without(*names, **more):
    return json.dumps({k: v for k, v in GOOD.items() if k not in names} | more)


CASES = [  # payload, message key, device id and temperature after the repair (None: not repaired), reason before
    (json.dumps(GOOD), "key", None, None),
    (without("temperature_c", Temperature_C=7), "key", ("a", 7.0), "invalid_temperature_c"),
    (without("temperature_c", temperature_c=None, TEMPERATURE_C="7"), "key", ("a", 7.0), "invalid_temperature_c"),
    (without("temperature_c", Temperature_C=7, TEMPERATURE_C=8), "key", None, None),
    (without("temperature_c", temperature_c="n/a", Temperature_C=8), "key", None, None),
    (without("device_id"), " Key ", (" Key ", 20.5), "missing_device_id"),
    (without("device_id", Device_ID="b"), "key", ("b", 20.5), "missing_device_id"),
    (without("device_id", device_id=True), "key", ("key", 20.5), "missing_device_id"),
    (without("device_id"), None, None, None),
    (json.dumps({k.upper(): v for k, v in GOOD.items()}), "key", ("a", 20.5), "malformed_json"),
    (without("device_id")[:-1], "key", None, None),
    (without("device_id") + " more", "key", None, None),
    (None, "key", None, None), ("", "key", None, None), ("{}", "key", None, None), ("[1]", "key", None, None),
]


def test_every_rejected_position_is_published_or_kept(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    repaired = raw.requeue_dead_letters(spark, root, str(tmp_path / "requeue"))
    rejected = annotate(spark.read.parquet(f"{root}/bronze_readings.parquet")).where("reason is not null")
    kept = spark.read.parquet(str(tmp_path / "requeue/dead_letters"))
    place = ["topic", "partition", "offset"]
    assert repaired.count() == spark.read.parquet(str(tmp_path / "requeue/messages")).count() > 0
    assert not repaired.join(kept, place, "left_semi").count()
    assert repaired.count() + kept.select(*place).distinct().count() == rejected.select(*place).distinct().count()
