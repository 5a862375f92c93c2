"""The alert rule and severity grading on small hand-built statistics rows."""

import datetime as dt
import json
import statistics

import pytest

from fleetwatch.operators import cleaning, evaluation
from fleetwatch.plans import layers, raw
from fleetwatch.schemas import GOLD_SCHEMA, SILVER_SCHEMA

NAN = float("nan")

# (temp_mean, temp_std, vib_mean, vib_std, expected severity)
CASES = [
    (10.0, 1.0, 10.0, 1.0, "critical"),
    (1.0, 5.0, 1.0, 5.0, "normal"),
    (10.0, 1.0, 1.0, 5.0, "warning"),
    (1.0, 5.0, 10.0, 1.0, "warning"),
    (3.0, 1.0, 3.0, 1.0, "normal"),        # the comparison is strict
    (-10.0, 1.0, -10.0, 1.0, "critical"),  # absolute value of the mean
    (50.0, None, 1.0, None, "normal"),     # one reading: no deviation, flags false
    (50.0, 0.0, 1.0, 0.0, "critical"),     # constant signal
    (0.0, 0.0, 0.0, 0.0, "normal"),        # 0 > 0 is false
    (NAN, NAN, 10.0, 1.0, "warning"),      # NaN > NaN is false
    (NAN, 1.0, 1.0, 5.0, "warning"),       # NaN exceeds every other number
]


def test_readings_lacking_a_part_are_left_out(spark):
    # made-up payloads: each but the first lacks one part or holds it in an unusable form
    whole = {"device_id": "press-4", "event_time": "2026-02-05T06:07:08Z", "temperature_c": 61, "vibration_mm_s": "0.8",
             "pressure_psi": 77.5}
    faults = [{"device_id": None}, {"event_time": "soon"}, {"pressure_psi": "high"}, {"vibration_mm_s": []}]
    rows = [(json.dumps(whole | fault), i) for i, fault in enumerate([{}, *faults])]
    bronze = spark.createDataFrame(rows, "raw_payload string, offset long")
    assert [(r["offset"], r["vibration_mm_s"]) for r in cleaning.valid_readings(bronze).collect()] == [(0, 0.8)]


def test_unlabelled_readings_count_in_their_window(spark):
    start = dt.datetime(2026, 2, 5, 6)
    rows = [("press-4", start + dt.timedelta(seconds=i), t, 1.0, 1.0, label)
            for i, (t, label) in enumerate([(10.0, False), (12.0, True), (50.0, None)])]
    scores = evaluation.labelled_scores(spark.createDataFrame(rows, SILVER_SCHEMA)).orderBy("label").collect()
    mean, std = 24.0, statistics.stdev([10.0, 12.0, 50.0])
    assert [r["score"] for r in scores] == pytest.approx([(mean - 10) / std, (mean - 12) / std])


def test_merge_leaves_one_row_for_each_key(spark):
    start = dt.datetime(2026, 2, 5, 6)
    window = (start, start + dt.timedelta(minutes=1))

    def alerts(*rows):
        return spark.createDataFrame([(window, d, 1.0, 1.0, 1.0, 1.0, False, False, s) for d, s in rows], GOLD_SCHEMA)

    merged = layers.merge_alerts(alerts(("a", "normal"), ("a", "normal"), ("b", "normal")), alerts(("b", "critical")))
    assert sorted((r["device_id"], r["alert_severity"]) for r in merged.collect()) == [("a", "normal"), ("b", "critical")]


def test_tolerance_applies_to_finite_statistics_only(spark):
    inf = float("inf")
    pairs = [(5.0, 5.0000001), (5.0, 6.0), (NAN, 5.0), (5.0, inf), (NAN, NAN), (inf, inf), (None, 5.0), (None, None)]
    df = spark.createDataFrame(pairs, "a double, b double")
    assert [r[0] for r in df.select(raw.stats_differ("a", "b", 1e-6)).collect()] == [
        False, True, True, True, False, False, True, False]
