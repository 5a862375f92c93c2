"""Streams with a memory, in one batch and day by day, and both alert rules against incidents, next to plain loops."""

import datetime as dt
from collections import defaultdict
from math import isfinite
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from fleetwatch.functions.columns import utc_day
from fleetwatch.operators import cleaning
from fleetwatch.operators.incidents import without_copies
from fleetwatch.plans import incidents, layers
from fleetwatch.sources.tables import read_table
from fleetwatch.sources.workspace import new_work_dir
from tests.compare import normalized, _close

HOUR, MINUTE = dt.timedelta(hours=1), dt.timedelta(minutes=1)


def day_by_day(spark, table, time, run):
    """Run a bounded stream again after each UTC day of ``table`` is added to its source; return what it wrote."""
    out = new_work_dir(spark, "test-day-by-day")
    dated = table.withColumn("day", utc_day(time)).persist()
    for (day,) in dated.select("day").distinct().orderBy("day").collect():
        dated.where(F.col("day") == day).drop("day").coalesce(1).write.mode("append").parquet(f"{out}/source")
        run(f"{out}/source", f"{out}/result", f"{out}/checkpoint")
    dated.unpersist()
    return read_table(spark, f"{out}/result", recursive=True)


def assert_close(got, want):
    got, want = normalized(got.collect()), normalized(want.collect())
    assert len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))


def expected_notifications(alerts):
    ranks = {"critical": 3, "warning": 2}
    worst = defaultdict(int)
    for r in alerts:
        key = r["device_id"], r["window"]["start"]
        worst[key] = max(worst[key], ranks.get(r["alert_severity"], 0))
    last, out = {}, set()
    for (device, start), rank in sorted(worst.items(), key=lambda kv: kv[0][1]):
        before, known = last.get(device, (None, 0))
        recent = before is not None and start - before < HOUR
        if rank and (not recent or rank > known):
            names = {3: "critical", 2: "warning"}
            out.add((device, start, names[rank], names[known] if recent else None))
            last[device] = start, rank
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_notifications(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    alerts = spark.read.parquet(f"{root}/gold_alerts.parquet")
    expected = expected_notifications(alerts.collect())
    found = [tuple(r) for r in layers.alert_notifications(spark, root).collect()]
    assert set(found) == expected and len(found) == len(expected) > 5


def fires(values, z):
    """Whether the rule on means, and the rule on single readings, fire for the values of one minute."""
    if len(values) < 2 or not all(map(isfinite, values)):
        return False, False
    mean, std = fmean(values), stdev(values)
    return abs(mean) > z * std, std > 0 and any(abs((v - mean) / std) > z for v in values)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rules_replayed_on_incidents(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    bronze = spark.read.parquet(f"{root}/bronze_readings.parquet")
    first, last = bronze.agg(F.min("kafka_timestamp"), F.max("kafka_timestamp")).first()
    reports = [(r["device_id"].strip().lower(), r["opened_at"]) for r in without_copies(
        spark.read.parquet(f"{root}/incidents.parquet")).collect() if first <= r["opened_at"] <= last]
    windows = defaultdict(list)
    clean = cleaning.deduplicate(cleaning.valid_readings(bronze), watermark=None)
    for r in clean.collect():
        windows[r["device_id"], r["event_time"].replace(second=0, microsecond=0)].append((r["temperature_c"], r["vibration_mm_s"]))
    found = {(r["rule"], r["z"]): tuple(r)[2:] for r in incidents.replay_rules_on_incidents(spark, root).collect()}
    assert len(found) == 10
    for z in (2.0, 2.5, 3.0, 3.5, 4.0):
        for i, rule in enumerate(("window_mean", "reading")):
            flagged = {k for k, v in windows.items() if any(fires([pair[c] for pair in v], z)[i] for c in (0, 1))}
            matched = [(device.strip().lower(), start) for device, start in flagged]
            detected = sum(any(d == dev and opened - HOUR <= s < opened for d, s in matched) for dev, opened in reports)
            alone = sum(not any(dev == d and s < opened <= s + HOUR for dev, opened in reports) for d, s in matched)
            assert found[rule, z] == (len(reports), detected, len(flagged), alone)
