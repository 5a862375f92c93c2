"""Pipeline, restart, backfill, repairs, sketches and plan shape on the shared tables."""

import collections
import contextlib
import datetime as dt
import io
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.plans import layers, raw, readings, reports
from fleetwatch.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from fleetwatch.sources.ranges import read_ranges
from fleetwatch.sources.workspace import new_work_dir
from tests import rulebook as ref
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _grade(readings_rows, closed_before=None):
    groups = collections.defaultdict(list)
    for f in readings_rows:
        start = f["event_time"].replace(second=0, microsecond=0)
        groups[(start, f["device_id"])].append(f)
    out = {}
    for (start, dev), rows in groups.items():
        if closed_before is not None and start + dt.timedelta(minutes=1) > closed_before:
            continue
        stats = []
        for m in ("temperature_c", "vibration_mm_s"):
            xs = np.array([r[m] for r in rows], dtype=float)
            with np.errstate(invalid="ignore"):
                mean = float(xs.mean())
                std = float(xs.std(ddof=1)) if len(xs) > 1 else None
            stats += [mean, std]
        out[(start, dev)] = stats
    return out


def _spark_gold(df):
    return {(r["window"]["start"].replace(tzinfo=dt.timezone.utc), r["device_id"]):
            [r["temp_mean"], r["temp_std"], r["vib_mean"], r["vib_std"]] for r in df.collect()}


def _same_stats(a, b):
    assert set(a) == set(b)
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or (x is not None and y is not None and (
                (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12))), k


def test_run_all_layers_matches_rules(spark, odd):
    messages = ref.rows(odd, "sensor_messages")
    bronze = [{"raw_payload": None if m["value"] is None else m["value"].decode("utf-8", "replace"),
               "kafka_timestamp": m["timestamp"], "partition": m["partition"], "offset": m["offset"]}
              for m in messages]
    silver = ref.clean(bronze)
    horizon = max(f["event_time"] for f in silver) - dt.timedelta(minutes=5)
    _same_stats(_spark_gold(layers.run_all_layers(spark, odd)), _grade(silver, closed_before=horizon))


def test_backfill_whole_range_equals_batch_grading(spark, odd):
    silver = ref.clean(ref.rows(odd, "bronze_readings"))
    _same_stats(_spark_gold(layers.backfill_time_range(spark, odd)), _grade(silver))


def test_backfill_rerun_replaces_only_the_range(spark, odd):
    out = new_work_dir(spark, "test-backfill")
    bronze = spark.read.parquet(f"{odd}/bronze_readings.parquet")
    start, end = dt.datetime(2026, 2, 2, 2, 30), dt.datetime(2026, 2, 2, 4, 0)
    layers.backfill(spark, bronze, f"{out}/silver", f"{out}/gold", dt.datetime(2026, 2, 2), dt.datetime(2026, 2, 3))
    first = read_ranges(spark, f"{out}/gold", GOLD_SCHEMA, "window.start").collect()
    layers.backfill(spark, bronze, f"{out}/silver", f"{out}/gold", start, end)
    second = read_ranges(spark, f"{out}/gold", GOLD_SCHEMA, "window.start").collect()
    assert first and collections.Counter(map(repr, first)) == collections.Counter(map(repr, second))


def test_backfill_forgets_readings_gone_from_bronze(spark):
    def bronze(*times):  # made-up messages of one device
        rows = [("d", json.dumps({"device_id": "d", "event_time": f"2026-02-02T{t}:00+00:00", "temperature_c": 40,
                                  "vibration_mm_s": 1, "pressure_psi": 30, "injected_anomaly": False}),
                 "t", 0, i, dt.datetime(2026, 2, 2, 12)) for i, t in enumerate(times)]
        return spark.createDataFrame(rows, BRONZE_SCHEMA)

    out = new_work_dir(spark, "test-backfill")
    silver, gold = f"{out}/silver", f"{out}/gold"

    def stored():
        return [sorted(r[0].strftime("%H:%M") for r in read_ranges(spark, path, schema, time).select(time).collect())
                for path, schema, time in ((silver, SILVER_SCHEMA, "event_time"), (gold, GOLD_SCHEMA, "window.start"))]

    day = dt.datetime(2026, 2, 2), dt.datetime(2026, 2, 3)
    layers.backfill(spark, bronze("01:10", "03:00", "03:40", "05:00"), silver, gold, *day)
    assert stored() == [["01:10", "03:00", "03:40", "05:00"]] * 2
    layers.backfill(spark, bronze("01:10"), silver, gold, dt.datetime(2026, 2, 2, 2), dt.datetime(2026, 2, 2, 3, 30))
    assert stored() == [["01:10", "03:40", "05:00"]] * 2
    layers.backfill(spark, bronze(), silver, gold, *day)
    assert stored() == [[], []]


def test_stream_restart_keys(spark, odd):
    bronze = ref.rows(odd, "bronze_readings")
    times = sorted(ref.as_utc(r["kafka_timestamp"]) for r in bronze)
    n = len(times)
    lo, hi = times[(n - 1) // 2], times[n // 2]
    median = lo + (hi - lo) / 2
    first = [r for r in bronze if ref.as_utc(r["kafka_timestamp"]) <= median]
    second = [r for r in bronze if ref.as_utc(r["kafka_timestamp"]) > median]
    keys = {(f["device_id"], f["event_time"]) for f in ref.clean(first)}
    mark = max(k[1] for k in keys) - dt.timedelta(minutes=5)
    keys |= {(f["device_id"], f["event_time"]) for f in ref.clean(second) if f["event_time"] > mark}
    got = collections.Counter((r["device_id"], r["event_time"].replace(tzinfo=dt.timezone.utc))
                              for r in layers.stream_dedup_restart(spark, odd).collect())
    assert set(got) == keys and max(got.values()) == 1


def test_repairs_are_idempotent(spark, odd):
    gold = layers.upsert_gold_reruns(spark, odd)
    assert gold.count() == gold.select("window", "device_id").distinct().count()
    again = layers.merge_alerts(spark.createDataFrame([], gold.schema), gold)
    assert again.exceptAll(gold).count() == 0 and gold.exceptAll(again).count() == 0
    bronze = layers.dedup_bronze_positions(spark, odd)
    assert bronze.count() == bronze.select("topic", "partition", "offset").distinct().count()
    src = spark.read.parquet(f"{odd}/bronze_readings.parquet")
    assert bronze.exceptAll(src.distinct()).count() == 0 and src.distinct().exceptAll(bronze).count() == 0


def test_silver_history_dedup_is_idempotent(spark, odd):
    from fleetwatch.operators import history

    once = layers.dedup_silver_history(spark, odd)
    twice = history.dedup_history(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_export_has_one_folder_per_day(spark, odd, tmp_path):
    out = str(tmp_path / "export")
    rows = layers.export_daily_partitions(spark, odd, out)
    days = {r["day"] for r in rows.select("day").distinct().collect()}
    folders = {p.name for p in (tmp_path / "export").iterdir() if p.name.startswith("day=")}
    assert folders == {f"day={d.isoformat()}" for d in days}
    assert len(list((tmp_path / "export").glob("day=*/*.parquet"))) == len(days)
    silver = spark.read.parquet(f"{odd}/silver_readings.parquet")
    assert rows.drop("day").exceptAll(silver).count() == 0 and silver.exceptAll(rows.drop("day")).count() == 0


def test_compact_writes_fewer_files(spark, odd):
    from fleetwatch.sources.workspace import new_work_dir

    out = new_work_dir(spark, "test-compact")
    layers.compact(spark, f"{odd}/bronze_readings.parquet", out, target_bytes=256 * 1024)
    assert len(spark.read.parquet(out).inputFiles()) >= 2
    src = spark.read.parquet(f"{odd}/bronze_readings.parquet")
    back = spark.read.parquet(out)
    assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0


def test_publish_layout(spark, odd):
    msgs = raw.publish_readings_as_messages(spark, odd, partitions=6)
    tagged = msgs.withColumn("_p", F.spark_partition_id())
    assert tagged.groupBy("key").agg(F.count_distinct("_p").alias("n")).where("n > 1").count() == 0
    parsed = tagged.select("key", "_p", F.get_json_object(F.col("value").cast("string"), "$.event_time").alias("t"),
                           F.monotonically_increasing_id().alias("_i"))
    per = collections.defaultdict(list)
    for r in parsed.collect():
        per[r["key"]].append((r["_i"], r["t"]))
    for items in per.values():
        ordered = [t for _, t in sorted(items)]
        assert ordered == sorted(ordered)


def test_latest_reading_per_device(spark, odd):
    got = {r["device_id"]: r["event_time"] for r in readings.latest_reading_per_device(spark, odd).collect()}
    want = collections.defaultdict(lambda: None)
    for r in ref.rows(odd, "silver_readings"):
        t = ref.as_utc(r["event_time"])
        if want[r["device_id"]] is None or t > want[r["device_id"]]:
            want[r["device_id"]] = t
    assert {k: v.replace(tzinfo=dt.timezone.utc) for k, v in got.items()} == dict(want)


def test_device_quantiles_within_rank_tolerance(spark, odd):
    got = {r["device_id"]: r for r in readings.approx_device_quantiles(spark, odd).collect()}
    per = collections.defaultdict(lambda: {"t": [], "v": [], "n": 0})
    for r in ref.rows(odd, "silver_readings"):
        p = per[r["device_id"]]
        p["n"] += 1
        for k, m in (("t", "temperature_c"), ("v", "vibration_mm_s")):
            if math.isfinite(r[m]):
                p[k].append(r[m])
    for dev, p in per.items():
        assert got[dev]["readings"] == p["n"]
        for k, name in (("t", "temp"), ("v", "vib")):
            xs = np.sort(p[k])
            for q in (0.5, 0.95):
                value = got[dev][f"{name}_p{int(q * 100)}"]
                if len(xs) == 0:
                    assert value is None
                    continue
                lo, hi = np.searchsorted(xs, value, "left"), np.searchsorted(xs, value, "right")
                target = q * len(xs)
                assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1, (dev, name, q)


def test_distinct_senders_within_tolerance(spark, odd):
    got = {r["hour_start"].replace(tzinfo=dt.timezone.utc): (r["messages"], r["devices"])
           for r in readings.approx_distinct_devices(spark, odd).collect()}
    exact = collections.defaultdict(lambda: [0, set()])
    for m in ref.rows(odd, "sensor_messages"):
        h = ref.as_utc(m["timestamp"]).replace(minute=0, second=0, microsecond=0)
        exact[h][0] += 1
        if m["key"] is not None:
            exact[h][1].add(m["key"])
    assert set(got) == set(exact)
    close = sum(1 for h, (n, d) in got.items()
                if n == exact[h][0] and abs(d - len(exact[h][1])) <= 0.05 * len(exact[h][1]))
    assert close >= 0.95 * len(got)


def test_device_id_variants(spark, odd):
    assert_same_rows(readings.device_id_variants(spark, odd), readings.DEVICE_ID_VARIANTS_SQL, odd)


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_payload_parsed_once(spark, odd):
    from fleetwatch.operators import cleaning

    bronze = spark.read.parquet(f"{odd}/bronze_readings.parquet")
    plan = _plan(cleaning.deduplicate(cleaning.valid_readings(bronze), watermark=None))
    assert plan.count("from_json(") == 1


BATCH_JOBS = [reports.fleet_kpis, reports.device_status_by_urgency, readings.grade_windows_batch,
              readings.rolling_zscore_flags, readings.device_activity_sessions, readings.backtest_thresholds,
              raw.out_of_order_per_device, raw.validation_reconciliation, raw.offset_gaps]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plan(spark, odd, job):
    plan = _plan(job(spark, odd))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_device_windows_are_split_by_time(spark, odd):
    plan = _plan(readings.rolling_zscore_flags(spark, odd))
    assert "Window" in plan and "_b" in plan


def test_lateness_quantiles_within_rank_tolerance(spark, odd):
    got = {(r["topic"], r["partition"]): r for r in readings.approx_lateness_quantiles(spark, odd).collect()}
    delays = collections.defaultdict(list)
    for m in ref.rows(odd, "sensor_messages"):
        text = None if m["value"] is None else m["value"].decode("utf-8", "replace")
        if ref.reason(text) is None:
            f, _ = ref.parse(text)
            delays[(m["topic"], m["partition"])].append((ref.as_utc(m["timestamp"]) - f["event_time"]).total_seconds())
    assert set(got) == set(delays)
    for key, xs in delays.items():
        xs = np.sort(xs)
        assert got[key]["rows"] == len(xs)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got[key][name]
            lo, hi = np.searchsorted(xs, v - 1e-6, "left"), np.searchsorted(xs, v + 1e-6, "right")
            assert lo - 0.01 * len(xs) - 1 <= q * len(xs) <= hi + 0.01 * len(xs) + 1, (key, name)


def test_stream_kpis_equal_batch_kpis(spark, odd):
    streamed = layers.stream_fleet_kpis(spark, odd).collect()
    batch = reports.fleet_kpis(spark, odd).collect()
    assert [r.asDict() for r in streamed] == [r.asDict() for r in batch]


def test_dashboard_sections_agree_with_reports(spark, odd):
    snap = reports.dashboard_snapshot(spark, odd)
    kpi = snap.where("part = 'kpi'").select("window_end", "devices_reporting", "critical_alerts", "warning_alerts")
    assert [r.asDict() for r in kpi.collect()] == [r.asDict() for r in reports.fleet_kpis(spark, odd).collect()]
    status = snap.where("part = 'status'").count()
    assert status == reports.latest_window_alerts(spark, odd).count()


def test_incident_risk_scores(spark, odd):
    from fleetwatch.plans import models

    out = models.incident_risk_model(spark, odd)
    rows = out.collect()
    assert rows and all(0.0 <= r["risk"] <= 1.0 for r in rows)
    assert out.select("device_id", "hour_start").distinct().count() == len(rows)


def test_export_rerun_replaces_only_its_days(spark, tmp_path):
    from fleetwatch.functions.columns import utc_day
    from fleetwatch.sources.tables import write_table

    out = str(tmp_path / "days")
    # made-up readings on two days
    rows = [("d", dt.datetime(2024, 1, 1, 1), 1.0), ("d", dt.datetime(2024, 1, 2, 1), 2.0)]
    df = spark.createDataFrame(rows, "device_id string, event_time timestamp, temperature_c double")
    write_table(df.withColumn("day", utc_day("event_time")), out, mode="overwrite", partition_by=["day"],
                dynamic_overwrite=True)
    again = spark.createDataFrame([("d", dt.datetime(2024, 1, 2, 2), 5.0)], df.schema)
    write_table(again.withColumn("day", utc_day("event_time")), out, mode="overwrite", partition_by=["day"],
                dynamic_overwrite=True)
    back = sorted((r["temperature_c"], str(r["day"])) for r in spark.read.parquet(out).collect())
    assert back == [(1.0, "2024-01-01"), (5.0, "2024-01-02")]


def test_position_repair_reports_removed_rows(spark, odd):
    from fleetwatch.sources.workspace import new_work_dir

    bronze = spark.read.parquet(f"{odd}/bronze_readings.parquet")
    report = layers.repair_positions(spark, bronze, new_work_dir(spark, "test-repair"))
    distinct_positions = bronze.select("topic", "partition", "offset").distinct().count()
    assert report == {"rows_before": bronze.count(), "rows_after": distinct_positions,
                      "removed": bronze.count() - distinct_positions}


SCAN_JOBS = [readings.window_zscore_flags, readings.rolling_zscore_flags, readings.device_activity_sessions,
             readings.multi_resolution_rollup, raw.offset_gaps]


@pytest.mark.parametrize("job", SCAN_JOBS, ids=[j.__name__ for j in SCAN_JOBS])
def test_no_single_partition_step(spark, odd, job):
    # an unpartitioned window (or any global ordering) over readings shows up as a single-partition exchange
    assert "SinglePartition" not in _plan(job(spark, odd))


def test_dashboard_before_the_first_alert(spark, tmp_path):
    assert reports.dashboard_snapshot(spark, str(tmp_path)).count() == 0


def test_incident_copy_chains(spark):
    from fleetwatch.operators.incidents import incident_copies

    t0 = dt.datetime(2024, 1, 1, 8, 0, 0)
    # made-up reports: 2 and 3 chain back to 1 (3 is 150 s after 1 but 90 s after 2); 4 starts anew;
    # 5 differs in kind; 6 has another technician; 7 has the same time as 1 and a larger id
    rows = [(1, "Dev-1 ", t0, "seal_leak", "t1", "n"), (2, "dev-1", t0 + dt.timedelta(seconds=60), "seal_leak", "t1", "n"),
            (3, "DEV-1", t0 + dt.timedelta(seconds=150), "seal_leak", "t1", "n"),
            (4, "dev-1", t0 + dt.timedelta(seconds=400), "seal_leak", "t1", "n"),
            (5, "dev-1", t0 + dt.timedelta(seconds=30), None, "t1", "n"),
            (6, "dev-1", t0 + dt.timedelta(seconds=30), "seal_leak", "t2", "n"),
            (7, "dev-1", t0, "seal_leak", "t1", "n")]
    df = spark.createDataFrame(rows, "incident_id bigint, device_id string, opened_at timestamp, kind string, "
                                     "reported_by string, notes string")
    got = {r["incident_id"]: (r["original_id"], r["seconds_after"]) for r in incident_copies(df).collect()}
    assert got == {7: (1, 0.0), 2: (1, 60.0), 3: (1, 150.0)}


def test_episodes_and_transitions_by_hand(spark):
    from fleetwatch.operators.history import alert_episodes, severity_transitions

    t0 = dt.datetime(2024, 1, 1, 0, 0)

    def row(minute, severity):
        start = t0 + dt.timedelta(minutes=minute)
        return ((start, start + dt.timedelta(minutes=1)), "d", 1.0, 1.0, 1.0, 1.0, False, False, severity)

    # made-up alert rows: minute 1 was rerun (warning, then critical); minute 3 is normal; minute 5 is missing
    rows = [row(0, "warning"), row(1, "warning"), row(1, "critical"), row(2, "warning"), row(3, "normal"),
            row(4, "warning"), row(6, "critical")]
    gold = spark.createDataFrame(rows, "window struct<start:timestamp,end:timestamp>, device_id string, "
                                       "temp_mean double, temp_std double, vib_mean double, vib_std double, "
                                       "is_temp_anomaly boolean, is_vibration_anomaly boolean, alert_severity string")
    episodes = sorted((r["episode_start"].minute, r["episode_end"].minute, r["windows"], r["critical_windows"],
                       r["worst"]) for r in alert_episodes(gold).collect())
    assert episodes == [(0, 3, 3, 1, "critical"), (4, 5, 1, 0, "warning"), (6, 7, 1, 1, "critical")]
    changes = sorted((r["window_start"].minute, r["from_severity"], r["to_severity"], r["gap_minutes"])
                     for r in severity_transitions(gold).collect())
    assert changes == [(1, "warning", "critical", 1), (2, "critical", "warning", 1), (3, "warning", "normal", 1),
                       (4, "normal", "warning", 1), (6, "warning", "critical", 2)]


def test_nan_counts_as_equal_by_hand(spark):
    from fleetwatch.operators.history import conflicting_duplicates, stuck_windows

    nan = float("nan")
    t = dt.datetime(2024, 1, 1, 0, 0, 1)
    schema = ("device_id string, event_time timestamp, temperature_c double, vibration_mm_s double, "
              "pressure_psi double, injected_anomaly boolean")
    # made-up readings: device a is stuck at NaN temperature; b mixes NaN with numbers; c copies agree (NaN = NaN)
    rows = [("a", t + dt.timedelta(seconds=i), nan, float(i), 1.0, None) for i in range(3)]
    rows += [("b", t + dt.timedelta(seconds=i), v, float(i), 1.0, None) for i, v in enumerate([nan, 1.0, 1.0])]
    rows += [("c", t, nan, 1.0, 1.0, None), ("c", t, nan, 1.0, 1.0, False), ("d", t, 1.0, 1.0, 1.0, None),
             ("d", t, 2.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, schema)
    stuck = {r["device_id"]: (r["stuck_temperature"], r["stuck_vibration"]) for r in stuck_windows(df).collect()}
    assert stuck == {"a": (True, False)}
    conflicts = {r["device_id"]: (r["copies"], r["temp_min"], r["temp_max"]) for r in conflicting_duplicates(df).collect()}
    assert conflicts == {"d": (2, 1.0, 2.0)}
