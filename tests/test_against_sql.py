"""Each job compared with reference SQL for it, run by DuckDB over the same tables."""

import pytest

from fleetwatch.plans import incidents, layers, raw, readings, reports
from tests.compare import assert_same_rows

CASES = [
    (reports.latest_window_alerts, reports.LATEST_WINDOW_ALERTS_SQL),
    (reports.fleet_kpis, reports.FLEET_KPIS_SQL),
    (reports.device_status_by_label, reports.DEVICE_STATUS_SQL),
    (reports.device_status_by_urgency, reports.DEVICE_STATUS_SQL),
    (reports.alert_timeline, reports.ALERT_TIMELINE_SQL),
    (reports.silent_devices, reports.SILENT_DEVICES_SQL),
    (reports.hourly_severity_counts, reports.HOURLY_SEVERITY_COUNTS_SQL),
    (reports.severity_transitions, reports.SEVERITY_TRANSITIONS_SQL),
    (reports.alert_episodes, reports.ALERT_EPISODES_SQL),
    (reports.gold_rerun_conflicts, reports.GOLD_RERUN_CONFLICTS_SQL),
    (reports.alert_flapping, reports.ALERT_FLAPPING_SQL),
    (readings.device_uptime_daily, readings.DEVICE_UPTIME_DAILY_SQL),
    (readings.gold_window_completeness, readings.GOLD_WINDOW_COMPLETENESS_SQL),
    (readings.device_id_variants, readings.DEVICE_ID_VARIANTS_SQL),
    (readings.grade_windows_batch, readings.GRADE_WINDOWS_BATCH_SQL),
    (readings.pressure_window_stats, readings.PRESSURE_WINDOW_STATS_SQL),
    (readings.multi_resolution_rollup, readings.MULTI_RESOLUTION_ROLLUP_SQL),
    (readings.window_zscore_flags, readings.WINDOW_ZSCORE_FLAGS_SQL),
    (readings.rolling_zscore_flags, readings.ROLLING_ZSCORE_FLAGS_SQL),
    (readings.device_activity_sessions, readings.DEVICE_ACTIVITY_SESSIONS_SQL),
    (readings.reading_rate_per_window, readings.READING_RATE_PER_WINDOW_SQL),
    (readings.device_daily_summary, readings.DEVICE_DAILY_SUMMARY_SQL),
    (readings.device_inventory, readings.DEVICE_INVENTORY_SQL),
    (readings.spike_label_rate, readings.SPIKE_LABEL_RATE_SQL),
    (readings.nonfinite_measures, readings.NONFINITE_MEASURES_SQL),
    (readings.conflicting_duplicates, readings.CONFLICTING_DUPLICATES_SQL),
    (readings.stuck_sensor_windows, readings.STUCK_SENSOR_WINDOWS_SQL),
    (readings.inject_spikes, readings.INJECT_SPIKES_SQL),
    (readings.backtest_thresholds, readings.BACKTEST_THRESHOLDS_SQL),
    (readings.heavy_hitter_devices, readings.HEAVY_HITTER_DEVICES_SQL),
    (readings.threshold_sweep_best_z, readings.THRESHOLD_SWEEP_BEST_Z_SQL),
    (raw.gold_silver_consistency, raw.GOLD_SILVER_CONSISTENCY_SQL),
    (incidents.incident_alert_lead_time, incidents.INCIDENT_ALERT_LEAD_TIME_SQL),
    (incidents.incident_alert_coverage, incidents.INCIDENT_ALERT_COVERAGE_SQL),
    (incidents.incident_context_readings, incidents.INCIDENT_CONTEXT_READINGS_SQL),
    (incidents.incident_dedup, incidents.INCIDENT_DEDUP_SQL),
    (incidents.backtest_incidents, incidents.BACKTEST_INCIDENTS_SQL),
    (incidents.incident_repair_effect, incidents.INCIDENT_REPAIR_EFFECT_SQL),
    (incidents.fault_signatures, incidents.FAULT_SIGNATURES_SQL),
    (readings.regular_device_series, readings.REGULAR_DEVICE_SERIES_SQL),
    (layers.live_rolling_alerts, layers.LIVE_ROLLING_ALERTS_SQL),
    (readings.device_drift_trend, readings.DEVICE_DRIFT_TREND_SQL),
    (raw.partition_load, raw.PARTITION_LOAD_SQL),
    (raw.offset_gaps, raw.OFFSET_GAPS_SQL),
    (raw.redelivery_stats, raw.REDELIVERY_STATS_SQL),
    (raw.oversize_payloads, raw.OVERSIZE_PAYLOADS_SQL),
    (raw.message_rate_per_minute, raw.MESSAGE_RATE_PER_MINUTE_SQL),
    (raw.top_devices_by_messages, raw.TOP_DEVICES_BY_MESSAGES_SQL),
    (raw.ingest_lag_per_partition, raw.INGEST_LAG_PER_PARTITION_SQL),
    (raw.key_payload_mismatch, raw.KEY_PAYLOAD_MISMATCH_SQL),
    (layers.dedup_bronze_positions, raw.DEDUP_BRONZE_POSITIONS_SQL),
    (layers.merge_messages_into_bronze, raw.MERGE_MESSAGES_INTO_BRONZE_SQL),
    (layers.resume_ingest_after_stop, raw.RESUME_INGEST_AFTER_STOP_SQL),
    (layers.ingest_messages_to_bronze, raw.INGEST_MESSAGES_TO_BRONZE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, root), sql, root)


STREAM_CASES = [
    (layers.detect_silver_to_gold, layers.DETECT_SILVER_TO_GOLD_SQL),
    (layers.stream_sliding_stats, layers.STREAM_SLIDING_STATS_SQL),
    (layers.stream_window_zscore, layers.STREAM_WINDOW_ZSCORE_SQL),
    (layers.stream_device_sessions, layers.STREAM_DEVICE_SESSIONS_SQL),
    (layers.stream_batch_parity, layers.STREAM_BATCH_PARITY_SQL),
    (layers.regrade_alerts, layers.REGRADE_ALERTS_SQL),
    (layers.export_daily_partitions, layers.EXPORT_DAILY_PARTITIONS_SQL),
    (layers.compact_table, layers.COMPACT_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_and_write_jobs_match_sql(spark, data_dir, job, sql):
    root = f"{data_dir}/sf0.01"
    assert_same_rows(job(spark, root), sql, root)


def test_dedup_silver_history_keys(spark, data_dir):
    root = f"{data_dir}/odd"
    out = layers.dedup_silver_history(spark, root)
    assert_same_rows(out.select("device_id", "event_time"), layers.DEDUP_SILVER_HISTORY_KEYS_SQL, root)
