"""The command-line entry point lists the jobs and writes one job's result."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetwatch.__main__ import available_jobs, main
from fleetwatch.plans.layers import run_all_layers
from fleetwatch.schemas import MESSAGE_SCHEMA
from fleetwatch.sources.tables import write_messages


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) and any(line.startswith("fleet_kpis") for line in listed)


def test_runs_one_job(spark, data_dir, tmp_path):
    out = tmp_path / "kpis"
    assert main(["fleet_kpis", f"{data_dir}/sf0.001", str(out)]) == 0
    rows = pq.read_table(out).to_pylist()
    assert len(rows) == 1 and set(rows[0]) == {"window_end", "devices_reporting", "critical_alerts", "warning_alerts"}


def test_passes_parameters(spark, data_dir, tmp_path):
    flagged = {}
    for z in ("1", "100"):
        out = tmp_path / f"regraded-{z}"
        assert main(["regrade_alerts", f"{data_dir}/sf0.001", str(out), "--set", f"z={z}"]) == 0
        flagged[z] = sum(r["is_temp_anomaly"] for r in pq.read_table(out).to_pylist())
    assert flagged["100"] < flagged["1"]


def test_streams_published_messages_layer_by_layer(spark, data_dir, tmp_path):
    root, topic, lake = f"{data_dir}/sf0.001", str(tmp_path / "topic"), str(tmp_path / "lake")
    messages = spark.read.parquet(f"{root}/sensor_messages.parquet").select(*MESSAGE_SCHEMA.fieldNames())
    write_messages(messages, topic, format="parquet")
    assert main(["stream", "ingest", lake, "--source", topic, "--source-format", "parquet", "--once"]) == 0
    for layer in ("refine", "detect"):
        assert main(["stream", layer, lake, "--once"]) == 0
    keys = [F.col("window.start").alias("start"), "device_id", "alert_severity"]
    gold = spark.read.parquet(f"{lake}/gold").select(*keys)
    expected = run_all_layers(spark, root).select(*keys)
    assert gold.count() and not gold.exceptAll(expected).count() and not expected.exceptAll(gold).count()


def test_ingest_asks_for_a_source(tmp_path):
    with pytest.raises(SystemExit):
        main(["stream", "all", str(tmp_path)])
