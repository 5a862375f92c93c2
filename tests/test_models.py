"""Baselines, clusters and learned scores checked against brute force and their quality rules."""

import math

import numpy as np
import pandas as pd
import pytest

from fleetwatch.plans import models
from tests import rulebook as ref


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def _clip(values, sigmas=3.0, max_rounds=10):
    kept = np.asarray(values, dtype=float)
    rounds = 0
    while True:
        mean = kept.mean()
        std = kept.std(ddof=1) if len(kept) > 1 else float("nan")
        if math.isnan(std) or std == 0 or rounds == max_rounds:
            return mean, (None if math.isnan(std) else std), len(kept), rounds
        keep = ~(np.abs(kept - mean) > sigmas * std)
        if keep.all():
            return mean, std, len(kept), rounds
        kept = kept[keep]
        rounds += 1


def test_sigma_clipped_baselines(spark, root):
    got = {(r["device_id"], r["measure"]): r for r in models.sigma_clipped_baselines(spark, root).collect()}
    silver = pd.DataFrame(ref.rows(root, "silver_readings"))
    want = {}
    for m in ("temperature_c", "vibration_mm_s"):
        finite = silver[np.isfinite(silver[m].astype(float))]
        for dev, g in finite.groupby("device_id"):
            want[(dev, m)] = _clip(g[m].to_numpy())
    assert set(got) == set(want)
    for key, (mean, std, kept, rounds) in want.items():
        r = got[key]
        assert (r["kept"], r["rounds"]) == (kept, rounds), key
        assert math.isclose(r["base_mean"], mean, rel_tol=1e-9)
        assert (r["base_std"] is None and std is None) or math.isclose(r["base_std"], std, rel_tol=1e-9)


def test_clusters_are_a_fixed_point(spark, root):
    out = models.device_profile_clusters(spark, root).toPandas()
    from fleetwatch.operators.models import device_features

    feats = device_features(spark.read.parquet(f"{root}/silver_readings.parquet")).toPandas()
    df = out.merge(feats, on="device_id")
    k = min(4, len(feats))
    assert sorted(df["cluster"].unique()) == list(range(k))
    x = np.stack(df["features"].to_numpy())
    centroids = np.stack([x[df["cluster"] == c].mean(axis=0) for c in range(k)])
    dist = np.linalg.norm(x[:, None, :] - centroids[None, :, :], axis=2)
    own = dist[np.arange(len(df)), df["cluster"].to_numpy()]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    assert np.allclose(own, df["distance"].to_numpy(), atol=1e-9)


def _auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_spike_classifier_quality(spark, root):
    out = models.spike_classifier(spark, root).toPandas()
    silver = pd.DataFrame(ref.rows(root, "silver_readings"))
    labelled = silver[silver["injected_anomaly"].notna()].copy()
    labelled["event_time"] = pd.to_datetime(labelled["event_time"], utc=True)
    labelled = labelled.sort_values(["event_time", "device_id"]).reset_index(drop=True)
    first_test = len(labelled) - math.ceil(len(labelled) * 0.15)
    cut = labelled.iloc[first_test][["event_time", "device_id"]]
    test = labelled[(labelled["event_time"] > cut["event_time"])
                    | ((labelled["event_time"] == cut["event_time"]) & (labelled["device_id"] >= cut["device_id"]))]
    assert len(out) == len(test)
    out["event_time"] = pd.to_datetime(out["event_time"]).dt.tz_localize("UTC")
    merged = out.merge(test.drop_duplicates(["device_id", "event_time"])[["device_id", "event_time",
                                                                         "injected_anomaly"]],
                       on=["device_id", "event_time"])
    labels = merged["injected_anomaly"].astype(bool).to_numpy()
    assert _auc(labels, merged["score"].to_numpy()) >= 0.95
    assert (merged["predicted"] & labels).sum() / labels.sum() >= 0.8
    assert merged["score"].between(0, 1).all()


def test_spike_features_tolerate_zero_means(spark):
    import datetime as dt

    from fleetwatch.operators.models import spike_features

    # made-up readings whose vibration history averages exactly zero
    rows = [("d", dt.datetime(2024, 1, 1, 0, 0, s), 50.0, 0.0, 1.0, False) for s in range(5)]
    rows.append(("d", dt.datetime(2024, 1, 1, 0, 0, 9), 150.0, 0.5, 1.0, True))
    df = spark.createDataFrame(rows, "device_id string, event_time timestamp, temperature_c double, "
                                     "vibration_mm_s double, pressure_psi double, injected_anomaly boolean")
    out = {r["event_time"].second: r for r in spike_features(df).collect()}
    assert out[9]["log_vib_ratio"] == 0.0 and out[9]["log_temp_ratio"] > 1.0
    assert out[0]["has_history"] == 0.0


def test_incident_risk_beats_chance_on_later_hours(spark, data_dir):
    out = models.incident_risk_model(spark, f"{data_dir}/sf0.1").toPandas()
    labels = out["incident_next_hour"].to_numpy()
    assert _auc(labels, out["risk"].to_numpy()) >= 0.6
    found = labels[out["predicted"].to_numpy()]
    assert len(found) and found.mean() > 1.3 * labels.mean()


def test_incident_risk_scores_silent_devices_and_learns_from_alerts(spark):
    import datetime as dt

    from fleetwatch.operators.models import incident_risk

    # made-up week: every fifth hour a device is critical, and a report follows in the next one; "quiet" is heard once
    start, alerts, reports = dt.datetime(2024, 1, 1), [], []
    for hour in range(100):
        for n in range(4):
            at = start + dt.timedelta(hours=hour)
            bad = (hour + n) % 5 == 0
            alerts.append(((at, at + dt.timedelta(minutes=1)), f"d{n}", "critical" if bad else "normal"))
            if bad and hour < 99:
                reports.append((f" D{n}", at + dt.timedelta(minutes=80)))
    alerts.append(((start, start + dt.timedelta(minutes=1)), "quiet", "normal"))
    out = incident_risk(
        spark.createDataFrame(alerts, "window struct<start: timestamp, end: timestamp>, device_id string, alert_severity string"),
        spark.createDataFrame(reports, "device_id string, opened_at timestamp")).toPandas()
    assert len(out) == 5 * 20 and (out["device_id"] == "quiet").sum() == 20
    hour = ((out["hour_start"] - pd.Timestamp(start)).dt.total_seconds() // 3600).astype(int)
    number = out["device_id"].str[1:].where(out["device_id"] != "quiet", "-1").astype(int)
    follows = (number >= 0) & ((hour + number) % 5 == 0) & (hour < 99)
    assert (out["incident_next_hour"] == follows).all()
    assert out.loc[follows, "risk"].min() > out.loc[~follows & (hour < 99), "risk"].max()
