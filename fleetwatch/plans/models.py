"""Jobs that fit robust baselines, device profiles and learned scores."""

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import incidents, models
from fleetwatch.plans.common import load


def sigma_clipped_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Per device and measure: the operating baseline after three-sigma clipping."""
    return models.sigma_clipped_baselines(load(spark, root, "silver_readings"))


def device_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Devices grouped into operating profiles by their typical levels."""
    return models.profile_clusters(load(spark, root, "silver_readings"))


def spike_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Spike probability for the held-out latest 15% of labelled readings."""
    return models.spike_classifier(load(spark, root, "silver_readings"))


def incident_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance of an incident report in the next hour per device, from recent alert windows and earlier reports."""
    return models.incident_risk(load(spark, root, "gold_alerts"), incidents.without_copies(load(spark, root, "incidents")))
