"""Notifications for technicians: one for each problem, not one for each alerted minute."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.rules import severity_rank

NOTIFICATION_SCHEMA = "device_id string, window_start timestamp, alert_severity string, previous_severity string"
#: The ranks that are worth a notification.
NOTIFIED = {2: "warning", 3: "critical"}
_CHOSEN = "device_id string, at long, rank int, previous int"


def _chooser(repeat_us: int):
    def choose(windows: pd.DataFrame) -> pd.DataFrame:
        """The notified windows of one device; a row with ``sent`` is its last notification so far."""
        sent = windows[windows["sent"]]
        last_at, last_rank = (int(sent["at"].iloc[0]), int(sent["rank"].iloc[0])) if len(sent) else (None, 0)
        chosen = []
        fresh = windows[~windows["sent"]].sort_values("at")
        for at, rank in zip(fresh["at"].tolist(), fresh["rank"].tolist()):
            if last_at is not None and at <= last_at:
                continue
            recent = last_at is not None and at - last_at < repeat_us
            if recent and rank <= last_rank:
                continue
            chosen.append((windows["device_id"].iloc[0], at, rank, last_rank if recent else None))
            last_at, last_rank = at, rank
        out = pd.DataFrame(chosen, columns=["device_id", "at", "rank", "previous"])
        return out.astype({"at": "int64", "rank": "int32", "previous": "Int32"})
    return choose


def _severity(rank: str):
    return F.when(F.col(rank) == 2, NOTIFIED[2]).when(F.col(rank) == 3, NOTIFIED[3])


def notifications(alerts: DataFrame, last: DataFrame, repeat_seconds: int = 3_600) -> DataFrame:
    """The windows of ``alerts`` that technicians hear about, given each device's ``last`` notification.

    A warning or critical window is notified when its device has had no
    notification for ``repeat_seconds``, or when it is critical and the last
    one was a warning.  Windows up to the last notified one are settled, so
    rows stored again notify nobody twice.  Alert rows are reduced to the
    worst severity of each device and window before a device's windows meet:
    a task holds one small row for each alerted minute of a device.
    """
    windows = alerts.select("device_id", F.unix_micros("window.start").alias("at"), severity_rank("alert_severity").alias("rank"))
    worst = windows.where(F.col("rank").isin(*NOTIFIED)).groupBy("device_id", "at").agg(
        F.max("rank").alias("rank"), F.lit(False).alias("sent"))
    known = last.select("device_id", F.unix_micros("window_start").alias("at"), severity_rank("alert_severity").alias("rank"),
                        F.lit(True).alias("sent"))
    chosen = worst.unionByName(known).groupBy("device_id").applyInPandas(_chooser(repeat_seconds * 1_000_000), _CHOSEN)
    return chosen.select("device_id", F.timestamp_micros("at").alias("window_start"), _severity("rank").alias("alert_severity"),
                         _severity("previous").alias("previous_severity"))


def last_notifications(sent: DataFrame) -> DataFrame:
    """The newest notification of each device."""
    newest = F.max(F.struct("window_start", "alert_severity", "previous_severity")).alias("newest")
    return sent.groupBy("device_id").agg(newest).select("device_id", "newest.*")
