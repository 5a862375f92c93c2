"""Labelled test data and threshold backtests against the spike label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.cleaning import READING_COLUMNS
from fleetwatch.operators.rules import window_zscore

BACKTEST_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)
# 1.0, 1.1, ..., 5.0
SWEEP_THRESHOLDS = tuple(round(1.0 + i / 10, 1) for i in range(41))
_HEX_DIGITS = 13  # 52 bits of the digest: exact in a double


def keyed_uniform(seed, salt: str, *cols) -> F.Column:
    """A uniform number in [0, 1) fixed by ``seed``, ``salt`` and the row's key columns.

    Built from an MD5 digest of the key text, so it does not depend on how the
    data is partitioned or ordered, and equal keys always get equal values.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(salt), *cols)
    digits = F.substring(F.md5(text), 1, _HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(16 ** _HEX_DIGITS))


def inject_spikes(readings: DataFrame, prob: float = 0.01, factor=(2.5, 4.0), seed: int = 0) -> DataFrame:
    """Scale a keyed-random share of readings into labelled spikes.

    Temperature and vibration of a spike are multiplied by one factor drawn
    from ``factor``; pressure is unchanged.  Every other row is labelled false.
    """
    key = [F.col("device_id"), F.unix_micros("event_time").cast("string")]
    spike = keyed_uniform(seed, "spike", *key) < F.lit(float(prob))
    lo, hi = float(factor[0]), float(factor[1])
    scale = F.lit(lo) + F.lit(hi - lo) * keyed_uniform(seed, "factor", *key)
    return readings.select(
        "device_id", "event_time",
        F.when(spike, F.col("temperature_c") * scale).otherwise(F.col("temperature_c")).alias("temperature_c"),
        F.when(spike, F.col("vibration_mm_s") * scale).otherwise(F.col("vibration_mm_s")).alias("vibration_mm_s"),
        "pressure_psi",
        F.coalesce(spike, F.lit(False)).alias("injected_anomaly"),
    ).select(*READING_COLUMNS)


def confusion_counts(scored: DataFrame, thresholds) -> DataFrame:
    """tp, fp, fn, tn per threshold in one pass: predicted is ``score > threshold``."""
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.coalesce(F.col("score") > F.lit(float(t)), F.lit(False))
        lab = F.col("label")
        aggs += [F.count_if(pred & lab).alias(f"tp{i}"), F.count_if(pred & ~lab).alias(f"fp{i}"),
                 F.count_if(~pred & lab).alias(f"fn{i}"), F.count_if(~pred & ~lab).alias(f"tn{i}")]
    wide = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"),
                              F.col(f"tn{i}").alias("tn")) for i, t in enumerate(thresholds)])
    return wide.select(F.inline(rows))


def _precision_recall(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "precision": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")),
        "recall": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")),
    })


def backtest(readings: DataFrame, thresholds=BACKTEST_THRESHOLDS) -> DataFrame:
    """Confusion counts, precision and recall of the window z rule against the spike label."""
    return _precision_recall(confusion_counts(labelled_scores(readings), thresholds))


def best_threshold(readings: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """The threshold with the greatest F1 (ties: the smallest), with its F1, precision and recall."""
    counts = _precision_recall(confusion_counts(labelled_scores(readings), thresholds))
    f1 = F.try_divide((F.col("tp") * 2).cast("double"), F.col("tp") * 2 + F.col("fp") + F.col("fn"))
    ranked = counts.withColumn("f1", f1).orderBy(F.col("f1").desc_nulls_last(), F.col("threshold").asc()).limit(1)
    has = F.col("f1").isNotNull()
    return ranked.select(F.when(has, F.col("threshold")).alias("best_z"), "f1",
                         F.when(has, F.col("precision")).alias("precision"),
                         F.when(has, F.col("recall")).alias("recall"))


def labelled_scores(readings: DataFrame) -> DataFrame:
    """``label`` and ``score`` for every reading with a label (repeats included).

    Readings without a label still count in their window's mean and deviation.
    """
    scored = window_zscore(readings, keep=("injected_anomaly",)).where(F.col("injected_anomaly").isNotNull())
    parts = [F.when(~F.isnan(F.col(c)), F.abs(F.col(c))) for c in ("temp_z", "vib_z")]
    return scored.select(F.col("injected_anomaly").alias("label"), F.greatest(*parts).alias("score"))
