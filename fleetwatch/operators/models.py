"""Robust baselines, device clustering and learned scores, all computed by Spark.

Iterative jobs keep only a small per-group (or per-centroid) state between
rounds and re-scan the readings each round; the state is checkpointed to the
shared checkpoint folder every round so lineage stays short.  No group of
readings is ever gathered in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import floor_time, match_device_id
from fleetwatch.operators.sequence import prefix_aggregates, row_at_rank

CLIP_MEASURES = ("temperature_c", "vibration_mm_s")


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def measure_values(readings: DataFrame, measures=CLIP_MEASURES) -> DataFrame:
    """(device_id, measure, x) for every finite value of each measure."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures])
    long = readings.select("device_id", F.inline(pairs))
    return long.where(F.col("x").isNotNull() & _finite(F.col("x")))


def sigma_clipped_baselines(readings: DataFrame, sigmas: float = 3.0, max_rounds: int = 10,
                            measures=CLIP_MEASURES) -> DataFrame:
    """Per device and measure: mean and deviation after repeatedly discarding outliers.

    Each round computes the mean and sample deviation of the kept values and
    discards values with ``abs(x - mean) > sigmas * std``; a group stops when
    a round discards nothing, its deviation is NULL or 0, or after
    ``max_rounds`` discarding rounds.  The per-group state is the list of
    (mean, std) pairs that discarded something, so the kept set is recomputed
    exactly from the readings in every round, one aggregation per round.
    """
    values = measure_values(readings, measures)
    keys = ["device_id", "measure"]
    hist_type = "array<struct<m:double,s:double>>"
    first = values.groupBy(*keys).agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
                                      F.count(F.lit(1)).alias("kept"))
    state = first.select(*keys, "mean", "std", "kept", F.lit(None).cast(hist_type).alias("hist"),
                         F.lit(0).alias("rounds"),
                         (F.col("std").isNull() | (F.col("std") == 0)).alias("done")).checkpoint()
    k = F.lit(float(sigmas))
    for _ in range(max_rounds):
        active = state.where(~F.col("done"))
        if active.isEmpty():
            break
        joined = values.join(active.select(*keys, "mean", "std", "hist"), keys)
        kept_before = F.coalesce(F.forall("hist", lambda h: F.abs(F.col("x") - h["m"]) <= k * h["s"]), F.lit(True))
        out = F.abs(F.col("x") - F.col("mean")) > k * F.col("std")
        rows = joined.where(kept_before)
        step = rows.groupBy(*keys).agg(
            F.count_if(out).alias("_discarded"),
            F.avg(F.when(~out, F.col("x"))).alias("_mean"),
            F.stddev_samp(F.when(~out, F.col("x"))).alias("_std"),
            F.count_if(~out).alias("_kept"))
        moved = active.join(step, keys).where(F.col("_discarded") > 0)
        advanced = moved.select(
            *keys, F.col("_mean").alias("mean"), F.col("_std").alias("std"), F.col("_kept").alias("kept"),
            F.concat(F.coalesce("hist", F.array().cast(hist_type)),
                     F.array(F.struct(F.col("mean").alias("m"), F.col("std").alias("s")))).alias("hist"),
            (F.col("rounds") + 1).alias("rounds"),
            (F.col("_std").isNull() | (F.col("_std") == 0)).alias("done"))
        settled = state.join(advanced.select(*keys), keys, "left_anti").withColumn("done", F.lit(True))
        state = settled.unionByName(advanced).checkpoint()
    return state.select(*keys, F.col("mean").alias("base_mean"), F.col("std").alias("base_std"),
                        F.col("kept").cast("long").alias("kept"), F.col("rounds").cast("int").alias("rounds"))


def device_features(readings: DataFrame) -> DataFrame:
    """Per device: means of the finite values of the three measures, standardized over devices.

    Standardizing divides by the population deviation across devices; a
    feature with no spread becomes 0.  Devices lacking a finite value of some
    measure are left out.
    """
    means = readings.groupBy("device_id").agg(
        *[F.avg(F.when(_finite(F.col(m)), F.col(m))).alias(m) for m in ("temperature_c", "vibration_mm_s",
                                                                        "pressure_psi")])
    cols = ["temperature_c", "vibration_mm_s", "pressure_psi"]
    complete = means.dropna(subset=cols)
    stats = complete.agg(*[F.avg(c).alias(f"{c}_mu") for c in cols], *[F.stddev_pop(c).alias(f"{c}_sd") for c in cols])
    row = stats.first()
    feats = []
    for c in cols:
        sd = row[f"{c}_sd"]
        feats.append(F.lit(0.0) if not sd else (F.col(c) - F.lit(row[f"{c}_mu"])) / F.lit(sd))
    return complete.select("device_id", F.array(*feats).alias("features"))


def _nearest(centroids):
    """Expressions (cluster, distance) of the nearest of a few centroids held as literals."""
    dists = []
    for c in centroids:
        sq = None
        for i, v in enumerate(c):
            term = (F.col("features")[i] - F.lit(float(v))) ** 2
            sq = term if sq is None else sq + term
        dists.append(F.sqrt(sq))
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = F.lit(len(dists) - 1)
    for i in reversed(range(len(dists) - 1)):
        cluster = F.when(dists[i] == best, F.lit(i)).otherwise(cluster)
    return cluster, best


def profile_clusters(readings: DataFrame, k: int = 4, seed: int = 11, max_iter: int = 50) -> DataFrame:
    """Cluster devices by their standardized typical levels (k-means, k = min(k, devices)).

    MLlib's k-means (k-means|| start) gives the first solution; Lloyd steps
    on DataFrames then run until no device changes its cluster, so every
    device ends in the cluster whose centroid (the mean of its members) is
    nearest.  A cluster that empties restarts at the device farthest from its
    centroid.  ``max_iter`` only bounds the first solution.  Centroids
    (at most ``k`` short vectors) are the only state held on the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    # one short row per device, written once so the Lloyd rounds do not re-aggregate the readings
    feats = device_features(readings).checkpoint()
    n = feats.count()
    if n == 0:
        return readings.sparkSession.createDataFrame([], "device_id string, cluster int, distance double")
    k = min(k, n)
    vec = feats.select("device_id", array_to_vector("features").alias("v"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="v").fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    moved = True
    while moved:
        cluster, dist = _nearest(centroids)
        assigned = feats.select("device_id", "features", cluster.alias("cluster"), dist.alias("distance"))
        means = assigned.groupBy("cluster").agg(*[F.avg(F.col("features")[i]).alias(f"f{i}") for i in range(3)])
        rows = {r["cluster"]: [r[f"f{i}"] for i in range(3)] for r in means.collect()}
        farthest = assigned.orderBy(F.desc("distance"), "device_id").limit(k - len(rows)).collect() if len(rows) < k else []
        centroids = [rows[i] if i in rows else list(farthest.pop()["features"]) for i in range(k)]
        moved = not feats.where(_nearest(centroids)[0] != cluster).isEmpty()
    cluster, dist = _nearest(centroids)
    return feats.select("device_id", cluster.cast("int").alias("cluster"), dist.alias("distance"))


def spike_features(readings: DataFrame, bucket_seconds: int = 3_600) -> DataFrame:
    """Per reading: its measures relative to the mean of the device's strictly earlier readings.

    The running sums come from the bucketed prefix scan, so a device with a
    third of all rows is still spread over many tasks.
    """
    t = F.unix_micros("event_time")
    base = readings.select("device_id", "event_time", "temperature_c", "vibration_mm_s", "injected_anomaly",
                           t.alias("_t"), F.floor(t / F.lit(bucket_seconds * 1_000_000)).cast("long").alias("_b"),
                           F.when(_finite(F.col("temperature_c")), F.col("temperature_c")).alias("_tv"),
                           F.when(_finite(F.col("vibration_mm_s")), F.col("vibration_mm_s")).alias("_vv"))
    base = base.withColumns({"_tn": F.col("_tv").isNotNull().cast("long"), "_vn": F.col("_vv").isNotNull().cast("long")})
    sums = {"_ts": ("sum", "_tv"), "_tc": ("sum", "_tn"), "_vs": ("sum", "_vv"), "_vc": ("sum", "_vn")}
    out = prefix_aggregates(base, ["device_id"], ["_b"], ["_t"], sums, strict_order=True)
    t_ratio = F.try_divide(F.col("_tv"), F.try_divide(F.col("_ts"), F.col("_tc")))
    v_ratio = F.try_divide(F.col("_vv"), F.try_divide(F.col("_vs"), F.col("_vc")))

    def safe_log(r):
        return F.when(r.isNotNull() & (r > 0) & _finite(r), F.log(r)).otherwise(F.lit(0.0))

    return out.select("device_id", "event_time", "injected_anomaly",
                      safe_log(t_ratio).alias("log_temp_ratio"), safe_log(v_ratio).alias("log_vib_ratio"),
                      (F.coalesce(F.col("_tc"), F.lit(0)) > 0).cast("double").alias("has_history"))


def spike_classifier(readings: DataFrame, test_fraction: float = 0.15) -> DataFrame:
    """Train on the earlier labelled readings, score the last ``test_fraction`` of them.

    Features use only the reading and the device's earlier readings; a
    logistic regression (MLlib) turns them into a spike probability.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    labelled = readings.where(F.col("injected_anomaly").isNotNull())
    if labelled.isEmpty():
        return readings.sparkSession.createDataFrame(
            [], "device_id string, event_time timestamp, score double, predicted boolean")
    feats = spike_features(labelled)
    n = labelled.count()
    first_test = n - int(-(-n * test_fraction // 1))
    cut = row_at_rank(labelled, "event_time", first_test, ["device_id"])
    cut_time, cut_device = cut["event_time"], cut["device_id"]
    is_test = (F.col("event_time") > F.lit(cut_time)) | (
        (F.col("event_time") == F.lit(cut_time)) & (F.col("device_id") >= F.lit(cut_device)))
    assembler = VectorAssembler(inputCols=["log_temp_ratio", "log_vib_ratio", "has_history"], outputCol="v")
    data = assembler.transform(feats.withColumn("label", F.col("injected_anomaly").cast("double")))
    model = LogisticRegression(featuresCol="v", labelCol="label", maxIter=100).fit(data.where(~is_test))
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(data.where(is_test))
    score = vector_to_array("probability")[1]
    return scored.select("device_id", "event_time", score.alias("score"), (score >= 0.5).alias("predicted"))


def _device_hours(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """Alert windows by severity and incident reports of every device in every hour in which the fleet was heard of.

    A device without alert rows or reports in an hour has zeros: silence can
    come before a fault too.
    """
    device, zero, one = match_device_id("device_id").alias("device_id"), F.lit(0), F.lit(1)
    heard = alerts.select(device, floor_time("window.start", 3_600).alias("hour_start"),
                          (F.col("alert_severity") == "critical").cast("int").alias("critical"),
                          (F.col("alert_severity") == "warning").cast("int").alias("warning"),
                          one.alias("windows"), zero.alias("reports"))
    reported = incidents.select(device, floor_time("opened_at", 3_600).alias("hour_start"),
                                zero.alias("critical"), zero.alias("warning"), zero.alias("windows"), one.alias("reports"))
    counts = ["critical", "warning", "windows", "reports"]
    known = heard.union(reported).groupBy("device_id", "hour_start").agg(
        *[F.sum(c).cast("double").alias(c) for c in counts]).checkpoint()
    hours = known.agg(F.collect_set("hour_start")).scalar()
    every = known.select("device_id").distinct().select("device_id", F.explode(hours).alias("hour_start"))
    return every.join(known, ["device_id", "hour_start"], "left").fillna(0.0, counts)


def incident_risk(alerts: DataFrame, incidents: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Per device and hour: the learned chance of an incident report in the next hour.

    Every device is scored in every hour, silent ones included.  The features
    are its alert windows by severity in the hour and the three hours before,
    and how often it was reported so far.  A logistic regression learns from
    the earlier hours and scores the later ones.  Reports are rare, so a
    chance of one half is hardly ever reached: ``predicted`` marks the
    riskiest device hours, as large a share as had a report in the hours
    learned from.  ``incident_next_hour`` tells what happened.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    hour_us = 3_600 * 1_000_000
    timeline = Window.partitionBy("device_id").orderBy(F.unix_micros("hour_start"))
    recent, so_far = timeline.rangeBetween(-3 * hour_us, 0), timeline.rowsBetween(Window.unboundedPreceding, 0)
    counts = ["critical", "warning", "windows"]
    # reports per hour heard so far, drawn to a low rate while little is known
    rate = F.log((F.sum("reports").over(so_far) + 1) / (F.count(F.lit(1)).over(so_far) + 24))
    data = _device_hours(alerts, incidents).select(
        "device_id", "hour_start", *counts, *[F.sum(c).over(recent).alias(f"{c}_4h") for c in counts], rate.alias("report_rate"),
        (F.coalesce(F.max("reports").over(timeline.rangeBetween(hour_us, hour_us)), F.lit(0)) > 0).cast("double").alias("label")
    ).checkpoint()
    hours = data.agg(F.sort_array(F.collect_set("hour_start")).alias("h"))
    last = F.greatest(F.lit(1), F.floor(F.size("h") * train_fraction)).cast("int")
    boundary = hours.select(F.try_element_at("h", last)).first()[0]
    if boundary is None:
        return alerts.sparkSession.createDataFrame(
            [], "device_id string, hour_start timestamp, risk double, predicted boolean, incident_next_hour boolean")
    features = [*counts, *[f"{c}_4h" for c in counts], "report_rate"]
    assembled = VectorAssembler(inputCols=features, outputCol="v").transform(data)
    learned, later = F.col("hour_start") <= F.lit(boundary), F.col("hour_start") > F.lit(boundary)
    model = LogisticRegression(featuresCol="v", labelCol="label", maxIter=50, regParam=0.01).fit(assembled.where(learned))
    scored = model.transform(assembled).withColumn("risk", vector_to_array("probability")[1])
    share = scored.where(learned).agg(F.avg("label")).first()[0]
    limit = scored.where(learned).agg(F.percentile_approx("risk", 1.0 - share, 10_000)).first()[0]
    return scored.where(later).select("device_id", "hour_start", "risk", (F.col("risk") > limit).alias("predicted"),
                                      (F.col("label") > 0).alias("incident_next_hour"))
