"""Ordered scans per key that stay parallel when one key holds much of the data.

A running aggregate "over all earlier rows of this device" is usually written
as a window partitioned by device, which sends all of a device's rows to one
task.  Here the order is cut into buckets (for example an hour of event time or
a block of offsets): the scan runs inside each (key, bucket) partition, and a
small table with one row per (key, bucket) carries each bucket's total into the
later buckets.  The carry table grows with the number of buckets, not rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FN = {"max": F.max, "sum": F.sum, "min": F.min}


def _combine(how: str, local, carry):
    if how == "sum":
        return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)))
    if how == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def prefix_aggregates(df: DataFrame, keys, buckets, order, aggs: dict, inclusive: bool = False,
                      strict_order: bool = False) -> DataFrame:
    """Add running aggregates over the rows before each row, several in one pass.

    ``aggs`` maps an output column to ``(how, value column)`` with ``how`` one
    of max, min or sum.  Rows are ordered per ``keys`` by ``buckets`` then
    ``order``; ``buckets`` must be columns of ``df`` that do not decrease
    along that order.  With ``inclusive`` the row itself is counted; with
    ``strict_order`` (one numeric ``order`` column) rows tied with this one
    are left out too.  NULL when nothing precedes (max, min) or for a sum of
    nothing.

    One shuffle on (keys, buckets) feeds the in-bucket scan; the bucket totals
    are a partial aggregation of the same input, and their carry-forward is a
    window over one row per bucket.  The join back is on the scan's own
    partitioning keys.
    """
    keys, buckets, order = list(keys), list(buckets), list(order)
    local_w = Window.partitionBy(*keys, *buckets).orderBy(*order)
    if strict_order:
        local_w = local_w.rangeBetween(Window.unboundedPreceding, -1)
    else:
        local_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local = df.select("*", *[_FN[how](value).over(local_w).alias(f"_local_{out}")
                             for out, (how, value) in aggs.items()])
    totals = df.groupBy(*keys, *buckets).agg(*[_FN[how](value).alias(f"_total_{out}")
                                               for out, (how, value) in aggs.items()])
    carry_w = Window.partitionBy(*keys).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, *buckets, *[_FN[how](f"_total_{out}").over(carry_w).alias(f"_carry_{out}")
                                             for out, (how, value) in aggs.items()])
    joined = local.join(carry, on=keys + buckets, how="inner")
    combined = {out: _combine(how, F.col(f"_local_{out}"), F.col(f"_carry_{out}")) for out, (how, _) in aggs.items()}
    return joined.withColumns(combined).drop(*[f"_local_{o}" for o in aggs], *[f"_carry_{o}" for o in aggs])


def prefix_aggregate(df: DataFrame, keys, buckets, order, value: str, out: str,
                     how: str = "max", inclusive: bool = False, strict_order: bool = False) -> DataFrame:
    """Add ``out``: ``how`` (max, min or sum) of ``value`` over the rows before this one."""
    return prefix_aggregates(df, keys, buckets, order, {out: (how, value)}, inclusive, strict_order)


def sessions_by_gap(df: DataFrame, keys, time_us: str, gap_us: int, bucket_us: int, aggs) -> DataFrame:
    """Group rows into sessions per key: a gap of ``gap_us`` or more starts a new one.

    ``aggs`` are aggregate columns computed per session (over the rows).
    Sessions are first found inside each (key, time bucket) with one ordered
    pass; these local sessions, far fewer than rows, are then stitched across
    buckets in key order, and the final aggregation merges their partial
    results.  Returns the keys, ``_first`` and ``_last`` (session bounds in the
    time column's units) and the aggregates.
    """
    keys = list(keys)
    bucketed = df.withColumn("_sb", F.floor(F.col(time_us) / F.lit(bucket_us)).cast("long"))
    w = Window.partitionBy(*keys, "_sb").orderBy(time_us)
    prev = F.lag(time_us).over(w)
    flagged = bucketed.withColumn("_new", F.when(prev.isNull() | (F.col(time_us) - prev >= gap_us), 1).otherwise(0))
    local = flagged.withColumn("_ls", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    partial = local.groupBy(*keys, "_sb", "_ls").agg(F.min(time_us).alias("_first"), F.max(time_us).alias("_last"),
                                                    *[a.alias(name) for name, (a, _) in aggs.items()])
    w2 = Window.partitionBy(*keys).orderBy("_first")
    prev_last = F.lag("_last").over(w2)
    stitched = partial.withColumn("_new", F.when(prev_last.isNull() | (F.col("_first") - prev_last >= gap_us), 1)
                                  .otherwise(0))
    stitched = stitched.withColumn("_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy(*keys, "_sid").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                                               *[merge(F.col(name)).alias(name) for name, (_, merge) in aggs.items()]
                                               ).drop("_sid")


def row_at_rank(df: DataFrame, time_column: str, rank: int, tie_columns=()):
    """The row at 0-based ``rank`` of ``df`` ordered by ``time_column`` then ``tie_columns``.

    Exact, without a global sort: a histogram with one row per minute (its
    size follows the time span, not the data) locates the minute holding the
    rank, and only that minute's rows are ordered.  Returns a Row of the
    order columns, or None when ``rank`` is out of range.
    """
    minute = F.floor(F.unix_micros(time_column) / F.lit(60_000_000)).cast("long")
    hist = df.groupBy(minute.alias("_m")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    located = hist.withColumn("_before", before).where(
        (F.col("_before") <= rank) & (F.col("_before") + F.col("_n") > rank)).first()
    if located is None:
        return None
    order = [time_column, *tie_columns]
    inside = df.where(minute == located["_m"]).select(*order)
    ranked = inside.withColumn("_i", F.row_number().over(Window.orderBy(*order)) - 1)
    return ranked.where(F.col("_i") == rank - located["_before"]).select(*order).first()
