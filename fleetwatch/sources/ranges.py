"""Tables of which time ranges are recomputed: a newer run hides the older rows of its range.

Nothing is rewritten or removed.  Each run appends its rows, then one line that
names the run and its range.  Readers see a run only once that line is there,
so a run that was cut off leaves no trace in the table.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.sources.tables import path_exists, read_table, write_table

HOUR_MICROS = 3_600_000_000


def _hour(micros):
    return F.floor(micros / F.lit(HOUR_MICROS)).cast("long")


def replace_range(new: DataFrame, path: str, time_column: str, start: Column, end: Column) -> None:
    """Make ``new`` the rows of the table at ``path`` whose time lies in ``[start, end)``.

    A range without new rows becomes empty.  Rows outside the range stay as
    they are.  Runs on one table go one after the other.
    """
    spark = new.sparkSession
    run = f"run-{uuid.uuid4().hex}"
    rows = new.withColumns({"run": F.lit(run), "hour": _hour(F.unix_micros(time_column))})
    write_table(rows.hint("rebalance", F.col("hour")), f"{path}/rows", mode="append", partition_by=["run", "hour"])
    done = read_table(spark, f"{path}/runs").count() if path_exists(spark, f"{path}/runs") else 0
    line = spark.range(1).select(F.lit(run).alias("run"), F.lit(done).alias("number"),
                                 F.unix_micros(start).alias("start"), F.unix_micros(end).alias("end"))
    write_table(line.coalesce(1), f"{path}/runs", mode="append")


def _owners(runs: list) -> list:
    """(run, start, end) of disjoint ranges, each owned by the newest of ``runs`` that covers it."""
    bounds = sorted({t for r in runs for t in (r["start"], r["end"])})
    out = []
    for low, high in zip(bounds, bounds[1:]):
        covering = [r for r in runs if r["start"] <= low and high <= r["end"]]
        if covering:
            out.append((max(covering, key=lambda r: r["number"])["run"], low, high))
    return out


def read_ranges(spark: SparkSession, path: str, schema: T.StructType, time_column: str) -> DataFrame:
    """The current rows of a table written by :func:`replace_range`.

    Only the list of runs, one line for each, is read to the driver.  It
    becomes a filter on the run and hour folders, so replaced hours are not
    scanned.
    """
    stored = T.StructType([*schema.fields, T.StructField("run", T.StringType()), T.StructField("hour", T.LongType())])
    rows = read_table(spark, f"{path}/rows", schema=stored)
    time, current = F.unix_micros(time_column), F.lit(False)
    for run, low, high in _owners(read_table(spark, f"{path}/runs").collect()):
        hours = F.col("hour").between(low // HOUR_MICROS, (high - 1) // HOUR_MICROS)
        current = current | ((F.col("run") == run) & hours & (time >= low) & (time < high))
    return rows.where(current).select(*schema.fieldNames())
