"""Intermediate tables on the storage that driver and executors share."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.sources.workspace import new_work_dir

#: Spark's setting that deletes a query's shuffle files when the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting for the rows that a Python task gets at a time, and how many long texts it should hold at once.
BATCH_ROWS, TEXTS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh shared folder for one run of ``job``.

    It lies under ``spark.checkpoint.dir``.  A local session without that
    setting gets a temporary folder; on a cluster the setting is required.
    """
    unset = not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir()
    if unset and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwatch-"))
    return new_work_dir(spark, job)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Free the disk of each query's shuffles as soon as the query ends, not when the driver next collects garbage."""
    return setting(spark, CLEANUP, "true")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later reads repeat no work, whatever executors are lost.

    Python tasks read their rows in small batches meanwhile, so that long texts and what is computed from them stay few.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    with shuffles_freed(spark), setting(spark, BATCH_ROWS, str(TEXTS)):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
