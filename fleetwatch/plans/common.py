"""Table loading shared by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.sources.tables import read_table, table_path


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root``."""
    return read_table(spark, table_path(root, name))


def source_path(root: str, name: str) -> str:
    return table_path(root, name)
