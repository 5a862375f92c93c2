"""Batch and streaming access to the message topic and the table layers.

The storage format is a parameter (``parquet`` by default, ``delta`` where
installed); the message source is ``kafka`` in production and any file format
holding the Kafka source's columns for replays and tests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.config import TOPIC
from fleetwatch.schemas import MESSAGE_SCHEMA


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, format: str = "parquet", schema=None,
               recursive: bool = False) -> DataFrame:
    """Batch snapshot of a table; for a table a stream is writing, the committed files.

    ``recursive`` reads files in nested folders too (tables written one folder per batch).
    """
    reader = spark.read.format(format)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def make_table(spark: SparkSession, path: str, schema, format: str = "parquet") -> None:
    """Make an empty table unless there is one, so that a stream can read it before the first rows arrive.

    For plain files a folder is enough; other formats need a first commit.
    """
    if format == "parquet":
        make_dirs(spark, path)
    else:
        spark.createDataFrame([], schema).write.format(format).mode("ignore").save(path)


def read_table_or_empty(spark: SparkSession, path: str, schema, format: str = "parquet") -> DataFrame:
    """Like :func:`read_table`, but a table that does not exist yet reads as empty with ``schema``.

    For reports refreshed on a schedule, which may run before a stream has
    committed its first file.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_table(spark, path, format=format)


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream lists a folder; a single-file table becomes a glob matching only that file."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[") or not is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, path: str, schema, format: str = "parquet",
                      max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """A table's existing rows, then each append, as a stream with a fixed schema."""
    reader = spark.readStream.format(format)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if format != "delta":
        reader = reader.schema(schema)
        path = _stream_path(spark, path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_messages(spark: SparkSession, source: str, format: str = "kafka", topic: str = TOPIC,
                  starting_offsets: str = "earliest", fail_on_data_loss: bool = False,
                  options: dict | None = None) -> DataFrame:
    """The topic as a stream, in the Kafka source's columns.

    With ``format="kafka"``, ``source`` is the bootstrap servers; reading
    starts at ``starting_offsets`` (``earliest`` or a per-partition JSON map)
    and carries on past expired offsets.  With a file format, ``source`` is a
    folder of message rows replayed in file order.
    """
    if format == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", str(fail_on_data_loss).lower()))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.format(format).schema(MESSAGE_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(_stream_path(spark, source))


def append_stream(df: DataFrame, path: str, checkpoint: str, format: str = "parquet",
                  trigger: str | None = None, available_now: bool = False, partition_by=None,
                  query_name: str | None = None) -> StreamingQuery:
    """Start a checkpointed append-only table sink.

    ``trigger`` is a processing-time interval; ``available_now`` instead
    processes what is available and stops, for bounded runs and backfills.
    """
    writer = (df.writeStream.format(format).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start(path)


def run_bounded(df: DataFrame, path: str, checkpoint: str, format: str = "parquet",
                partition_by=None) -> StreamingQuery:
    """Run a stream over everything available now, wait for it, and return the stopped query."""
    query = append_stream(df, path, checkpoint, format=format, available_now=True, partition_by=partition_by)
    query.awaitTermination()
    return query


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", format: str = "parquet",
                partition_by=None, dynamic_overwrite: bool = False) -> None:
    """Batch write; ``dynamic_overwrite`` replaces only the partitions present in ``df``."""
    writer = df.write.format(format).mode(mode)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_messages(messages: DataFrame, sink: str, format: str = "kafka", topic: str = TOPIC) -> None:
    """Publish keyed messages: to a Kafka topic, or as message rows to a file folder."""
    if format == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", sink).option("topic", topic).save())
    else:
        messages.write.format(format).mode("errorifexists").save(sink)
