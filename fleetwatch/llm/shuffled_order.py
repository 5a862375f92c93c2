"""A seeded shuffle order of rows, cut into buckets that windows can scan in parallel."""

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows meant for one bucket of a running total.
BUCKET_ROWS = 20_000


def buckets_for(rows: int) -> int:
    """A power of two of buckets, so that ``rows`` evenly spread rows make about BUCKET_ROWS in each."""
    return 2 ** max(0, ceil(log2(max(1, rows) / BUCKET_ROWS)))


def with_shuffle_order(docs: DataFrame, seed: int, buckets: int) -> DataFrame:
    """Add ``_order``, a seeded hash of ``doc_id``, and ``_bucket``, its leading bits."""
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    top = F.shiftrightunsigned(order, 33) if buckets > 1 else F.lit(0)
    return docs.withColumn("_order", F.shiftrightunsigned(order, 1)).withColumn(
        "_bucket", F.floor(top * F.lit(buckets) / F.lit(2 ** 31)).cast("long"))
