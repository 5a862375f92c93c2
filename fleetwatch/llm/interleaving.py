"""Deal documents into shards that all hold the same mixture of sources.

Each source's documents are shuffled with a seed and ranked; a document's
fractional rank is its place between 0 and 1 within its source.  Sorted by it,
the sources interleave in proportion, and every equal cut is a sample with the
corpus's mixture.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.shuffled_order import buckets_for, with_shuffle_order
from fleetwatch.llm.storage import saved
from fleetwatch.operators.sequence import prefix_aggregates


def interleaved(docs: DataFrame, shards: int, seed: int = 23) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard, from 0 without gaps.

    ``docs`` has ``doc_id`` and ``source``; all its columns stay.  Shards
    differ by at most one row.  NULL is a source of its own, and repeated
    rows are rows of their own.  Rows with the same id may trade places.  Both
    rankings run in buckets of bounded size, however large a source is.
    """
    sources = docs.groupBy("source").agg(F.count(F.lit(1)).alias("_rows"))
    no = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = saved(sources.select(F.col("source").alias("_source"), "_rows", no.alias("_no")), "shard-sources")
    rows = sources.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    buckets = buckets_for(rows)
    ranked = with_shuffle_order(docs, seed, buckets).join(
        sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("_one", F.lit(1).cast("long"))
    ranked = prefix_aggregates(ranked, ["_no"], ["_bucket"], ["_order", "doc_id"], {"_rank": ("sum", "_one")})
    place = (F.coalesce("_rank", F.lit(0)) + 0.5) / F.col("_rows")
    placed = ranked.withColumn("_place", place).drop("_bucket", "_rank").withColumn(
        "_part", F.floor(F.col("_place") * buckets).cast("long"))
    placed = prefix_aggregates(placed, [], ["_part"], ["_place", "_no", "_order"], {"_position": ("sum", "_one")})
    position = F.coalesce("_position", F.lit(0))
    placed = placed.withColumn("shard", F.floor(position * shards / F.lit(max(1, rows))).cast("int"))
    first = F.floor((F.col("shard").cast("long") * rows + (shards - 1)) / F.lit(shards)).cast("long")
    return placed.withColumn("slot", position - first).drop(
        "_order", "_rows", "_no", "_one", "_place", "_part", "_position")
