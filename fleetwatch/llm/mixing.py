"""Mix the documents of several sources to target weights.

The mix is a number of equal blocks of words.  Sainte-Laguë apportionment
gives each source an integer number of blocks: seats go to the highest
quotients target / (2i + 1).  The method never takes a seat away as the number
of seats grows, so the quotas of the first shards are those of a smaller mix,
and each shard's quotas are a difference of two of them.  A source's documents
stand in seeded order on a line of words, which repeats when the source is
used more than once; its blocks are taken from the start of that line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.shuffled_order import buckets_for, with_shuffle_order
from fleetwatch.llm.storage import saved
from fleetwatch.operators.sequence import prefix_aggregates

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: int) -> DataFrame:
    """Add ``target``: the source's share of all words by ``weight``, at most ``most`` times its ``source_size``.

    What a full source cannot take is shared by weight among the others.  With
    sources ordered by the level at which they fill up, the common level per
    unit of weight is the largest of the levels that each prefix of full
    sources would leave.
    """
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "no")
    before = F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - most * before) / rest
    return sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(every)).withColumn(
        "target", F.least(F.col("_level") * F.col("weight"), F.col("source_size") * F.lit(float(most)))).drop("_level")


def block_quotas(sources: DataFrame, block: int, shards: int) -> DataFrame:
    """Add ``ends``: for each shard, the number of the source's blocks in it and all shards before it.

    The quotas start at the rounded exact share.  Rounding misses the number
    of seats by at most half a seat a source, so only seats near the share are
    ranked by their quotient; their number is linear in the number of sources.
    """
    every = Window.partitionBy()
    total = sources.withColumn("_all", F.sum("target").over(every)).withColumn("_sources", F.count(F.lit(1)).over(every))
    cuts = total.withColumn("_shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    seats = F.round(F.col("_all") / block * F.col("_shard") / shards).cast("long")
    share = F.coalesce(F.try_divide(F.col("target") * F.col("_seats"), F.col("_all")), F.lit(0.0))
    near = 2 + F.ceil(F.coalesce(F.try_divide(share * F.col("_sources"), F.col("_seats")), F.lit(0.0)))
    cuts = cuts.withColumn("_seats", seats).withColumn("_sure", F.greatest(F.lit(0), F.floor(share) - near).cast("long"))
    offered = cuts.withColumn("_seat", F.explode(F.sequence(F.col("_sure"), (F.floor(share) + near).cast("long"))))
    quotient = F.col("target") / (2 * F.col("_seat") + 1)
    nth = F.row_number().over(Window.partitionBy("_shard").orderBy(quotient.desc(), "no", "_seat"))
    sure = cuts.groupBy("_shard").agg(F.sum("_sure").alias("_sure_all"))
    won = offered.withColumn("_nth", nth).join(sure, "_shard").groupBy("no", "_shard").agg(
        (F.max("_sure") * 0 + F.min("_sure") + F.sum(
            F.when((F.col("_nth") <= F.col("_seats") - F.col("_sure_all")) & (F.col("target") > 0), 1).otherwise(0))
         ).alias("_quota"))
    ends = won.groupBy("no").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_shard", "_quota"))), lambda x: x["_quota"]).alias("ends"))
    return sources.join(ends, "no")


def weighted_sources(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``source``, ``no``, ``source_size`` and ``weight``; weights go round by the code-point order of sources, NULL last."""
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    no = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("no", no).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("no") % len(weights) + 1).cast("int")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, block: int = 32, shards: int = 8,
          seed: int = 17) -> DataFrame:
    """Say how many words of each document a mix of all sources takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words, not NULL); all
    its columns stay.  The mix is as large as the corpus.  Added columns:
    ``source_size``; ``target``, the words wanted of the source;
    ``shard_words``, the words taken into each shard; ``taken``, their sum, at
    most ``most`` times ``size``; ``copies``, how often the mix starts the
    document.  NULL is a source of its own.  Rows without words are never
    taken.  Rows that are alike in id and size may trade places, which leaves
    the result as a set unchanged.  The table of sources passes through one
    task; it has one row for each source.
    """
    slim = docs.select("source", "size")
    sources = saved(block_quotas(source_targets(weighted_sources(slim, weights), most), block, shards), "mix-sources")
    rows = slim.count()
    placed = with_shuffle_order(docs, seed, buckets_for(rows)).join(
        sources.select(F.col("source").alias("_source"), "no", "source_size", "target", "ends"),
        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = prefix_aggregates(placed, ["no"], ["_bucket"], ["_order", "doc_id", "size"], {"_before": ("sum", "size")})
    start = F.coalesce("_before", F.lit(0))

    def up_to(end: Column) -> Column:
        """Words of the document before word ``end`` of its source's repeated line."""
        passes = [F.greatest(F.lit(0), F.least(F.col("size"), end - start - F.col("source_size") * p)) for p in range(most)]
        return sum(passes[1:], passes[0])

    last = F.element_at("ends", -1) * block
    begun = [F.when((F.col("size") > 0) & (start + F.col("source_size") * p < last), 1).otherwise(0) for p in range(most)]
    done = placed.withColumn("_done", F.transform("ends", lambda end: up_to(end * block)))
    return done.withColumn("shard_words", F.zip_with("_done", F.concat(F.array(F.lit(0).cast("long")), F.slice(
        "_done", 1, shards - 1)), lambda x, y: x - y)).withColumn("taken", F.element_at("_done", -1)).withColumn(
        "copies", sum(begun[1:], begun[0])).drop("_done", "_before", "_order", "_bucket", "ends", "no")
