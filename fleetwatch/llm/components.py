"""Connected components of a graph too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.storage import saved


def _star(pairs: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` to the smallest node near ``a``, itself included."""
    low = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(low, "a")


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has long columns ``a`` and ``b``; order, repeats and loops do
    not matter.  Returns ``node`` and ``root``, one row for each node with a
    link to another node.  Rounds alternate between hooking larger and smaller
    neighbours to the local minimum until every component is a star; their
    number grows with the logarithm of the graph's diameter.  A node with very
    many links is pre-aggregated before its shuffle.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    while not _is_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _star(large)
        small = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", F.col("m").alias("b")))
        edges = saved(small.where("a <> b").distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one parent and no parent has a parent."""
    parents = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    if parents.where("n > 1").limit(1).count():
        return False
    return not edges.select(F.col("b").alias("a")).distinct().join(parents, "a", "left_semi").limit(1).count()
