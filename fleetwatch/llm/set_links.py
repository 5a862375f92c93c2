"""Links between sets of word shingles: naming sets, exact comparison, and groups of linked sets.

Exact copies of a shingle set are one node.  The ways to find candidates
differ between joins; each gives nodes that share a key, and a short mark of
each node that can rule pairs out.  What follows is the same: pairs that the
marks leave are compared on their whole sets, and the cost stays bounded for
keys that very many nodes share.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.components import components
from fleetwatch.llm.hashing import WordHashes, mix, runs_of_words, words_of
from fleetwatch.llm.known_ids import probably_among
from fleetwatch.llm.storage import saved

#: Sets, and shingles of sets, in one tile of a crowded cluster.
TILE_SETS, TILE_SHINGLES = 1_000, 1_000_000
#: Marks in one tile of a key that very many sets share, and pairs of marks compared at once.
TILE_MARKS, PAIRS = 4_000, 16_000
#: Copies of each mark, on average, that one pass over the unsettled keys may shuffle; more copies take more passes.
PASS_COPIES = 8
#: Shingles whose owners are compared in one matrix product.
COLUMNS = 2_048


class Marks(Protocol):
    """Short descriptions of sets that tell which pairs cannot be similar enough."""

    def read(self, column: pa.Array) -> np.ndarray:
        """One element for each stored mark."""

    def likely(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Positions at which the two sets may be similar enough."""


def set_of(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    return np.unique(runs_of_words(hashes.of(words_of(text)), width))


def node_of(shingles: np.ndarray) -> int:
    """One 64-bit name for a shingle set."""
    return int(np.bitwise_xor.reduce(mix(shingles + np.uint64(0x9E3779B97F4A7C15)))) if len(shingles) else 0


def sets_of_nodes(docs: DataFrame, named: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, shingles, size) of the wanted nodes, from the texts of one document of each.

    ``named`` gives ``doc_id`` and ``node`` of every document.
    """
    ids = named.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [set_of(t, width, hashes) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array([node_of(s) for s in sets], np.uint64).view(np.int64)),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])

    texts = probably_among(docs.select("doc_id", "text"), ids).select(F.col("text").cast("binary"))
    found = texts.mapInArrow(rows, "node long, shingles array<long>").join(nodes, "node", "left_semi")
    return saved(found.dropDuplicates(["node"]).withColumn("size", F.size("shingles")), "shingle-sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose exact sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - both
    return pairs.join(one, "a").join(two, "b").where(100 * both >= percent * either).select("a", "b")


def _links_within(percent: int) -> Callable[[pa.Table], pa.Table]:
    """A function that compares all sets of one group and links each to the first of its component there."""
    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        lists = group.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(nodes)), sizes)
        _, token, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        numbers = np.cumsum(counts > 1) - 1
        shared = counts[token] > 1
        owner, token = owner[shared], numbers[token[shared]]
        order = np.argsort(token, kind="stable")
        owner, token = owner[order], token[order]
        both = np.zeros((len(nodes), len(nodes)), np.float32)
        for low in range(0, numbers[-1] + 1, COLUMNS):
            part = slice(*np.searchsorted(token, (low, low + COLUMNS)))
            held = np.zeros((len(nodes), COLUMNS), np.float32)
            held[owner[part], token[part] - low] = 1
            both += held @ held.T
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        np.fill_diagonal(linked, True)
        label = np.arange(len(nodes))
        while True:
            lower = np.where(linked, label[None, :], len(nodes)).min(axis=1)
            if (lower == label).all():
                break
            label = lower
        found = label != np.arange(len(nodes))
        return pa.table({"a": nodes[found], "b": nodes[label[found]]})

    return compare


def _unsettled_keys(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """(root, node): the nodes of each key that still spans several components, once for all keys with the same nodes."""
    members = shared.select("key", "node").union(shared.select("key", "pivot")).distinct()
    root = F.coalesce("root", "node")
    keys = members.join(roots, "node", "left").groupBy("key").agg(
        F.min(root).alias("low"), F.max(root).alias("high"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("all"))
    chosen = keys.where("low < high and n > 2").groupBy("n", "all").agg(F.min("key").alias("key")).select("key")
    return saved(members.join(chosen, "key").select(F.col("key").alias("root"), "node"), "unsettled-keys")


def _met_in_tiles(clusters: DataFrame, tiles: Column) -> DataFrame:
    """(root, one, two, node): every two nodes of a cluster meet in a group (root, one, two) of bounded size.

    ``tiles`` aggregates the rows of a cluster to the number of its tiles.

    A crowded cluster is dealt into tiles, and every two tiles meet: a node is
    copied once for each tile, never once for each other node.
    """
    dealt = clusters.join(clusters.groupBy("root").agg(F.ceil(tiles).alias("tiles")), "root").select(
        "root", "node", F.pmod(F.xxhash64("node"), F.col("tiles")).alias("tile"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    return dealt.select("root", "node", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"))


def _likely_pairs(pairs: DataFrame, marked: DataFrame, marks: Marks) -> DataFrame:
    """The pairs (a, b) that their marks do not rule out."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = pa.array(marks.likely(marks.read(batch.column(2)), marks.read(batch.column(3))), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(i).take(kept) for i in range(2)], ["a", "b"])

    one = marked.select(F.col("node").alias("a"), F.col("mark").alias("of_a"))
    two = marked.select(F.col("node").alias("b"), F.col("mark").alias("of_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "of_a", "of_b").mapInArrow(rows, "a long, b long")


def _likely_links(component: np.ndarray, read: np.ndarray, marks: Marks) -> list[tuple[int, int]]:
    """Likely pairs of different components, as few as connect all nodes that such pairs connect."""
    own, links = np.arange(len(read)), []
    label, step = own.copy(), max(1, PAIRS // len(read))
    for low in range(0, len(read) - 1, step):
        part = slice(low, low + step)
        one, other = np.nonzero((own[part, None] < own) & (component[part, None] != component) & (label[part, None] != label))
        near = marks.likely(read[one + low], read[other])
        for a, b in zip((one[near] + low).tolist(), other[near].tolist()):
            if label[a] != label[b]:
                label[label == label[b]] = label[a]
                links.append((a, b))
    return links


def _likely_within(marks: Marks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that reads rows sorted by group and links the likely pairs of each group."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def linked(table: pa.Table) -> pa.RecordBatch:
            group, node, component = (table.column(i).to_numpy() for i in range(3))
            read, links = marks.read(table.column(3)), []
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1), len(group)]
            for start, end in zip(cuts, cuts[1:]):
                links += [(start + a, start + b) for a, b in _likely_links(component[start:end], read[start:end], marks)]
            ends = np.array(links, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(node[ends[:, i]]) for i in range(2)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            group = held.column(0).to_numpy()
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield linked(held.slice(0, last))
                held = held.slice(last)
        if held:
            yield linked(held)

    return rows


def linked_sets(docs: DataFrame, named: DataFrame, shared: DataFrame, marks: Marks, width: int, percent: int) -> DataFrame:
    """(node, root) for every shingle set with a similar one; ``root`` names its component.

    ``named`` gives ``doc_id``, ``node`` and ``mark`` of every document;
    repeats of a node may lack the mark.  ``shared`` holds (key, node, pivot):
    each node that shares a key, with one node of that key.  Those two are
    compared first.  A key whose nodes then lie in one component has nothing
    more to tell; in each of the others, the marks of all nodes are compared.
    Whole sets are compared only among nodes that likely pairs connect, so
    unlike texts that share common passages never gather in one group.
    """
    def sets_of(nodes: DataFrame) -> DataFrame:
        return sets_of_nodes(docs, named, nodes.distinct(), width)

    touched = shared.select("node").union(shared.select("pivot")).distinct()
    marked = saved(named.where("mark is not null").select("node", "mark").join(touched, "node", "left_semi")
                   .dropDuplicates(["node"]), "marked-sets")
    pairs = saved(_likely_pairs(shared.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), marked, marks),
                  "likely-pairs")
    links = saved(_verified(pairs, sets_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b"))), percent),
                  "similar-sets")
    roots = components(links)
    held = marked.join(roots, "node", "left").select("node", "mark", F.coalesce("root", "node").alias("component"))
    met = saved(_met_in_tiles(_unsettled_keys(shared, roots), F.count(F.lit(1)) / TILE_MARKS).select(
        F.xxhash64("root", "one", "two").alias("group"), "node"), "compared-marks")
    passes, near = max(1, ceil(met.count() / (PASS_COPIES * max(1, marked.count())))), []
    for i in range(passes):
        now = met.where(F.pmod(F.xxhash64(F.lit("pass"), "group"), F.lit(passes)) == i).join(held, "node")
        near.append(saved(now.select("group", "node", "component", "mark").repartition("group").sortWithinPartitions(
            "group").mapInArrow(_likely_within(marks), "a long, b long"), "likely-links"))
    likely = components(reduce(DataFrame.union, near))
    clusters = saved(likely.select("root", "node").union(likely.select("root", "root").distinct()), "likely-clusters")
    sets = sets_of(clusters.select("node"))
    tiles = F.greatest(F.count(F.lit(1)) / TILE_SETS, F.sum("size") / TILE_SHINGLES)
    more = _met_in_tiles(clusters.join(sets.select("node", "size"), "node"), tiles).join(
        sets.select("node", "shingles"), "node").groupBy("root", "one", "two").applyInArrow(_links_within(percent), "a long, b long")
    return components(links.union(saved(more, "similar-sets")))


def grouped(named: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to."""
    rows = named.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    lowest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return rows.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))
