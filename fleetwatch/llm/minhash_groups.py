"""Near-duplicate groups from MinHash bands, with candidates weighed batch by batch before an exact check.

Sets of word shingles that agree in one band of minimal hashes are candidates.
A separate signature then gives evidence about each candidate in small
batches: after every batch, the posterior chance that the similarity reaches
the threshold is known from the number of equal hashes, and a pair whose
chance falls below the accepted miss probability is dropped.  Most wrong
candidates fall after the first batch; whole sets are compared for the rest.
"""

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.hashing import WordHashes, mix
from fleetwatch.llm.set_links import grouped, linked_sets, node_of, set_of
from fleetwatch.llm.storage import saved

#: Minimal hashes joined to one band.
ROWS = 4
#: Hashes of a signature, one byte each, and how many of them are compared at a time.
SIGNATURE, STEP = 128, 32
#: Shingles hashed by all functions at once.
CHUNK = 4_096


def bands_for(percent: int, miss: float) -> int:
    """Bands enough for two sets at the threshold to share one, but for a chance of ``miss``."""
    return ceil(log(miss) / log(1 - (percent / 100) ** ROWS))


def least_equal(percent: int, miss: float) -> list[int]:
    """For each number of compared hashes, the equal ones that keep a pair.

    With no prior opinion on the similarity, its posterior after ``m`` equal
    hashes of ``n`` is a Beta(m + 1, n - m + 1) distribution.  Its tail above
    the threshold ``t`` equals the chance of at most ``m`` successes in
    ``n + 1`` trials of chance ``t``.
    """
    t, out = percent / 100, []
    for n in range(STEP, SIGNATURE + 1, STEP):
        tail, m = (1 - t) ** (n + 1), 0
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


class Signatures:
    """Rules out pairs by batches of equal and unequal hashes."""

    def __init__(self, percent: int, miss: float):
        self.least = least_equal(percent, miss)

    def read(self, column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE)

    def likely(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        alive, equal = np.arange(len(one)), np.zeros(len(one), np.int64)
        for start, needed in zip(range(0, SIGNATURE, STEP), self.least):
            part = slice(start, start + STEP)
            equal = equal + (one[alive, part] == other[alive, part]).sum(axis=1)
            kept = equal >= needed
            alive, equal = alive[kept], equal[kept]
        return alive


class MinHashes:
    """Minimal hashes of shingle sets under a fixed family of functions."""

    def __init__(self, many: int):
        seeds = mix(np.arange(1, 2 * many + 1, dtype=np.uint64))
        self.factor = (seeds[:many, None] | np.uint64(1)).astype(np.uint32)
        self.offset = seeds[many:, None].astype(np.uint32)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        found = np.full(len(self.factor), 2 ** 32 - 1, np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), CHUNK):
            np.minimum(found, (short[None, i:i + CHUNK] * self.factor + self.offset).min(axis=1), out=found)
        return found


def signed(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (the set's name), ``mark`` (its signature) and ``bands`` of each document.

    A set that occurs again within a batch has no second signature, so a text
    copied very often puts few rows into the later shuffles.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, family = WordHashes(), MinHashes(SIGNATURE + bands * ROWS)
        for batch in batches:
            sizes, nodes, marks, keys, seen = [], [], [], [], set()
            for text in batch.column(1).to_pylist():
                shingles = set_of(text, width, hashes)
                node = node_of(shingles)
                mark = key = None
                if len(shingles) and node not in seen:
                    seen.add(node)
                    least = family.of(shingles)
                    mark = mix(least[:SIGNATURE].astype(np.uint64)).astype(np.uint8).tobytes()
                    key = np.arange(1, bands + 1, dtype=np.uint64)
                    for row in least[SIGNATURE:].reshape(ROWS, bands).astype(np.uint64):
                        key = mix((key << np.uint64(1)) + row)
                    key = key.view(np.int64)
                sizes.append(len(shingles))
                nodes.append(node)
                marks.append(mark)
                keys.append(key)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(np.array(nodes, np.uint64).view(np.int64), mask=np.array(sizes) == 0),
                 pa.array(marks, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "mark", "bands"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        rows, "doc_id long, n_shingles long, node long, mark binary, bands array<long>")


def shared_bands(sets: DataFrame) -> DataFrame:
    """(key, node, pivot): each set that shares a band with others, next to the first set of that band."""
    keyed = sets.where("bands is not null").select("node", F.explode("bands").alias("key"))
    crowded = saved(keyed.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where(
        "pivot < last").select("key", "pivot"), "crowded-bands")
    return saved(keyed.join(crowded, "key").where("node <> pivot").select("key", "node", "pivot").distinct(), "shared-bands")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar, and mark one of each group to keep.

    Two documents link when the Jaccard similarity of their sets is at least
    ``percent`` / 100; ``miss`` bounds the chance that a link at the threshold
    gets no common band, or is dropped before its exact check.  Words are
    separated by ASCII white space, A-Z is lower-cased, and a text with fewer
    words is one shingle.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to) and ``kept`` (whether that is the row's own
    id).  Every input row comes back, repeated ones included.  Documents
    without words (NULL, empty or blank text) link with nothing.  A NULL id
    groups like any other but never names a group with other ids.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = saved(signed(docs, width, bands_for(percent, miss)), "signed-documents")
    found = grouped(sets, linked_sets(docs, sets, shared_bands(sets), Signatures(percent, miss), width, percent))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
