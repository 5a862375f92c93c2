"""Near-duplicate join: documents whose sets of word shingles overlap enough.

Exact copies of a shingle set become one node first.  Each set is then hashed
into a wide, sparse bit sketch in which every shingle flips one bit, so the
Hamming distance of two sketches never exceeds the symmetric difference of the
sets.  The similarity bounds that difference by some ``d`` for each band of set
sizes.  A sketch cut into more than ``d`` blocks therefore shares whole blocks
with every partner, and an equi-join on blocks finds all of them.  A second, dense sketch
of each set rules out most chance meetings by the same bound, and the exact
sets decide.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.hashing import WordHashes, mix
from fleetwatch.llm.set_links import grouped, linked_sets, node_of, set_of
from fleetwatch.llm.storage import saved

#: Ratio between the largest and the smallest set size of a band.
BAND = 1.25
#: Bits of the dense sketch that rules out chance meetings.
SKETCH = 2_048
#: Rows in one output batch of the Python stages.
BATCH = 100_000


@lru_cache(None)
def _weakness(percent: int) -> tuple[int, float]:
    """How many shingles make a block too weak to join on, and the spare blocks that leaves room for.

    Blocks with no shingle (or one) are shared by unrelated texts.  They are
    never used as keys.  Instead the sketch gets spare blocks: while a text has
    no more weak blocks than spare ones, one of the blocks it shares with a
    partner is strong.
    """
    t = percent / 100
    load = t * (1 + t) / (2 * BAND * (1 - t))
    for weak in (1, 0):
        for spare in (s / 100 for s in range(5, 41)):
            x = load / (1 + spare)
            if exp(-x) * (1 + x * weak) * (1 + spare) < 0.95 * spare:
                return weak, spare
    raise ValueError("similarity must be from 75 to 99 percent")


@lru_cache(100_000)
def _layouts(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """(band, blocks, spare blocks) for every size band in which a set of ``size`` can have a larger partner."""
    out, low, band = [], 1, 0
    while low * percent <= size * 100:
        high = max(low, int(low * BAND))
        if high >= size:
            apart = 2 * (100 - percent) * high // (100 + percent)
            if apart:
                spare = 1 + int(apart * _weakness(percent)[1])
                out.append((band, apart + 1 + spare, spare))
        low, band = high + 1, band + 1
    return tuple(out)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set: hashes of the blocks of its parity sketch.

    If too many blocks are weak, the sketch is drawn again with other hash
    functions and the keys of both are used.  Partners do the same, so they
    meet in the first drawing that is good for either of them.
    """
    keys, weak = [], _weakness(percent)[0]
    for band, blocks, spare in _layouts(len(shingles), percent):
        for drawing in count():
            salt = np.uint64((band << 32) + (drawing << 16) + 1)
            h = mix(shingles ^ mix(np.full(1, salt, np.uint64)))
            block = ((h >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            order = np.argsort(block, kind="stable")
            block = block[order]
            bit = mix((((block << np.uint64(16)) | (h[order] & np.uint64(0xFFFF))) * np.uint64(2) + np.uint64(1)) ^ mix(
                np.full(1, salt + np.uint64(7), np.uint64)))
            starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            parity = np.bitwise_xor.reduceat(bit, starts)
            strong = (np.diff(np.append(starts, len(block))) > weak) & (parity != 0)
            keys.append(parity[strong])
            if blocks - strong.sum() <= spare:
                break
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def dense_sketch(shingles: np.ndarray) -> bytes:
    """The set's size, and the parity of its shingles over SKETCH bits."""
    odd = np.bincount((mix(shingles) & np.uint64(SKETCH - 1)).astype(np.int64), minlength=SKETCH) & 1
    return len(shingles).to_bytes(8, "little") + np.packbits(odd.astype(np.uint8)).tobytes()


class DenseSketches:
    """Rules out pairs whose sizes or sketches differ more than those of similar sets can."""

    def __init__(self, percent: int):
        self.percent = percent

    def read(self, column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 1 + SKETCH // 64)

    def likely(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        sizes = one[:, 0].astype(np.int64), other[:, 0].astype(np.int64)
        size, more = np.minimum(*sizes), np.maximum(*sizes)
        near = np.flatnonzero(100 * size >= self.percent * more)
        apart = np.bitwise_count(one[near, 1:] ^ other[near, 1:]).sum(axis=1, dtype=np.int64)
        return near[apart * (100 + self.percent) <= (100 - self.percent) * (size + more)[near]]


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (the set's 64-bit name, NULL for an empty set) and ``mark`` (its dense sketch)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [set_of(t, width, hashes) for t in batch.column(1).to_pylist()]
            nodes = np.array([node_of(s) for s in sets], np.uint64).view(np.int64)
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(nodes, mask=sizes == 0), pa.array(map(dense_sketch, sets), pa.binary())],
                ["doc_id", "n_shingles", "node", "mark"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        rows, "doc_id long, n_shingles long, node long, mark binary")


def _keyed_nodes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, node, leader): a row for each block key of each distinct set.

    Within a batch one node leads each key; its ``leader`` is NULL.  Only
    leaders need to travel to the key's partition.  A key shared by a large
    part of the corpus so costs its partition one row per batch.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = {}
            for text in batch.column(0).to_pylist():
                shingles = set_of(text, width, hashes)
                node = node_of(shingles)
                if len(shingles) and node not in found:
                    found[node] = block_keys(shingles, percent)
            if not found:
                continue
            key = np.concatenate(list(found.values()))
            node = np.repeat(np.fromiter(found, np.uint64, len(found)), [len(k) for k in found.values()]).view(np.int64)
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            first = np.concatenate(([True], key[1:] != key[:-1])) if len(key) else np.zeros(0, bool)
            leader = node[first][np.cumsum(first) - 1]
            for i in range(0, len(key), BATCH):
                part = slice(i, i + BATCH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[part].view(np.int64)), pa.array(node[part]),
                     pa.array(leader[part], mask=leader[part] == node[part])], ["key", "node", "leader"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(rows, "key long, node long, leader long")


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: each node that shares a key, with the first node of the key."""
    last_key, last_pivot = None, None
    for batch in batches:
        key, node = (batch.column(i).to_numpy() for i in range(2))
        led = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
        out = [np.stack([key[led], node[led], batch.column(2).drop_null().to_numpy()])]
        key, node = key[~led], node[~led]
        if len(key):
            first = np.concatenate(([key[0] != last_key], key[1:] != key[:-1]))
            starts = np.maximum.accumulate(np.where(first, np.arange(len(key)), -1))
            pivot = np.where(starts < 0, last_pivot if last_pivot is not None else 0, node[starts])
            last_key, last_pivot = key[-1], pivot[-1]
            out.append(np.stack([key, node, pivot])[:, node != pivot])
        rows = np.concatenate(out, axis=1)
        if rows.shape[1]:
            yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["key", "node", "pivot"])


def shared_blocks(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, node, pivot): each set that shares a strong block with others, next to one set of that block."""
    at = F.when(F.col("leader").isNull(), F.col("key")).otherwise(F.xxhash64("key", "node"))
    return saved(_keyed_nodes(docs, width, percent).repartition(at).sortWithinPartitions("key", "node").mapInArrow(
        _shared_keys, "key long, node long, pivot long"), "shared-blocks")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    Two documents link when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100 (75 to 99).  Words are
    separated by ASCII white space and A-Z is lower-cased; a text with fewer
    words is one shingle.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to.  One row
    comes back for each input row, repeated rows and ids included.  Documents
    without words (NULL, empty or blank text) link with nothing.  A NULL id
    groups like any other but never names a group with other ids.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = saved(shingle_sets(docs, width), "document-sets")
    roots = linked_sets(docs, named, shared_blocks(docs, width, percent), DenseSketches(percent), width, percent)
    return grouped(named, roots)
