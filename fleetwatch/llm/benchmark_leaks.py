"""Find benchmark items inside documents.

Every window of a document as long as an item could be a copy of it.  Windows
that share too few word shingles with the items of their length cannot be
similar and are passed over.  The rest get a SimHash of their words.  Hashes
are cut into blocks: two hashes within the radius differ by few bits in at
least one block, so probing each block's near values finds all of them.  The
exact similarity of weighted shingles, each weighing as often as it occurs,
then decides.

A document shorter than an item could be the item with words missing.  It is
one window as a whole, compared with every item that holds enough of it.
"""

from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import combinations
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.arrow_columns import with_columns_from_text
from fleetwatch.llm.hashing import WordHashes, mix, runs_of_words

#: Bits of a SimHash block and the bits that may differ in it: 4 blocks guarantee a radius of 4 * (2 + 1) - 1 = 11.
BLOCK_BITS, BLOCK_FLIPS = 16, 2
#: Bytes of benchmark text compared in one pass over the documents.
PASS_BYTES = 32_000_000

_FLIPS = np.array([sum(1 << b for b in bits) for n in range(BLOCK_FLIPS + 1) for bits in combinations(range(BLOCK_BITS), n)],
                  np.uint64)
_SHIFTS = np.arange(64, dtype=np.uint64)


def simhash(words: np.ndarray) -> np.uint64:
    """64 bits, each the majority of that bit over the hashes of all words."""
    ones = ((mix(words)[:, None] >> _SHIFTS) & np.uint64(1)).sum(axis=0)
    return np.bitwise_or.reduce((2 * ones > len(words)).astype(np.uint64) << _SHIFTS)


def _blocks(value: np.uint64) -> list:
    return [(value >> np.uint64(BLOCK_BITS * i)) & np.uint64(2 ** BLOCK_BITS - 1) for i in range(64 // BLOCK_BITS)]


class LeakFinder:
    """Finds a set of benchmark items in texts."""

    def __init__(self, items: list, width: int, percent: int):
        self.width, self.percent, self.hashes = width, percent, WordHashes()
        self.items, by_block, self.of_size, self.holders = [], defaultdict(list), defaultdict(list), {}
        shingles, sizes = [], []
        for item_id, text in items:
            words = self.hashes.of((text or b"").split())
            if len(words) < width:
                continue
            runs = runs_of_words(words, width)
            for i, block in enumerate(_blocks(simhash(words))):
                by_block[len(words), i, int(block)].append(len(self.items))
            self.of_size[len(words)].append(len(self.items))
            self.items.append((item_id, Counter(runs.tolist())))
            shingles.append(runs)
            sizes.append(np.full(len(runs), len(words)))
        self.by_block = dict(by_block)
        pairs = np.unique(np.stack([np.concatenate(shingles), np.concatenate(sizes).astype(np.uint64)]), axis=1) if shingles \
            else np.zeros((2, 0), np.uint64)
        self.shingles, self.sizes = pairs

    def _windows(self, runs: np.ndarray):
        """(first word, words of the items, shingles to share) of the windows that share enough with items of a length."""
        low, high = (np.searchsorted(self.shingles, runs, side) for side in ("left", "right"))
        near = np.flatnonzero(high > low)
        lengths = defaultdict(list)
        for i in near.tolist():
            for size in self.sizes[low[i]:high[i]].tolist():
                lengths[size].append(i)
        for size, found in lengths.items():
            inside = size - self.width + 1
            needed = ceil(self.percent * (inside + min(inside, len(runs))) / (100 + self.percent))
            if len(found) < needed:
                continue
            if len(runs) < inside:
                yield 0, size, needed
                continue
            found = np.array(found)
            starts = np.unique(np.clip(np.concatenate([found - k for k in range(inside - needed + 1)]), 0, len(runs) - inside))
            shared = np.searchsorted(found, starts + inside) - np.searchsorted(found, starts)
            for start in starts[shared >= needed].tolist():
                yield start, size, needed

    def _holding(self, runs: np.ndarray, size: int, needed: int) -> list:
        """Items of ``size`` words that hold at least ``needed`` of the shingles."""
        if size not in self.holders:
            own = [np.fromiter(self.items[n][1], np.uint64) for n in self.of_size[size]]
            shingles, places = np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own])
            order = np.argsort(shingles)
            self.holders[size] = shingles[order], places[order]
        shingles, places = self.holders[size]
        shared = np.zeros(len(self.of_size[size]), np.int64)
        for low, high in zip(np.searchsorted(shingles, runs), np.searchsorted(shingles, runs, "right")):
            shared[places[low:high]] += 1
        return [self.of_size[size][i] for i in np.flatnonzero(shared >= needed)]

    def find(self, text: bytes | None) -> list:
        """(item id, first word, similarity) of each item in the text, at its best place."""
        words = self.hashes.of((text or b"").split())
        if len(words) < self.width or not len(self.shingles):
            return []
        runs, best = runs_of_words(words, self.width), {}
        for start, size, needed in self._windows(runs):
            if size > len(words):
                near = self._holding(runs, size, needed)
            else:
                near = {n for i, block in enumerate(_blocks(simhash(words[start:start + size])))
                        for value in (block ^ _FLIPS).tolist() for n in self.by_block.get((size, i, value), ())}
            window = Counter(runs[start:start + size - self.width + 1].tolist()) if near else None
            for n in near:
                item_id, item = self.items[n]
                both = (item & window).total()
                similarity = both / (item.total() + window.total() - both)
                if 100 * similarity >= self.percent and similarity > best.get(n, (0, 0, 0))[2]:
                    best[n] = (item_id, start, similarity)
        return sorted(best.values(), key=lambda x: (x[1], str(x[0])))


def with_leaks(docs: DataFrame, items: DataFrame, keep: list[str], width: int = 5, percent: int = 80) -> DataFrame:
    """The ``keep`` columns of ``docs`` and ``leaks``: an array of (item_id, first_word, similarity).

    ``items`` has ``item_id`` and ``text``.  Case and white space do not
    matter.  Items of fewer than ``width`` words are too short to tell a leak
    and match nothing, like NULL and empty texts.  Each pass over the
    documents compares a bounded amount of benchmark text; a larger benchmark
    takes more passes.
    """
    items = items.select(F.col("item_id").cast("long"), F.lower("text").cast("binary").alias("text"))
    parts = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES))
    found = docs.withColumn("_lower", F.lower("text"))
    for part in range(parts):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]

        def finder(own=own) -> Callable[[list], list]:
            search = LeakFinder(own, width, percent).find
            return lambda texts: [[[dict(zip(("item_id", "first_word", "similarity"), x)) for x in search(t)] for t in texts]]

        more = [] if part == 0 else ["leaks"]
        last = part == parts - 1
        found = _typed(found, [*[c for c in keep if c != "leaks"], *([] if last else ["_lower"]), *more], finder)
        if more:
            found = found.withColumn("leaks", F.concat("leaks", "_new"))
        else:
            found = found.withColumnRenamed("_new", "leaks")
        found = found.drop("_new")
    return found


def _typed(docs: DataFrame, keep: list[str], finder: Callable) -> DataFrame:
    return with_columns_from_text(docs, keep, "_new array<struct<item_id: long, first_word: long, similarity: double>>",
                                  finder, text="_lower")
