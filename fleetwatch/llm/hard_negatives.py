"""Hard negatives for contrastive training, found by bounding scores from summaries of vector segments.

Each vector is cut into segments, and for each segment its mean and its
deviation (the length of what is left without the mean) are stored.  The
inner product of two segments then lies within the product of the deviations
of ``length * mean * mean``.  Sums over the segments bound the whole score.
Pairs that cannot reach the best known scores of an anchor are ruled out with
few wide segments first, then with many narrow ones; the rest is scored exactly.
"""

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.storage import saved, shuffles_freed

#: Segments of a vector at each level of refinement.
LEVELS = (4, 16)
#: Anchors searched for in one pass over the table; a pass broadcasts their vectors.
ANCHORS = 4_096
#: Scores computed at once.
TILE = 2_000_000
#: One in so many vectors is scored first, to know good scores from the start.
SAMPLE = 8
#: Vectors in one task.
TASK_ROWS = 20_000
#: Widens all bounds by more than the rounding errors of their sums.
SLACK = 3e-5


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Means (times the root of the segment's length) and deviations of each level's segments, side by side."""
    out, size = [], np.linalg.norm(vectors, axis=1, keepdims=True)
    for segments in LEVELS:
        edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
        parts = [vectors[:, low:high] for low, high in zip(edges, edges[1:])]
        means = np.stack([p.mean(axis=1) for p in parts], axis=1)
        deviations = np.stack([np.linalg.norm(p - p.mean(axis=1, keepdims=True), axis=1) for p in parts], axis=1)
        blank = np.zeros((len(vectors), segments - len(parts)))
        out += [means * np.sqrt(np.diff(edges)), blank, deviations, blank, SLACK * size]
    return np.concatenate(out, axis=1)


def _levels() -> Iterator[tuple[slice, slice]]:
    """Where the means and the deviations of each level stand in a summary."""
    start = 0
    for n in LEVELS:
        yield slice(start, start + n), slice(start + n, start + 2 * n + 1)
        start += 2 * n + 1


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """List column to a matrix; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


class Search:
    """The best rows for each slot: an anchor, the range its scores must lie in, and which labels are wanted."""

    def __init__(self, slots: dict[str, np.ndarray], most: int, same_label: bool):
        self.slots, self.most, self.same = slots, most, same_label
        self.lowest = slots["low"].astype(np.float64)
        #: Slot, minus score, and the id in two halves, all exact as doubles.
        self.found = np.zeros((4, 0))

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summary: np.ndarray) -> None:
        step = max(1, TILE // max(1, len(self.lowest)))
        new = [self.found] + [self._scored(*(x[i:i + step] for x in (ids, labels, vectors, summary)))
                              for i in range(0, len(ids), step)]
        self.found = self._first(np.concatenate(new, axis=1))
        slot, count = np.unique(self.found[0].astype(np.int64), return_counts=True)
        full, last = count == self.most, np.cumsum(count) - 1
        self.lowest[slot[full]] = np.maximum(self.lowest[slot[full]], -self.found[1][last[full]])

    def _scored(self, ids, labels, vectors, summary) -> np.ndarray:
        """Exact scores of the pairs that no level of summaries rules out."""
        slots, rows = np.arange(len(self.lowest)), np.arange(len(ids))
        open_ = (self.slots["label"][:, None] == labels) == self.same
        open_ &= self.slots["anchor_id"][:, None] != ids
        for means, deviations in _levels():
            one, other = self.slots["summary"][slots], summary[rows]
            middle, apart = one[:, means] @ other[:, means].T, one[:, deviations] @ other[:, deviations].T
            open_ &= (middle + apart >= self.lowest[slots, None]) & (middle - apart <= self.slots["high"][slots, None])
            some, any_ = open_.any(axis=1), open_.any(axis=0)
            slots, rows, open_ = slots[some], rows[any_], open_[some][:, any_]
        scores = self.slots["vector"][slots] @ vectors[rows].T
        open_ &= (scores >= self.lowest[slots, None]) & (scores <= self.slots["high"][slots, None])
        at, of = np.nonzero(open_)
        number = ids[rows[of]]
        return self._first(np.stack([slots[at], -scores[at, of], number >> 32, number & 0xFFFFFFFF]))

    def _first(self, found: np.ndarray) -> np.ndarray:
        """The best of each slot, in order."""
        order = np.lexsort(found[::-1])
        found = found[:, order]
        starts = np.searchsorted(found[0], found[0])
        return found[:, np.arange(found.shape[1]) - starts < self.most]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, id and score of everything found."""
        slot, score, high, low = self.found
        return slot.astype(np.int64), (high.astype(np.int64) << 32) + low.astype(np.int64), (-score).astype(np.int64)


def _prepared(vectors: DataFrame, anchor: Column) -> DataFrame:
    """One row for each id, with whole-number components, summaries and whether it is an anchor."""
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    usable = usable.where("vec_id is not null and label is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    count = usable.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.size("embedding")), F.lit(1)).alias("width")).first()
    width = max(1, count["width"])
    largest = float(isqrt(2 ** 52 // width))
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, ceil(count["n"] / TASK_ROWS))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.clip(np.floor(256 * _matrix(batch.column(2), width)), -largest, largest)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
                     for x in (whole, summaries(whole))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists], ["vec_id", "label", "vector", "summary"])

    once = usable.repartition(tasks, "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    return saved(once.select("vec_id", "row.*").mapInArrow(
        rows, "vec_id long, label long, vector array<double>, summary array<double>").withColumn("anchor", anchor),
        "vector-summaries")


def _searched(rows: DataFrame, slots: dict[str, np.ndarray], most: int, same_label: bool) -> DataFrame:
    """(slot, id, score) of the best rows for each slot: one pass over a sample for good scores, one over the table."""
    context = rows.sparkSession.sparkContext

    def scan(part: DataFrame, lowest: np.ndarray) -> DataFrame:
        given = context.broadcast(slots | {"low": lowest})

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = Search(given.value, most, same_label)
            width, summary = given.value["vector"].shape[1], given.value["summary"].shape[1]
            for batch in batches:
                found.add(batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2), width),
                          _matrix(batch.column(3), summary))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.rows()], ["slot", "id", "score"])

        return part.select("vec_id", "label", "vector", "summary").mapInArrow(search, "slot long, id long, score long")

    first = scan(rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(SAMPLE)) == 0), slots["low"])
    good = _ranked(first, most).where(F.col("rank") == most).select("slot", "score")
    with shuffles_freed(rows.sparkSession):
        good = good.toArrow()
    lowest = slots["low"].copy()
    at = good.column("slot").to_numpy()
    lowest[at] = np.maximum(lowest[at], good.column("score").to_numpy())
    return _ranked(scan(rows, lowest), most)


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` rows of each slot by score, then id."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   nearest: int = 95, farthest: int = 50) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score a fixed share of it.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` is a
    condition on ``vec_id`` and ``label``.  Components ``x`` count as
    ``floor(256 * x)`` and scores are inner products, so they are exact whole
    numbers.  An anchor's positives are its ``positives`` best other rows of
    the same label.  Hard negatives score between ``farthest`` and ``nearest``
    percent of the positive's score.  Higher scores come first, then smaller ids.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a NULL id, label or
    vector, or a component that is NULL, NaN or infinite, take no part.  Rows
    that share an id count as one, the smallest.  Shorter vectors end in
    zeros.  Components too large for exact scores are held at the largest
    exact size.

    Anchors are searched for in blocks, each with a few passes over the table;
    all rows are scored or ruled out for every anchor.
    """
    spark = vectors.sparkSession
    rows = _prepared(vectors, anchor)
    blocks = ceil(rows.where("anchor").count() / ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        here = rows.where("anchor").where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)) == block).toArrow()
        if not here.num_rows:
            continue
        here = here.combine_chunks()
        vector, summary = (here.column(c).chunk(0) for c in ("vector", "summary"))
        slots = {
            "anchor_id": here.column("vec_id").to_numpy(), "label": here.column("label").to_numpy(),
            "vector": _matrix(vector, len(vector[0])), "summary": _matrix(summary, len(summary[0])),
            "low": np.full(len(here), -np.inf), "high": np.full(len(here), np.inf)}
        best = _searched(rows, slots, positives, same_label=True)
        with shuffles_freed(spark):
            best = best.toArrow()
        of, score = best.column("slot").to_numpy(), best.column("score").to_numpy()
        bands = {k: v[of] for k, v in slots.items()} | {
            "low": -(-farthest * score // 100).astype(np.float64), "high": (nearest * score // 100).astype(np.float64)}
        pairs = spark.createDataFrame(pa.table({
            "slot": np.arange(len(of)), "anchor_id": bands["anchor_id"], "positive_id": best.column("id"),
            "positive_score": score}))
        mined = _searched(rows, bands, negatives, same_label=False)
        found = found.union(saved(mined.join(pairs, "slot").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    return found
