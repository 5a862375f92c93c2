"""Document fingerprints from terms of middling rarity.

Very common words say nothing about a document and very rare ones are often
noise.  A fingerprint keeps the distinct terms inside a band of document
frequency, sorts them, and hashes those that fall into each of several
randomised subsets of the lexicon.  Equal texts agree in every subset; the
more two texts differ, the fewer subsets agree.
"""

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.storage import saved

#: Share of its terms that each subset of the lexicon keeps: small subsets suit long texts, large ones short texts.
RATES = (1 / 8, 1 / 32, 1 / 128, 1 / 512) * 16
#: Subsets that must hold terms before their agreement is trusted.
LEAST_WITNESSES = 16
#: Terms that a task counts or remembers before it starts afresh.
HELD_TERMS = 500_000


def terms_of(text: str) -> set:
    return set(text.lower().split())


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(term, n): the number of documents that hold each term, counted in part before the shuffle."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flushed():
            out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                             ["term", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(terms_of((text or b"").decode("utf-8", "replace")))
                if len(counts) > HELD_TERMS:
                    yield flushed()
        yield flushed()

    partial = docs.select(F.col("text").cast("binary")).mapInArrow(rows, "term string, n long")
    return partial.groupBy("term").agg(F.sum("n").alias("n"))


def lexicon(docs: DataFrame, rarest: float, commonest: float) -> Broadcast:
    """The terms in between ``rarest`` and ``commonest`` of all documents, for every task.

    Its size has a bound that does not grow with the corpus: at most the mean
    number of distinct terms in a document, divided by ``rarest``.
    """
    rows = docs.count()
    band = saved(document_frequencies(docs).where(F.col("n").between(rarest * rows, commonest * rows)).select("term"), "lexicon")
    return docs.sparkSession.sparkContext.broadcast(frozenset(r[0] for r in band.collect()))


class Fingerprints:
    """Fingerprints of texts under one lexicon."""

    def __init__(self, kept: frozenset):
        self.kept, self.subsets = kept, {}

    def _subsets_of(self, term: str) -> tuple[bytes, list]:
        """The term as bytes, and the subsets of the lexicon it belongs to."""
        if (found := self.subsets.get(term)) is None:
            if len(self.subsets) > HELD_TERMS:
                self.subsets.clear()
            data = term.encode("utf-8", "replace") + b"\0"
            draws = np.frombuffer(blake2b(data, digest_size=64).digest() + blake2b(data, digest_size=64, salt=b"2").digest(),
                                  np.uint16)
            found = self.subsets[term] = (data, np.flatnonzero(draws < np.array(RATES) * 65536).tolist())
        return found

    def of(self, text: str) -> np.ndarray:
        """A 16-bit hash for each subset; 0 where the text has no term.

        A text without any term of the lexicon is fingerprinted by all its terms.
        """
        terms = terms_of(text)
        hashes = [0] * len(RATES)
        for term in sorted(terms & self.kept or terms):
            data, subsets = self._subsets_of(term)
            for i in subsets:
                hashes[i] = crc32(data, hashes[i] or 1)
        return np.array([h and (h & 0xFFFF or 1) for h in hashes], ">u2")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal hashes where either text has terms, close to the share of terms they have in common.

    Small subsets hold about one term of the two texts, which makes them the
    best witnesses; they are used if enough of them hold any.  1 when neither
    text has terms.
    """
    told, equal = (one != 0) | (other != 0), one == other
    if not told.any():
        return 1.0
    for most in sorted(set(RATES)):
        used = told & (np.array(RATES) <= most)
        if used.sum() >= LEAST_WITNESSES:
            break
    return float(equal[used].mean())


def _half_replaced(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprints_with_edits(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.1) -> DataFrame:
    """Fingerprint every text and a copy whose last half comes from the next document.

    The next document is the one with the next smaller ``doc_id``; after the
    last comes the first.  NULL ids come last, equal ids are ordered by text.
    A NULL text counts as empty.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: how alike the fingerprints of the text
    and of the edited text or the next document are.

    Texts are sorted by ranges of ids in one shuffle.  A task passes the first
    and last document of its range on, and a last small step closes the gaps
    between ranges.
    """
    kept = lexicon(docs, rarest, commonest)

    def result(doc_id, text, printed, following, printed_next, make):
        edited = _half_replaced(text, following)
        other = make.of(edited)
        return (doc_id, len(text), sha256(edited.encode("utf-8", "replace")).hexdigest(), printed.tobytes().hex(),
                other.tobytes().hex(), likeness(printed, other), likeness(printed, printed_next))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def table(rows: list) -> list:
        return [pa.array(x, k) for x, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, before, first, part = Fingerprints(kept.value), None, None, None
        for batch in batches:
            rows = []
            for doc_id, text, number in zip(*(batch.column(i).to_pylist() for i in range(3))):
                text = (text or b"").decode("utf-8", "replace")
                printed = make.of(text)
                if before:
                    rows.append(result(*before, text, printed, make))
                else:
                    first, part = text, number
                before = (doc_id, text, printed)
            yield pa.RecordBatch.from_arrays(
                [*table(rows), *(pa.nulls(len(rows), k) for k in (pa.int32(), pa.string(), pa.string()))],
                [*names, "part", "head", "tail"])
        if before:
            last = [pa.nulls(1, k) for k in kinds]
            last[0] = pa.array([before[0]], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*last, pa.array([part], pa.int32()), pa.array([first]), pa.array([before[1]])],
                [*names, "part", "head", "tail"])

    def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Fingerprints(kept.value)
        for batch in batches:
            rows = [result(doc_id, tail, make.of(tail), following, make.of(following), make)
                    for doc_id, tail, following in zip(*(batch.column(i).to_pylist() for i in range(3)))]
            yield pa.RecordBatch.from_arrays(table(rows), names)

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).repartitionByRange(
        F.col("doc_id").desc_nulls_last()).sortWithinPartitions(F.col("doc_id").desc_nulls_last(), "text")
    done = saved(ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        ranges, schema + ", part int, head string, tail string"), "fingerprints")
    ends = done.where("part is not null").select("doc_id", "part", "head", "tail")
    order = Window.orderBy("part")
    opening = F.first("head").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.select("doc_id", "tail", F.coalesce(F.lead("head").over(order), opening).alias("following"))
    return done.where("part is null").select(*names).union(ends.mapInArrow(gaps, schema))
