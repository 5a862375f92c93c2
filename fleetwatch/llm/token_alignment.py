"""Alignment of two tokenizers over a corpus: which tokens of one cover the same bytes as which of the other.

All texts of a batch are aligned in lockstep.  One state vector holds, for
each text, its position in the tokens of A and of B.  A step links the two
current tokens of every text, moves on in A, in B or in both, whichever ends
first, and notes a cut where both end together.  Texts that are done leave the
vector.  Long texts enter as several lanes that start where both tokenizers
end a token, so the number of steps does not follow the longest text.

Corpus-wide counts of linked token pairs then tell how usual each link is.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from os.path import basename

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.storage import saved, shuffles_freed

#: How byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text aligned at once, and tokens of A in one lane.
BATCH_BYTES, LANE = 4_000_000, 1_000
#: Share of all documents from which a pair counts as common.  Common pairs are broadcast: there
#: are at most the mean number of distinct pairs in a document, divided by this share.
COMMON = 2e-4


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """The bytes of every token id: ``lengths[i]`` of them from ``starts[i]`` on in ``blob``."""

    blob: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Vocabulary":
        lengths = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a run of tokens."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.blob[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(4)
def byte_level(path: str):
    """(encode, vocabulary) of a byte-level BPE file: ``encode`` turns texts into id lists, special tokens being plain text.

    Ids of merged tokens follow the order of the merges, which makes them the
    ranks that the encoder needs.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        words = json.load(f)["model"]["vocab"]
    letters = _byte_letters()
    tokens = {i: bytes(letters[c] for c in word) for word, i in words.items() if all(c in letters for c in word)}
    special = [i for i, t in tokens.items() if re.fullmatch(rb"<\|\w+\|>", t)]
    ranks = {t: i for i, t in tokens.items() if i not in special}
    encoder = tiktoken.Encoding(basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    known = Vocabulary.of([tokens.get(i, b"") for i in range(max(words.values()) + 1)])
    return (lambda texts: [encoder.encode_ordinary(t) for t in texts]), known


@lru_cache(4)
def piece_level(path: str):
    """(encode, vocabulary) of a piece model; the encoder puts a space before each text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        tokens.append(bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return (lambda texts: model.encode(texts, num_threads=1)), Vocabulary.of(tokens)


def _lanes(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lanes start in the tokens of A and of B: about every LANE tokens, where both end a token."""
    common, in_a, in_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    _, first = np.unique(in_a // LANE, return_index=True)
    first = first[(in_a[first] >= LANE) & (common[first] < ends_a[-1])]
    return np.append(0, in_a[first] + 1), np.append(0, in_b[first] + 1)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray,
             stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of many runs of text, all advanced together.

    ``ends_a`` and ``ends_b`` are the end offsets of all tokens.  Run ``i``
    starts at token ``a[i]`` of A and ``b[i]`` of B and is done when its
    position in A reaches ``stop[i]``; both tokenizers end a token there.
    Returns the linked tokens of A and of B, in step order, and whether both
    end with the link.
    """
    of_a, of_b, cuts = [], [], []
    while len(a):
        apart = ends_a[a] - ends_b[b]
        of_a.append(a)
        of_b.append(b)
        cuts.append(apart == 0)
        a, b = a + (apart <= 0), b + (apart >= 0)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    if not of_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return np.concatenate(of_a), np.concatenate(of_b), np.concatenate(cuts)


class Aligner:
    """Aligns batches of texts under two tokenizers."""

    def __init__(self, path_a: str, path_b: str):
        (self.encode_a, self.known_a), (self.encode_b, self.known_b) = byte_level(path_a), piece_level(path_b)
        self.names_a = [b"%d%c" % (i, c) for i in range(len(self.known_a.lengths)) for c in b",|"]
        self.names_b = [b"%d%c" % (i, c) for i in range(len(self.known_b.lengths)) for c in b",;"]

    def of(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text: tokens of A and B, groups, links, the groups' digest, linked id pairs and their occurrences.

        A pair is one number, the id of A times 2^32 plus the id of B.  A text
        that a tokenizer does not give back byte for byte has no tokens.
        """
        ids, ends, bounds, lanes, done = ([], []), ([], []), [(0, 0)], [], 0
        for text, *both in zip(texts, self.encode_a([f" {t}" if t else "" for t in texts]), self.encode_b(texts)):
            both = [np.array(x, np.int64) for x in both]
            raw = np.frombuffer(f" {text}".encode("utf-8", "replace"), np.uint8)
            if not text or not all(np.array_equal(v.spelled(x), raw) for v, x in zip((self.known_a, self.known_b), both)):
                both = [np.zeros(0, np.int64)] * 2
            offsets = [done + np.cumsum(v.lengths[x]) for v, x in zip((self.known_a, self.known_b), both)]
            first = bounds[-1]
            bounds.append(tuple(f + len(x) for f, x in zip(first, both)))
            if len(both[0]):
                starts = _lanes(*offsets) if len(both[0]) > LANE else (np.zeros(1, np.int64),) * 2
                stops = np.append(starts[0][1:], len(both[0]))
                lanes.append(np.stack([starts[0] + first[0], starts[1] + first[1], stops + first[0]]))
                done += len(raw)
            for kept, x in zip((*ids, *ends), (*both, *offsets)):
                kept.append(x)
        ids_a, ids_b, ends_a, ends_b = (np.concatenate(x) for x in (*ids, *ends))
        of_a, of_b, cut = lockstep(ends_a, ends_b, *np.concatenate(lanes, axis=1)) if lanes else lockstep(
            ends_a, ends_b, *np.zeros((3, 0), np.int64))
        last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        last_a[of_a[cut]] = 1
        last_b[of_b[cut]] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        # In the printed groups, tokens of A stand behind all earlier groups, those of B behind their own group's A too.
        place_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, side="right")
        printed = np.zeros(len(ids_a) + len(ids_b), object)
        printed[place_a] = np.array(self.names_a, object)[ids_a * 2 + last_a]
        printed[place_b] = np.array(self.names_b, object)[ids_b * 2 + last_b]
        bounds = np.array(bounds)
        # Links in order of document, then of id pair, to count repeats within a document.
        owner = np.searchsorted(bounds[:, 0], of_a, side="right") - 1
        pair = (ids_a[of_a] << 32) + ids_b[of_b]
        order = np.lexsort((pair, owner))
        owner, pair = owner[order], pair[order]
        new = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])))) if len(
            pair) else np.zeros(0, np.int64)
        times, pair = np.diff(np.append(new, len(pair))), pair[new]
        parts = np.searchsorted(owner[new], np.arange(len(texts) + 1))
        for i in range(len(texts)):
            (low_a, low_b), (high_a, high_b) = bounds[i], bounds[i + 1]
            text = b"".join(printed[low_a + low_b:high_a + high_b].tolist())[:-1]
            part = slice(parts[i], parts[i + 1])
            yield (int(high_a - low_a), int(high_b - low_b), int(last_a[low_a:high_a].sum()), int(times[part].sum()),
                   sha256(text).hexdigest() if text else "", pair[part], times[part])


def _in_small_batches(texts: list[str]) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text) + 100
        if size > BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def aligned(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each document's alignment: numbers of tokens, groups and links, the groups' digest, and the linked id pairs.

    ``pairs`` holds each distinct pair once, ``times`` how often it occurs.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        for batch in batches:
            texts, start = [(t or b"").decode("utf-8", "replace") for t in batch.column(1).to_pylist()], 0
            for part in _in_small_batches(texts):
                columns = zip(*aligner.of(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(part)), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)
                start += len(part)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        rows, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs array<long>, times array<int>")


def _weighed(found: DataFrame, counts: DataFrame, rows: int) -> DataFrame:
    """Add to each document what its common pairs give, and list the others in ``rare``."""
    context = found.sparkSession.sparkContext
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("n"))
    common = counts.where(F.col("n") >= F.lit(COMMON * rows)).orderBy("pair")
    with shuffles_freed(found.sparkSession):
        best, common = best.toArrow(), common.toArrow()
    highest = np.zeros(1 + max(best.column("a").to_pylist(), default=0), np.int64)
    highest[best.column("a").to_numpy()] = best.column("n").to_numpy()
    known = context.broadcast((common.column("pair").to_numpy(), common.column("n").to_numpy(), highest))

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, numbers, highest = known.value
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            pair, times = lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(pairs, pair), max(0, len(pairs) - 1))
            held = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            number = np.where(held, numbers[at] if len(pairs) else 0, 0)
            usual = held & (number == highest[pair >> 32])
            summed = [np.bincount(owner, x * times, len(sizes)).astype(np.int64) for x in (number, usual)]
            rest = np.append(0, np.cumsum(np.bincount(owner[~held], minlength=len(sizes)))).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(rest), pa.StructArray.from_arrays(
                [pa.array(pair[~held]), pa.array(times[~held]), pa.array(highest[pair[~held] >> 32])],
                ["pair", "times", "highest"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, summed), rare],
                                             ["row", "count_sum", "n_best", "rare"])

    return found.select("row", "pairs", "times").mapInArrow(
        rows_of, "row long, count_sum long, n_best long, rare array<struct<pair: long, times: long, highest: long>>")


def alignment(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align a byte-level BPE tokenizer (A) with a piece model (B) over every text.

    Both encode the text with one space before it.  Offsets at which tokens of
    both end cut them into groups; two tokens are linked when their bytes
    overlap.  An id pair counts once for each document that links it.  Returns
    for each document ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links to a most usual partner of their A id, ties included),
    ``count_sum`` (the counts of all its links) and ``groups_sha256``, the
    digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A NULL or empty text, and one that a tokenizer does not give back byte for
    byte, has zeros and an empty digest.  NULL and repeated ids keep their
    rows.  Counts of common pairs are broadcast within a fixed bound; those of
    rare pairs, none of which is frequent enough to crowd a task, are joined.
    """
    found = saved(aligned(docs, path_a, path_b).withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    counts = saved(found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")),
                   "pair-counts")
    weighed = saved(_weighed(found, counts, found.count()), "weighed-links")
    rest = weighed.select("row", F.inline("rare")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("n") * F.col("times")).alias("more"),
        F.sum(F.when(F.col("n") == F.col("highest"), F.col("times")).otherwise(0)).alias("more_best"))
    whole = found.drop("pairs", "times").join(weighed.drop("rare"), "row").join(rest, "row", "left")
    return whole.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
