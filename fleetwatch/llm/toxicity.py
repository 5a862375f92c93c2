"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Clean examples are never needed.  Unlabelled text holds toxic documents too, in
a share called the class prior.  The risk of calling it clean is therefore
corrected by the risk of calling the confirmed examples clean, and held at
zero from below (non-negative positive-unlabelled learning).
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.arrow_columns import with_columns_from_text
from fleetwatch.llm.storage import saved

PUNCTUATION = ".,;:!?\"'()[]{}<>|*_-«»„“”’…¡¿"
#: Lengths of the word beginnings that are features beside the word itself; inflected forms share them.
PREFIXES = (4, 5, 6)
#: Standard deviations by which a feature must be commoner in toxic text than in unlabelled text.
LEAST_SURPRISE = 6
#: Estimated share of toxic documents among those that hold a feature.
LEAST_PURITY = 0.75
#: Words a task remembers before it starts afresh.
HELD_WORDS = 100_000


def features_of(word: str) -> list[str]:
    """The word and its beginnings, without the punctuation around it."""
    word = word.strip(PUNCTUATION)
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)] if word else []


def _words(text: bytes | None) -> set:
    return set((text or b"").decode("utf-8", "replace").lower().split())


@dataclass
class ToxicityModel:
    """A linear model over the presence of features."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -20.0

    def scorer(self) -> Callable[[list], list]:
        """A function from texts to their scores, as one column."""
        held = {}

        def score(texts: list) -> list:
            out = []
            for text in texts:
                found = set()
                for word in _words(text):
                    if (known := held.get(word)) is None:
                        if len(held) > HELD_WORDS:
                            held.clear()
                        known = held[word] = [f for f in features_of(word) if f in self.weights]
                    found.update(known)
                value = self.bias + sum(self.weights[f] for f in sorted(found))
                out.append(1 / (1 + exp(-max(-30.0, min(30.0, value)))))
            return [out]

        return score


def _feature_counts(sample: DataFrame) -> DataFrame:
    """(feature, toxic, unlabelled): documents of the sample that hold the feature."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, unlabelled = Counter(), Counter()

        def flushed():
            names = list(toxic | unlabelled)
            out = pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (toxic, unlabelled))],
                ["feature", "toxic", "unlabelled"])
            toxic.clear()
            unlabelled.clear()
            return out

        for batch in batches:
            for text, confirmed, drawn in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found = {f for w in _words(text) for f in features_of(w)}
                if confirmed:
                    toxic.update(found)
                if drawn:
                    unlabelled.update(found)
                if len(toxic) + len(unlabelled) > HELD_WORDS:
                    yield flushed()
        yield flushed()

    counts = sample.mapInArrow(rows, "feature string, toxic long, unlabelled long")
    return counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))


def _fit(rows: list, count: int, prior: float, steps: int = 1000, rate: float = 0.05, decay: float = 1e-5):
    """Weights and bias that minimise the non-negative risk; ``rows`` holds (feature numbers, toxic, unlabelled)."""
    lengths = np.array([len(r[0]) for r in rows])
    row = np.repeat(np.arange(len(rows)), lengths)
    column = np.fromiter((c for r in rows for c in r[0]), np.int64, lengths.sum())
    toxic, unlabelled = (np.array([bool(r[i]) for r in rows], float) for i in (1, 2))
    toxic, unlabelled = toxic / toxic.sum(), unlabelled / max(1, unlabelled.sum())
    w, first, second = np.zeros(count + 1), np.zeros(count + 1), np.zeros(count + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        g = np.bincount(row, w[column], len(rows)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        as_clean = np.logaddexp(0, g)
        if unlabelled @ as_clean >= prior * (toxic @ as_clean):
            slope = prior * toxic * (p - 1) + (unlabelled - prior * toxic) * p
        else:  # the corrected risk went below zero: step back from it
            slope = -(unlabelled - prior * toxic) * p
        grad = np.append(np.bincount(column, slope[row], count), slope.sum())
        grad[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        w -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], w[-1]


def train_toxicity(docs: DataFrame, toxic: DataFrame, prior: float, most_toxic: int = 8_000, most_unlabelled: int = 16_000,
                   most_features: int = 3_000, seed: int = 5) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``), of which ``toxic`` (``doc_id``) are confirmed toxic.

    ``prior`` is the share of toxic documents in ``docs``.  At most
    ``most_toxic`` confirmed and about ``most_unlabelled`` other documents,
    drawn by a seeded hash of their ids, are used for fitting.  Features must
    occur in three confirmed documents and, by their frequency in unlabelled
    text, mostly in toxic ones.  With
    no confirmed example the model calls nothing toxic.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    chosen = toxic.where("doc_id is not null").distinct().orderBy(order, "doc_id").limit(most_toxic)
    drawn = F.pmod(order, F.lit(1_000_000)) < F.lit(1e6 * most_unlabelled / max(1, docs.count()))
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(chosen.withColumn("toxic", F.lit(True))), "doc_id", "left").select(
        "text", F.coalesce("toxic", F.lit(False)).alias("toxic"), F.coalesce(drawn, F.lit(False)).alias("unlabelled"))
    sample = saved(sample.where("toxic or unlabelled"), "toxicity-sample")
    sizes = sample.agg(F.count_if("toxic"), F.count_if("unlabelled")).first()
    if not sizes[0] or not 0 < prior < 1:
        return ToxicityModel()
    share, usual = F.col("toxic") / sizes[0], (F.col("unlabelled") + 1) / (sizes[1] + 2)
    surprise = (share - usual) / F.sqrt(usual * (1 - usual) / sizes[0])
    features = [r[0] for r in _feature_counts(sample).where(
        (F.col("toxic") >= 3) & (share * prior > LEAST_PURITY * usual) & (surprise > LEAST_SURPRISE)).orderBy(
        (share * F.log(share / usual)).desc(), "feature").limit(most_features).collect()]
    numbers = {f: i for i, f in enumerate(features)}

    def numbered():
        return lambda texts: [[sorted({numbers[f] for w in _words(t) for f in features_of(w) if f in numbers}) for t in texts]]

    rows = with_columns_from_text(sample, ["toxic", "unlabelled"], "found array<long>", numbered).select(
        "found", "toxic", "unlabelled").collect()
    weights, bias = _fit(rows, len(features), prior)
    return ToxicityModel(dict(zip(features, weights.tolist())), float(bias))


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and ``score``, from 0 (clean) to 1 (toxic); an empty text scores lowest but for noise."""
    return with_columns_from_text(docs, keep, "score double", model.scorer)


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of some of ``docs``.

    The zeros serve only to estimate the class prior.  NULL labels and labels
    without a document count for nothing.
    """
    known = labels.where("toxic is not null")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    return train_toxicity(docs, known.where("toxic = 1").select("doc_id"), prior or 0.0)
