"""Language of each word by a linear-chain conditional random field.

A word's beginnings, endings, letter n-grams and the word itself speak for a
language; learned transitions say how likely the next word keeps to it.
Forward-backward over the whole text turns both into probabilities, so text
that switches languages is labelled word by word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.arrow_columns import with_columns_from_text
from fleetwatch.llm.hashing import mix

#: Rows of the weight table that features hash into; the last one is padding.
FEATURES = 2 ** 16
#: Words in one run of forward-backward, and words a task remembers before it starts afresh.
RUN_WORDS, HELD_WORDS = 400_000, 600_000
UNDETERMINED = "und"
#: Letters of a word that its features cover.
WORD_LETTERS = 16


def words_and_pieces(text: bytes | None) -> list[str]:
    """Lower-case words; longer ones, as in scripts without spaces, are cut into pieces of WORD_LETTERS letters."""
    words = (text or b"").decode("utf-8", "replace").lower().split()
    if max(map(len, words), default=0) <= WORD_LETTERS:
        return words
    return [w[i:i + WORD_LETTERS] for w in words for i in range(0, len(w), WORD_LETTERS)]


def word_features(words: list[str]) -> np.ndarray:
    """Feature numbers of each word: itself, affixes of 2 to 4 letters and n-grams of 3 letters.

    Words become rows of letters between a start and an end mark, and every
    n-gram is hashed for all words at once.  Of a word over 16 letters, the
    first and last 8 count.
    """
    marked = [f"^{w if len(w) <= 16 else w[:8] + w[-8:]}$"[:18] for w in map(str.lower, words)]
    forth, back = (np.array(x, "U18").view(np.uint32).reshape(-1, 18).astype(np.uint64) for x in (
        marked, [w[::-1] for w in marked]))
    grams = forth[:, :-2] | forth[:, 1:-1] << np.uint64(21) | forth[:, 2:] << np.uint64(42)
    found = [mix(grams[:, i]) for i in range(16)]
    for letters, salt in ((forth, 1), (back, 2)):
        affix = mix(letters[:, 0] | letters[:, 1] << np.uint64(21) | letters[:, 2] << np.uint64(42))
        for i in (3, 4):
            affix = mix(affix + letters[:, i] + np.uint64(salt))
            found.append(affix)
    whole = np.zeros(len(words), np.uint64)
    for i in range(18):
        whole = mix(whole + forth[:, i] + np.uint64(3))
    numbers = (np.stack([*found, whole], axis=1) % np.uint64(FEATURES - 1)).astype(np.int64)
    numbers[:, :16][forth[:, 2:] == 0] = FEATURES - 1
    return numbers


def forward_backward(emitted: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, start: np.ndarray):
    """Probability of each label at each word, for texts laid end to end in order of falling length.

    ``emitted`` holds positive scores (word, label).  All texts advance
    together, one word at a time, with the states scaled at every step.
    """
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts longer than t words
    forward, state = np.empty_like(emitted), None
    for t, n in enumerate(alive):
        at = first[:n] + t
        state = (start if state is None else state[:n] @ transitions) * emitted[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    back = np.ones((0, emitted.shape[1]), emitted.dtype)
    for t in range(len(alive) - 1, -1, -1):
        n, at = alive[t], first[:alive[t]] + t
        if len(back) < n:
            back = np.concatenate([back, np.ones((n - len(back), emitted.shape[1]), emitted.dtype)])
        behind = back * emitted[at]
        forward[at] *= back
        back = behind @ transitions.T
        back /= back.sum(axis=1, keepdims=True)
    return forward / forward.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights of word features, transitions and first labels, as learned."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray

    def tagger(self) -> Callable[[list], np.ndarray]:
        """A function from lists of words to the label probabilities of all words, laid end to end."""
        held, table = {}, np.zeros((HELD_WORDS, len(self.languages)), np.float32)

        def emissions(words: list) -> np.ndarray:
            """A row for each word; words not seen lately are scored together."""
            out = np.empty((len(words), len(self.languages)), np.float32)
            for i in range(0, len(words), HELD_WORDS // 3):
                part = words[i:i + HELD_WORDS // 3]
                new = [w for w in set(part) if w not in held]
                if len(held) + len(new) > HELD_WORDS:
                    held.clear()
                    new = list(set(part))
                if new:
                    first = len(held)
                    held.update(zip(new, range(first, first + len(new))))
                    scores = self.weights[word_features(new)].sum(axis=1)
                    table[first:first + len(new)] = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
                out[i:i + len(part)] = table[np.fromiter(map(held.__getitem__, part), np.int64, len(part))]
            return out

        def tag(texts: list) -> np.ndarray:
            lengths = np.array([len(t) for t in texts])
            return forward_backward(emissions([w for t in texts for w in t]), lengths, np.exp(self.transitions).astype(
                np.float32), np.exp(self.start).astype(np.float32))

        return tag

    def labeller(self) -> Callable[[list], list]:
        """A function from texts to two columns: the main language and its mean probability over all words."""
        tag = self.tagger()

        def run(texts: list) -> list:
            words = [words_and_pieces(t) for t in texts]
            found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            lettered = [any(map(str.isalpha, "".join(w))) for w in words]
            order = sorted((i for i, good in enumerate(lettered) if good and self.languages), key=lambda i: -len(words[i]))
            while order:
                taken, size = 0, 0
                while taken < len(order) and (not taken or size + len(words[order[taken]]) <= RUN_WORDS):
                    size += len(words[order[taken]])
                    taken += 1
                part, order = order[:taken], order[taken:]
                lengths = np.array([len(words[i]) for i in part])
                chances = tag([words[i] for i in part])
                means = np.add.reduceat(chances, np.concatenate(([0], np.cumsum(lengths)[:-1])), axis=0) / lengths[:, None]
                for i, mean in zip(part, means):
                    found[i], scores[i] = self.languages[int(mean.argmax())], min(1.0, float(mean.max()))
            return [found, scores]

        return run


def _fit(spans: list, languages: list, length: int, steps: int, batch: int, seed: int) -> LanguageModel:
    """Gradient ascent on the likelihood of chains of spans, with Adagrad steps."""
    rng, k = np.random.default_rng(seed), len(languages)
    numbers = {}
    coded = [np.array([numbers.setdefault(w, len(numbers)) for w in words]) for _, words in spans]
    features = word_features(list(numbers))
    label = np.array([languages.index(lang) for lang, _ in spans])
    of = [np.flatnonzero(label == i) for i in range(k)]
    weights, moves, start = np.zeros((FEATURES, k)), np.zeros((k, k)), np.zeros(k)
    squares = [np.full_like(x, 1e-6) for x in (weights, moves, start)]
    for _ in range(steps):
        chains, truth = [], []
        for _ in range(batch):  # every chain changes its language with even chances after each span
            chain = [of[rng.integers(k)] for _ in range(length)]
            picked = [c[rng.integers(len(c))] for c in chain]
            chains.append(np.concatenate([coded[i] for i in picked]))
            truth.append(np.concatenate([np.full(len(coded[i]), label[i]) for i in picked]))
        order = sorted(range(batch), key=lambda i: -len(chains[i]))
        lengths = np.array([len(chains[i]) for i in order])
        words, truth = (np.concatenate([x[i] for i in order]) for x in (chains, truth))
        rows = features[words]
        scores = weights[rows].sum(axis=1)
        emitted = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
        chances = forward_backward(emitted, lengths, np.exp(moves), np.exp(start))
        wrong = np.eye(k)[truth] - chances
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        inner = np.setdiff1d(np.arange(len(words)), first)
        # Expected moves, from the chances of both ends: exact up to their dependence, which the true moves correct.
        seen, expected = (np.einsum("ni,nj->ij", x[inner - 1], x[inner]) for x in (np.eye(k)[truth], chances))
        slopes = [np.stack([np.bincount(rows.ravel(), np.repeat(wrong[:, i], rows.shape[1]), FEATURES) for i in range(k)], 1),
                  seen - expected, wrong[first].sum(axis=0)]
        slopes[0][-1] = 0
        for x, slope, square in zip((weights, moves, start), slopes, squares):
            slope = slope / batch
            square += slope ** 2
            x += 0.2 * slope / np.sqrt(square)
    return LanguageModel(languages, weights.astype(np.float32), moves, start)


def train_languages(docs: DataFrame, per_language: int = 1_500, span: int = 12, length: int = 4, steps: int = 150,
                    batch: int = 64, seed: int = 8) -> LanguageModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``, ``lang``).

    At most ``per_language`` documents of each language, drawn by a seeded
    hash of their ids, give one span of ``span`` words each.  Chains of
    ``length`` spans in changing languages stand in for code-switched text.
    Rows with a NULL language or no letters teach nothing.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    known = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    # Only the least hashes can be drawn: of a common language, about twice as many rows as wanted are ranked.
    reach = known.groupBy("lang").agg((F.lit(2.0 ** 64) * (2 * per_language + 100) / F.count(F.lit(1)) - F.lit(2.0 ** 63)).alias("reach"))
    ranked = known.join(reach, "lang").where(order.cast("double") <= F.col("reach"))
    chosen = ranked.withColumn("nth", nth).where(
        F.col("nth") <= per_language).select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")).distinct()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            spans = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = [w for w in words_and_pieces(text) if any(map(str.isalpha, w))]
                at = crc32(str(doc_id).encode()) % max(1, len(words) - span + 1)
                spans.append(words[at:at + span])
            yield pa.RecordBatch.from_arrays([part.column(2), pa.array(spans, pa.list_(pa.string()))], ["lang", "words"])

    sample = docs.join(F.broadcast(chosen), (F.col("doc_id") == F.col("_id")) & (F.col("lang") == F.col("_lang"))).select(
        "doc_id", F.col("text").cast("binary"), "lang")
    spans = [tuple(r) for r in sample.mapInArrow(rows, "lang string, words array<string>").where("size(words) > 0").collect()]
    spans.sort()
    languages = sorted({lang for lang, _ in spans})
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)), np.zeros(0))
    return _fit(spans, languages, length, steps, batch, seed)


def with_language(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs``, ``lang_pred`` and ``score``.

    The prediction is the language with the highest mean probability over all
    words of the text; that mean is the score.  Each piece of a long word
    counts as a word.  A text that is NULL or has no
    letter is ``und`` with score 0.
    """
    return with_columns_from_text(docs, keep, "lang_pred string, score double", model.labeller)
