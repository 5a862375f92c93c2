"""Find credentials in text, and tell them from strings that only look like them.

Patterns collect candidates: long unbroken strings with a digit, and assigned
values of any length and characters.  Most are identifiers, checksums or placeholders.  A random forest
trained on labelled findings removes them by the candidate's length, its
character transitions, how much of it is made of words, its path and the words
around it.
"""

import re
from collections.abc import Callable, Iterator
from math import log

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.arrow_columns import with_columns_from_text
from fleetwatch.llm.storage import saved

CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=.\-]{16,}")
#: An assigned value: all between quotes, or up to white space or the next quoted string.
VALUE = re.compile(rb"""[=:]>?[ \t]*(?:"((?:[^"\\\r\n]|\\.)+)"|'((?:[^'\\\r\n]|\\.)+)'|((?:[^\s"']|(?<=\w)["'](?=\w))+))""")
#: A value assigned inside another one, as in addresses and connection strings.
INNER_VALUE = re.compile(rb"""[=:]>?[ \t]*["']?([^\s"'=:&;,]+)""")
_ASSIGNED = re.compile(rb"[=:]>?\s*[\"']?$")
_WORD = re.compile(r"[a-z]+")
#: Bytes before and after a candidate that are read for its neighbouring words.
AROUND = 40
#: Words near a candidate that are features of their own, and parts of paths.
NEAR = ("token", "key", "secret", "password", "passwd", "auth", "credential", "bearer", "commit", "sha", "checksum", "hash",
        "uuid", "id", "example", "version", "build", "image")
PATHS = ("test", "example", "doc", "mock", "fixture", "lock", "config", "env")


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def _coverage(value: str, words: frozenset) -> float:
    """Share of the value's characters inside dictionary words of four letters or more, longest first."""
    covered, text = 0, value.lower()
    for run in _WORD.findall(text):
        at = 0
        while at + 4 <= len(run):
            size = next((n for n in range(min(16, len(run) - at), 3, -1) if run[at:at + n] in words), 0)
            covered, at = covered + size, at + (size or 1)
    return covered / len(value)


def features_of(value: str, before: str, after: str, path: str, words: frozenset) -> list[float]:
    """Numbers that describe one candidate."""
    kinds = [_kind(c) for c in value]
    pairs = max(1, len(value) - 1)
    counts = [value.count(c) for c in set(value)]
    entropy = -sum(n / len(value) * log(n / len(value), 2) for n in counts)
    vowels = sum(c in "aeiouAEIOU" for c in value)
    near, path = set(_WORD.findall(f"{before} {after}".lower())), path.lower()
    hexadecimal = all(c in "0123456789abcdefABCDEF-" for c in value)
    return [float(len(value)), sum(a != b for a, b in zip(kinds, kinds[1:])) / pairs,
            sum(a == b for a, b in zip(value, value[1:])) / pairs, entropy, vowels / len(value),
            *(kinds.count(k) / len(value) for k in range(4)), _coverage(value, words), float(hexadecimal), value.count("-") / 1.0,
            float(bool(re.search(r"[=:]>?\s*[\"']?$", before))), *(float(w in near) for w in NEAR), *(float(p in path) for p in PATHS)]


def _places(text: bytes) -> list[tuple[int, int]]:
    """First byte and end of each candidate; of those that begin together, the longest."""
    ends = {}
    for match in CANDIDATE.finditer(text):
        start = match.start()
        if any(48 <= c <= 57 for c in match[0]) or _ASSIGNED.search(text[max(0, start - AROUND):start]):
            ends[start] = match.end()
    for pattern in (VALUE, INNER_VALUE):
        for match in pattern.finditer(text):
            start, end = match.span(match.lastindex)
            if match.lastindex == 3 or pattern is INNER_VALUE:
                end = start + len(text[start:end].rstrip(b",;"))
            if end > start:
                ends[start] = max(end, ends.get(start, 0))
    return sorted(ends.items())


def _candidates(words: frozenset) -> Callable[[], Callable[[list], list]]:
    def worker():
        def find(text: bytes | None) -> list:
            found = []
            for start, end in _places(text or b""):
                parts = [x.decode("utf-8", "ignore") for x in (
                    text[start:end], text[max(0, start - AROUND):start], text[end:end + AROUND])]
                found.append({"first_byte": start, "n_bytes": end - start, "value": parts[0], "before": parts[1],
                              "after": parts[2]})
            return found

        return lambda texts: [[find(t) for t in texts]]

    return worker


def _described(docs: DataFrame, words: frozenset) -> DataFrame:
    """One row for each candidate in ``docs`` (``doc_id``, ``path``, ``text``), with its features."""
    found = with_columns_from_text(
        docs, [c for c in docs.columns if c != "text"],
        "found array<struct<first_byte: long, n_bytes: long, value: string, before: string, after: string>>", _candidates(words))
    rows = found.withColumn("f", F.explode("found")).drop("found")
    kept = [c for c in rows.columns if c != "f"]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, found = batch.column(kept.index("path")).to_pylist(), batch.column(len(kept)).to_pylist()
            columns = [pa.array([f[n] for f in found], pa.int64()) for n in ("first_byte", "n_bytes")]
            numbers = [features_of(f["value"], f["before"], f["after"], p or "", words) for f, p in zip(found, paths)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns, pa.array(numbers, pa.list_(pa.float64()))],
                                             [*kept, "first_byte", "n_bytes", "numbers"])

    schema = ", ".join(f"`{n}` {t}" for n, t in rows.select(*kept).dtypes)
    return rows.select(*kept, "f").mapInArrow(described, schema + ", first_byte long, n_bytes long, numbers array<double>")


def dictionary(texts: DataFrame, most: int = 20_000) -> frozenset:
    """The ``most`` commonest words of four letters or more in ``text``; words seen equally often go by the alphabet.

    How many words have each count tells the least count that is needed, so
    tasks pass on few other words.
    """
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z]{4,16}"), 0))).alias("word")
    counts = saved(texts.select(word).groupBy("word").count().where("count > 1"), "word-counts")
    levels = counts.groupBy("count").agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.sum("n").over(Window.orderBy(F.desc("count"))))
    enough = levels.where(F.col("n") >= most).agg(F.coalesce(F.max("count"), F.lit(0))).scalar()
    counts = counts.where(F.col("count") >= enough)
    return frozenset(r[0] for r in counts.orderBy(F.desc("count"), "word").limit(most).collect())


def train_findings(labelled: DataFrame, words: frozenset, trees: int = 40, depth: int = 8, seed: int = 9) -> Model:
    """Fit a forest on ``labelled`` texts (``path``, ``text``, ``first_byte``, ``real``).

    Each row points at one finding by the position of its first byte; ``real``
    is 1 for a credential and 0 for a false positive.
    """
    rows = _described(labelled.select("path", "text", F.col("first_byte").alias("wanted"), "real"), words)
    rows = rows.where("wanted = first_byte").select(array_to_vector("numbers").alias("features"), F.col("real").cast("double"))
    return RandomForestClassifier(labelCol="real", numTrees=trees, maxDepth=depth, seed=seed).fit(rows)


def found_secrets(docs: DataFrame, model: Model, words: frozenset, least: float = 0.5) -> DataFrame:
    """Credentials in ``docs`` (``doc_id``, ``path``, ``text``).

    Returns ``doc_id``, ``path``, ``first_byte``, ``n_bytes`` (the place in the
    UTF-8 text; the value itself is not repeated) and ``score``, of at least
    ``least``.  NULL and empty texts hold nothing, a NULL path says nothing.
    Repeated rows give repeated findings.  A value and a part of it can both
    be findings.
    """
    rows = _described(docs.select("doc_id", "path", "text"), words).withColumn("features", array_to_vector("numbers"))
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= least).select("doc_id", "path", "first_byte", "n_bytes", "score")
