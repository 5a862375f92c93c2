"""Token alignment against a plain overlap of byte ranges. All texts are made up."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from fleetwatch.llm import token_alignment
from fleetwatch.llm.token_alignment import alignment, lockstep

ODD = [None, "", " ", "\n\n\t x", "<|endoftext|> <s> </s> <0x41>", "naïve Ünï 𝒳 текст 漢字かな", "a▁b", "two  spaces   here",
       "\x00\x01", "x" * 300, "é   ﬁ", "12345 3.14159 don't WE'LL"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(tokens):
    out, at = [], 0
    for token_id, data in tokens:
        out.append((token_id, at, at + len(data)))
        at += len(data)
    return out


def plain_alignment(rows, path_a, path_b):
    """Every document on its own, with the tokenizers' own libraries and all overlaps written out."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(path_a)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=path_b)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}

    def bytes_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    docs, held = [], Counter()
    for doc_id, text in rows:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or "")).ids]
        b = [(i, bytes_b(i)) for i in second.encode(text or "")]
        raw = (" " + (text or "")).encode()
        if not text or any(b"".join(d for _, d in x) != raw for x in (a, b)):
            docs.append((doc_id, [], [], [], []))
            continue
        a, b = spans(a), spans(b)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        held.update(set(links))
        docs.append((doc_id, a, b, links, sorted({e for *_, e in a} & {e for *_, e in b})))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = Counter()
    for doc_id, a, b, links, cuts in docs:
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
                          for low, high in zip([0, *cuts], cuts))
        out[doc_id, len(a), len(b), len(cuts), len(links), sum(held[x] == best[x[0]] for x in links),
            sum(held[x] for x in links), sha256(groups.encode()).hexdigest() if groups else ""] += 1
    return out


@pytest.mark.parametrize("lane, common", [(1000, 0.3), (5, 2e-4), (7, 2.0)])
def test_alignment_equals_plain_overlaps(spark, paths, monkeypatch, lane, common):
    monkeypatch.setattr(token_alignment, "LANE", lane)
    monkeypatch.setattr(token_alignment, "COMMON", common)
    rng = random.Random(lane)
    parts = ["the", "alignment", "Straße", "of", "naïve", "tokens", "und", "mañana", "\n", "  ", "42", "fox,", "jumps!", "漢字"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    rows = list(enumerate([*ODD, *texts, texts[0]])) + [(None, texts[1]), (3, texts[2])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, pairs int").repartition(3)
    found = alignment(docs, *paths)
    assert Counter(tuple(r) for r in found.collect()) == plain_alignment(rows, *paths)


def test_very_long_text_and_empty_table(spark, paths):
    text = "many words, again and again. " * 20_000
    row, = alignment(spark.createDataFrame([(1, text)], "doc_id long, text string"), *paths).collect()
    assert row["n_groups"] > 100_000 and row["n_links"] >= max(row["n_a"], row["n_b"]) and row["n_best"] <= row["n_links"]
    assert alignment(spark.createDataFrame([], "doc_id long, text string"), *paths).collect() == []


def test_lockstep_of_runs_of_different_length():
    ends_a, ends_b = np.array([2, 5, 9, 10]), np.array([1, 2, 9, 10])
    of_a, of_b, cut = lockstep(ends_a, ends_b, np.array([0, 3]), np.array([0, 3]), np.array([3, 4]))
    assert sorted(zip(of_a.tolist(), of_b.tolist(), cut.tolist())) == [
        (0, 0, False), (0, 1, True), (1, 2, False), (2, 2, True), (3, 3, True)]
