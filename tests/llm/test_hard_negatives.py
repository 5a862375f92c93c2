"""Hard negatives against scoring every pair. All vectors are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, summary int"


def every_pair(rows, anchor, positives=5, negatives=3):
    usable = {}
    for vec_id, label, vector, _ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        usable[vec_id] = min(usable.get(vec_id, (label, whole)), (label, whole))
    out = set()
    for a, (label, vector) in usable.items():
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, of) for i, (of, other) in usable.items() if i != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(i, -s) for s, i, of in scored if of != label and -50 * minus <= -100 * s <= -95 * minus]
            out |= {(a, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("anchors, tile", [(4096, 2_000_000), (7, 300)])
def test_hard_negatives_equal_every_pair(spark, monkeypatch, anchors, tile):
    monkeypatch.setattr(mining, "ANCHORS", anchors)
    monkeypatch.setattr(mining, "TILE", tile)
    rng = np.random.default_rng(anchors)
    centres = rng.normal(size=(6, 20))
    rows = []
    for i in range(400):
        vector = centres[i % 6] + 0.8 * rng.normal(size=20)
        rows.append((i * (2 ** 33 + 1) - 5000, int(i % 6 if i % 5 else i % 3), (vector / np.linalg.norm(vector)).tolist(), 0))
    rows += [(10 ** 6 + i, 1, rows[0][2], 0) for i in range(30)] + [(10 ** 6 + 50, 2, rows[0][2], 0)]
    rows += [(1, None, rows[1][2], 0), (2, 1, None, 0), (3, 1, [None] * 20, 0), (4, 1, [float("nan")] * 20, 0), (None, 1, [1.0], 0),
             (5, 1, [float("inf"), 1.0], 0), (6, 1, [], 0), (7, 1, [0.5, 0.25], 0), rows[3], (rows[3][0], 0, rows[5][2], 0)]
    random.Random(1).shuffle(rows)
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 4 == 0)
    expected = every_pair(rows, lambda i: i % 4 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(expected) > 500 and len(got) == len(expected) and set(got) == expected


def test_tables_without_anchors_or_rows(spark):
    for rows in ([], [(1, 1, [1.0], 0)], [(4, 1, [1.0], 0)]):
        assert mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0).collect() == []


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(size=(60, 37)))
    summary, scores = mining.summaries(vectors), vectors @ vectors.T
    widths = []
    for means, deviations in mining._levels():
        middle, apart = summary[:, means] @ summary[:, means].T, summary[:, deviations] @ summary[:, deviations].T
        assert (middle - apart <= scores).all() and (scores <= middle + apart).all()
        widths.append(apart.mean())
    assert widths == sorted(widths, reverse=True)
