"""Hard negatives against exact scores of all pairs, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailkit.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def all_pairs(ids, labels, points, step: int) -> set[tuple]:
    x = np.floor(256 * points.astype(np.float32).astype(np.float64)).astype(np.int64)
    scores, out = x @ x.T, set()
    for a in np.flatnonzero(ids % step == 0):
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[a, i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            s = int(scores[a, p])
            near = [i for i in order if labels[i] != labels[a] and 80 * s <= 100 * int(scores[a, i]) <= 100 * s][:5]
            out |= {(int(ids[a]), int(ids[p]), r, int(ids[i]), s, int(scores[a, i])) for r, i in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block", [5_000, 70])
def test_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "CHUNK", 9)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 20))
    labels = rng.integers(0, 5, 400)
    points = (centres[(labels + (rng.random(400) < 0.2)) % 5] + 0.5 * rng.normal(size=(400, 20))).round(2)
    points[30:60] = points[20]  # ties
    points[300:310] *= -1
    rows = [(i, int(k), p.tolist(), "") for i, (k, p) in enumerate(zip(labels, points))]
    nan, inf = float("nan"), float("inf")
    odd = [(None, 1, [1.0] * 20, ""), (1000, None, [1.0] * 20, ""), (1010, 1, None, ""), (1020, 1, [nan] + [1.0] * 19, ""), (1030, 1, [inf] * 20, "")]
    odd += [(1040, 1, [None] * 20, ""), (1050, 1, [1.0], ""), (1060, 1, [], ""), (1070, 1, [1e30] * 20, ""), rows[10], rows[10], rows[11]]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    want = all_pairs(np.arange(400), labels, points, 10)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 300


def test_small_tables(spark):
    def negatives(rows):
        return hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()

    assert negatives([]) == []
    assert negatives([(0, 1, [1.0], "")]) == []
    pair = [(0, 1, [1.0, 0.0], ""), (1, 1, [1.0, 0.0], ""), (2, 2, [0.9, 0.5], ""), (3, 2, [0.5, 0.9], "")]
    assert [tuple(r) for r in negatives(pair)] == [(0, 1, 1, 2, 65536, 58880)]
