"""The language model against counts taken by a loop, and on texts whose next word is predictable; all texts are made up."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from retailkit.llm import language_model

SCHEMA = "doc_id long, text string, held_out boolean, n_tokens string"


def check_counts(rows: list[tuple], scores: list) -> None:
    """``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` equal those of a plain loop."""
    cut = lambda text: [*(text or "").encode().lower().split(), b"\n"]
    counts = Counter(w for _, text, held, _ in rows if not held for w in cut(text))
    total = sum(counts.values())
    below = math.log10(total + 0.5 * (len(counts) + 1))
    want = sorted(
        (len(cut(t)), sum(counts[w] > 0 for w in cut(t)), total, round(sum(math.log10(counts[w] + 0.5) - below for w in cut(t)), 6))
        for _, t, _, _ in rows
    )
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scores) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in scores)


@pytest.mark.parametrize("shard, crowded", [(1 << 21, 8192), (2000, 2)])
def test_model_counts_every_text_and_learns_contexts(spark, monkeypatch, shard, crowded):
    monkeypatch.setattr(language_model, "SHARD", shard)
    monkeypatch.setattr(language_model, "CROWDED", crowded)
    cycle = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join((cycle * 3)[i % 40 : i % 40 + 60]), i % 5 == 1, "clash") for i in range(400)]
    rows += [(None, None, False, None), (None, "", True, None), (7, "É x \x1c A\tNEW\nW1", True, None), (7, "hot " * 5000, False, None), (7, "hot " * 5000, False, None)]
    scores = language_model.text_scores(spark.createDataFrame(rows, SCHEMA)).collect()
    check_counts(rows, scores)
    held = [r for r in scores if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_model_without_training_texts(spark):
    rows = [(1, "only held out", True, None)]
    check_counts(rows, language_model.text_scores(spark.createDataFrame(rows, SCHEMA)).collect())
    assert language_model.text_scores(spark.createDataFrame([], SCHEMA)).count() == 0


def test_context_tells_words_of_one_class_apart(spark):
    cycle = [w for w in (f"w{i}" for i in range(1000)) if zlib.crc32(w.encode()) % language_model.DIGIT == 3][:40]
    rows = [(i, " ".join((cycle * 3)[i % 40 : i % 40 + 60]), i % 5 == 1, None) for i in range(400)]
    rows.append((400, " ".join(f"other{i}" for i in range(4000)), False, None))
    scores = language_model.text_scores(spark.createDataFrame(rows, SCHEMA)).collect()
    check_counts(rows, scores)
    held = [r for r in scores if r.held_out]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)


def test_words_of_a_class_share_its_probability(spark):
    counts = spark.createDataFrame([(f"w{i}", 1 + 5000 // (i + 1)) for i in range(3000)], "word string, c long")
    words = language_model.vocabulary(counts, 3000)
    classes = language_model.DIGIT**words.levels
    model = language_model.WordSoftmax(words)
    some = np.zeros(len(words.mass) // classes, language_model.TOKEN)
    some["word"] = np.arange(len(some)) * classes + 5
    assert np.allclose(np.exp(model.logs(some)), words.mass[some["word"]] / words.mass[some["word"]].sum(), rtol=1e-4)
    for _ in range(20):
        model.step(some[7:9])
    shares = np.exp(model.logs(some))
    assert shares[7:9].sum() > 0.5 and abs(shares.sum() - 1) < 1e-4
