"""Text quality classifier on document statistics.

Statistics of a text (length, repetition, symbols, letter case, line shape)
pass through random Fourier features, which approximate a Gaussian kernel.
Ridge regression is fitted from normal equations that each partition sums for
itself, and isotonic regression turns its output into a probability.

A null or empty text has all-zero statistics and is scored like any other.
Without labels every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.common import documents, fold, labelled, stored

#: Labelled rows used at most, Fourier features, ridge penalty, kernel width, calibration bins.
LABELS, FEATURES, RIDGE, WIDTH, BINS = 100_000, 192, 1.0, 4.0, 200


def statistics(text: str | None) -> list[float]:
    """Numbers that describe the shape of a text, not its language or subject."""
    words = (text or "").split()
    if not words:
        return [0.0] * 14
    n, chars, lines = len(words), len(text), [x for x in text.split("\n") if x.strip()]
    counts = Counter(words)
    letters, digits = sum(map(str.isalpha, words)), sum(text.count(d) for d in "0123456789")
    symbols = [sum(map(text.count, group)) / n for group in ("#$%&*@^~", "|<>{}[]\\/=_+", ".,;:", "!?")]
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log1p(n), (chars - n) / n, len(counts) / n, counts.most_common(1)[0][1] / n, repeats / n, letters / n,
        digits / chars, *np.sqrt(symbols), sum(w[0].isupper() for w in words) / n, len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
    ]


def document_statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(statistics(t), dtype=float) for t in texts], dtype=object)

    return measured(text)


class Kernel:
    """Standardised statistics through fixed random cosines."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int = FEATURES):
        rng = np.random.default_rng(7)
        self.mean, self.spread = mean, spread
        self.directions = rng.normal(size=(len(mean), features)) / WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, features)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        waves = np.cos(z @ self.directions + self.phases)
        return np.hstack([np.ones((len(x), 1)), z, waves])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Nearest non-decreasing sequence by pooling adjacent violators."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools[-1]
            pools[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.concatenate([np.full(n, v) for v, _, n in pools])


def fit(rows: DataFrame):
    """Scoring function ``statistics array -> probabilities`` from ``rows(text, label)``."""
    rows = stored(rows.select(document_statistics(F.col("text")).alias("x"), F.col("label").cast("double").alias("y")), "quality-rows")
    width = len(statistics(None))
    moments = rows.agg(F.count("*"), *[f(F.get("x", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    if not moments[0]:
        return lambda x: np.full(len(x), 0.5)
    kernel = Kernel(np.array(moments[1 : 1 + width]), np.maximum(np.array(moments[1 + width :]), 1e-6))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                phi = kernel(np.stack(batch["x"]))
                total = total + phi.T @ np.column_stack([phi, batch["y"]])
        if not np.isscalar(total):
            yield pd.DataFrame({"i": range(len(total)), "row": list(total)})

    # The label limit bounds the number of partitions, hence of the rows added up here.
    system = np.zeros((1 + width + FEATURES, 2 + width + FEATURES))
    for part in rows.mapInPandas(sums, "i int, row array<double>").toLocalIterator():
        system[part.i] += part.row
    left = system[:, :-1] + RIDGE * np.eye(len(system))
    weights = np.linalg.solve(left, system[:, -1])

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(kernel(np.stack(x)) @ weights if len(x) else [], dtype=float)

    level = F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), raw("x"))) * BINS).alias("level")
    bins = rows.select(level, "y").groupBy("level").agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("level").toPandas()
    centres = (bins["level"].to_numpy(dtype=float) + 0.5) / BINS
    heights = isotonic(bins["y"].to_numpy(dtype=float), bins["n"].to_numpy(dtype=float))
    return lambda x: np.interp(kernel(x) @ weights, centres, heights)


def score(text: Column, model) -> Column:
    """Probability that ``text`` is of good quality."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t) for t in texts], dtype=float)
        return pd.Series(model(x) if len(x) else [], dtype=float)

    return scored(text)


def learn(docs: DataFrame, labels: DataFrame):
    """Model of ``labels.quality`` from the documents outside the held-out fold."""
    return fit(labelled(docs, labels, "quality", LABELS))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document."""
    docs = documents(spark, folder)
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
