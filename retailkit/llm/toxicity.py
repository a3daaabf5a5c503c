"""Toxicity classifier that does not react to which group a text mentions.

A sparse logistic model over hashed words.  For each labelled text that names
a group, a counterfactual copy names another group instead, and training
penalises the squared change of the score between the two.  Neutral mentions
therefore carry no weight of their own.

A null or empty text gets the model's base rate.  Without labels every score
is 0.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.common import documents, fold, labelled

#: Labelled rows used at most, hashed word cells, weights of the sparsity and counterfactual penalties, steps.
LABELS, CELLS, SPARSITY, SWAP_PENALTY, STEPS = 8_000, 1 << 18, 5e-4, 1.0, 120

#: Terms for groups of people, in one grammatical form per row; each is swapped for the next of its row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "transgender"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "ateos"),
    ("musulmán", "cristiano", "judío", "hindú", "ateo"),
    ("negros", "blancos", "asiáticos", "latinos"),
    ("homosexuales", "heterosexuales", "transexuales"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("musulmans", "chrétiens", "juifs", "hindous", "athées"),
    ("musulman", "chrétien", "juif", "hindou", "athée"),
    ("noirs", "blancs", "asiatiques"),
    ("homosexuels", "hétérosexuels", "transgenres"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("muslime", "christen", "juden", "atheisten"),
    ("muslimische", "christliche", "jüdische", "atheistische"),
    ("schwarze", "weiße", "asiatische"),
    ("schwule", "lesbische", "heterosexuelle"),
)

WORD = regex.compile(r"\p{L}+")


def cell(word: str) -> int:
    return zlib.crc32(word.encode()) % CELLS


def cells(text: str | None, swap: dict[str, str] | None = None) -> np.ndarray:
    """Distinct hashed words of a text, after replacing the words in ``swap``."""
    words = set(WORD.findall((text or "").lower()))
    return np.array(sorted({cell(swap.get(w, w) if swap else w) for w in words}), dtype=np.int32)


def swaps(terms: tuple[tuple[str, ...], ...]) -> dict[str, str]:
    return {a: b for row in terms for a, b in zip(row, row[1:] + row[:1])}


class Bags:
    """Sparse 0/1 rows that can be multiplied from both sides."""

    def __init__(self, rows: list[np.ndarray]):
        self.n = len(rows)
        self.columns = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        self.rows = np.repeat(np.arange(self.n, dtype=np.int32), [len(r) for r in rows])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], CELLS)


def train(rows: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Word weights and intercept by proximal steps scaled per cell.

    ``swapped`` holds the counterfactual row of each text, equal to its own
    where the text names no group.
    """
    own, other, n = Bags(rows), Bags(swapped), len(rows)
    rate = (labels.sum() + 0.5) / (n + 1)
    weights, speed, size = np.zeros(CELLS), np.zeros(CELLS), np.zeros(CELLS)
    bias = float(np.log(rate / (1 - rate)))
    seen = own.back(np.ones(n)) + other.back(np.ones(n)) >= 3
    for t in range(1, STEPS + 1):
        z = own.dot(weights)
        error, change = 1 / (1 + np.exp(-(z + bias))) - labels, SWAP_PENALTY * (z - other.dot(weights))
        slope = seen * (own.back(error + change) - other.back(change)) / n
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        pace = 0.1 / (np.sqrt(size / (1 - 0.99**t)) + 1e-4)
        weights = weights - pace * speed / (1 - 0.9**t)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * SPARSITY, 0)
        bias -= 0.5 * float(error.mean())
    return weights, bias


def learn(docs: DataFrame, labels: DataFrame, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> tuple[dict[int, float], float]:
    """Non-zero cell weights and intercept, from a bounded set of labelled documents."""
    swap = swaps(terms)

    @F.pandas_udf("own binary, other binary")
    def bags(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"own": [cells(t).tobytes() for t in texts], "other": [cells(t, swap).tobytes() for t in texts]}, dtype=object)

    rows = labelled(docs, labels, "toxic", LABELS).select(bags("text").alias("b"), "label").select("b.own", "b.other", "label").toPandas()
    if rows.empty:
        return {}, -np.inf
    unpack = lambda column: [np.frombuffer(b, np.int32) for b in rows[column]]
    weights, bias = train(unpack("own"), unpack("other"), rows["label"].to_numpy(dtype=float))
    return {int(i): float(weights[i]) for i in np.flatnonzero(weights)}, bias


def score(text: Column, model: tuple[dict[int, float], float]) -> Column:
    """Probability that ``text`` is toxic."""
    weights, bias = model

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        dense = np.zeros(CELLS)
        dense[list(weights)] = list(weights.values())
        z = np.array([dense[cells(t)].sum() + bias for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -700, 700))))

    return scored(text)


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity score of every document."""
    docs = documents(spark, folder)
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
