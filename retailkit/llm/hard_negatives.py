"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Vectors are compared by the integer inner product of their scaled components.
An anchor's positives are the best vectors of its own label; its negatives
are those of other labels whose score is close below a positive's.

The search scans columns instead of rows.  A block of vectors is held by
dimension and read in the order of the anchor's largest components.  What the
dimensions still unread can add at least and at most narrows each score to a
range; vectors whose range can no longer matter leave the candidates, and the
scores of those that stay become exact.

Anchors meet vectors block by block: chunks of anchors and blocks of vectors
have a fixed size, so a task's memory does not depend on the table.  Each
block returns its best few per anchor, which a ranking then merges.

Rows take no part if the id, label, vector or a component is null or not
finite, or a scaled component is beyond ``LARGEST``, where sums could leave 64
bits, or the vector's length is not the most common one.  An id that several
rows carry counts once, with its smallest label and vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailkit.llm.common import stored

#: Vectors in a block, anchors in a chunk, and dimensions read before candidates are narrowed again.
BLOCK, CHUNK, STEP = 5_000, 2_000, 8
LARGEST = 1 << 25


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, x`` with integer components ``floor(scale * component)``, one row per id."""
    numbers = F.transform("embedding", lambda v: v.cast("double") * scale)
    small = F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & small)
    x = F.transform(numbers, lambda v: F.floor(v).cast("int"))
    rows = rows.select(F.col("vec_id").cast("long"), F.struct("label", x.alias("x")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "scaled-vectors")
    usual = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("x") == (usual.n if usual else 0))


class Block:
    """Vectors by dimension, with each dimension's range."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.columns = np.ascontiguousarray(np.stack(rows["x"]).astype(np.int64).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, narrow: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of those of ``alive`` that ``narrow(least, most)`` never ruled out."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        rest_low, rest_high = ends.min(axis=0).sum(), ends.max(axis=0).sum()
        score = np.zeros(len(alive), np.int64)
        for begin in range(0, len(order), STEP):
            some = order[begin : begin + STEP]
            for d in some:
                score += anchor[d] * self.columns[d][alive]
            part = ends[:, begin : begin + STEP]
            rest_low, rest_high = rest_low - part.min(axis=0).sum(), rest_high - part.max(axis=0).sum()
            stay = narrow(score + rest_low, score + rest_high)
            alive, score = alive[stay], score[stay]
        return alive, score

    def best(self, alive: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
        return np.lexsort((self.ids[alive], -score))[:k]


def at_least(scores: np.ndarray, k: int, otherwise: int) -> int:
    """The ``k``-th greatest of ``scores``, or ``otherwise`` if there are fewer."""
    return np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else otherwise


def in_windows(windows: list[tuple[int, int]], k: int) -> Callable:
    """Which score ranges may still hold one of the ``k`` greatest scores inside some window."""

    def narrow(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(least), bool)
        for low, high in windows:
            bar = max(low, at_least(least[(least >= low) & (most <= high)], k, low))
            stay |= (most >= bar) & (least <= high)
        return stay

    return narrow


def window(positive: int, percent: int) -> tuple[int, int]:
    """Least and greatest integer from ``percent`` % of a positive's score to that score."""
    return -(-percent * positive // 100), positive


def meet(anchors: DataFrame, rows: DataFrame, compare: Callable, columns: str) -> DataFrame:
    """``compare(block, anchors)`` for each chunk of anchors and block of rows."""
    chunks, blocks = -(-max(anchors.count(), 1) // CHUNK), -(-max(rows.count(), 1) // BLOCK)

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        return df.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def both(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in columns.split(", ")]
        found = compare(Block(held), asked) if len(asked) and len(held) else []
        return pd.DataFrame(found, columns=names, dtype="int64")

    here = dealt(anchors, "chunk", chunks, "block", blocks).groupBy("chunk", "block")
    there = dealt(rows, "block", blocks, "chunk", chunks).groupBy("chunk", "block")
    return here.cogroup(there).applyInPandas(both, columns)


def ranked(df: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id, label, embedding`` and ``anchors`` is the
    condition on ``vec_id`` that anchors meet.  For each anchor and each of
    its ``positives`` best rows of the same label come the best ``negatives``
    rows of other labels with a score from ``percent`` % of the positive's to
    the positive's own.  Ties go to the smaller id.
    """
    rows = scaled(vectors, scale)
    chosen = stored(rows.where(anchors), "anchors")

    def same_label(block: Block, asked: pd.DataFrame) -> Iterator[tuple]:
        for anchor, label, x in zip(asked["vec_id"], asked["label"], asked["x"]):
            alive = np.flatnonzero((block.labels == label) & (block.ids != anchor))
            alive, score = block.scan(x.astype(np.int64), alive, lambda least, most: most >= at_least(least, positives, least.min(initial=0)))
            for i in block.best(alive, score, positives):
                yield anchor, block.ids[alive[i]], score[i]

    found = meet(chosen, rows, same_label, "anchor_id long, positive_id long, positive_score long")
    best = stored(ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("positive_score").alias("scores"), F.collect_list("positive_id").alias("ids"))

    def other_labels(block: Block, asked: pd.DataFrame) -> Iterator[tuple]:
        for anchor, label, x, ids, scores in zip(*(asked[c] for c in ("vec_id", "label", "x", "ids", "scores"))):
            spans = [window(int(s), percent) for s in scores]
            alive, score = block.scan(x.astype(np.int64), np.flatnonzero(block.labels != label), in_windows(spans, negatives))
            for positive, value, (low, high) in zip(ids, scores, spans):
                inside = np.flatnonzero((score >= low) & (score <= high))
                for i in inside[block.best(alive[inside], score[inside], negatives)]:
                    yield anchor, positive, value, block.ids[alive[i]], score[i]

    columns = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    near = meet(stored(chosen.join(windows, "vec_id"), "anchor-windows"), rows, other_labels, columns)
    return ranked(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
