"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample and every vector is filed under one
leaf of each tree.  A query walks all trees through one priority queue,
nearest split first, and its distances to all vectors of the leaves it
reaches are computed exactly.

How many leaves a query must reach depends on the vectors: a few where they
form tight groups, most of them where they lie evenly in many dimensions.  So
the exact neighbours of some queries are found first, and the visits are the
fewest that reach the wanted share of them.

Neighbouring leaves are searched together, one bin of them per task.  A leaf
with too many vectors, such as copies of one vector, is dealt to several bins.

Vectors that are null, zero, of another length than most, or hold a null or
non-finite number take no part, nor do null ids.  Repeated rows count once.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailkit.llm.common import stored

#: Vectors the trees are fitted on at most, trees, vectors per leaf, vectors per bin.
SAMPLE, TREES, LEAF, SHARE = 20_000, 2, 200, 8_000
#: Queries answered exactly to set the visits, and the share of their neighbours to reach.
TRIALS, REACHED = 200, 0.95


class Tree:
    """Random directions split at the median; a child is a node, or a leaf as ``-1 - leaf``."""

    def __init__(self, sample: np.ndarray, leaf: int, seed: int):
        self.rng, self.leaf, self.leaves = np.random.default_rng(seed), leaf, 0
        self.directions, self.splits, self.children = [], [], []
        self.root = self.grow(sample)
        self.directions = np.array(self.directions).reshape(len(self.splits), sample.shape[1])

    def grow(self, rows: np.ndarray) -> int:
        if len(rows) > self.leaf:
            a, b = rows[self.rng.choice(len(rows), 2, replace=False)]
            direction = a - b if (a != b).any() else self.rng.normal(size=rows.shape[1])
            direction = direction / np.linalg.norm(direction)
            side = rows @ direction
            split = float(np.median(side))
            if (side < split).any():
                node = len(self.splits)
                self.directions.append(direction)
                self.splits.append(split)
                self.children.append(None)
                self.children[node] = (self.grow(rows[side < split]), self.grow(rows[side >= split]))
                return node
        self.leaves += 1
        return -self.leaves

    def file(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each of ``rows``."""
        leaves, todo = np.zeros(len(rows), np.int64), [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                leaves[at] = -1 - node
            elif len(at):
                high = rows[at] @ self.directions[node] >= self.splits[node]
                todo += [(self.children[node][0], at[~high]), (self.children[node][1], at[high])]
        return leaves


def search(
    trees: list[Tree], vector: np.ndarray, visits: int, sizes: dict[tuple[int, int], int] | None = None, least: int = 0
) -> list[tuple[int, int]]:
    """``(tree, leaf)`` of the ``visits`` leaves nearest to ``vector`` over all trees.

    More leaves follow until those of one tree hold at least ``least`` vectors, given their ``sizes``.
    """
    sides = [t.directions @ vector - t.splits if t.splits else None for t in trees]
    heap, found, held = [(0.0, k, t.root) for k, t in enumerate(trees)], [], [0] * len(trees)
    while heap and (len(found) < visits or max(held) < least):
        far, k, node = heapq.heappop(heap)
        while node >= 0:
            side = sides[k][node]
            low, high = trees[k].children[node]
            heapq.heappush(heap, (max(far, abs(side)), k, low if side >= 0 else high))
            node = high if side >= 0 else low
        found.append((k, -1 - node))
        held[k] += (sizes or {}).get(found[-1], 0)
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct ``vec_id, embedding`` rows that can be compared."""
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct()
    rows = stored(rows, "vectors")
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0))


def matrix(embeddings: pd.Series) -> np.ndarray:
    return np.stack(embeddings).astype(np.float64)


def closest(ids: np.ndarray, points: np.ndarray, query: int, vector: np.ndarray, rough: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """``(position, id, distance)`` of the ``k`` points nearest to ``vector``, without the query itself.

    ``rough`` holds squared distances up to rounding; those near the limit are computed again.
    """
    at = np.arange(len(ids))
    if len(ids) > k + 1:
        at = np.flatnonzero(rough <= np.partition(rough, k)[k] + 1e-9 * (1 + vector @ vector + np.abs(rough).max()))
    far = np.sqrt(((points[at] - vector) ** 2).sum(axis=1))
    best = np.lexsort((ids[at], far))[: k + 1]
    return [(at[i], ids[at[i]], far[i]) for i in best if ids[at[i]] != query][:k]


def visits_needed(trees: list[Tree], vectors: DataFrame, queries: DataFrame, k: int) -> int:
    """Fewest leaves to visit that reach the wanted share of the exact neighbours of some queries."""
    trials = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).toPandas()
    if not len(trials):
        return 1
    asked, wanted = trials["vec_id"].to_numpy(), matrix(trials["embedding"])

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ids, points, out = batch["vec_id"].to_numpy(), matrix(batch["embedding"]), []
                rough = (points**2).sum(axis=1) - 2 * wanted @ points.T + (wanted**2).sum(axis=1)[:, None]
                leaves = np.stack([tree.file(points) for tree in trees], axis=1)
                for n, (q, v) in enumerate(zip(asked, wanted)):
                    out += [(n, i, far, leaves[at]) for at, i, far in closest(ids, points, q, v, rough[n], k)]
                yield pd.DataFrame(out, columns=["trial", "vec_id", "score", "leaves"])

    order = Window.partitionBy("trial").orderBy("score", "vec_id")
    near = vectors.mapInPandas(exact, "trial int, vec_id long, score double, leaves array<long>")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("trial", "leaves").collect()
    places: dict[int, list] = {}
    for row in near:
        places.setdefault(row.trial, []).append(row.leaves)
    needed = []
    for trial, found in places.items():
        turn = {place: n for n, place in enumerate(search(trees, wanted[trial], sum(t.leaves for t in trees)), 1)}
        needed += [min(turn[place] for place in enumerate(leaves)) for leaves in found]
    return sorted(needed)[math.ceil(REACHED * len(needed)) - 1] if needed else 1


def bins(counts: dict[tuple[int, int], int]) -> dict[tuple[int, int], tuple[int, int]]:
    """First bin and number of bins of every ``(tree, leaf)``, given its vectors; a bin holds a vector once, so one tree."""
    out, last, held, tree = {}, 0, 0, 0
    for place, n in sorted(counts.items()):
        if held and (held + n > SHARE or place[0] != tree):
            last, held = last + 1, 0
        tree = place[0]
        parts = -(-n // SHARE)
        out[place] = (last, parts)
        last, held = (last + parts, 0) if parts > 1 else (last, held + n)
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of :func:`usable` ``vectors`` to each of ``queries``: ``query_id, rank, vec_id, score``."""
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    points = matrix(sample["embedding"]) if len(sample) else np.zeros((0, 1))
    leaf = max(4, LEAF * len(points) // max(total, 1))
    trees = [Tree(points, leaf, seed) for seed in range(TREES)]
    visits = visits_needed(trees, vectors, queries, k)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t, tree in enumerate(trees if len(batch) else []):
                leaves, counts = np.unique(tree.file(matrix(batch["embedding"])), return_counts=True)
                yield pd.DataFrame({"tree": t, "leaf": leaves, "n": counts})

    # At most one row per leaf of the fitted trees.
    counts = vectors.mapInPandas(places, "tree int, leaf long, n long").groupBy("tree", "leaf").agg(F.sum("n").alias("n")).collect()
    sizes = {(r.tree, r.leaf): r.n for r in counts}
    dealt = bins(sizes)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t, tree in enumerate(trees if len(batch) else []):
                leaves = tree.file(matrix(batch["embedding"]))
                spread = [dealt[t, n] for n in leaves.tolist()]
                at = [first + zlib.crc32(str(i).encode()) % parts for (first, parts), i in zip(spread, batch["vec_id"])]
                places = [[p] for p in (leaves * TREES + t).tolist()]
                yield pd.DataFrame({"bin": at, "asks": False, "places": places, "vec_id": batch["vec_id"], "embedding": batch["embedding"]})

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, v in zip(batch["vec_id"], batch["embedding"]):
                reached: dict[int, list[int]] = {}
                for t, n in search(trees, np.asarray(v, np.float64), visits, sizes, k + 1):
                    first, parts = dealt.get((t, n), (0, 0))
                    for b in range(first, first + parts):
                        reached.setdefault(b, []).append(n * TREES + t)
                yield pd.DataFrame({"bin": list(reached), "asks": True, "places": list(reached.values()), "vec_id": i, "embedding": [v] * len(reached)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A bin's vectors come before the queries, which pass through in batches.
        current, parts, held = None, [], None
        for batch in batches:
            out = []
            for key, rows in batch.groupby("bin", sort=False):
                if key != current:
                    current, parts, held = key, [], None
                parts.append(rows[~rows["asks"]])
                here = rows[rows["asks"]]
                if held is None and len(here):
                    there, parts = pd.concat(parts), []
                    held = there["vec_id"].to_numpy(), matrix(there["embedding"]) if len(there) else None, there["places"].str[0].to_numpy()
                    norms = (held[1] ** 2).sum(axis=1) if len(there) else None
                if len(here) and len(held[0]):
                    ids, points, place = held
                    for q, v, reached in zip(here["vec_id"], matrix(here["embedding"]), here["places"]):
                        at = np.flatnonzero(np.isin(place, reached))
                        rough = (norms - 2 * (points @ v) + v @ v)[at]
                        out += [(q, i, far) for _, i, far in closest(ids[at], points[at], q, v, rough, k)]
            yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    kind = dict(vectors.dtypes)["embedding"]
    schema = f"bin long, asks boolean, places array<long>, vec_id long, embedding {kind}"
    dealt_rows = vectors.mapInPandas(file, schema).union(queries.mapInPandas(ask, schema))
    dealt_rows = dealt_rows.repartition("bin").sortWithinPartitions("bin", "asks")
    found = dealt_rows.mapInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = usable(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
