"""Customers grouped by k-means, without hand-made rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cached, materialize, run_concurrently, values_of

FEATURES = ("_recency", "_frequency", "_monetary")
#: Width of the cells that customers are gathered in, in deviations, and the least number of cells for each cluster.
WIDTH, CELLS = 0.1, 100
#: Deviations below which a centre's step counts as rest.
REST = 1e-4


def standard_features(customers: DataFrame) -> DataFrame:
    """Add recency, log frequency and log spend, each less its mean and over its population deviation.

    A feature that is the same for all customers becomes 0.
    """
    raw = dict(zip(FEATURES, (F.col("recency").cast("double"), F.log("frequency"), F.log("monetary"))))
    stats = customers.agg(
        *[F.avg(v).alias(f"{n}_mean") for n, v in raw.items()], *[F.stddev_pop(v).alias(f"{n}_dev") for n, v in raw.items()]
    ).first()
    return customers.withColumns(
        {n: (v - stats[f"{n}_mean"]) / stats[f"{n}_dev"] if stats[f"{n}_dev"] else F.lit(0.0) for n, v in raw.items()}
    )


def gathered(rows: DataFrame, k: int) -> tuple[DataFrame, float]:
    """Customers with nearly the same features as one row, and how exactly centres need to rest over such rows.

    A row has the mean features and the ``_weight``, the number of its customers.

    Where that leaves too few rows to tell ``k`` clusters apart, every customer
    keeps their own.
    """
    weight = F.count("*").cast("double").alias("_weight")
    cell = [F.floor(F.col(n) / WIDTH).alias(f"{n}_cell") for n in FEATURES]
    cells = materialize(rows.groupBy(*cell).agg(*[F.avg(n).alias(n) for n in FEATURES], weight).select(*FEATURES, "_weight"))
    if cells.count() >= CELLS * k:
        return cells, WIDTH / 100
    return rows.select(*FEATURES, F.lit(1.0).alias("_weight")), 1e-7


def nearest(centres: dict[int, Sequence[float]]) -> Column:
    """Key of the centre nearest to a customer."""
    far = lambda centre: reduce(lambda a, b: a + b, [(F.col(n) - float(v)) * (F.col(n) - float(v)) for n, v in zip(FEATURES, centre)])
    return F.array_min(F.array(*[F.struct(far(centre).alias("far"), F.lit(k).alias("k")) for k, centre in centres.items()]))["k"]


def at_rest(rows: DataFrame, centres: dict[int, Sequence[float]], most: int = 500) -> dict[int, Sequence[float]]:
    """``centres`` moved to the means of their customers until they rest."""
    for _ in range(most):
        means = rows.groupBy(nearest(centres).alias("k")).agg(*[F.avg(n).alias(n) for n in FEATURES]).collect()
        moved = {r.k: [r[n] for n in FEATURES] for r in means}
        step = max((abs(a - b) for k, mean in moved.items() for a, b in zip(mean, centres[k])), default=0.0)
        centres = centres | moved
        if step <= REST:
            break
    return centres


def customer_clusters(customers: DataFrame, k: int = 10, starts: int = 10) -> DataFrame:
    """Add ``cluster``, 1 to ``k`` by falling mean spend, and the ``distance`` to the cluster's mean.

    K-means runs from several starts over customers gathered in small cells,
    whose number hardly grows with that of the customers.  The closest result
    counts, and its centres then move over all customers until they rest.  With
    fewer than ``k`` different customers there are fewer clusters.
    """
    rows = materialize(standard_features(customers))
    coarse, tol = gathered(rows, k)
    points = VectorAssembler(inputCols=list(FEATURES), outputCol="_point").transform(coarse)
    with cached(points) as held:
        means = KMeans(k=k, featuresCol="_point", predictionCol="_cell", weightCol="_weight", maxIter=500, tol=tol, solver="row")
        run = lambda seed: means.copy({means.seed: seed}).fit(held)
        fits = values_of(run_concurrently(*[lambda seed=seed: run(seed) for seed in range(1, starts + 1)]))
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    with cached(rows.select(*FEATURES)) as held:
        centres = at_rest(held, dict(enumerate(best.clusterCenters())))
    placed = materialize(rows.withColumn("_cell", nearest(centres)))
    # One row per cluster, so one window task and a broadcast are enough.
    means = placed.groupBy("_cell").agg(F.avg("monetary").alias("_spend"), *[F.avg(n).alias(f"{n}_mean") for n in FEATURES])
    means = means.withColumn("cluster", F.row_number().over(Window.orderBy(F.desc("_spend"), "_cell")).cast("int"))
    squares = [(F.col(n) - F.col(f"{n}_mean")) * (F.col(n) - F.col(f"{n}_mean")) for n in FEATURES]
    return placed.join(F.broadcast(means), "_cell").select(
        *customers.columns, "cluster", F.sqrt(reduce(lambda a, b: a + b, squares)).alias("distance")
    )
