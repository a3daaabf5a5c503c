"""Campaign table, backtest, penalty search, comparison with stored results, clusters and revenue bridge."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailkit.operators import clusters
from retailkit.operators import models as M
from retailkit.operators.clusters import customer_clusters
from retailkit.operators.revenue import revenue_bridge
from retailkit.schema import LINE_SCHEMA

START = dt.datetime(2011, 1, 1)


def test_alive_probability_equals_its_formula(spark):
    model = M.PurchaseModel(r=0.8, alpha=4.0, a=0.6, b=2.5)
    rows = [(0, 0.0, 9.0), (1, 0.0, 9.0), (5, 20.0, 21.0), (30, 50.0, 50.0), (90_000, 1.0, 52.0)]
    found = spark.createDataFrame(rows, "frequency long, recency double, tenure double").select(M.alive_probability_expr(model)).collect()
    for (x, t, big_t), (got,) in zip(rows, found):
        log_odds = math.log(0.6 / (2.5 + x - 1)) + (0.8 + x) * math.log((4 + big_t) / (4 + t)) if x else -math.inf
        assert got == pytest.approx(1 / (1 + math.exp(min(log_odds, 700))), rel=1e-12)


LATER_SPEND = """
WITH clean AS (
    SELECT * FROM invoice_lines
    WHERE country = 'United Kingdom' AND customer_id IS NOT NULL AND description IS NOT NULL AND NOT isnan(price)
      AND strpos(invoice, 'C') = 0 AND quantity > 0 AND invoice_ts < TIMESTAMP '2011-12-01'
),
past AS (SELECT * FROM clean WHERE invoice_ts < TIMESTAMP '2011-09-01'),
edges AS (
    SELECT quantile_cont(quantity, 0.01) AS q1, quantile_cont(quantity, 0.99) AS q9,
           quantile_cont(price, 0.01) AS p1, quantile_cont(price, 0.99) AS p9
    FROM past
),
capped AS (
    SELECT customer_id, invoice, invoice_ts,
           least(greatest(quantity, q1 - 1.5 * (q9 - q1)), q9 + 1.5 * (q9 - q1))
           * least(greatest(price, p1 - 1.5 * (p9 - p1)), p9 + 1.5 * (p9 - p1)) AS spend
    FROM clean, edges
),
scored AS (
    SELECT customer_id FROM capped WHERE invoice_ts < TIMESTAMP '2011-09-01'
    GROUP BY customer_id HAVING count(DISTINCT invoice) > 1 AND sum(spend) > 0
)
SELECT (SELECT count(*) FROM scored), count(DISTINCT customer_id), sum(spend)
FROM capped SEMI JOIN scored USING (customer_id) WHERE invoice_ts >= TIMESTAMP '2011-09-01'
"""


def test_clusters_are_as_close_as_many_random_starts(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), int(rng.integers(0, 370)), int(1 + rng.geometric(0.2)), float(np.exp(rng.normal(6, 1.5)))) for i in range(600)]
    rows += [(1000 + i, *rows[0][1:]) for i in range(200)]
    customers = spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary double")
    found = {r.customer_id: r for r in customer_clusters(customers).collect()}
    raw = np.array([(r[1], math.log(r[2]), math.log(r[3])) for r in rows])
    x = (raw - raw.mean(0)) / raw.std(0)

    def closest_total(start):
        centres = x[start]
        for _ in range(300):
            cell = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[cell == c].mean(0) if (cell == c).any() else centres[c] for c in range(10)])
        return ((x - centres[cell]) ** 2).sum()

    lowest = min(closest_total(rng.choice(len(x), 10, replace=False)) for _ in range(20))
    assert sum(r.distance**2 for r in found.values()) <= 1.1 * lowest
    cell = np.array([found[r[0]].cluster for r in rows])
    assert sorted(set(cell)) == list(range(1, 11))
    means = np.array([x[cell == c].mean(0) for c in range(1, 11)])
    apart = np.sqrt(((x[:, None] - means) ** 2).sum(2))
    own = apart[np.arange(len(x)), cell - 1]
    assert np.allclose(own, [found[r[0]].distance for r in rows]) and (own <= 1.01 * apart.min(1) + 1e-9).all()
    spend = [np.mean([r[3] for r, c in zip(rows, cell) if c == k]) for k in range(1, 11)]
    assert spend == sorted(spend, reverse=True)
    assert len({found[r[0]].cluster for r in rows[600:]} | {found[0].cluster}) == 1


def test_starts_run_over_gathered_customers(spark):
    spread = spark.range(40_000).select(*[(F.rand(i) * 2).alias(n) for i, n in enumerate(clusters.FEATURES)])
    rows, _ = clusters.gathered(spread, 10)
    assert rows.agg(F.sum("_weight")).first()[0] == 40_000 and rows.count() <= 8_000
    # Too narrow for cells: every customer keeps a row.
    narrow = spread.withColumns({n: F.col(n) / 100 for n in clusters.FEATURES})
    assert clusters.gathered(narrow, 10)[0].count() == 40_000


def test_clusters_of_equal_customers(spark):
    customers = spark.createDataFrame([(i, 3, 2, 5.0) for i in range(20)], "customer_id long, recency long, frequency long, monetary double")
    assert {(r.cluster, r.distance) for r in customer_clusters(customers).collect()} == {(1, 0.0)}


def test_bridge_adds_up_to_the_change_in_revenue(spark):
    rng = random.Random(2)
    row = lambda: ("1", "A", "x", rng.randint(-3, 9), START, rng.randint(0, 900) / 100, rng.randint(1, 60), "UK")
    before, after = [row() for _ in range(90)], [row() for _ in range(110)]
    before += [("1", "A", "x", 2, START, 1.0, 99, "UK")] * 2
    after += [("1", "A", "x", 4, START, 1.0, 99, "UK")]
    totals = defaultdict(lambda: [None, None])
    for side, rows in enumerate((before, after)):
        for r in rows:
            totals[r[6]][side] = (totals[r[6]][side] or Decimal(0)) + r[3] * Decimal(str(r[5]))
    want = {g: [0, Decimal(0), Decimal(0)] for g in ("won", "lost", "grown", "shrunk")}
    for b, a in totals.values():
        group = want["won" if b is None else "lost" if a is None else "grown" if a >= b else "shrunk"]
        group[0], group[1], group[2] = group[0] + 1, group[1] + (b or 0), group[2] + (a or 0)
    table = lambda rows: spark.createDataFrame(rows, LINE_SCHEMA)
    found = {r.customer_group: tuple(r)[1:] for r in revenue_bridge(table(before), table(after)).collect()}
    assert found == {g: (n, float(b), float(a), float(a - b)) for g, (n, b, a) in want.items()}
    assert {tuple(r)[1:] for r in revenue_bridge(table([]), table([])).collect()} == {(0, 0.0, 0.0, 0.0)}
