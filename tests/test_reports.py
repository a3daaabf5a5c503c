"""Exact positions over many buckets, and the reports that jobs write beside their results."""

from __future__ import annotations

import random

from retailkit.operators import ranking


def test_ranks_over_more_buckets_than_ever_fit_an_expression(spark):
    values = [i % 7 for i in range(1_200)]
    rows = list(zip(values, random.Random(1).sample(range(1_200), 1_200)))
    df = spark.createDataFrame(rows, "v long, id long")
    ranked = ranking.global_row_number(df, ["v", "id"], "rank", rows_per_bucket=2)
    assert [(r.v, r.id) for r in sorted(ranked.collect(), key=lambda r: r["rank"])] == sorted(rows)
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 1_201))


def test_quantiles_do_not_depend_on_buckets(spark):
    rng = random.Random(2)
    df = spark.createDataFrame([(rng.randint(0, 90), rng.random()) for _ in range(500)], "a long, b double")
    one = ranking.exact_quantiles(df, ["a", "b"], [0.0, 0.2, 0.5, 1.0])
    assert ranking.exact_quantiles(df, ["a", "b"], [0.0, 0.2, 0.5, 1.0], rows_per_bucket=25) == one
