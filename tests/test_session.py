"""Session helpers: concurrent driver-side tasks and materialized intermediates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailkit.session import materialize, run_concurrently, values_of


def test_run_concurrently_keeps_order_and_errors(spark):
    def boom():
        raise ValueError("made-up failure for the test")

    results = run_concurrently(
        lambda: spark.range(10).agg(F.sum("id")).first()[0],
        boom,
        lambda: spark.range(5).count(),
    )
    assert results[0] == (True, 45)
    assert results[1][0] is False and isinstance(results[1][1], ValueError)
    assert results[2] == (True, 5)
    with pytest.raises(ValueError):
        values_of(results)
    assert values_of(run_concurrently(lambda: 1, lambda: 2)) == [1, 2]


def test_materialize_returns_the_same_rows(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("k")).groupBy("k").count()
    out = materialize(df)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    # The session of the tests has a checkpoint folder, so the rows are read back from a table there.
    assert "Scan parquet" in out._jdf.queryExecution().executedPlan().toString()
