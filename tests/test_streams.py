"""Deliveries as a stream: repeated deliveries, late rows, restarts, day closing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from retailkit.plans import sql as Q
from retailkit.plans import streams as P

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["customer_activity_stream", "daily_revenue_stream"])
def test_stream_queries_match_sql(spark, mid_dir, name):
    got = getattr(P, name)(spark, mid_dir)
    want = duck(mid_dir).execute(Q.load(name)).fetchall()
    assert_same_rows(got, want)


def _write_deliveries(arriving, folder, keep):
    """One Parquet file per delivery, in arrival order, for the deliveries ``keep`` accepts."""
    rows = arriving.select("batch_id", "arrived_at").distinct().orderBy("arrived_at").collect()
    for i, r in enumerate(rows):
        if keep(i):
            part = arriving.where((F.col("batch_id") == r["batch_id"]) & (F.col("arrived_at") == r["arrived_at"]))
            part.coalesce(1).write.parquet(os.path.join(folder, f"delivery-{i:04d}"))
    return len(rows)


def test_streams_read_a_table_of_one_file_or_many(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/arriving_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/arriving_lines.parquet")
    for job in (P.customer_activity_stream, P.daily_revenue_stream):
        one, many = job(spark, small_dir), job(spark, scratch)
        assert one.count() > 0
        assert_same_rows(many, [tuple(r) for r in one.collect()])
