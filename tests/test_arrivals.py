"""Deliveries: merge, upsert, reports; order, grouping, repeats and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from retailkit.operators import incremental as I
from retailkit.sources import tables as S


def _batches(arriving):
    return sorted(r["batch_id"] for r in arriving.select("batch_id").distinct().collect())


def test_customer_of_a_replaced_delivery_disappears(spark, small_dir, scratch):
    lines = S.lines(spark, small_dir)
    row = S.arriving(spark, small_dir).where("customer_id is not null and description is not null and invoice not like '%C%'").limit(1)
    hour = F.expr("INTERVAL 1 HOUR")
    later = row.withColumns({"customer_id": F.lit(-5).cast("long"), "arrived_at": F.col("arrived_at") + hour})
    earlier = row.withColumn("customer_id", F.lit(-6).cast("long"))
    table = I.CustomerTable(spark, f"{scratch}/customers")
    table.load_base(lines)
    table.apply(later)
    assert table.read().where("customer_id = -5").count() == 1
    table.apply(earlier)
    assert [r.customer_id for r in table.read().where("customer_id < 0").collect()] == [-6]
