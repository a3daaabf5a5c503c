"""Where a change in revenue comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import exact_money

CUSTOMER_GROUPS = ("won", "lost", "grown", "shrunk")


def revenue_bridge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers and revenue of two periods by what became of each customer.

    ``won`` and ``lost`` have lines in one period only; ``grown`` and
    ``shrunk`` in both, the former with at least as much revenue as before.
    Revenue is exact and rounded to pence per customer, so the changes add up
    to the difference between both totals.  All four groups are returned.
    """
    side = lambda lines, b, a: lines.select("customer_id", b.alias("b"), a.alias("a"))
    money, none = exact_money("quantity", "price"), F.lit(None)
    both = side(before, money, none).unionByName(side(after, none, money))
    pence = lambda c: F.round(F.sum(c), 2).cast("decimal(38,2)").alias(c)
    customers = both.groupBy("customer_id").agg(pence("b"), pence("a"))
    group = F.when(F.col("b").isNull(), "won").when(F.col("a").isNull(), "lost").when(F.col("a") >= F.col("b"), "grown").otherwise("shrunk")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,2)"))
    sums = customers.groupBy(group.alias("customer_group")).agg(F.count("*").alias("n"), total("b").alias("b"), total("a").alias("a"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast("decimal(38,2)"))
    names = before.sparkSession.createDataFrame([(g,) for g in CUSTOMER_GROUPS], "customer_group string")
    return names.join(sums, "customer_group", "left").select(
        "customer_group",
        F.coalesce("n", F.lit(0)).cast("long").alias("customers"),
        zero("b").cast("double").alias("revenue_before"),
        zero("a").cast("double").alias("revenue_after"),
        (zero("a") - zero("b")).cast("double").alias("change"),
    )
