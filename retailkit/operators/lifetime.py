"""Per-customer inputs of the lifetime-value models.

From capped lines: the purchase span and age in whole elapsed days, the
number of distinct invoices and the capped spend; then the model inputs in
weeks with spend per invoice.  As in the original analysis, ``frequency`` is
the full invoice count, not repeat purchases, and one-time buyers are
dropped before fitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import elapsed_days, timestamp_literal

DEFAULT_AS_OF = dt.datetime(2011, 12, 11)
DAYS_PER_WEEK = 7.0
# Fixed-point type for summing capped line revenue in an order-independent way.
CAPPED_MONEY_TYPE = "decimal(30,8)"


def capped_spend_sum(quantity: str = "quantity", price: str = "price"):
    """Exact sum of the capped line revenues, returned as a double."""
    line = (F.col(quantity).cast("double") * F.col(price).cast("double")).cast(CAPPED_MONEY_TYPE)
    return F.sum(line).cast("double")


def lifetime_metrics(capped_lines: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """``customer_id, recency_days, tenure_days, frequency, monetary`` per customer.

    ``recency_days`` runs from the first to the last purchase, ``tenure_days``
    from the first purchase to ``as_of``; both are whole 24-hour periods.
    ``monetary`` is the total capped spend.  No customer is dropped.
    """
    return capped_lines.groupBy("customer_id").agg(
        elapsed_days(F.min("invoice_ts"), F.max("invoice_ts")).alias("recency_days"),
        elapsed_days(F.min("invoice_ts"), timestamp_literal(as_of)).alias("tenure_days"),
        F.count_distinct("invoice").alias("frequency"),
        capped_spend_sum().alias("monetary"),
    )


def average_order_value(customers: DataFrame) -> DataFrame:
    """Replace total spend by spend per invoice."""
    return customers.withColumn("monetary", F.try_divide(F.col("monetary"), F.col("frequency").cast("double")))


def days_to_weeks(customers: DataFrame) -> DataFrame:
    """``recency`` and ``tenure`` in weeks, unrounded, from the whole-day columns."""
    return customers.withColumns(
        {
            "recency": F.col("recency_days") / DAYS_PER_WEEK,
            "tenure": F.col("tenure_days") / DAYS_PER_WEEK,
        }
    )


def filter_repeat_customers(customers: DataFrame) -> DataFrame:
    """Keep customers with more than one invoice."""
    return customers.filter(F.col("frequency") > 1)


def model_inputs(lifetime: DataFrame) -> DataFrame:
    """``customer_id, recency, tenure, frequency, monetary`` as the models take them.

    Keeps customers with positive spend per invoice and more than one invoice.
    """
    return (
        lifetime.transform(average_order_value)
        .filter(F.col("monetary") > 0)
        .transform(days_to_weeks)
        .transform(filter_repeat_customers)
        .select("customer_id", "recency", "tenure", "frequency", "monetary")
    )
