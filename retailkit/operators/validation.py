"""Checks of raw invoice lines against what the jobs assume, before any job runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import contains_marker, timestamp_literal

DEFAULT_AS_OF = dt.datetime(2011, 12, 11)


def _untrimmed(c: str) -> Column:
    return F.col(c) != F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def line_rules(as_of: dt.datetime | str = DEFAULT_AS_OF) -> dict[str, Column]:
    """Each rule's name and the condition a violating line meets."""
    return {
        "null_customer": F.col("customer_id").isNull(),
        "null_description": F.col("description").isNull(),
        "cancellation": contains_marker("invoice", "C"),
        "adjustment": F.col("invoice").startswith("A"),
        "non_positive_quantity": F.col("quantity") <= 0,
        "zero_price": F.col("price") == 0,
        "negative_price": F.col("price") < 0,
        "after_as_of": F.col("invoice_ts") > timestamp_literal(as_of),
        "untrimmed_text": _untrimmed("invoice") | _untrimmed("description") | _untrimmed("country"),
    }


def validate_lines(lines: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """``rule, violations``: one row per rule, zero counts included, from one aggregate."""
    rules = line_rules(as_of)
    counts = lines.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations")
