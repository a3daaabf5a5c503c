"""What customers keep, buy together and do over time, from the tables of one folder.

Jobs that write take ``out_dir``; without it they use a new folder under the
session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import history, products
from ..operators.deliveries import merge_lines
from ..operators.netting import net_purchases
from ..sources import sinks
from ..sources import tables as S
from .grouped import rfm_lines

#: First of each month, for the segment history.
MONTHS = tuple(dt.datetime(2011 + m // 12, m % 12 + 1, 1) for m in range(5, 15))


def net_purchase_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Purchase lines with their cancelled and remaining units.

    Cancelled units that found no purchase go to ``<out_dir>/unmatched_cancellations``.
    """
    out = sinks.output_folder(spark, "net-purchases", out_dir)
    purchases, unmatched = net_purchases(S.lines(spark, folder))
    sinks.write_parquet(unmatched, f"{out}/unmatched_cancellations")
    return purchases


def product_affinity(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Pairs of products that are bought together more often than by chance."""
    return products.product_affinity(S.lines(spark, folder), min_support)


def product_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One clean description, and the sales, of each stock code."""
    return products.product_catalogue(S.lines(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue of each first-purchase month in every later month."""
    return history.cohort_retention(rfm_lines(S.lines(spark, folder)))


def customer_segment_history(
    spark: SparkSession, folder: str, out_dir: str | None = None, times: Sequence[dt.datetime] = MONTHS
) -> DataFrame:
    """Dated periods of every customer in one RFM segment, from lines and first deliveries.

    Writes ``<out_dir>/segment_history`` and ``<out_dir>/times_left_out``, and
    returns the history read back.
    """
    out = sinks.output_folder(spark, "segment-history", out_dir)
    lines = rfm_lines(merge_lines(S.lines(spark, folder), S.arriving(spark, folder)))
    periods, left_out = history.segment_history(lines, S.rules(spark, folder), times)
    periods = periods.select("customer_id", "segment", "valid_from", "valid_to", "analysis_times")
    sinks.write_parquet(periods, f"{out}/segment_history")
    sinks.write_parquet(left_out, f"{out}/times_left_out")
    return spark.read.schema(periods.schema).parquet(f"{out}/segment_history")
