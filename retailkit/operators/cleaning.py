"""Row filters and derived columns on invoice lines.

Each operator is a ``DataFrame -> DataFrame`` function, so a job is a chain of
``DataFrame.transform`` calls that Catalyst fuses into one scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import contains_marker, line_total as line_total_expr

DEFAULT_COUNTRY = "United Kingdom"


def filter_country(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Keep lines whose country equals ``country`` exactly (case, spaces and accents matter)."""
    return lines.filter(F.col("country") == F.lit(country))


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop every line with a null in any column.

    Every column takes part, so a line missing only its description is lost
    although no customer metric reads it.  An empty string is a value.
    """
    return lines.na.drop(how="any")


def drop_cancellations(lines: DataFrame, marker: str = "C") -> DataFrame:
    """Drop lines whose invoice contains ``marker`` anywhere; null invoices stay.

    The test is case-sensitive and not anchored: ``C700123`` and ``70C1`` are
    dropped, ``c700123`` is kept.  The purchase a cancellation reverses stays.
    """
    return lines.filter(~contains_marker("invoice", marker))


def filter_positive_quantity(lines: DataFrame) -> DataFrame:
    """Keep lines with ``quantity > 0``; null quantities are dropped."""
    return lines.filter(F.col("quantity") > 0)


def line_total(lines: DataFrame) -> DataFrame:
    """Add ``total_price = quantity * price``; a null operand gives a null total."""
    return lines.withColumn("total_price", line_total_expr())


def rfm_clean(lines: DataFrame) -> DataFrame:
    """Lines the segmentation job scores: complete, not cancelled, with line totals."""
    return lines.transform(drop_incomplete).transform(drop_cancellations).transform(line_total)


def clv_clean(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The lifetime-value job's four filters: one country, complete, not cancelled, positive quantity."""
    return (
        lines.transform(filter_country, country)
        .transform(drop_incomplete)
        .transform(drop_cancellations)
        .transform(filter_positive_quantity)
    )
