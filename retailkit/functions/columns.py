"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Fixed-point types for summing money: unit prices carry at most a few
# decimals, and an exact sum does not depend on the order in which
# partitions are combined.
MONEY_TYPE = "decimal(18,8)"
UNITS_TYPE = "decimal(12,0)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for an analysis time."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded toward minus infinity.

    From 2011-12-09 12:50 to 2011-12-11 00:00 is one day (a calendar
    ``datediff`` says two); half a day in the other direction is -1.
    """
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("long")


def line_total(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Line revenue: quantity times unit price, as a double."""
    return (col_of(quantity).cast("double") * col_of(price)).cast("double")


def exact_money(quantity: Column | str, price: Column | str) -> Column:
    """Line revenue as an exact decimal, for order-independent sums."""
    return col_of(quantity).cast(UNITS_TYPE) * col_of(price).cast(MONEY_TYPE)


def money_sum(quantity: Column | str, price: Column | str) -> Column:
    """Sum of quantity times price, exact in decimal and returned as a double."""
    return F.sum(exact_money(quantity, price)).cast("double")


def contains_marker(invoice: Column | str, marker: str = "C") -> Column:
    """True when the invoice text holds ``marker`` anywhere (case-sensitive).

    A null invoice gives false, so such lines are kept by the cancellation filter.
    """
    return F.coalesce(F.instr(col_of(invoice), marker) > 0, F.lit(False))


def any_null(columns: list[str] | tuple[str, ...]) -> Column:
    """True when any of ``columns`` is null."""
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNull()
    return out
