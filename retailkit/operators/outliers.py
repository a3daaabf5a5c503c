"""Outlier fences and capping for line quantities and prices.

Fences come from the 1st and 99th percentiles (linear interpolation at
zero-based position ``(n - 1) p``): with ``d = p99 - p01`` they are
``p01 - k d`` and ``p99 + k d``.  Both fences of every column are computed from
the uncapped lines before any value is clamped, and capping removes no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import exact_quantiles


@dataclass(frozen=True)
class Fence:
    column_name: str
    p01: float
    p99: float
    lower_fence: float
    upper_fence: float


FENCE_SCHEMA = "column_name string, p01 double, p99 double, lower_fence double, upper_fence double"


def fence_from(column: str, low: float, high: float, k: float = 1.5) -> Fence:
    d = high - low
    return Fence(column, float(low), float(high), low - k * d, high + k * d)


def outlier_fences(
    df: DataFrame,
    cols: Sequence[str] = ("quantity", "price"),
    lower: float = 0.01,
    upper: float = 0.99,
    k: float = 1.5,
) -> dict[str, Fence]:
    """Exact fences of each column, all columns in one pass over ``df``."""
    q = exact_quantiles(df, list(cols), [lower, upper])
    out = {}
    for c in cols:
        if q[c]["n"] == 0:
            raise ValueError(f"no values to compute fences of {c}")
        low, high = q[c]["edges"]
        out[c] = fence_from(c, low, high, k)
    return out


def approx_outlier_fences(
    df: DataFrame,
    cols: Sequence[str] = ("quantity", "price"),
    lower: float = 0.01,
    upper: float = 0.99,
    k: float = 1.5,
    accuracy: int = 10_000,
) -> dict[str, Fence]:
    """Fences from ``percentile_approx`` sketches: one aggregate, bounded memory.

    With ``accuracy`` A the rank of each percentile is within ``n / A`` of the
    exact position, for inputs too large for an exact selection.
    """
    aggs = [F.percentile_approx(F.col(c).cast("double"), [lower, upper], accuracy).alias(c) for c in cols]
    row = df.agg(*aggs).first()
    return {c: fence_from(c, row[c][0], row[c][1], k) for c in cols}


def fences_table(spark, fences: dict[str, Fence]) -> DataFrame:
    """The fences as a small table, one row per column."""
    rows = [(f.column_name, f.p01, f.p99, f.lower_fence, f.upper_fence) for f in fences.values()]
    return spark.createDataFrame(rows, FENCE_SCHEMA)


def clamp(column: str, fence: Fence):
    """Value clamped into the fences; a null stays null (unlike ``least(greatest(...))``)."""
    c = F.col(column).cast("double")
    lo, hi = F.lit(fence.lower_fence), F.lit(fence.upper_fence)
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def cap_outliers(
    df: DataFrame, cols: Sequence[str] = ("quantity", "price"), fences: dict[str, Fence] | None = None
) -> DataFrame:
    """Clamp each column to its fences; the columns become doubles and no row is removed."""
    fences = fences or outlier_fences(df, cols)
    return df.withColumns({c: clamp(c, fences[c]) for c in cols})
