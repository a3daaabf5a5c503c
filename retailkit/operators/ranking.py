"""Exact global ranks and quantiles without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` sends every row to a single
task, and Spark's exact ``percentile`` keeps every distinct value in one
aggregation buffer.  Both stop working long before the customer table of a
large retailer.  The operators here use range partitions instead:

1. rows are dealt to buckets by ranges of the ordering key, about
   ``ROWS_PER_BUCKET`` rows each, so the number of buckets follows the rows;
2. per-bucket row counts (one row per bucket) give each bucket's offset;
3. ``row_number`` (or a running sum of counts) inside each bucket plus the
   offset is the exact global position.

Where the ranges are cut only affects how evenly the work spreads, never the
result.  The ordering key may be composite, so a value shared by a third of
all rows is still cut across many buckets by its tie-breaker.  Quantiles first
collapse rows to ``(value, count)`` pairs with a map-side partial aggregate,
so a hot value costs one row, not millions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cached, materialize

# Rows a single bucket should hold; one task sorts one bucket.
ROWS_PER_BUCKET = 2_000_000


class DuplicateEdgesError(ValueError):
    """Raised when quantile bin edges coincide, so the bins are not defined."""


def in_buckets(df: DataFrame, keys: Sequence[str], rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[DataFrame, bool]:
    """``df`` with ``_bucket``, which rises with ``keys``, and whether there are several buckets.

    Several buckets are written as a table, since the ranges are only fixed
    for one run of the shuffle that makes them.
    """
    buckets = math.ceil(rows / max(1, rows_per_bucket))
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0)), False
    return materialize(df.repartitionByRange(buckets, *keys).withColumn("_bucket", F.spark_partition_id())), True


def with_offsets(bucketed: DataFrame, several: bool, count: Column, within: Sequence[str] = ()) -> DataFrame:
    """Add ``_before``: the sum of ``count`` over all earlier buckets, for each value of ``within``."""
    if not several:
        return bucketed.withColumn("_before", F.lit(0).cast("long"))
    keys = ["_bucket", *within]
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy(*keys).agg(count.alias("_n"))  # one row per bucket and value
    return bucketed.join(sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")), keys)


def global_row_number(
    df: DataFrame,
    keys: Sequence[str],
    rank_col: str = "rank",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    rows: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ascending ``keys`` order.

    ``keys`` must be non-null and unique together (add a tie-breaker such as
    the customer id).  ``df`` is read twice, so pass a materialized table.
    """
    rows = df.count() if rows is None else rows
    bucketed, several = in_buckets(df, keys, rows, rows_per_bucket)
    placed = with_offsets(bucketed, several, F.count("*"))
    window = Window.partitionBy("_bucket").orderBy(*keys)
    return placed.withColumn(rank_col, F.col("_before") + F.row_number().over(window)).drop("_bucket", "_before")


def value_counts_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, cnt)`` over the non-null values of ``columns``.

    One partial aggregate per task collapses repeated values before the shuffle.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("s")
    ).select("s.column_name", "s.value")
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("cnt"))
    )


def _column_totals(counts: DataFrame) -> dict[str, int]:
    rows = counts.groupBy("column_name").agg(F.sum("cnt").alias("n")).collect()
    return {r["column_name"]: int(r["n"]) for r in rows}


def _values_at(
    counts: DataFrame,
    wanted: set[tuple[str, int]],
    rows_per_bucket: int,
) -> dict[tuple[str, int], float]:
    """Values at the wanted ``(column, position)`` pairs of a value-count table."""
    if not wanted:
        return {}
    bucketed, several = in_buckets(counts, ["column_name", "value"], counts.count(), rows_per_bucket)
    window = (
        Window.partitionBy("_bucket", "column_name")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = with_offsets(bucketed, several, F.sum("cnt"), ["column_name"])
    ranged = placed.withColumn("_end", F.col("_before") + F.sum("cnt").over(window)).withColumn(
        "_start", F.col("_end") - F.col("cnt")
    )
    cond = F.lit(False)
    for c, p in sorted(wanted):
        cond = cond | ((F.col("column_name") == c) & (F.col("_start") <= p) & (F.col("_end") > p))
    hits = ranged.where(cond).select("column_name", "value", "_start", "_end").collect()
    values: dict[tuple[str, int], float] = {}
    for r in hits:
        for c, p in wanted:
            if r["column_name"] == c and r["_start"] <= p < r["_end"]:
                values[(c, p)] = r["value"]
    return values


def order_statistics(
    df: DataFrame,
    positions: dict[str, Sequence[int]],
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[dict[str, int], dict[tuple[str, int], float]]:
    """Exact sorted values at zero-based ``positions`` of each column.

    ``positions`` maps a column name to positions in its sorted non-null
    values.  Returns the non-null count per column and
    ``{(column, position): value}``; positions outside ``0..n-1`` are ignored.
    No more rows than requested positions, buckets or columns reach the driver.
    """
    columns = list(positions)
    with cached(value_counts_table(df, columns)) as counts:
        found = _column_totals(counts)
        totals = {c: found.get(c, 0) for c in columns}
        wanted = {(c, p) for c in columns for p in positions[c] if 0 <= p < totals[c]}
        return totals, _values_at(counts, wanted, rows_per_bucket)


def interpolation_positions(n: int, probability: float) -> tuple[int, int, float]:
    """Zero-based neighbours and weight of linear interpolation at ``(n - 1) * p``."""
    pos = (n - 1) * probability
    lo = math.floor(pos)
    return lo, min(n - 1, lo + 1), pos - lo


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> dict[str, dict]:
    """Linearly interpolated quantiles at position ``(n - 1) * p`` of each column.

    Returns, per column, ``n``, the interpolated ``edges`` and ``lower``: the
    sorted value at ``floor((n - 1) * p)``.  A value is above the interpolated
    quantile exactly when it is above that lower neighbour, since no value lies
    strictly between the two neighbours; binning compares with ``lower`` so
    rounding in the interpolation cannot move a row across an edge.
    """
    columns = list(columns)
    with cached(value_counts_table(df, columns)) as counts:
        totals = _column_totals(counts)
        wanted: set[tuple[str, int]] = set()
        for c in columns:
            n = totals.get(c, 0)
            for p in probabilities if n else ():
                lo, hi, _ = interpolation_positions(n, p)
                wanted.update({(c, lo), (c, hi)})
        values = _values_at(counts, wanted, rows_per_bucket)
    out: dict[str, dict] = {}
    for c in columns:
        n = totals.get(c, 0)
        edges, lower = [], []
        for p in probabilities:
            if not n:
                edges.append(None)
                lower.append(None)
                continue
            lo, hi, w = interpolation_positions(n, p)
            a, b = values[(c, lo)], values[(c, hi)]
            edges.append(a + (b - a) * w)
            lower.append(a)
        out[c] = {"n": n, "edges": edges, "lower": lower}
    return out


def edges_distinct(edges: Sequence[float]) -> bool:
    return all(a != b for i, a in enumerate(edges) for b in edges[i + 1 :])


def check_distinct_edges(name: str, edges: Sequence[float]) -> None:
    """Fail when two bin edges coincide; such bins would be empty or undefined."""
    if any(e is None for e in edges) or not edges_distinct(edges):
        raise DuplicateEdgesError(f"bin edges of {name} are not unique: {list(edges)}")


def bin_by_edges(value: Column | str, lower_neighbours: Sequence[float]) -> Column:
    """``1 + number of inner edges strictly below the value``; null stays null.

    ``lower_neighbours`` are the sorted values at the floor positions of the
    inner edges (see :func:`exact_quantiles`).
    """
    v = F.col(value) if isinstance(value, str) else value
    out = F.lit(1)
    for e in lower_neighbours:
        out = out + (v > F.lit(float(e))).cast("int")
    return F.when(v.isNotNull(), out.cast("int"))
