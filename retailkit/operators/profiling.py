"""Profiling of invoice lines: statistics, nulls, histograms, product counts and previews.

Every summary is one or two aggregates whose partial results are combined
map-side; quartiles and medians are exact and come from the distributed
order statistics of :mod:`retailkit.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import LINE_COLUMNS
from .ranking import exact_quantiles, global_row_number

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Lines in which one task looks for exact repeats.
LINES_PER_TASK = 500_000

DESCRIBE_SCHEMA = (
    "column_name string, count long, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, max double"
)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per numeric column: count, mean, sample std, min, exact quartiles, max.

    ``std`` is null for fewer than two values.  Spark's ``summary()`` has
    approximate quartiles, so it is not used.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    stats = df.agg(*aggs).first()
    quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        edges = quart[c]["edges"]
        std = stats[f"{c}__std"]
        rows.append(
            (
                c,
                int(stats[f"{c}__count"]),
                stats[f"{c}__mean"],
                None if stats[f"{c}__count"] < 2 else std,
                stats[f"{c}__min"],
                *edges,
                stats[f"{c}__max"],
            )
        )
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


def column_means(df: DataFrame, cols: Sequence[str] = ("price", "quantity")) -> DataFrame:
    """One row: the mean of each column, nulls skipped."""
    return df.agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}_mean") for c in cols])


def column_medians(df: DataFrame, cols: Sequence[str] = ("price", "quantity")) -> DataFrame:
    """One row: the exact, interpolated median of each column, nulls skipped."""
    q = exact_quantiles(df, list(cols), [0.5])
    row = tuple(q[c]["edges"][0] for c in cols)
    schema = ", ".join(f"{c}_median double" for c in cols)
    return df.sparkSession.createDataFrame([row], schema)


def approx_quartiles(df: DataFrame, cols: Sequence[str] = ("price", "quantity"), accuracy: int = 10_000) -> DataFrame:
    """``column_name, p25, p50, p75`` from ``percentile_approx`` sketches in one aggregate.

    The rank of each value is within ``n / accuracy`` of the exact position.
    """
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(c) for c in cols]
    ).first()
    rows = [(c, *(row[c] or (None, None, None))) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column_name string, p25 double, p50 double, p75 double")


def histogram(df: DataFrame, col: str = "price", bins: int = 50, below: float = 1000.0) -> DataFrame:
    """Equal-width counts of the non-null values under ``below``, empty bins included.

    The bins span the minimum to the maximum of the kept values (widened by
    0.5 each way when they are equal).  Bin ``k`` holds
    ``lo + (k-1) w <= v < lo + k w``; the last bin also holds the maximum.
    """
    kept = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & (F.col("v") < below))
    row = kept.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, lines long"
    if row["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    v = F.col("v")
    k = F.floor((v - lo) / w).cast("int") + 1
    k = F.when(v < F.lit(lo) + (k - 1) * w, k - 1).when((v >= F.lit(lo) + k * w) & (k < bins), k + 1).otherwise(k)
    k = F.least(F.greatest(k, F.lit(1)), F.lit(bins))
    counts = kept.groupBy(k.alias("bin")).agg(F.count("*").alias("lines"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * w).alias("lower"),
            (F.lit(lo) + F.col("bin") * w).alias("upper"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, nulls`` for every column; an empty string is not missing."""
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "nulls")


def distinct_count(df: DataFrame, col: str = "description", out: str = "products") -> DataFrame:
    """One row: the exact number of distinct non-null values of ``col``."""
    return df.agg(F.count_distinct(col).alias(out))


def value_counts(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count("*").alias(out))
        .orderBy(F.col(out).desc(), F.col(col).asc())
    )


def product_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per product description."""
    return value_counts(lines, "description", "lines")


def top_products(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` descriptions with the largest summed quantity, ranked ``1..n``."""
    sums = lines.groupBy("description").agg(F.sum("quantity").alias("quantity"))
    order = [F.col("quantity").desc(), F.col("description").asc()]
    top = sums.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "description", "quantity")


def product_quantity_ranking(lines: DataFrame) -> DataFrame:
    """Every product with its summed quantity and lines, ranked by quantity descending."""
    sums = lines.groupBy("description").agg(
        F.sum("quantity").alias("quantity"), F.count("*").alias("lines")
    ).withColumn("_neg", -F.col("quantity"))
    from ..session import materialize

    ranked = global_row_number(materialize(sums), ["_neg", "description"], "rank")
    return ranked.select("description", "quantity", "lines", F.col("rank").cast("long"))


def latest_timestamp(lines: DataFrame) -> DataFrame:
    """Earliest and latest invoice time, nulls ignored."""
    return lines.agg(F.min("invoice_ts").alias("earliest_ts"), F.max("invoice_ts").alias("latest_ts"))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the stated order (ascending, nulls first), with ``position``."""
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *df.columns)


PREVIEW_ORDER = ("invoice_ts", "invoice", "stock_code", "description", "quantity", "price", "customer_id", "country")


def country_line_counts(lines: DataFrame) -> DataFrame:
    """Lines, distinct invoices and distinct customers per exact country text."""
    return (
        lines.groupBy("country")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("invoice").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .orderBy(F.col("lines").desc(), F.col("country").asc())
    )


def repeated_line_report(lines: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Per country: rows beyond the first of each exact repeat, and how many rows repeat.

    Grouping by all columns treats nulls as equal.  Few lines repeat, so a task
    that combined them before the shuffle would hold nearly all it reads.  The
    lines are dealt by their values first, over tasks of bounded size.
    """
    tasks = lines.count() // LINES_PER_TASK + 1
    dealt = lines.select(*columns, F.xxhash64(*columns).alias("_hash")).repartition(tasks, "_hash")
    copies = dealt.groupBy("_hash", *columns).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    return copies.groupBy("country").agg(
        F.sum(F.col("copies") - 1).alias("extra_rows"), F.count("*").alias("groups")
    )


def monthly_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: approximate distinct customers (HyperLogLog++) and exact lines."""
    return lines.groupBy(F.trunc(F.col("invoice_ts").cast("date"), "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"), F.count("*").alias("lines")
    )
