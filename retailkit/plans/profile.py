"""The profiling step of the segmentation job, and its tables for one folder.

``transaction_profile`` assembles every profile of the raw lines into one
long table; ``write_profile`` writes each profile as its own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling as P
from ..operators.cleaning import drop_incomplete
from ..operators.validation import validate_lines
from ..session import run_concurrently, values_of
from ..sources import sinks
from ..sources import tables as S


def _medians_from(describe: DataFrame, cols: tuple[str, ...] = ("price", "quantity")) -> DataFrame:
    """The ``column_medians`` row taken from the exact ``p50`` of a ``describe_numeric`` table.

    ``describe_numeric`` already holds its few rows on the driver, so this
    saves a second pass of exact order statistics over the lines.
    """
    p50 = {r["column_name"]: r["p50"] for r in describe.collect()}
    schema = ", ".join(f"{c}_median double" for c in cols)
    return describe.sparkSession.createDataFrame([tuple(p50[c] for c in cols)], schema)


def profiles(lines: DataFrame) -> dict[str, DataFrame]:
    """Every profile of the raw lines, by name; product profiles use complete lines."""
    complete = drop_incomplete(lines)
    # The two profiles that run Spark jobs while being built, run side by side.
    describe, price_histogram = values_of(
        run_concurrently(
            lambda: P.describe_numeric(lines, ["quantity", "price", "customer_id"]),
            lambda: P.histogram(lines, "price", 50, 1000.0),
        )
    )
    return {
        "describe_numeric": describe,
        "column_means": P.column_means(lines),
        "column_medians": _medians_from(describe),
        "price_histogram": price_histogram,
        "null_counts": P.null_counts(lines),
        "distinct_products": P.distinct_count(complete, "description", "products"),
        "product_line_counts": P.product_line_counts(complete),
        "top_products": P.top_products(complete, 5),
    }


def write_profile(lines: DataFrame, out_dir: str) -> None:
    """Write each profile table to ``<out_dir>/<name>``, replacing earlier output."""
    for name, table in profiles(lines).items():
        sinks.write_parquet(table.coalesce(1), f"{out_dir}/{name}")


def transaction_profile(spark: SparkSession, folder: str) -> DataFrame:
    """All profiles in one long table: ``section, item, measure, value``.

    Numbers are doubles; text values (product names) are in ``item``.
    """
    parts = profiles(S.lines(spark, folder))
    out = []
    d = parts["describe_numeric"]
    for m in ("count", "mean", "std", "min", "p25", "p50", "p75", "max"):
        out.append(d.select(F.lit("describe_numeric").alias("section"), F.col("column_name").alias("item"), F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")))
    for name in ("column_means", "column_medians"):
        t = parts[name]
        for c in t.columns:
            out.append(t.select(F.lit(name).alias("section"), F.lit(c).alias("item"), F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")))
    h = parts["price_histogram"]
    out.append(h.select(F.lit("price_histogram").alias("section"), F.format_string("%d", "bin").alias("item"), F.lit("lines").alias("measure"), F.col("lines").cast("double").alias("value")))
    n = parts["null_counts"]
    out.append(n.select(F.lit("null_counts").alias("section"), F.col("column_name").alias("item"), F.lit("nulls").alias("measure"), F.col("nulls").cast("double").alias("value")))
    out.append(parts["distinct_products"].select(F.lit("distinct_products").alias("section"), F.lit("description").alias("item"), F.lit("products").alias("measure"), F.col("products").cast("double").alias("value")))
    out.append(parts["product_line_counts"].select(F.lit("product_line_counts").alias("section"), F.col("description").alias("item"), F.lit("lines").alias("measure"), F.col("lines").cast("double").alias("value")))
    out.append(parts["top_products"].select(F.lit("top_products").alias("section"), F.col("description").alias("item"), F.format_string("rank %d", "rank").alias("measure"), F.col("quantity").cast("double").alias("value")))
    result = out[0]
    for p in out[1:]:
        result = result.unionByName(p)
    return result


def _lines(spark, folder):
    return S.lines(spark, folder)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_numeric(_lines(spark, folder), ["quantity", "price", "customer_id"])


def column_means(spark: SparkSession, folder: str) -> DataFrame:
    return P.column_means(_lines(spark, folder))


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    return P.column_medians(_lines(spark, folder))


def approx_price_median(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_quartiles(_lines(spark, folder))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return P.histogram(_lines(spark, folder), "price", 50, 1000.0)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_counts(_lines(spark, folder))


def distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_count(drop_incomplete(_lines(spark, folder)), "description", "products")


def product_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.product_line_counts(drop_incomplete(_lines(spark, folder)))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_products(drop_incomplete(_lines(spark, folder)), 5)


def product_quantity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return P.product_quantity_ranking(drop_incomplete(_lines(spark, folder)))


def latest_invoice_time(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_timestamp(_lines(spark, folder))


def preview_lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.preview(_lines(spark, folder), P.PREVIEW_ORDER, 5)


def country_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.country_line_counts(_lines(spark, folder))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.repeated_line_report(_lines(spark, folder))


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.cleaning import drop_cancellations

    return P.monthly_customers(drop_cancellations(drop_incomplete(_lines(spark, folder))))


def line_schema_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lines that break each schema rule, written to ``<out_dir>/line_validation`` and read back.

    Pass the folder of the data to keep the report beside it; by default a new
    folder under the session's checkpoint folder is used.
    """
    path = f"{sinks.output_folder(spark, 'line-validation', out_dir)}/line_validation"
    sinks.write_parquet(validate_lines(_lines(spark, folder)).coalesce(1), path)
    return spark.read.parquet(path)
