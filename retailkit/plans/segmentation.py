"""The segmentation job: invoice lines to scored, segmented customers.

``rfm_segmentation`` is the whole job on DataFrames; ``run_segmentation_job``
also writes its outputs.  The functions taking ``(spark, folder)`` read the
tables of one folder (``invoice_lines``, ``segment_rules``) and return one
result table each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rfm as R
from ..operators.cleaning import rfm_clean
from ..operators.clusters import customer_clusters as cluster
from ..operators.ranking import ROWS_PER_BUCKET, exact_quantiles
from ..sources import sinks
from ..sources import tables as S


def rfm_segmentation(
    lines: DataFrame,
    rules: DataFrame,
    as_of: dt.datetime | str = R.DEFAULT_AS_OF,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Invoice lines to one scored, segmented row per customer with positive spend.

    Lines with a null in any column and cancellation invoices are dropped;
    recency is in whole elapsed days to ``as_of``; quintile scores use exact
    interpolated edges; frequency is scored on its rank by
    ``(frequency, customer_id)``; the segment is that of the lowest matching rule.
    """
    customers = R.materialized_metrics(rfm_clean(lines), as_of)
    return R.segment_customers(customers, rules, rows_per_bucket)


def run_segmentation_job(
    lines: DataFrame,
    rules: DataFrame,
    out_dir: str,
    as_of: dt.datetime | str = R.DEFAULT_AS_OF,
    segment: str = "loyal_customers",
) -> DataFrame:
    """Segment customers, write the customer table and export one segment.

    Writes ``<out_dir>/customers`` (Parquet) and ``<out_dir>/<segment>`` (a
    headed CSV folder of integer ids), replacing earlier output.  Returns the
    customer table read back from where it was written.
    """
    rfm = rfm_segmentation(lines, rules, as_of)
    spark = lines.sparkSession
    sinks.write_parquet(rfm, f"{out_dir}/customers")
    written = spark.read.parquet(f"{out_dir}/customers")
    sinks.write_csv(R.segment_members(written, segment), f"{out_dir}/{segment}")
    return written


# Tables of one folder -------------------------------------------------------


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return R.materialized_metrics(rfm_clean(S.lines(spark, folder)))


def rfm_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, non-cancelled lines with ``total_price``."""
    return rfm_clean(S.lines(spark, folder))


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary of customers with positive spend."""
    return _metrics(spark, folder)


def _segmented(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_segmentation(S.lines(spark, folder), S.rules(spark, folder))


def rfm_segmentation_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The segmented customer table, written to ``out_dir`` in place of earlier output and read back."""
    path = sinks.output_folder(spark, "rfm-customers", out_dir)
    sinks.write_parquet(_segmented(spark, folder), path)
    return spark.read.parquet(path)


def frequency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Tie-free ascending rank of each customer by ``(frequency, customer_id)``."""
    from ..operators.ranking import global_row_number

    return global_row_number(_metrics(spark, folder), ["frequency", "customer_id"], "rank").select(
        "customer_id", "frequency", "rank"
    )


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_customers(_metrics(spark, folder))


def recency_score(spark: SparkSession, folder: str) -> DataFrame:
    """Recency quintile score per customer, 5 for the most recent."""
    return _scored(spark, folder).select("customer_id", "recency", "recency_score")


def frequency_score(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency score per customer from its tie-free rank."""
    return _scored(spark, folder).select("customer_id", "frequency", "frequency_rank", "frequency_score")


def monetary_score(spark: SparkSession, folder: str) -> DataFrame:
    """Spend quintile score per customer, 5 for the highest."""
    return _scored(spark, folder).select("customer_id", "monetary", "monetary_score")


def rfm_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Two-digit recency-then-frequency code per customer."""
    return R.rfm_code(_scored(spark, folder)).select(
        "customer_id", "recency_score", "frequency_score", "rfm_score"
    )


def rfm_segment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Segment name of each of the 25 codes from the ordered rule table."""
    return R.segment_labels(S.rules(spark, folder))


def segment_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many rules match each code, and the first that does."""
    return R.rule_coverage(S.rules(spark, folder))


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of recency, frequency and monetary per segment."""
    return R.rfm_segment_summary(_segmented(spark, folder))


def segment_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers and how much spend each segment holds, as counts and shares."""
    return R.segment_revenue_share(_segmented(spark, folder))


def segment_members(spark: SparkSession, folder: str, segment: str = "loyal_customers") -> DataFrame:
    """Ids of the customers in one segment."""
    return R.segment_members(_segmented(spark, folder), segment)


def rfm_quintile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quintile edges of recency and monetary and the frequency-rank edges."""
    customers = _metrics(spark, folder)
    found = exact_quantiles(customers, ["recency", "monetary"], R.QUINTILES)
    rows = []
    for m in ("recency", "monetary"):
        edges = found[m]["edges"]
        distinct = None not in edges and len(set(edges)) == len(edges)
        rows += [(m, k, float(e) if e is not None else None, distinct) for k, e in enumerate(edges)]
    n = found["recency"]["n"]
    rank_edges = R.frequency_rank_edges(n) if n else (None,) * 6
    distinct = n > 1
    rows += [("frequency_rank", k, e, distinct) for k, e in enumerate(rank_edges)]
    return spark.createDataFrame(rows, "measure string, k int, edge double, distinct_edges boolean")


def loyal_customers_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ids of the loyal customers, written to ``out_dir`` as a headed CSV folder and read back."""
    path = sinks.output_folder(spark, "loyal-customers", out_dir)
    sinks.write_csv(segment_members(spark, folder, "loyal_customers"), path)
    return spark.read.option("header", True).schema("loyal_customers long").csv(path)


def customer_clusters(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ten natural groups of customers beside their named segments.

    The number of customers per segment and cluster goes to
    ``<out_dir>/segment_clusters``.
    """
    out = sinks.output_folder(spark, "customer-clusters", out_dir)
    found = cluster(_segmented(spark, folder)).select("customer_id", "segment", "cluster", "distance")
    sinks.write_parquet(found.groupBy("segment", "cluster").agg(F.count("*").alias("customers")), f"{out}/segment_clusters")
    return found


# Rank accuracy of the approximate edges: each is within n / APPROX_ACCURACY
# positions of the exact one.
APPROX_ACCURACY = 10_000


def approx_rfm_scores_table(customers: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quintile scores from ``percentile_approx`` edges for recency and monetary.

    The edges come from one aggregate of bounded sketches instead of exact
    order statistics, so a few customers next to an edge may land one score
    off.  The frequency score still uses the exact tie-free rank.
    """
    from ..operators.ranking import global_row_number

    inner = [0.2, 0.4, 0.6, 0.8]
    row = customers.agg(
        F.percentile_approx(F.col("recency").cast("double"), inner, accuracy).alias("r"),
        F.percentile_approx("monetary", inner, accuracy).alias("m"),
        F.count("*").alias("n"),
    ).first()
    n = row["n"]
    ranked = global_row_number(customers, ["frequency", "customer_id"], "frequency_rank", rows=n)
    recency_bin, monetary_bin = F.lit(1), F.lit(1)
    for e in row["r"] or []:
        recency_bin = recency_bin + (F.col("recency") > F.lit(float(e))).cast("int")
    for e in row["m"] or []:
        monetary_bin = monetary_bin + (F.col("monetary") > F.lit(float(e))).cast("int")
    return ranked.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        (F.lit(6) - recency_bin).cast("int").alias("recency_score"),
        R.frequency_score_expr("frequency_rank", n).alias("frequency_score"),
        monetary_bin.cast("int").alias("monetary_score"),
    )


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores with approximate recency and monetary edges, for very large customer tables."""
    return approx_rfm_scores_table(_metrics(spark, folder))
