"""Recency, frequency and monetary (RFM) segmentation of customers.

From cleaned invoice lines: per-customer metrics, quintile scores, the
two-digit recency-frequency code and a named segment from an ordered rule
table.  Scores follow value-based quantile binning (``qcut`` semantics), not
``ntile``: edges are interpolated quantiles, bins are closed on the right,
equal values share a bin, and coinciding edges fail the job.  Frequency is
scored on its tie-free rank, ties split by customer id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import elapsed_days, money_sum, timestamp_literal
from ..session import materialize
from .ranking import (
    ROWS_PER_BUCKET,
    DuplicateEdgesError,
    bin_by_edges,
    check_distinct_edges,
    exact_quantiles,
    global_row_number,
)

DEFAULT_AS_OF = dt.datetime(2011, 12, 11)
QUINTILES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
SCORE_LEVELS = 5


def rfm_metrics(clean_lines: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per customer: ``recency`` (whole days since the last purchase),
    ``frequency`` (distinct invoice texts) and ``monetary`` (total spend).

    Lines dated after ``as_of`` are not removed; they give negative recency.
    The spend is summed exactly, so the result does not depend on partitioning.
    Customers with ``monetary <= 0`` are kept here; see :func:`filter_positive_monetary`.
    """
    return clean_lines.groupBy("customer_id").agg(
        elapsed_days(F.max("invoice_ts"), timestamp_literal(as_of)).alias("recency"),
        F.count_distinct("invoice").alias("frequency"),
        money_sum("quantity", "price").alias("monetary"),
    )


def filter_positive_monetary(customers: DataFrame) -> DataFrame:
    """Keep customers whose ``monetary`` is above zero."""
    return customers.filter(F.col("monetary") > 0)


@dataclass(frozen=True)
class QuintileEdges:
    """Exact quantile edges of one measure and the lower neighbours used for binning."""

    measure: str
    edges: tuple[float, ...]
    lower: tuple[float, ...]
    n: int

    @property
    def distinct(self) -> bool:
        return len(set(self.edges)) == len(self.edges)


def frequency_rank_edges(n: int, levels: int = SCORE_LEVELS) -> tuple[float, ...]:
    """Edges of the rank quintiles: ``1 + (n - 1) k / levels`` for ``k = 0..levels``."""
    return tuple(1 + (n - 1) * k / levels for k in range(levels + 1))


def quintile_edges(
    customers: DataFrame,
    measures: tuple[str, ...] = ("recency", "monetary"),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> dict[str, QuintileEdges]:
    """Exact quintile edges (minimum, four inner edges, maximum) of each measure."""
    found = exact_quantiles(customers, measures, QUINTILES, rows_per_bucket)
    return {
        m: QuintileEdges(m, tuple(found[m]["edges"]), tuple(found[m]["lower"]), found[m]["n"])
        for m in measures
    }


def frequency_score_expr(rank: str, n: int, levels: int = SCORE_LEVELS):
    """``1 + number of rank edges 1 + (n-1)k/levels (k = 1..levels-1) strictly below rank``.

    In integer arithmetic: ``greatest(1, ((rank - 1) * levels + n - 2) div (n - 1))``.
    """
    if n < 2:
        raise DuplicateEdgesError("frequency rank edges coincide for fewer than two customers")
    r = F.col(rank).cast("long")
    score = F.floor(((r - 1) * levels + (n - 2)) / F.lit(float(n - 1)))
    return F.least(F.lit(levels), F.greatest(F.lit(1), score)).cast("int")


def score_customers(
    customers: DataFrame,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``frequency_rank`` and the three quintile scores to an RFM metric table.

    ``recency_score`` is 5 for the most recent fifth, ``monetary_score`` 5 for
    the highest spend and ``frequency_score`` 5 for the highest-ranked.  Raises
    :class:`DuplicateEdgesError` when the six edges of a measure are not all
    different.  ``customers`` is read several times; pass a materialized table.
    """
    edges = quintile_edges(customers, ("recency", "monetary"), rows_per_bucket)
    for m in ("recency", "monetary"):
        check_distinct_edges(m, edges[m].edges)
    n = edges["recency"].n
    ranked = global_row_number(
        customers, ["frequency", "customer_id"], "frequency_rank", rows_per_bucket, rows=n
    )
    return ranked.withColumns(
        {
            "recency_score": (F.lit(6) - bin_by_edges("recency", edges["recency"].lower[1:-1])).cast("int"),
            "frequency_score": frequency_score_expr("frequency_rank", n),
            "monetary_score": bin_by_edges("monetary", edges["monetary"].lower[1:-1]),
        }
    )


def rfm_code(scored: DataFrame) -> DataFrame:
    """Add ``rfm_score``: the recency digit then the frequency digit (monetary left out)."""
    return scored.withColumn(
        "rfm_score",
        F.concat(F.col("recency_score").cast("string"), F.col("frequency_score").cast("string")),
    )


def score_codes(spark, levels: int = SCORE_LEVELS) -> DataFrame:
    """The ``levels ** 2`` two-digit codes, ``'11'`` to ``'55'``, as a small table."""
    ids = spark.range(levels * levels)
    return ids.select(
        F.concat(
            (F.floor(F.col("id") / levels) + 1).cast("string"),
            (F.col("id") % levels + 1).cast("string"),
        ).alias("rfm_score")
    )


def rule_matches(rules: DataFrame, levels: int = SCORE_LEVELS) -> DataFrame:
    """Every (code, rule) pair where the rule's regular expression occurs in the code."""
    codes = F.broadcast(score_codes(rules.sparkSession, levels))
    return codes.join(rules, F.expr("regexp_like(rfm_score, pattern)"), "inner")


def segment_labels(rules: DataFrame, levels: int = SCORE_LEVELS) -> DataFrame:
    """``rfm_score, rule_id, segment`` for each of the 25 codes.

    The rule with the lowest ``rule_id`` that matches some part of the code
    wins; a code that no rule matches keeps its own text as segment.
    """
    first = rule_matches(rules, levels).groupBy("rfm_score").agg(
        F.min_by(F.struct("rule_id", "segment"), "rule_id").alias("m")
    )
    return (
        score_codes(rules.sparkSession, levels)
        .join(first, "rfm_score", "left")
        .select(
            "rfm_score",
            F.col("m.rule_id").cast("int").alias("rule_id"),
            F.coalesce(F.col("m.segment"), F.col("rfm_score")).alias("segment"),
        )
    )


def rule_coverage(rules: DataFrame, levels: int = SCORE_LEVELS) -> DataFrame:
    """Per code: how many rules match it and the lowest matching ``rule_id``."""
    counts = rule_matches(rules, levels).groupBy("rfm_score").agg(
        F.count("*").cast("int").alias("matches"), F.min("rule_id").cast("int").alias("first_rule_id")
    )
    return (
        score_codes(rules.sparkSession, levels)
        .join(counts, "rfm_score", "left")
        .select("rfm_score", F.coalesce("matches", F.lit(0)).cast("int").alias("matches"), "first_rule_id")
    )


class RuleTableError(ValueError):
    """Raised when the rule table does not give each code exactly one rule."""


def check_rules(rules: DataFrame, levels: int = SCORE_LEVELS) -> None:
    """Fail when any code is matched by no rule or by more than one."""
    bad = rule_coverage(rules, levels).filter(F.col("matches") != 1).limit(5).collect()
    if bad:
        raise RuleTableError(f"codes not matched by exactly one rule: {[tuple(r) for r in bad]}")


def assign_segments(coded: DataFrame, rules: DataFrame, levels: int = SCORE_LEVELS) -> DataFrame:
    """Add ``segment`` from the rule table to customers with an ``rfm_score``.

    The 25-row code-to-segment table is broadcast, so the customer table is
    never shuffled for this step.
    """
    labels = segment_labels(rules, levels).select("rfm_score", F.col("segment").alias("_segment"))
    return (
        coded.join(F.broadcast(labels), "rfm_score", "left")
        .withColumn("segment", F.coalesce(F.col("_segment"), F.col("rfm_score")))
        .drop("_segment")
    )


RFM_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
    "segment",
)


def segment_customers(
    customers: DataFrame,
    rules: DataFrame,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    validate_rules: bool = True,
) -> DataFrame:
    """Score and segment an RFM metric table (already filtered to positive spend)."""
    if validate_rules:
        check_rules(rules)
    scored = score_customers(customers, rows_per_bucket)
    return assign_segments(rfm_code(scored), rules).select(*RFM_COLUMNS)


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Mean and count of recency, frequency and monetary per segment."""
    aggs = []
    for m in ("recency", "frequency", "monetary"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.count(m).alias(f"{m}_count")]
    return rfm.groupBy("segment").agg(*aggs)


def segment_revenue_share(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, their total spend, and both as shares of all customers.

    The totals are a window over the per-segment table, which has at most one
    row per two-digit code (25), so the single window partition stays tiny.
    """
    per = rfm.groupBy("segment").agg(F.count("*").alias("customers"), F.sum("monetary").alias("revenue"))
    everyone = Window.partitionBy()
    return per.select(
        "segment",
        "customers",
        "revenue",
        (F.col("customers") / F.sum("customers").over(everyone)).alias("customer_share"),
        (F.col("revenue") / F.sum("revenue").over(everyone)).alias("revenue_share"),
    )


def segment_members(rfm: DataFrame, segment: str = "loyal_customers") -> DataFrame:
    """Ids of the customers in ``segment``, in a column named after the segment."""
    return rfm.filter(F.col("segment") == F.lit(segment)).select(
        F.col("customer_id").cast("long").alias(segment)
    )


def materialized_metrics(clean_lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM metrics of customers with positive spend, computed once and materialized."""
    return materialize(rfm_metrics(clean_lines, as_of).transform(filter_positive_monetary))
