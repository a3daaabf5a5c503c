"""Segmentation job: metrics, scores, codes and segments against SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailkit.operators import rfm as R
from retailkit.operators.cleaning import rfm_clean
from retailkit.operators.ranking import DuplicateEdgesError, global_row_number
from retailkit.plans import segmentation as P
from retailkit.plans import sql as Q
from retailkit.schema import LINE_SCHEMA, RULE_SCHEMA

from .conftest import assert_same_rows, duck

AS_OF = dt.datetime(2011, 12, 11)

# Hand-made invoice lines covering cancellations inside the text, nulls and a
# customer with no spend.
HAND_LINES = [
    ("1001", "1", "MUG", 2, dt.datetime(2011, 11, 1, 10), 5.0, 1, "United Kingdom"),
    ("1001", "2", "LAMP", 1, dt.datetime(2011, 11, 1, 10), 20.0, 1, "United Kingdom"),
    ("1002", "1", "MUG", 4, dt.datetime(2011, 12, 9, 9), 5.0, 1, "United Kingdom"),
    ("C1003", "1", "MUG", -4, dt.datetime(2011, 12, 9, 12), 5.0, 1, "United Kingdom"),
    ("1004", "2", "LAMP", 1, dt.datetime(2011, 10, 1, 12), 20.0, 2, "France"),
    ("1005", "3", None, 3, dt.datetime(2011, 12, 1, 12), 2.0, 2, "France"),
    ("1006", "1", "MUG", 9, dt.datetime(2011, 12, 1, 12), 5.0, None, "United Kingdom"),
    ("1007", "4", "CARD", 5, dt.datetime(2011, 9, 1, 8), 0.0, 3, "United Kingdom"),
    ("1008", "4", "CARD", 10, dt.datetime(2011, 8, 1, 8), 1.0, 4, "United Kingdom"),
    ("1009", "4", "CARD", -2, dt.datetime(2011, 8, 15, 8), 1.0, 4, "United Kingdom"),
    ("10C10", "2", "LAMP", 1, dt.datetime(2011, 12, 5, 8), 20.0, 4, "United Kingdom"),
]

RULES = [
    (1, "[1-2][1-2]", "hibernating"),
    (2, "[1-2][3-4]", "at_Risk"),
    (3, "[1-2]5", "cant_loose"),
    (4, "3[1-2]", "about_to_sleep"),
    (5, "33", "need_attention"),
    (6, "[3-4][4-5]", "loyal_customers"),
    (7, "41", "promising"),
    (8, "51", "new_customers"),
    (9, "[4-5][2-3]", "potential_loyalists"),
    (10, "5[4-5]", "champions"),
]


def test_metrics_by_hand(spark):
    lines = spark.createDataFrame(HAND_LINES, LINE_SCHEMA)
    got = R.rfm_metrics(rfm_clean(lines), AS_OF).transform(R.filter_positive_monetary)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 2, 50.0), (2, 70, 1, 20.0), (4, 117, 2, 8.0)]


def test_elapsed_days_floor(spark):
    from retailkit.functions.columns import elapsed_days, timestamp_literal

    df = spark.createDataFrame(
        [(dt.datetime(2011, 12, 9, 12, 50),), (dt.datetime(2011, 12, 11, 12, 0),)], "ts timestamp_ntz"
    )
    got = [r[0] for r in df.select(elapsed_days("ts", timestamp_literal(AS_OF))).collect()]
    assert got == [1, -1]


def test_frequency_score_seven_ties(spark):
    df = spark.createDataFrame([(i, 3) for i in range(1, 8)], "customer_id long, frequency long")
    ranked = global_row_number(df, ["frequency", "customer_id"], "frequency_rank")
    got = ranked.withColumn("s", R.frequency_score_expr("frequency_rank", 7)).orderBy("customer_id")
    assert [r["s"] for r in got.collect()] == [1, 1, 2, 3, 4, 5, 5]


def test_rank_many_buckets_matches_single(spark):
    # Heavy ties on frequency: one value holds a third of the rows.
    rows = [(i, 1 if i % 3 == 0 else i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "customer_id long, frequency long")
    many = global_row_number(df, ["frequency", "customer_id"], "rank", rows_per_bucket=100)
    want = {cid: i + 1 for i, (cid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    got = {r["customer_id"]: r["rank"] for r in many.collect()}
    assert got == want


def test_duplicate_edges_fail(spark):
    from retailkit.operators.ranking import check_distinct_edges, exact_quantiles

    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (1.0,), (2.0,)], "v double")
    q = exact_quantiles(df, ["v"], R.QUINTILES)
    with pytest.raises(DuplicateEdgesError):
        check_distinct_edges("v", q["v"]["edges"])


def test_bins_with_tie_on_edge(spark):
    from retailkit.operators.ranking import bin_by_edges, exact_quantiles

    values = [1, 2, 2, 3, 4, 5, 6, 7, 8, 9]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    q = exact_quantiles(df, ["v"], R.QUINTILES, rows_per_bucket=3)
    assert q["v"]["edges"] == pytest.approx([1, 2, 3.6, 5.4, 7.2, 9])
    got = [r[0] for r in df.select(bin_by_edges("v", q["v"]["lower"][1:-1])).collect()]
    assert got == [1, 1, 1, 2, 3, 3, 4, 4, 5, 5]


def test_segment_grid(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    got = {r["rfm_score"]: r["segment"] for r in R.segment_labels(rules).collect()}
    grid = {
        1: ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
        2: ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
        3: ["about_to_sleep", "about_to_sleep", "need_attention", "loyal_customers", "loyal_customers"],
        4: ["promising", "potential_loyalists", "potential_loyalists", "loyal_customers", "loyal_customers"],
        5: ["new_customers", "potential_loyalists", "potential_loyalists", "champions", "champions"],
    }
    assert got == {f"{r}{f}": grid[r][f - 1] for r in range(1, 6) for f in range(1, 6)}
    cover = R.rule_coverage(rules).collect()
    assert {r["matches"] for r in cover} == {1}


def test_segmentation_matches_sql(spark, mid_dir):
    got = P.rfm_segmentation_table(spark, mid_dir)
    assert got.columns == list(R.RFM_COLUMNS)
    want = duck(mid_dir).execute(Q.load("rfm_segmentation")).fetchall()
    assert_same_rows(got, want)


def test_segmentation_ignores_partitioning(spark, small_dir):
    from retailkit.sources import tables as S

    lines = S.lines(spark, small_dir)
    rules = S.rules(spark, small_dir)
    a = P.rfm_segmentation(lines, rules)
    b = P.rfm_segmentation(lines.repartition(7, "invoice").sortWithinPartitions(F.rand(3)), rules, rows_per_bucket=10)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
