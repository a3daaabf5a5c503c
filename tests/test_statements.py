"""Every bundled SQL statement against the query that computes the same table, at sf0.01."""

from __future__ import annotations

import pytest

from retailkit.plans import behaviour, lifetime, profile, segmentation, streams
from retailkit.plans import sql as Q

from .conftest import assert_same_rows, duck

QUERIES = {
    "net_purchase_lines": behaviour.net_purchase_lines,
    "product_affinity": behaviour.product_affinity,
    "product_catalogue": behaviour.product_catalogue,
    "cohort_retention": behaviour.cohort_retention,
    "customer_segment_history": behaviour.customer_segment_history,
    "rfm_clean_lines": segmentation.rfm_clean_lines,
    "rfm_metrics": segmentation.rfm_metrics,
    "rfm_segmentation": segmentation.rfm_segmentation_table,
    "frequency_rank": segmentation.frequency_rank,
    "recency_score": segmentation.recency_score,
    "frequency_score": segmentation.frequency_score,
    "monetary_score": segmentation.monetary_score,
    "rfm_codes": segmentation.rfm_codes,
    "rfm_segment_labels": segmentation.rfm_segment_labels,
    "segment_rule_coverage": segmentation.segment_rule_coverage,
    "rfm_segment_summary": segmentation.rfm_segment_summary,
    "segment_members": segmentation.segment_members,
    "segment_revenue_share": segmentation.segment_revenue_share,
    "rfm_quintile_edges": segmentation.rfm_quintile_edges,
    "loyal_customers_export": segmentation.loyal_customers_export,
    "uk_lines": lifetime.uk_lines,
    "complete_lines": lifetime.complete_lines,
    "non_cancelled_lines": lifetime.non_cancelled_lines,
    "positive_quantity_lines": lifetime.positive_quantity_lines,
    "line_totals": lifetime.line_totals,
    "clv_clean_lines": lifetime.clv_clean_lines,
    "outlier_fences": lifetime.outlier_fences_table,
    "capped_lines": lifetime.capped_lines_table,
    "capping_report": lifetime.capping_report_table,
    "lifetime_metrics": lifetime.lifetime_metrics_table,
    "clv_model_inputs": lifetime.clv_model_inputs,
    "rfm_customer_count": lifetime.rfm_customer_count,
    "expected_average_profit": lifetime.expected_average_profit,
    "top_customers_expected_profit": lifetime.top_customers_expected_profit,
    "describe_numeric": profile.describe_numeric,
    "column_means": profile.column_means,
    "column_medians": profile.column_medians,
    "price_histogram": profile.price_histogram,
    "null_counts": profile.null_counts,
    "distinct_products": profile.distinct_products,
    "product_line_counts": profile.product_line_counts,
    "top_products": profile.top_products,
    "product_quantity_ranking": profile.product_quantity_ranking,
    "latest_invoice_time": profile.latest_invoice_time,
    "preview_lines": profile.preview_lines,
    "country_line_counts": profile.country_line_counts,
    "repeated_line_report": profile.repeated_line_report,
    "line_schema_validation": profile.line_schema_validation,
    "customer_activity_stream": streams.customer_activity_stream,
    "daily_revenue_stream": streams.daily_revenue_stream,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, mid_dir, name):
    if name not in Q.available():
        pytest.skip("no statement")
    got = QUERIES[name](spark, mid_dir)
    want = duck(mid_dir).execute(Q.load(name)).fetchall()
    assert [f.name for f in got.schema.fields] == [d[0] for d in duck(mid_dir).execute(Q.load(name)).description]
    assert_same_rows(got, want)
