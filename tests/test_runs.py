"""Lifetime-value runs per snapshot and the holdout check."""

from __future__ import annotations

import pytest

from retailkit.operators import models as M


HOLDOUT_ACTUAL = """
WITH clean AS (
    SELECT * FROM invoice_lines
    WHERE country = 'United Kingdom' AND invoice IS NOT NULL AND stock_code IS NOT NULL
      AND description IS NOT NULL AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND price IS NOT NULL
      AND NOT isnan(price) AND customer_id IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0
),
calib AS (
    SELECT customer_id, count(DISTINCT invoice) AS frequency FROM clean
    WHERE invoice_ts < TIMESTAMP '2011-09-01' GROUP BY customer_id HAVING count(DISTINCT invoice) > 1
),
hold AS (
    SELECT customer_id, count(DISTINCT invoice) AS actual FROM clean
    WHERE invoice_ts >= TIMESTAMP '2011-09-01' AND invoice_ts < TIMESTAMP '2011-12-09' GROUP BY customer_id
)
SELECT c.customer_id, c.frequency, coalesce(h.actual, 0) FROM calib c LEFT JOIN hold h USING (customer_id)
"""


def test_grouped_fit_reports_unfittable_groups(spark):
    # Made-up customers: group 1 is fittable, group 2 has recency above tenure.
    rows = [(1, i, 2 + i % 3, float(i % 20), float(20 + i % 7)) for i in range(60)]
    rows += [(2, 100, 3, 9.0, 5.0)]
    df = spark.createDataFrame(rows, "g int, customer_id long, frequency long, recency double, tenure double")
    fits = M.fit_purchase_models(df, 0.001, "g")
    assert isinstance(fits[1], M.PurchaseModel)
    assert isinstance(fits[2], M.ModelInputError)
    single = M.fit_purchase_model(df.where("g = 1"), 0.001)
    assert fits[1].r == pytest.approx(single.r, rel=1e-6)
    assert fits[1].alpha == pytest.approx(single.alpha, rel=1e-6)
