"""BG/NBD and Gamma-Gamma: scoring values, likelihood against DuckDB, fits and recovery."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailkit.operators import models as M
from retailkit.plans import lifetime as L

from .conftest import duck

PURCHASE = M.PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
SPEND = M.SpendModel(p=6.25, q=3.74, v=15.44)


@pytest.mark.parametrize(
    "x, tx, big_t, t, want",
    [
        (2, 30.43, 38.86, 1, 0.0374479697),
        (2, 30.43, 38.86, 4, 0.1473344301),
        (2, 30.43, 38.86, 39, 1.2260281748),
        (2000, 52, 52, 52.14, 1401.7989932937),
        (2, 0, 0.14, 52.14, 7.8654770073),
    ],
)
def test_expected_purchases_values(spark, x, tx, big_t, t, want):
    df = spark.createDataFrame([(x, float(tx), float(big_t))], "frequency long, recency double, tenure double")
    got = df.select(M.expected_purchases_expr(t, PURCHASE)).first()[0]
    # The expected values are given to ten decimals.
    assert got == pytest.approx(want, rel=1e-9, abs=5e-11)


def test_expected_purchases_near_a_equal_one(spark):
    df = spark.createDataFrame([(3, 20.0, 40.0)], "frequency long, recency double, tenure double")
    vals = [
        df.select(M.expected_purchases_expr(8.0, M.PurchaseModel(0.5, 10.0, a, 2.0))).first()[0]
        for a in (1 - 1e-7, 1.0, 1 + 1e-7)
    ]
    assert vals[0] == pytest.approx(vals[1], rel=1e-6)
    assert vals[2] == pytest.approx(vals[1], rel=1e-6)


def test_order_value_and_clv_values(spark):
    df = spark.createDataFrame([(2, 30.43, 38.86, 22.35)], "frequency long, recency double, tenure double, monetary double")
    row = M.add_lifetime_values(
        df.withColumn("eap", M.expected_average_profit_expr(SPEND)), PURCHASE, SPEND, {"c1": 1, "c6": 6, "c12": 12}
    ).first()
    assert row["eap"] == pytest.approx(24.6637139108, rel=1e-9)
    assert row["c1"] == pytest.approx(3.9008753749, rel=1e-9)
    assert row["c6"] == pytest.approx(20.6006361298, rel=1e-9)
    assert row["c12"] == pytest.approx(36.2892111256, rel=1e-9)


def test_log_likelihoods_match_duckdb_lgamma(spark, mid_dir):
    inputs = L.clv_model_inputs(spark, mid_dir)
    pm = M.PurchaseModel(0.8, 3.0, 0.6, 2.5)
    bg = M.bgnbd_log_likelihood(inputs, pm).select("customer_id", "frequency", "recency", "tenure", "monetary", "ll")
    gg = M.gamma_gamma_log_likelihood(inputs, SPEND).select("customer_id", "ll")
    rows = bg.collect()
    gg_ll = {r["customer_id"]: r["ll"] for r in gg.collect()}
    con = duck(mid_dir)
    con.execute("CREATE TABLE c (customer_id BIGINT, x DOUBLE, tx DOUBLE, t DOUBLE, m DOUBLE)")
    con.executemany("INSERT INTO c VALUES (?, ?, ?, ?, ?)", [tuple(r)[:5] for r in rows])
    r, al, a, b = pm.r, pm.alpha, pm.a, pm.b
    p, q, v = SPEND.p, SPEND.q, SPEND.v
    want = con.execute(
        f"""
        SELECT customer_id,
          lgamma({r}+x) - lgamma({r}) + {r}*ln({al}) + lgamma({a}+{b}) + lgamma({b}+x) - lgamma({b}) - lgamma({a}+{b}+x)
          + greatest(a3, a4) + ln(exp(a3 - greatest(a3, a4)) + exp(a4 - greatest(a3, a4))),
          lgamma({p}*x+{q}) - lgamma({p}*x) - lgamma({q}) + {q}*ln({v}) + ({p}*x-1)*ln(m) + {p}*x*ln(x)
          - ({p}*x+{q})*ln(x*m+{v})
        FROM (SELECT *, -({r}+x)*ln({al}+t) AS a3, ln({a}) - ln({b}+x-1) - ({r}+x)*ln({al}+tx) AS a4 FROM c)
        """
    ).fetchall()
    got_bg = {r["customer_id"]: r["ll"] for r in rows}
    for cid, want_bg, want_gg in want:
        assert got_bg[cid] == pytest.approx(want_bg, abs=1e-9)
        assert gg_ll[cid] == pytest.approx(want_gg, abs=1e-9)


def _simulate_bgnbd(rng, n, r, alpha, a, b, horizon):
    """Draw repeat-purchase histories from the BG/NBD process (made-up customers for the test)."""
    lam = rng.gamma(r, 1 / alpha, n)
    p = rng.beta(a, b, n)
    big_t = rng.uniform(horizon / 2, horizon, n)
    out = []
    for i in range(n):
        t, x, last = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / lam[i])
            if t > big_t[i]:
                break
            x += 1
            last = t
            if rng.random() < p[i]:
                break
        out.append((i, x, float(last), float(big_t[i])))
    return out


@pytest.mark.parametrize("ratio", [3.0, 40.0, 300.0, 1e6, 1e12])
def test_expected_purchases_over_long_horizons(spark, ratio):
    """One repeat purchase, a = 2 and b = 1: the mean over the dropout chance has a closed form."""
    n, t = 1.5, ratio * 30.0
    first = (1 - (1 + ratio) ** (1 - n)) / (ratio * (n - 1))
    second = ((1 - (1 + ratio) ** (2 - n)) / (ratio * (n - 2)) - first) / ratio
    df = spark.createDataFrame([(1, 20.0, 20.0)], "frequency long, recency double, tenure double")
    got = df.select(M.expected_purchases_expr(t, M.PurchaseModel(0.5, 10.0, 2.0, 1.0))).first()[0]
    assert got == pytest.approx((3 - 6 * (first - second)) / 3, rel=1e-10)


@pytest.mark.parametrize("a", [0.05, 0.4, 1.0, 3.0, 60.0])
def test_series_and_integral_of_expected_purchases_agree(spark, monkeypatch, a):
    rows = [(x, 15.0, float(tenure)) for x in (0, 1, 7, 900) for tenure in (15, 90)]
    df = spark.createDataFrame(rows, "frequency long, recency double, tenure double")
    model = M.PurchaseModel(0.7, 5.0, a, 1.3)
    series = [r[0] for r in df.select(M.expected_purchases_expr(26.0, model)).collect()]
    monkeypatch.setattr(M, "LONG_SERIES", -1000)
    integral = [r[0] for r in df.select(M.expected_purchases_expr(26.0, model)).collect()]
    assert integral == pytest.approx(series, rel=1e-9)


def test_purchase_fit_recovers_parameters(spark):
    rng = np.random.default_rng(5)
    rows = _simulate_bgnbd(rng, 4000, 0.9, 5.0, 1.2, 3.0, 40.0)
    df = spark.createDataFrame(rows, "customer_id long, frequency long, recency double, tenure double")
    fit = M.fit_purchase_model(df, penalizer=0.0)
    assert fit.report.converged
    assert fit.r == pytest.approx(0.9, rel=0.2)
    assert fit.alpha == pytest.approx(5.0, rel=0.25)
    assert fit.a == pytest.approx(1.2, rel=0.5)
    assert fit.b == pytest.approx(3.0, rel=0.6)


def test_spend_fit_recovers_parameters(spark):
    rng = np.random.default_rng(11)
    p, q, v = 4.0, 3.0, 20.0
    nu = rng.gamma(q, 1 / v, 5000)
    x = rng.integers(2, 12, 5000)
    m = np.array([rng.gamma(p, 1 / nu[i], x[i]).mean() for i in range(5000)])
    df = spark.createDataFrame([(i, int(x[i]), float(m[i])) for i in range(5000)], "customer_id long, frequency long, monetary double")
    fit = M.fit_spend_model(df, penalizer=0.0)
    assert fit.report.converged
    assert fit.p == pytest.approx(p, rel=0.15)
    assert fit.q == pytest.approx(q, rel=0.3)
    assert fit.v == pytest.approx(v, rel=0.35)


def test_fit_gradient_is_zero_at_result(spark, mid_dir):
    inputs = L.clv_model_inputs(spark, mid_dir)
    fit = M.fit_spend_model(inputs, 0.01)
    assert fit.report.grad_norm < 1e-5
    assert fit.q <= 1 or fit.q > 0


def test_fit_rejects_bad_input(spark):
    empty = spark.createDataFrame([], "frequency long, recency double, tenure double, monetary double")
    with pytest.raises(M.ModelInputError):
        M.fit_purchase_model(empty)
    bad = spark.createDataFrame([(3, 10.0, 5.0)], "frequency long, recency double, tenure double")
    with pytest.raises(M.ModelInputError):
        M.fit_purchase_model(bad)
    nonpos = spark.createDataFrame([(3, 0.0)], "frequency long, monetary double")
    with pytest.raises(M.ModelInputError):
        M.fit_spend_model(nonpos)


# Transactions built from the star-schema tables with key arithmetic, giving
# nulls, cancellations, outliers and churn; the fits on them have known values.
STAR_VIEW = """
SELECT
  CASE WHEN o_orderkey % 47 = 0 THEN 'C' ELSE '' END || CAST(o_orderkey AS STRING) AS invoice,
  CAST(l_partkey AS STRING) AS stock_code,
  CASE WHEN l_partkey % 199 <> 0 THEN p_name END AS description,
  CAST(l_quantity AS BIGINT)
    * CASE WHEN o_orderkey % 47 = 0 OR (l_orderkey + l_partkey) % 401 = 0 THEN -1 ELSE 1 END
    * CASE WHEN (l_orderkey + l_partkey) % 503 = 1 THEN 100 ELSE 1 END AS quantity,
  CAST(o_orderdate AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, 480 + CAST(o_orderkey % 600 AS INT), 0) AS invoice_ts,
  CAST(FLOOR(l_extendedprice / 100) * (1 + o_custkey % 3)
    * CASE (l_orderkey + l_partkey) % 307 WHEN 2 THEN 0 WHEN 3 THEN 200 ELSE 1 END
    * CASE WHEN o_custkey % 211 = 5 THEN 0 ELSE 1 END AS DOUBLE) / 100 AS price,
  CASE WHEN o_orderkey % 13 <> 0 THEN o_custkey END AS customer_id,
  CASE WHEN c_nationkey < 20 THEN 'United Kingdom' ELSE n_name END AS country
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN part ON l_partkey = p_partkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
WHERE year(o_orderdate) <= 1996 + o_custkey % 8
"""


def test_fits_on_star_schema_view(spark, small_dir):
    for name in ("lineitem", "orders", "part", "customer", "nation"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").createOrReplaceTempView(name)
    lines = spark.sql(STAR_VIEW)
    assert lines.count() == 4576
    inputs = L.customer_model_inputs(lines, dt.datetime(2001, 8, 3))
    assert inputs.count() == 119
    pm = M.fit_purchase_model(inputs, 0.001)
    sm = M.fit_spend_model(inputs, 0.01)
    for got, want in [(pm.r, 6.95547), (pm.alpha, 195.198), (pm.a, 0.79065), (pm.b, 5.92055)]:
        assert got == pytest.approx(want, rel=1e-3)
    assert pm.objective == pytest.approx(-8.1525700, abs=1e-6)
    for got, want in [(sm.p, 3.37353), (sm.q, 0.23636), (sm.v, 3.33398)]:
        assert got == pytest.approx(want, rel=1e-3)
    assert sm.objective == pytest.approx(9.5194482, abs=1e-6)
    assert not math.isnan(pm.objective)
    assert F is not None
