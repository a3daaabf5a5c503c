"""The lifetime-value job: invoice lines to tiered, scored United Kingdom customers.

Filters lines to one country, complete and positive purchases; caps quantity
and price at their outlier fences; reduces to per-customer model inputs; fits
the BG/NBD and Gamma-Gamma models once; predicts expected purchases, expected
order value and discounted lifetime value; scales it to 1..100 and assigns
quartile tiers.  Functions taking ``(spark, folder)`` read ``invoice_lines``
from one folder and return one result table each; those with fixed model
parameters score without fitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clv as C
from ..operators import models as M
from ..operators.cleaning import DEFAULT_COUNTRY, clv_clean
from ..operators.lifetime import DEFAULT_AS_OF, lifetime_metrics, model_inputs
from ..operators.outliers import Fence, approx_outlier_fences, cap_outliers, fences_table, outlier_fences
from ..operators.profiling import describe_numeric
from ..session import materialize, run_concurrently, values_of
from ..sources import sinks
from ..sources import tables as S

# Model parameters for scoring without a fit, e.g. to compare runs or to
# check the scoring formulas against published values.
FIXED_PURCHASE = M.PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
FIXED_SPEND = M.SpendModel(p=6.25, q=3.74, v=15.44)
DEFAULT_DISCOUNT = 0.01
PURCHASE_PENALIZER = 0.001
SPEND_PENALIZER = 0.01


def capped_lines(
    lines: DataFrame, country: str | None = DEFAULT_COUNTRY, fences: dict[str, Fence] | None = None
) -> tuple[DataFrame, dict[str, Fence]]:
    """Filtered lines with quantity and price clamped to their fences, plus the fences.

    With ``country=None`` lines of every country are kept.
    """
    clean = clv_clean(lines, country) if country is not None else _clean_all(lines)
    fences = fences or outlier_fences(clean, ("quantity", "price"))
    capped = cap_outliers(clean, ("quantity", "price"), fences)
    return capped.withColumn("total_price", F.col("quantity") * F.col("price")), fences


def _clean_all(lines: DataFrame) -> DataFrame:
    from ..operators.cleaning import drop_cancellations, drop_incomplete, filter_positive_quantity

    return lines.transform(drop_incomplete).transform(drop_cancellations).transform(filter_positive_quantity)


def capping_report(clean: DataFrame, capped: DataFrame) -> DataFrame:
    """Statistics of the numeric columns before and after capping, one table."""
    stages = [
        describe_numeric(lines, ["quantity", "price", "customer_id"]).select(F.lit(stage).alias("stage"), "*")
        for stage, lines in (("before", clean), ("after", capped))
    ]
    return stages[0].unionByName(stages[1])


def customer_model_inputs(
    lines: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    country: str | None = DEFAULT_COUNTRY,
) -> DataFrame:
    """Materialized ``customer_id, recency, tenure, frequency, monetary`` of repeat customers."""
    capped, _ = capped_lines(lines, country)
    return materialize(model_inputs(lifetime_metrics(capped, as_of)))


def fit_models(
    inputs: DataFrame, purchase_penalizer: float = PURCHASE_PENALIZER, spend_penalizer: float = SPEND_PENALIZER
) -> tuple[M.PurchaseModel, M.SpendModel]:
    """Both models fitted to the same customers, side by side."""
    purchase, spend = values_of(
        run_concurrently(
            lambda: M.fit_purchase_model(inputs, purchase_penalizer),
            lambda: M.fit_spend_model(inputs, spend_penalizer),
        )
    )
    return purchase, spend


def score_customers(
    inputs: DataFrame,
    purchase: M.PurchaseModel,
    spend: M.SpendModel,
    horizons: dict[str, int] | None = None,
    discount_rate: float = DEFAULT_DISCOUNT,
) -> DataFrame:
    """Add expected purchases (1 and 4 weeks), expected order value and lifetime values."""
    horizons = horizons or {"clv": 6}
    withp = M.add_expected_purchases(
        inputs, purchase, {"expected_purc_1_week": 1.0, "expected_purc_1_month": float(M.WEEKS_PER_PURCHASE_MONTH)}
    ).withColumn("expected_average_profit", M.expected_average_profit_expr(spend))
    return M.add_lifetime_values(withp, purchase, spend, horizons, discount_rate, profit_col="expected_average_profit")


def scale_and_tier(scored: DataFrame) -> DataFrame:
    """Min-max scale ``clv`` to 1..100 and add quartile tiers; ``scored`` is materialized first."""
    base = materialize(scored)
    return C.clv_segment(C.minmax_scale(base, "clv", "scaled_cltv"))


def clv_prediction(
    lines: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    country: str | None = DEFAULT_COUNTRY,
    months: int = 6,
    discount_rate: float = DEFAULT_DISCOUNT,
    purchase_penalizer: float = PURCHASE_PENALIZER,
    spend_penalizer: float = SPEND_PENALIZER,
    models: tuple[M.PurchaseModel, M.SpendModel] | None = None,
) -> DataFrame:
    """Invoice lines to the scored customer table: one fit of each model for all columns."""
    inputs = customer_model_inputs(lines, as_of, country)
    purchase, spend = models or fit_models(inputs, purchase_penalizer, spend_penalizer)
    scored = score_customers(inputs, purchase, spend, {"clv": months}, discount_rate)
    return scale_and_tier(scored).select(*C.CLV_COLUMNS)


def run_clv_job(
    lines: DataFrame,
    url: str,
    out_dir: str,
    properties: dict[str, str] | None = None,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    country: str = DEFAULT_COUNTRY,
    table: str = "cltv_prediction",
) -> DataFrame:
    """Score customers, write the capping statistics and replace the SQL table.

    Writes ``<out_dir>/capping_report`` and replaces ``table`` at ``url`` with
    the scored customers; credentials come in ``properties``.
    """
    clean = clv_clean(lines, country)
    fences = outlier_fences(clean)
    capped, _ = capped_lines(lines, country, fences)
    sinks.write_parquet(capping_report(clean, capped), f"{out_dir}/capping_report")
    result = clv_prediction(lines, as_of, country)
    sinks.write_table(result, url, table, properties)
    return result


# Tables of one folder ---------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return S.lines(spark, folder)


def uk_lines(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.cleaning import filter_country

    return filter_country(_lines(spark, folder))


def complete_lines(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.cleaning import drop_incomplete

    return drop_incomplete(_lines(spark, folder))


def non_cancelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.cleaning import drop_cancellations

    return drop_cancellations(_lines(spark, folder))


def positive_quantity_lines(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.cleaning import filter_positive_quantity

    return filter_positive_quantity(_lines(spark, folder))


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.cleaning import line_total

    return line_total(_lines(spark, folder))


def clv_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return clv_clean(_lines(spark, folder))


def outlier_fences_table(spark: SparkSession, folder: str) -> DataFrame:
    return fences_table(spark, outlier_fences(clv_clean(_lines(spark, folder))))


def approx_outlier_fences_table(spark: SparkSession, folder: str) -> DataFrame:
    return fences_table(spark, approx_outlier_fences(clv_clean(_lines(spark, folder))))


def capped_lines_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Capped lines; statistics before and after capping go to ``<out_dir>/capping_report``."""
    lines = _lines(spark, folder)
    capped, _ = capped_lines(lines)
    out = sinks.output_folder(spark, "capped-lines", out_dir)
    sinks.write_parquet(capping_report(clv_clean(lines), capped), f"{out}/capping_report")
    return capped


def capping_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the lifetime-value job's lines before and after capping."""
    lines = _lines(spark, folder)
    return capping_report(clv_clean(lines), capped_lines(lines)[0])


def lifetime_metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    capped, _ = capped_lines(_lines(spark, folder))
    return lifetime_metrics(capped)


def clv_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return customer_model_inputs(_lines(spark, folder))


def rfm_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Customers scored by the segmentation job and by the lifetime-value job."""
    from ..operators.cleaning import rfm_clean
    from ..operators.rfm import filter_positive_monetary, rfm_metrics

    lines = _lines(spark, folder)
    rfm_n = rfm_metrics(rfm_clean(lines)).transform(filter_positive_monetary).count()
    clv_n = customer_model_inputs(lines).count()
    return spark.createDataFrame([(rfm_n, clv_n)], "rfm_customers long, clv_customers long")


def _fit_row_purchase(model: M.PurchaseModel):
    return (model.r, model.alpha, model.a, model.b, model.objective)


def bgnbd_fit(spark: SparkSession, folder: str, penalizer: float = PURCHASE_PENALIZER) -> DataFrame:
    model = M.fit_purchase_model(clv_model_inputs(spark, folder), penalizer)
    return spark.createDataFrame([_fit_row_purchase(model)], "r double, alpha double, a double, b double, objective double")


def gamma_gamma_fit(spark: SparkSession, folder: str, penalizer: float = SPEND_PENALIZER) -> DataFrame:
    model = M.fit_spend_model(clv_model_inputs(spark, folder), penalizer)
    return spark.createDataFrame([(model.p, model.q, model.v, model.objective)], "p double, q double, v double, objective double")


def model_fit_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Iterations, evaluations, gradient norm, objective and convergence of both fits."""
    inputs = clv_model_inputs(spark, folder)
    rows = []
    fits = run_concurrently(
        lambda: M.fit_purchase_model(inputs, PURCHASE_PENALIZER),
        lambda: M.fit_spend_model(inputs, SPEND_PENALIZER),
    )
    for name, (ok, value) in zip(("bgnbd", "gamma_gamma"), fits):
        if ok:
            rep = value.report
            rows.append((name, rep.iterations, rep.evaluations, rep.grad_norm, rep.objective, rep.converged, None))
        elif isinstance(value, (M.ConvergenceError, M.ModelInputError)):
            rows.append((name, None, None, None, None, False, str(value)))
        else:
            raise value
    return spark.createDataFrame(
        rows,
        "model string, iterations int, evaluations int, grad_norm double, objective double, converged boolean, error string",
    )


def expected_purchases(spark: SparkSession, folder: str) -> DataFrame:
    inputs = clv_model_inputs(spark, folder)
    scored = M.add_expected_purchases(
        inputs, FIXED_PURCHASE, {"expected_purc_1_week": 1.0, "expected_purc_1_month": float(M.WEEKS_PER_PURCHASE_MONTH)}
    )
    return scored.select("customer_id", "frequency", "recency", "tenure", "expected_purc_1_week", "expected_purc_1_month")


def expected_average_profit(spark: SparkSession, folder: str) -> DataFrame:
    inputs = clv_model_inputs(spark, folder)
    return inputs.select(
        "customer_id", "frequency", "monetary", M.expected_average_profit_expr(FIXED_SPEND).alias("expected_average_profit")
    )


def clv_fixed_params(spark: SparkSession, folder: str) -> DataFrame:
    inputs = clv_model_inputs(spark, folder)
    out = M.add_lifetime_values(inputs, FIXED_PURCHASE, FIXED_SPEND, {"clv_1": 1, "clv_6": 6, "clv_12": 12}, DEFAULT_DISCOUNT)
    return out.select("customer_id", "clv_1", "clv_6", "clv_12")


def _fixed_scored(spark: SparkSession, folder: str) -> DataFrame:
    inputs = clv_model_inputs(spark, folder)
    return score_customers(inputs, FIXED_PURCHASE, FIXED_SPEND, {"clv": 6}, DEFAULT_DISCOUNT)


def _fixed_tiered(spark: SparkSession, folder: str) -> DataFrame:
    return scale_and_tier(_fixed_scored(spark, folder))


def clv_scaled(spark: SparkSession, folder: str) -> DataFrame:
    scored = materialize(_fixed_scored(spark, folder))
    return C.minmax_scale(scored, "clv", "scaled_cltv").select("customer_id", "clv", "scaled_cltv")


def clv_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return _fixed_tiered(spark, folder).select("customer_id", "scaled_cltv", "cltv_segment")


def clv_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.tier_counts(_fixed_tiered(spark, folder))


def clv_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.clv_segment_summary(_fixed_tiered(spark, folder))


def top_customers_expected_profit(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    profit = expected_average_profit(spark, folder)
    return C.top_customers(profit, "expected_average_profit", n, ["frequency", "monetary", "expected_average_profit"])


def _fixed_clv(spark: SparkSession, folder: str, horizons: dict[str, int]) -> DataFrame:
    inputs = clv_model_inputs(spark, folder)
    return M.add_lifetime_values(inputs, FIXED_PURCHASE, FIXED_SPEND, horizons, DEFAULT_DISCOUNT)


def top_customers_clv(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return C.top_customers(_fixed_clv(spark, folder, {"clv": 6}), "clv", n, ["clv"])


def clv_rank_slice(spark: SparkSession, folder: str, start: int = 10, stop: int = 30) -> DataFrame:
    return C.ranked_slice(_fixed_clv(spark, folder, {"clv": 6}), "clv", start, stop, ["clv"])


def compare_horizons(spark: SparkSession, folder: str, months: tuple[int, ...] = (1, 12), n: int = 10) -> DataFrame:
    """Top ``n`` customers by lifetime value at each horizon, one row per (months, rank)."""
    values = materialize(_fixed_clv(spark, folder, {f"clv_{m}": m for m in months}))
    parts = [
        C.top_customers(values.withColumn("clv", F.col(f"clv_{m}")), "clv", n, ["clv"]).select(
            F.lit(m).cast("int").alias("months"), "rank", "customer_id", "clv"
        )
        for m in months
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clv_prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    return clv_prediction(_lines(spark, folder))


def clv_publish_table(spark: SparkSession, folder: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Publish the scored customers to ``cltv_prediction`` at ``url`` when given; return the rows."""
    result = materialize(clv_prediction(_lines(spark, folder)))
    if url:
        sinks.write_table(result, url, "cltv_prediction", properties)
    return result
