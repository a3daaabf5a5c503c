"""BG/NBD purchase model and Gamma-Gamma spend model, fitted and scored on Spark.

Fitting is penalised maximum likelihood: minimise ``-mean(ll) + penalizer *
sum(parameter ** 2)`` over the logs of the parameters with BFGS.  Every
objective and gradient evaluation is one Spark aggregate, so customers never
leave the executors.  The purchase model sees customers only through their
frequency, recency and tenure, which are counts and whole days: customers who
share all three are grouped once and weighted, and no step scans customers
again.  While fitting BG/NBD, recency and
tenure are divided by the largest tenure and the fitted ``alpha`` is scaled
back afterwards; the penalty applies to the scaled ``alpha``.

Scoring is column arithmetic: conditional expected purchases (Fader, Hardie
and Lee 2005, eq. 10) with the Gauss hypergeometric series evaluated by a
per-row ``aggregate`` over a term sequence whose length follows from the
series' convergence rate, expected order value (Gamma-Gamma), and the
discounted lifetime value over monthly steps.

Frequency is the number of distinct invoices, as the models were fed in the
original analysis, not the number of repeat purchases.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.special import digamma, lgamma, np_digamma, np_lgamma, py_digamma, py_lgamma
from ..session import cached

log = logging.getLogger(__name__)

# Weeks in a month when lifetime value is summed over monthly steps from
# inputs in weeks, and the weeks of the "one month" purchase horizon.
WEEKS_PER_MONTH = 4.345
WEEKS_PER_PURCHASE_MONTH = 4


class ConvergenceError(RuntimeError):
    """Raised when the optimiser stops without meeting its gradient tolerance."""


class ModelInputError(ValueError):
    """Raised when the customer table cannot be fitted."""


@dataclass(frozen=True)
class FitReport:
    iterations: int
    evaluations: int
    grad_norm: float
    converged: bool
    objective: float
    history: tuple = field(default=(), repr=False)


@dataclass(frozen=True)
class PurchaseModel:
    """BG/NBD parameters with ``alpha`` in weeks."""

    r: float
    alpha: float
    a: float
    b: float
    objective: float | None = None
    report: FitReport | None = None


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma parameters."""

    p: float
    q: float
    v: float
    objective: float | None = None
    report: FitReport | None = None


# ---------------------------------------------------------------- optimiser


# Gradient size accepted when the line search can no longer decrease the
# objective measurably (sums of many rows are exact only to rounding).
NUMERICAL_GTOL = 1e-5
# Relative rounding of sums whose parts arrive in any order; near the optimum
# a full step may look that much worse without being so.
ROUNDING = 1e-13


def bfgs_steps(x0: np.ndarray, gtol: float = 1e-8, max_iter: int = 400):
    """BFGS with a backtracking Armijo line search, as a generator.

    It yields each point to evaluate and expects ``(objective, gradient)``
    sent back; its return value is ``(x, objective, FitReport)``.  Driving
    several of these in lockstep lets one Spark aggregate evaluate the
    points of many independent fits at once.  Convergence is a largest
    absolute gradient component below ``gtol``.
    """
    x = np.asarray(x0, dtype=float)
    f, g = yield x
    evals = 1
    h = np.eye(len(x))
    history = [(0, f, float(np.max(np.abs(g))))]
    for it in range(1, max_iter + 1):
        gnorm = float(np.max(np.abs(g)))
        if gnorm < gtol:
            return x, float(f), FitReport(it - 1, evals, gnorm, True, float(f), tuple(history))
        p = -h @ g
        slope = float(g @ p)
        if not slope < 0:
            h = np.eye(len(x))
            p = -g
            slope = float(g @ p)
        step, accepted = 1.0, False
        for _ in range(60):
            xn = x + step * p
            fn, gn = yield xn
            evals += 1
            if np.isfinite(fn) and fn <= f + 1e-4 * step * slope + ROUNDING * abs(f):
                accepted = True
                break
            step *= 0.5
        if not accepted:
            # No decrease is measurable any more: accept a point whose
            # gradient is already at the rounding level of the sums.
            gnorm = float(np.max(np.abs(g)))
            ok = gnorm < NUMERICAL_GTOL
            return x, f, FitReport(len(history) - 1, evals, gnorm, ok, f, tuple(history))
        s, y = xn - x, gn - g
        sy = float(s @ y)
        if sy > 1e-16:
            rho = 1.0 / sy
            eye = np.eye(len(x))
            h = (eye - rho * np.outer(s, y)) @ h @ (eye - rho * np.outer(y, s)) + rho * np.outer(s, s)
        x, f, g = xn, fn, gn
        history.append((it, f, float(np.max(np.abs(g)))))
        if float(np.max(np.abs(s))) < 1e-14:
            # The step no longer moves the point: as above, the gradient is
            # only as exact as the sums behind it.
            gnorm = float(np.max(np.abs(g)))
            ok = gnorm < NUMERICAL_GTOL
            return x, f, FitReport(len(history) - 1, evals, gnorm, ok, f, tuple(history))
    gnorm = float(np.max(np.abs(g)))
    return x, f, FitReport(len(history) - 1, evals, gnorm, gnorm < gtol, f, tuple(history))


def minimize_bfgs(
    fg: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    gtol: float = 1e-8,
    max_iter: int = 400,
) -> tuple[np.ndarray, float, FitReport]:
    """Minimise ``fg`` (objective and gradient at a point) with :func:`bfgs_steps`."""
    return run_lockstep({0: bfgs_steps(x0, gtol, max_iter)}, lambda points: {k: fg(x) for k, x in points.items()})[0]


def run_lockstep(steps: dict, evaluate: Callable[[dict], dict]) -> dict:
    """Drive several optimiser generators together.

    ``evaluate`` gets ``{key: point}`` for every unfinished optimiser and
    returns ``{key: (objective, gradient)}``; it is called once per round.
    Returns ``{key: result}``.
    """
    points = {k: next(gen) for k, gen in steps.items()}
    results = {}
    while points:
        values = evaluate(points)
        following = {}
        for k, gen in steps.items():
            if k not in points:
                continue
            try:
                following[k] = gen.send(values[k])
            except StopIteration as stop:
                results[k] = stop.value
        points = following
    return results


# ----------------------------------------------------------------- BG/NBD


class _ColumnMath:
    """Special functions on columns, for formulas shared with the NumPy path."""

    lgamma = staticmethod(lgamma)
    digamma = staticmethod(digamma)
    log = staticmethod(F.log)


class _ArrayMath:
    """Special functions on NumPy arrays."""

    lgamma = staticmethod(np_lgamma)
    digamma = staticmethod(np_digamma)
    log = staticmethod(np.log)


# Fits run together in one lockstep loop; their parameters are broadcast.
WAVE = 10_000
GROUP = "_fit_group"


def _bgnbd_count_terms(x, r: float, alpha: float, a: float, b: float, lib):
    """The BG/NBD log-likelihood terms that depend on a customer only through ``x``."""
    ll = (
        lib.lgamma(x + r) - math.lgamma(r) + r * math.log(alpha)
        + math.lgamma(a + b) + lib.lgamma(x + b) - math.lgamma(b) - lib.lgamma(x + (a + b))
    )
    psi_abx = lib.digamma(x + (a + b))
    d_r = lib.digamma(x + r) - py_digamma(r) + math.log(alpha)
    d_alpha = x * 0.0 + r / alpha
    d_a = py_digamma(a + b) - psi_abx
    d_b = py_digamma(a + b) - py_digamma(b) + lib.digamma(x + b) - psi_abx
    return ll, (d_r, d_alpha, d_a, d_b)


def _bgnbd_row_part(x: Column, tx: Column, big_t: Column, r, alpha, a, b):
    """The remaining per-customer term: ``log(exp(A3) + [x > 0] exp(A4))`` and its gradient.

    The parameters may be numbers or columns (one fit per group).
    """
    r, alpha, a, b = (p if isinstance(p, Column) else F.lit(float(p)) for p in (r, alpha, a, b))
    rx = x + r
    log_alpha_t = F.log(big_t + alpha)
    log_alpha_tx = F.log(tx + alpha)
    repeat = x > 0
    xb = F.greatest(x, F.lit(1.0))
    a3 = -rx * log_alpha_t
    a4 = F.log(a) - F.log(xb + b - 1) - rx * log_alpha_tx
    top = F.when(repeat, F.greatest(a3, a4)).otherwise(a3)
    e3 = F.exp(a3 - top)
    e4 = F.when(repeat, F.exp(a4 - top)).otherwise(F.lit(0.0))
    total = e3 + e4
    w3, w4 = e3 / total, e4 / total
    ll = top + F.log(total)
    d_r = -w3 * log_alpha_t - w4 * log_alpha_tx
    d_alpha = -w3 * rx / (big_t + alpha) - w4 * rx / (tx + alpha)
    d_a = w4 / a
    d_b = -w4 / (xb + b - 1)
    return ll, (d_r, d_alpha, d_a, d_b)


def bgnbd_log_likelihood(
    df: DataFrame, model: PurchaseModel, frequency="frequency", recency="recency", tenure="tenure"
) -> DataFrame:
    """Per-customer BG/NBD log-likelihood column ``ll`` (times in the model's units)."""
    x = F.col(frequency).cast("double")
    args = (model.r, model.alpha, model.a, model.b)
    count_ll, _ = _bgnbd_count_terms(x, *args, _ColumnMath)
    row_ll, _ = _bgnbd_row_part(x, F.col(recency), F.col(tenure), *args)
    return df.withColumn("ll", count_ll + row_ll)


def _group_checks(df: DataFrame, x: str, tx: str | None, big_t: str | None, m: str | None) -> dict:
    """Per fit group: row count and counts of rows the models cannot take."""
    xc = F.col(x)
    aggs = [F.count("*").alias("n"), F.count_if(xc.isNull() | (xc < 0) | (xc != F.floor(xc))).alias("bad_x")]
    if big_t:
        aggs += [
            F.max(big_t).alias("max_t"),
            F.count_if(F.col(tx) > F.col(big_t)).alias("tx_above_t"),
            F.count_if(F.col(tx).isNull() | F.col(big_t).isNull() | (F.col(tx) < 0)).alias("bad_t"),
        ]
    if m:
        aggs.append(F.count_if(F.col(m).isNull() | (F.col(m) <= 0)).alias("bad_m"))
    return {r[GROUP]: r.asDict() for r in df.groupBy(GROUP).agg(*aggs).collect()}  # one row per fit


def _input_error(row: dict | None, needs_time: bool, needs_spend: bool) -> str | None:
    if not row or row["n"] == 0:
        return "no customers to fit"
    if row["bad_x"]:
        return f"{row['bad_x']} customers have a negative, fractional or missing frequency"
    if needs_time and row["tx_above_t"]:
        return f"{row['tx_above_t']} customers have recency above tenure"
    if needs_time and row["bad_t"]:
        return f"{row['bad_t']} customers have a missing or negative recency or tenure"
    if needs_time and not row["max_t"] > 0:
        return "largest tenure is zero"
    if needs_spend and row["bad_m"]:
        return f"{row['bad_m']} customers have a non-positive or missing spend"
    return None


class _CountSums:
    """Sums over customers of terms that depend on a customer only through ``x``, per fit group.

    They come from the frequency histogram.  Its size has a bound: ``k``
    different frequencies take at least ``k (k + 1) / 2`` invoices, so a
    trillion invoices give under 1.5 million rows of two numbers.
    """

    def __init__(self, rows: DataFrame):
        self.hist: dict = {}
        for r in rows.groupBy(GROUP, "x").agg(F.sum("w").cast("double").alias("n_x")).toLocalIterator():
            self.hist.setdefault(r[GROUP], []).append((r["x"], r["n_x"]))
        self.hist = {k: np.array(pairs, dtype=float).T for k, pairs in self.hist.items()}

    def sums(self, key, terms) -> np.ndarray:
        xs, ns = self.hist[key]
        ll, grads = terms(xs, _ArrayMath)
        return np.array([float(np.sum(ns * part)) for part in (ll, *grads)])


def _in_waves(keys: list, size: int, start: Callable, evaluate: Callable) -> dict:
    """Results of :func:`run_lockstep` for all ``keys``, at most ``WAVE`` of them at a time."""
    results: dict = {}
    for i in range(0, len(keys), WAVE):
        results |= run_lockstep({k: start(np.zeros(size)) for k in keys[i : i + WAVE]}, evaluate)
    return results


def _objective(n: int, penalizer: float, theta: np.ndarray, sums: np.ndarray) -> tuple[float, np.ndarray]:
    """``-mean(ll) + penalizer |theta|^2`` and its gradient in ``log(theta)``."""
    if not np.all(np.isfinite(sums)):
        return math.inf, np.zeros(len(theta))
    f = -sums[0] / n + penalizer * float(theta @ theta)
    grad_theta = -sums[1:] / n + 2 * penalizer * theta
    return f, grad_theta * theta


def _grouped_sums(rows: DataFrame, points: dict, names: tuple[str, ...], build) -> dict:
    """One aggregate: per group, the sums of ``build(param columns)``, weighted by ``w``, at that group's point."""
    spark = rows.sparkSession
    keys = list(points)
    if len(keys) == 1:
        # One fit: the parameters are literals and the sums a global aggregate, no shuffle.
        (k,) = keys
        exprs = build(*[F.lit(float(v)) for v in np.exp(points[k])])
        got = rows.where(F.col(GROUP) == F.lit(k)).agg(*[F.sum(e * F.col("w")) for e in exprs]).first()
        return {k: None if any(v is None for v in got) else np.array(list(got), dtype=float)}
    params = spark.createDataFrame(
        [(k, *[float(v) for v in np.exp(points[k])]) for k in keys],
        ", ".join([f"{GROUP} {rows.schema[GROUP].dataType.simpleString()}"] + [f"_{n} double" for n in names]),
    )
    joined = rows.join(F.broadcast(params), GROUP)
    exprs = build(*[F.col(f"_{n}") for n in names])
    out = joined.groupBy(GROUP).agg(*[F.sum(e * F.col("w")).alias(f"_s{i}") for i, e in enumerate(exprs)]).collect()
    got = {r[GROUP]: [r[f"_s{i}"] for i in range(len(exprs))] for r in out}
    return {k: (None if k not in got or any(v is None for v in got[k]) else np.array(got[k], dtype=float)) for k in keys}


def _with_group(customers: DataFrame, group: str | None) -> DataFrame:
    return customers.withColumn(GROUP, F.col(group) if group else F.lit(0))


def fit_purchase_models(
    customers: DataFrame,
    penalizers: dict | float = 0.001,
    group: str | None = None,
    frequency: str = "frequency",
    recency: str = "recency",
    tenure: str = "tenure",
    gtol: float = 1e-8,
    max_iter: int = 400,
) -> dict:
    """Penalised maximum-likelihood BG/NBD fits, one per value of ``group``, run together.

    ``penalizers`` maps a group to its penalty weight (or is one weight for
    all).  Each optimiser round is one Spark aggregate of the
    recency-dependent term over the grouped customers of every unfinished fit, plus sums
    over the small frequency histogram.  Returns ``{group: model}``,
    where a fit that cannot run or does not converge maps to the error.
    """
    data = _with_group(customers, group)
    checks = _group_checks(data, frequency, recency, tenure, None)
    models: dict = {}
    scales = {}
    for k, row in checks.items():
        err = _input_error(row, True, False)
        if err:
            models[k] = ModelInputError(err)
        else:
            scales[k] = float(row["max_t"])
    if not scales:
        return models
    scale_table = data.sparkSession.createDataFrame(
        list(scales.items()), f"{GROUP} {data.schema[GROUP].dataType.simpleString()}, _scale double"
    )
    scaled = data.join(F.broadcast(scale_table), GROUP).select(
        GROUP,
        F.col(frequency).cast("double").alias("x"),
        (F.col(recency) / F.col("_scale")).alias("tx"),
        (F.col(tenure) / F.col("_scale")).alias("T"),
    )
    grouped = scaled.groupBy(GROUP, "x", "tx", "T").agg(F.count("*").alias("w"))
    penalty = (lambda k: penalizers[k]) if isinstance(penalizers, dict) else (lambda k: float(penalizers))
    with cached(grouped) as rows:
        counts = _CountSums(rows)

        def evaluate(points: dict) -> dict:
            row_sums = _grouped_sums(
                rows,
                points,
                ("r", "alpha", "a", "b"),
                lambda r, al, a, b: (lambda ll, gr: (ll, *gr))(
                    *_bgnbd_row_part(F.col("x"), F.col("tx"), F.col("T"), r, al, a, b)
                ),
            )
            out = {}
            for k, u in points.items():
                theta = np.exp(u)
                if row_sums[k] is None:
                    out[k] = (math.inf, np.zeros(4))
                    continue
                total = row_sums[k] + counts.sums(k, lambda x, lib: _bgnbd_count_terms(x, *theta, lib))
                out[k] = _objective(int(checks[k]["n"]), penalty(k), theta, total)
            return out

        results = _in_waves(list(scales), 4, lambda x: bfgs_steps(x, gtol, max_iter), evaluate)
    for k, (u, f, report) in results.items():
        if not report.converged:
            models[k] = ConvergenceError(f"BG/NBD fit did not converge: {report}")
            continue
        r, alpha_s, a, b = np.exp(u)
        models[k] = PurchaseModel(float(r), float(alpha_s * scales[k]), float(a), float(b), float(f), report)
    return models


def _single(models: dict):
    model = models.get(0, ModelInputError("no customers to fit"))
    if isinstance(model, Exception):
        raise model
    return model


def fit_purchase_model(
    customers: DataFrame,
    penalizer: float = 0.001,
    frequency: str = "frequency",
    recency: str = "recency",
    tenure: str = "tenure",
    gtol: float = 1e-8,
    max_iter: int = 400,
) -> PurchaseModel:
    """Penalised maximum-likelihood BG/NBD fit on ``frequency``, ``recency``, ``tenure``.

    Raises :class:`ModelInputError` on empty input or recency above tenure
    and :class:`ConvergenceError` when BFGS stops short of its tolerance.
    """
    return _single(fit_purchase_models(customers, penalizer, None, frequency, recency, tenure, gtol, max_iter))


# ------------------------------------------------------------ Gamma-Gamma


def _gg_count_terms(x, p: float, q: float, v: float, lib):
    """Gamma-Gamma terms that depend on a customer only through ``x``."""
    px = x * p
    psi_pxq = lib.digamma(px + q)
    ll = lib.lgamma(px + q) - lib.lgamma(px) - math.lgamma(q) + q * math.log(v) + px * lib.log(x)
    d_p = x * (psi_pxq - lib.digamma(px) + lib.log(x))
    d_q = psi_pxq - py_digamma(q) + math.log(v)
    d_v = x * 0.0 + q / v
    return ll, (d_p, d_q, d_v)


def _gg_row_part(x: Column, m: Column, p, q, v):
    """Per-customer Gamma-Gamma terms that involve the spend, and their gradient."""
    log_xmv = F.log(x * m + v)
    ll = (x * p - 1) * F.log(m) - (x * p + q) * log_xmv
    return ll, (x * (F.log(m) - log_xmv), -log_xmv, -(x * p + q) / (x * m + v))


def gamma_gamma_log_likelihood(df: DataFrame, model: SpendModel, frequency="frequency", monetary="monetary") -> DataFrame:
    """Per-customer Gamma-Gamma log-likelihood column ``ll``."""
    x = F.col(frequency).cast("double")
    m = F.col(monetary)
    count_ll, _ = _gg_count_terms(x, model.p, model.q, model.v, _ColumnMath)
    rest, _ = _gg_row_part(x, m, F.lit(model.p), F.lit(model.q), F.lit(model.v))
    return df.withColumn("ll", count_ll + rest)


def fit_spend_models(
    customers: DataFrame,
    penalizers: dict | float = 0.01,
    group: str | None = None,
    frequency: str = "frequency",
    monetary: str = "monetary",
    gtol: float = 1e-8,
    max_iter: int = 400,
) -> dict:
    """Penalised maximum-likelihood Gamma-Gamma fits, one per value of ``group``, run together.

    Returns ``{group: model or error}``.  ``q`` is not constrained; a fitted
    ``q <= 1`` is logged as a warning, since the population mean spend
    ``p v / (q - 1)`` is then undefined.
    """
    data = _with_group(customers, group)
    checks = _group_checks(data, frequency, None, None, monetary)
    models: dict = {}
    ok = []
    for k, row in checks.items():
        err = _input_error(row, False, True)
        if err:
            models[k] = ModelInputError(err)
        else:
            ok.append(k)
    if not ok:
        return models
    prepared = data.where(F.col(GROUP).isin(ok)).select(
        GROUP, F.col(frequency).cast("double").alias("x"), F.col(monetary).alias("m"), F.lit(1).alias("w")
    )
    penalty = (lambda k: penalizers[k]) if isinstance(penalizers, dict) else (lambda k: float(penalizers))
    with cached(prepared) as rows:
        counts = _CountSums(rows)

        def evaluate(points: dict) -> dict:
            row_sums = _grouped_sums(
                rows,
                points,
                ("p", "q", "v"),
                lambda p, q, v: (lambda ll, gr: (ll, *gr))(*_gg_row_part(F.col("x"), F.col("m"), p, q, v)),
            )
            out = {}
            for k, u in points.items():
                theta = np.exp(u)
                if row_sums[k] is None:
                    out[k] = (math.inf, np.zeros(3))
                    continue
                total = row_sums[k] + counts.sums(k, lambda x, lib: _gg_count_terms(x, *theta, lib))
                out[k] = _objective(int(checks[k]["n"]), penalty(k), theta, total)
            return out

        results = _in_waves(ok, 3, lambda x: bfgs_steps(x, gtol, max_iter), evaluate)
    for k, (u, f, report) in results.items():
        if not report.converged:
            models[k] = ConvergenceError(f"Gamma-Gamma fit did not converge: {report}")
            continue
        p, q, v = (float(t) for t in np.exp(u))
        if q <= 1:
            log.warning("spend model q = %.5f <= 1: the population mean spend is undefined", q)
        models[k] = SpendModel(p, q, v, float(f), report)
    return models


def fit_spend_model(
    customers: DataFrame,
    penalizer: float = 0.01,
    frequency: str = "frequency",
    monetary: str = "monetary",
    gtol: float = 1e-8,
    max_iter: int = 400,
) -> SpendModel:
    """Penalised maximum-likelihood Gamma-Gamma fit on frequency and spend per invoice.

    Only four sums over the customers depend on the parameters through
    ``v``; each optimiser step computes them in one aggregate.
    """
    return _single(fit_spend_models(customers, penalizer, None, frequency, monetary, gtol, max_iter))


# ---------------------------------------------------------------- scoring

SERIES_TOLERANCE = 1e-17
#: Terms above which the series of expected purchases gives way to the integral.
LONG_SERIES = 1_000


def purchases_while_alive(k: Column, x: Column, model: PurchaseModel) -> Column:
    """Expected purchases of a customer who is still active, over ``k`` times the exposure so far.

    It is the mean of ``(1 - (1 + p k)^-(r+x)) / p`` for a dropout chance ``p``
    with a Beta(a, b+x) distribution.  The trapezoid rule over the log odds of
    ``p`` converges exponentially, whatever ``k``.  Beyond both ends the terms
    are geometric, so their sums are added in closed form.
    """
    r, a, later = model.r, model.a, x + model.b
    width = min(0.25, 0.5 / math.sqrt(a))
    low = F.floor((-F.log1p(later + a) - F.log1p(k * (x + r)) - 38) / width).cast("int")
    high = math.ceil((40 + math.log1p(a)) / width)
    log_beta = lgamma(later) + py_lgamma(a) - lgamma(later + a)

    def term(j: Column, log_beta: Column) -> Column:
        y = j * width
        tail = F.log1p(F.exp(-F.abs(y)))
        log_p, log_rest = F.least(y, F.lit(0.0)) - tail, -F.greatest(y, F.lit(0.0)) - tail
        value = -F.expm1(-(x + r) * F.log1p(F.exp(log_p) * k))
        return F.exp(log_p * (a - 1) + log_rest * later + F.log(value) - log_beta) * width

    def mean(log_beta: Column) -> Column:
        inner = F.aggregate(F.sequence(low, F.lit(high)), F.lit(0.0), lambda total, j: total + term(j, log_beta))
        return inner + term(low, log_beta) / math.expm1(a * width) + term(F.lit(high), log_beta) / F.expm1(later * width)

    return F.transform(F.array(log_beta), mean)[0]


def expected_purchases_expr(
    t: float,
    model: PurchaseModel,
    frequency: Column | str = "frequency",
    recency: Column | str = "recency",
    tenure: Column | str = "tenure",
) -> Column:
    """Expected purchases in the next ``t`` time units, given the customer's history.

    ``Y = c/(a-1) (1 - (1-z)^(r+x) 2F1(r+x, b+x; c; z)) / D`` with
    ``c = a+b+x-1`` and ``z = t/(alpha+T+t)``.  The series is evaluated in its
    Euler-transformed form ``(1-z)^(a-1) 2F1(a+b-1-r, a-1; c; z)``, which does
    not overflow for large frequencies, and with the factor ``1/(a-1)`` taken
    into the series so that ``a`` near 1 is not a singularity.  Where ``z`` is
    so near 1 that the series is long, :func:`purchases_while_alive` takes its
    place.  ``D`` is evaluated in log space.
    """
    if t <= 0:
        return F.lit(0.0)
    x = (F.col(frequency) if isinstance(frequency, str) else frequency).cast("double")
    tx = F.col(recency) if isinstance(recency, str) else recency
    big_t = F.col(tenure) if isinstance(tenure, str) else tenure
    r, alpha, a, b = model.r, model.alpha, model.a, model.b
    c = x + (a + b - 1)
    eps = a - 1
    z = F.lit(t) / (big_t + (alpha + t))
    log1mz = F.log1p(-z)
    a_prime = a + b - 1 - r
    extra = int(math.ceil(2 * max(abs(a), abs(a_prime), 1.0))) + 30
    needed = F.greatest(F.lit(10), F.ceil(F.lit(math.log(SERIES_TOLERANCE)) / -F.log1p((big_t + alpha) / t)) + extra)
    long = needed > LONG_SERIES + extra
    terms = F.when(long, 1).otherwise(needed).cast("int")
    first = F.lit(a_prime) * z / c

    def step(acc, j):
        jd = j.cast("double")
        nxt = acc["v"] * (jd + a_prime) * (jd + eps) * z / ((c + jd) * (jd + 1))
        return F.struct(nxt.alias("v"), (acc["s"] + acc["v"]).alias("s"))

    series = F.aggregate(
        F.sequence(F.lit(1), terms),
        F.struct(first.alias("v"), F.lit(0.0).alias("s")),
        step,
        lambda acc: acc["s"],
    )
    if abs(eps) < 1e-12:
        lead = -log1mz
    else:
        lead = -F.expm1(log1mz * eps) / eps
    bracket = lead - F.exp(log1mz * eps) * series
    e = F.lit(math.log(a)) - F.log(F.greatest(x, F.lit(1.0)) + (b - 1)) + (x + r) * (
        F.log(big_t + alpha) - F.log(tx + alpha)
    )
    softplus = F.greatest(e, F.lit(0.0)) + F.log1p(F.exp(-F.abs(e)))
    inv_d = F.when(x > 0, F.exp(-softplus)).otherwise(F.lit(1.0))
    return F.when(long, purchases_while_alive(F.lit(t) / (big_t + alpha), x, model)).otherwise(c * bracket) * inv_d


def alive_probability_expr(
    model: PurchaseModel,
    frequency: Column | str = "frequency",
    recency: Column | str = "recency",
    tenure: Column | str = "tenure",
) -> Column:
    """Chance that the customer still buys: ``1 / (1 + a/(b+x-1) ((alpha+T)/(alpha+t))^(r+x))``, and 1 without purchases.

    The odds are taken in log space, so a frequent customer who stayed away
    for long gives 0 instead of an overflow.
    """
    x = (F.col(frequency) if isinstance(frequency, str) else frequency).cast("double")
    tx = F.col(recency) if isinstance(recency, str) else recency
    big_t = F.col(tenure) if isinstance(tenure, str) else tenure
    gone = math.log(model.a) - F.log(F.greatest(x, F.lit(1.0)) + (model.b - 1)) + (x + model.r) * (
        F.log(big_t + model.alpha) - F.log(tx + model.alpha)
    )
    return F.when(x > 0, 1 / (1 + F.exp(F.least(gone, F.lit(700.0))))).otherwise(F.lit(1.0))


def expected_average_profit_expr(
    model: SpendModel, frequency: Column | str = "frequency", monetary: Column | str = "monetary"
) -> Column:
    """Expected value of the customer's next order: ``p (v + x m) / (p x + q - 1)``.

    It is revenue; no cost enters.
    """
    x = (F.col(frequency) if isinstance(frequency, str) else frequency).cast("double")
    m = F.col(monetary) if isinstance(monetary, str) else monetary
    return (m * x + model.v) * model.p / (x * model.p + (model.q - 1))


def add_expected_purchases(customers: DataFrame, model: PurchaseModel, weeks: dict[str, float]) -> DataFrame:
    """Add one expected-purchases column per ``name: weeks`` entry."""
    return customers.withColumns({name: expected_purchases_expr(t, model) for name, t in weeks.items()})


def add_lifetime_values(
    customers: DataFrame,
    purchase: PurchaseModel,
    spend: SpendModel,
    horizons: dict[str, int],
    discount_rate: float = 0.01,
    weeks_per_month: float = WEEKS_PER_MONTH,
    profit_col: str | None = None,
) -> DataFrame:
    """Add discounted lifetime value columns, one per ``name: months`` entry.

    ``clv = M * sum over i = 1..months of (Y(i w) - Y((i - 1) w)) / (1 + d)^i``
    with ``M`` the expected order value.  Expected purchases are computed once
    per month up to the longest horizon and shared by all horizons.
    """
    longest = max(horizons.values())
    cum = {f"_y{i}": expected_purchases_expr(i * weeks_per_month, purchase) for i in range(1, longest + 1)}
    profit = F.col(profit_col) if profit_col else expected_average_profit_expr(spend)
    withy = customers.withColumns(cum).withColumn("_m", profit)
    out = {}
    for name, months in horizons.items():
        total = F.lit(0.0)
        for i in range(1, months + 1):
            prev = F.col(f"_y{i - 1}") if i > 1 else F.lit(0.0)
            total = total + (F.col(f"_y{i}") - prev) / ((1 + discount_rate) ** i)
        out[name] = F.col("_m") * total
    return withy.withColumns(out).drop(*cum, "_m")
