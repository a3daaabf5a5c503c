"""Log-gamma and digamma as Spark column expressions, with driver-side twins.

Spark has no log-gamma function.  Both are computed here from their
asymptotic (Stirling) series, after shifting small arguments up by ten with
the recurrence ``lgamma(z) = lgamma(z + 10) - ln(z (z+1) ... (z+9))``.  For
arguments of at least ten the truncated series is accurate to about 1e-14,
and the expressions are plain arithmetic that stays in generated code.
The ``py_*`` twins give the same values for the constant terms that only
depend on model parameters.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SHIFT = 10
HALF_LOG_TWO_PI = 0.5 * math.log(2 * math.pi)

# Stirling series of lgamma: coefficients of y^-1, y^-3, ..., y^-9
# (B_2k / (2k (2k - 1)) with Bernoulli numbers B_2k).
LGAMMA_COEFFS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
# Asymptotic series of digamma: coefficients of y^-2, y^-4, ..., y^-10
# (-B_2k / (2k)).
DIGAMMA_COEFFS = (-1 / 12, 1 / 120, -1 / 252, 1 / 240, -1 / 132)


def _poly_odd(y: Column, coeffs) -> Column:
    inv = F.lit(1.0) / y
    inv2 = inv * inv
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * inv2 + F.lit(c)
    return acc * inv


def _poly_even(y: Column, coeffs) -> Column:
    inv2 = F.lit(1.0) / (y * y)
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * inv2 + F.lit(c)
    return acc * inv2


def lgamma(z: Column) -> Column:
    """``ln Gamma(z)`` for ``z > 0``."""
    small = z < SHIFT
    y = F.when(small, z + SHIFT).otherwise(z)
    series = (y - 0.5) * F.log(y) - y + F.lit(HALF_LOG_TWO_PI) + _poly_odd(y, LGAMMA_COEFFS)
    prod = z
    for k in range(1, SHIFT):
        prod = prod * (z + k)
    return F.when(small, series - F.log(prod)).otherwise(series)


def digamma(z: Column) -> Column:
    """``d/dz ln Gamma(z)`` for ``z > 0``."""
    small = z < SHIFT
    y = F.when(small, z + SHIFT).otherwise(z)
    series = F.log(y) - F.lit(0.5) / y + _poly_even(y, DIGAMMA_COEFFS)
    recip = F.lit(0.0)
    for k in range(SHIFT):
        recip = recip + F.lit(1.0) / (z + k)
    return F.when(small, series - recip).otherwise(series)


def py_lgamma(z: float) -> float:
    return math.lgamma(z)


def py_digamma(z: float) -> float:
    shift = 0.0
    while z < SHIFT:
        shift += 1.0 / z
        z += 1.0
    inv2 = 1.0 / (z * z)
    acc = DIGAMMA_COEFFS[-1]
    for c in reversed(DIGAMMA_COEFFS[:-1]):
        acc = acc * inv2 + c
    return math.log(z) - 0.5 / z + acc * inv2 - shift


def np_lgamma(z: np.ndarray) -> np.ndarray:
    """Vectorised ``ln Gamma(z)`` for ``z > 0`` (same series as :func:`lgamma`)."""
    z = np.asarray(z, dtype=float)
    small = z < SHIFT
    y = np.where(small, z + SHIFT, z)
    inv = 1.0 / y
    inv2 = inv * inv
    acc = np.full_like(y, LGAMMA_COEFFS[-1])
    for c in reversed(LGAMMA_COEFFS[:-1]):
        acc = acc * inv2 + c
    series = (y - 0.5) * np.log(y) - y + HALF_LOG_TWO_PI + acc * inv
    prod = np.ones_like(z)
    for k in range(SHIFT):
        prod = prod * np.where(small, z + k, 1.0)
    return series - np.log(prod)


def np_digamma(z: np.ndarray) -> np.ndarray:
    """Vectorised digamma for ``z > 0`` (same series as :func:`digamma`)."""
    z = np.asarray(z, dtype=float)
    small = z < SHIFT
    y = np.where(small, z + SHIFT, z)
    inv2 = 1.0 / (y * y)
    acc = np.full_like(y, DIGAMMA_COEFFS[-1])
    for c in reversed(DIGAMMA_COEFFS[:-1]):
        acc = acc * inv2 + c
    series = np.log(y) - 0.5 / y + acc * inv2
    recip = np.zeros_like(z)
    for k in range(SHIFT):
        recip = recip + np.where(small, 1.0 / (z + k), 0.0)
    return series - recip
