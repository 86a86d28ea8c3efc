"""Tail probabilities of the F and t distributions, which Spark SQL lacks."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Denominator degrees of freedom beyond this multiple of the numerator's are effectively infinite.
_MAX_DOF_RATIO = 1e8


def f_test_p_value(
    statistic: Column, numerator_dof: Column, denominator_dof: Column
) -> Column:
    """Return the upper-tail p-value of an F statistic."""

    def tail(*columns: pa.Array) -> pa.Array:
        return pa.array(
            f_survival(*(np.asarray(column, np.float64) for column in columns))
        )

    return arrow_udf(tail, "double")(statistic, numerator_dof, denominator_dof)


def t_test_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return f_test_p_value(statistic * statistic, lit(1), dof)


def f_survival(
    statistic: np.ndarray, numerator_dof: np.ndarray, denominator_dof: np.ndarray
) -> np.ndarray:
    """Compute the F survival function using the regularized incomplete beta function.

    The function or its complement is evaluated, depending on which converges.
    """
    a = np.minimum(denominator_dof, numerator_dof * _MAX_DOF_RATIO) / 2
    b = numerator_dof / 2
    odds = np.clip(statistic * (b / a), 1e-300, 1e300)
    x, one_minus_x = 1 / (1 + odds), odds / (1 + odds)
    scale = np.exp(-a * np.log1p(odds) - b * np.log1p(1 / odds) - _log_beta(a, b))
    use_direct = x < (a + 1) / (a + b + 2)
    a, b, x = np.where(use_direct, [a, b, x], [b, a, one_minus_x])
    tail_prob = scale / a * _continued_fraction(a, b, x)
    return np.clip(np.where(use_direct, tail_prob, 1 - tail_prob), 0, 1)


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute log B(a, b), using Stirling's series to avoid cancellation for large arguments."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    small = np.minimum(a, b)
    large = np.maximum(a, b)
    total = a + b
    series = (large - 0.5) * np.log1p(small / large) + small * (np.log(total) - 1)
    series -= small / (12 * large * total)
    return log_gamma(small) - np.where(
        large > 1e4, series, log_gamma(total) - log_gamma(large)
    )


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate 1 / (1 + d1 / (1 + d2 / ...)) for the incomplete beta function by Lentz's method."""
    value = np.ones(len(x))
    c = np.ones(len(x))
    d = np.zeros(len(x))
    active_idx, m = np.arange(len(x)), 0
    while len(active_idx):
        p = a[active_idx]
        q = b[active_idx]
        z = x[active_idx]
        odd_term = -(p + m) * (p + q + m) * z / ((p + 2 * m) * (p + 2 * m + 1))
        even_term = (m + 1) * (q - m - 1) * z / ((p + 2 * m + 1) * (p + 2 * m + 2))
        prev_value = value[active_idx]
        for term in (odd_term, even_term):
            c, d = 1 + term / c, 1 / (1 + term * d)
            value[active_idx] *= c * d
        unconverged = np.abs(value[active_idx] / prev_value - 1) > 1e-12
        active_idx = active_idx[unconverged]
        c = c[unconverged]
        d = d[unconverged]
        m = m + 1
    return 1 / value
