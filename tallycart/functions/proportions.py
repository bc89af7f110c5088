"""Statistics for comparing two conversion rates, implemented as native Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycart.functions.exact import sql_double

_ERFC_STEP = 0.5
_ERFC_TERMS = 12
_NEAR_ZERO = 0.001


def two_sided_p_value(z: str) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution.

    Spark has no error function, so this evaluates erfc using the trapezoidal rule with pole
    correction (Matta and Reichel, Math. Comp. 25, 1971), which is accurate to about 13 digits far into
    the tail. Near 0, a two-term power series is used instead to avoid catastrophic cancellation.
    """
    x = f"(abs({z}) * sqrt(0.5))"
    x_squared = f"(({z}) * ({z}) * 0.5)"
    nodes = [(k * _ERFC_STEP) ** 2 for k in range(1, _ERFC_TERMS + 1)]
    terms = " + ".join(
        f"{sql_double(2 * math.exp(-node))} / ({sql_double(node)} + {x_squared})"
        for node in nodes
    )
    trapezoid = f"{sql_double(_ERFC_STEP / math.pi)} * {x} * exp(-{x_squared}) * (1 / {x_squared} + {terms})"
    pole = f"if({x} < {sql_double(math.pi / _ERFC_STEP)}, 2 / expm1({sql_double(2 * math.pi / _ERFC_STEP)} * {x}), 0)"
    series = f"1 - 2 / sqrt(pi()) * {x} * (1 - {x_squared} / 3)"
    return F.expr(f"if({x} < {_NEAR_ZERO}D, {series}, {trapezoid} - {pole})")


def pooled_z(conversions_a: str, n_a: str, conversions_b: str, n_b: str) -> Column:
    """Return the pooled z statistic for rate B minus rate A; null if an arm is empty or the pooled rate is 0 or 1."""
    difference = (
        f"try_divide({conversions_b}, {n_b}) - try_divide({conversions_a}, {n_a})"
    )
    pooled_rate = f"try_divide({conversions_a} + {conversions_b}, {n_a} + {n_b})"
    variance = f"{pooled_rate} * (1 - {pooled_rate}) * (try_divide(1, {n_a}) + try_divide(1, {n_b}))"
    return F.expr(f"try_divide({difference}, sqrt({variance}))")


def unpooled_standard_error(rate_a: str, n_a: str, rate_b: str, n_b: str) -> Column:
    """Return the unpooled standard error of the difference between two rates, as used in the Wald interval."""
    variances = [
        f"try_divide(({rate}) * (1 - ({rate})), {n})"
        for rate, n in ((rate_a, n_a), (rate_b, n_b))
    ]
    return F.expr(f"sqrt({' + '.join(variances)})")


def cohens_h(rate_a: str, rate_b: str) -> Column:
    """Return the signed effect size (Cohen's h) from rate A to rate B; null unless both are in [0, 1]."""
    rates_in_range = f"{rate_a} BETWEEN 0 AND 1 AND {rate_b} BETWEEN 0 AND 1"
    return F.expr(
        f"if({rates_in_range}, 2 * (asin(sqrt({rate_b})) - asin(sqrt({rate_a}))), NULL)"
    )


def sample_size(effect_size: str, shift: str) -> Column:
    """Return the sample size per arm needed to move the z statistic by ``shift``: at least 1, null for zero effect."""
    required_n = f"2 * pow(try_divide({shift}, {effect_size}), 2)"
    return F.expr(f"if({required_n} < 1, 1, ceil({required_n}))")
