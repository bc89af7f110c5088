"""Exact SQL literals, and rounding that is unaffected by floating-point error or summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_EXACT_DOUBLE_INT = 2**53
_PRE_ROUND_DIGITS = 10


def sql_double(value: float) -> str:
    """Format a finite number as a lossless SQL double literal. Without the suffix it would parse as a decimal."""
    return f"{float(value)!r}D"


def ratio(numerator: str, denominator: str, digits: int, times: int = 1) -> Column:
    """Divide counts or monetary amounts exactly, rounding half away from zero; null if the denominator is 0.

    Integer division computes one extra digit, which alone determines the rounding.
    If the quotient is too large for a double to represent that digit, it is returned unrounded.
    """
    scale = 10 ** (digits + 1)
    estimate = f"{times} * try_divide(double({numerator}), double({denominator}))"
    rounded = f"round((CAST({numerator} AS decimal(38,2)) * {times * scale}) DIV ({denominator}), -1) / {scale}"
    return F.expr(
        f"if(abs({estimate}) < {_MAX_EXACT_DOUBLE_INT // scale}, {rounded}, {estimate})"
    )


def percentage(part: str, total: str, digits: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in :func:`ratio`."""
    return ratio(part, total, digits, times=100)


def round_with_tolerance(value: str, digits: int) -> Column:
    """Round a computed double half away from zero, treating values within floating-point error of a tie as ties."""
    return F.expr(f"round(round({value}, {_PRE_ROUND_DIGITS}), {digits})")
