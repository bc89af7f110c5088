"""Power analysis for z-tests: critical values and the mean shift required to reach a target power.

Both depend only on the significance level and the power. Jobs with fixed parameters call the scalar
functions once. When parameters vary by row, the column functions solve once per distinct combination
in each Arrow batch.
"""

import math
import sys
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_ALPHA = 0.05
DEFAULT_POWER = 0.8


def critical_value(alpha: float) -> float:
    """Return the critical value of a two-sided z-test at significance level ``alpha``."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}.")
    return -NormalDist().inv_cdf(max(alpha / 2, math.ulp(0)))


def required_shift(alpha: float, power: float) -> float:
    """Return the mean of the z statistic at which a two-sided test rejects with probability ``power``.

    There is no closed form with both tails included, so this bisects with the one-tail solution as the upper bound.
    """
    if not alpha < power < 1:
        raise ValueError(f"power must lie strictly between alpha and 1, not {power}.")
    critical = critical_value(alpha)
    low = 0.0
    high = critical + NormalDist().inv_cdf(power)
    while low < (shift := (low + high) / 2) < high:
        erfc_sum = math.erfc((critical - shift) / math.sqrt(2)) + math.erfc(
            (critical + shift) / math.sqrt(2)
        )
        low, high = (low, shift) if erfc_sum / 2 >= power else (shift, high)
    return high


def critical_value_column(alpha: Column) -> Column:
    """Compute :func:`critical_value` for each row; null if ``alpha`` is null."""
    return _apply_per_distinct_level(critical_value, alpha)


def required_shift_column(alpha: Column, power: Column) -> Column:
    """Compute :func:`required_shift` for each row; null if either argument is null."""
    return _apply_per_distinct_level(required_shift, alpha, power)


def _apply_per_distinct_level(solver, *columns: Column) -> Column:
    @F.arrow_udf("double")
    def solve_batch(*batch: pa.Array) -> pa.Array:
        rows = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch]
        )
        null_mask = np.isnan(rows).any(axis=1)
        unique_args, inverse_indices = np.unique(
            rows[~null_mask], axis=0, return_inverse=True
        )
        results = np.zeros(len(rows))
        results[~null_mask] = np.array(
            [solver(*args) for args in unique_args.tolist()]
        )[inverse_indices]
        return pa.array(results, mask=null_mask)

    return solve_batch(*columns)
