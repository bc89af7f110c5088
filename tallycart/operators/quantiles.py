"""Exact quantiles without sorting, and quantile-based binning.

Spark's ``percentile`` collects every distinct value in one task. Here, each pass over the data only
builds a bounded histogram. The next pass refines the few buckets that contain a target position,
until every position resolves to a value. This usually takes two passes and never more than five.
All columns share the same passes, and a heavily skewed value simply falls into a single bucket.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.exact import sql_double

# The first pass uses log-scale buckets, each about 1% wider than the last, so it needs no known range. Adding
# 750 makes the logarithm of every double positive, which preserves bucket order on both sides of 0.
_LOG_BUCKET_SQL = (
    "if(value = 0, 0, floor(signum(value) * (ln(abs(value)) + 750) * 100))"
)
# Later passes split each unresolved bucket into this many equal-width buckets.
_BUCKETS_PER_REFINEMENT = 4096


class _Bucket(NamedTuple):
    """One column's values from ``low`` to ``high``, at 0-based sorted positions ``first`` to ``last``."""

    column: int
    low: float
    high: float
    first: int
    last: int

    def value_at(self, position: int) -> float | None:
        if position == self.first or self.low == self.high:
            return self.low
        return self.high if position == self.last else None


@dataclass(frozen=True)
class Distribution:
    """A column's value count and the order statistics needed for the requested quantiles."""

    count: int
    values: Mapping[int, Fraction]

    def quantile(self, probability: Fraction) -> Fraction | None:
        """Interpolate linearly at position ``probability * (count - 1)``. Return ``None`` for an empty column."""
        if not self.count:
            return None
        position = probability * (self.count - 1)
        lower = self.values[math.floor(position)]
        upper = self.values[math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    def capped_at(self, probability: Fraction) -> Distribution:
        """Return the distribution with values capped at the given quantile."""
        cap = self.quantile(probability)
        return Distribution(
            self.count,
            {position: min(value, cap) for position, value in self.values.items()},
        )


def compute_distributions(
    rows: DataFrame, columns: Sequence[str], probabilities: Iterable[Fraction]
) -> dict[str, Distribution]:
    """Compute exact quantiles of the finite values in ``columns`` at ``probabilities``. Materialize ``rows`` first."""
    probabilities = list(probabilities)
    casts_sql = ", ".join(f"double(`{column}`)" for column in columns)
    values = rows.selectExpr(
        f"posexplode(array({casts_sql})) AS (column, value)"
    ).filter("abs(value) < double('inf')")

    root_buckets = [
        _Bucket(index, -math.inf, math.inf, 0, -1) for index in range(len(columns))
    ]
    children = _histogram(
        values.selectExpr("column AS parent", f"{_LOG_BUCKET_SQL} AS cell", "value"),
        root_buckets,
    )

    counts = [
        children[bucket][-1].last + 1 if children[bucket] else 0
        for bucket in root_buckets
    ]
    resolved: list[dict[int, Fraction]] = [{} for _ in columns]
    pending = [
        (bucket, position)
        for bucket in root_buckets
        for position in _quantile_positions(counts[bucket.column], probabilities)
    ]
    while pending:
        narrowed = [
            (_find_bucket(children[bucket], position), position)
            for bucket, position in pending
        ]
        for bucket, position in narrowed:
            if (value := bucket.value_at(position)) is not None:
                # ``repr`` gives the shortest round-trip decimal, which recovers the exact cents of an amount.
                resolved[bucket.column][position] = Fraction(repr(value))
        pending = [
            (bucket, position)
            for bucket, position in narrowed
            if position not in resolved[bucket.column]
        ]
        if pending:
            children = _refine_buckets(
                values, sorted({bucket for bucket, _ in pending})
            )
    return {
        column: Distribution(counts[index], resolved[index])
        for index, column in enumerate(columns)
    }


def _quantile_positions(count: int, probabilities: Sequence[Fraction]) -> set[int]:
    return {
        round_fn(p * (count - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
        if count
    }


def _find_bucket(buckets: Sequence[_Bucket], position: int) -> _Bucket:
    return buckets[bisect_right(buckets, position, key=lambda bucket: bucket.first) - 1]


def _refine_buckets(
    values: DataFrame, buckets: Sequence[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Split the unresolved buckets (at most two per column and quantile) into narrower ones."""
    lows = [sql_double(bucket.low) for bucket in buckets]
    highs = [sql_double(bucket.high) for bucket in buckets]
    when_clauses = " ".join(
        f"WHEN column = {bucket.column} AND value >= {lows[index]} AND value <= {highs[index]} THEN {index}"
        for index, bucket in enumerate(buckets)
    )
    low, high = (f"array({', '.join(bounds)})[parent]" for bounds in (lows, highs))
    values_in_range = values.selectExpr(
        f"CASE {when_clauses} END AS parent", "value"
    ).filter("parent IS NOT NULL")
    child_index_sql = (
        f"floor((value - {low}) / ({high} - {low}) * {_BUCKETS_PER_REFINEMENT})"
    )
    return _histogram(
        values_in_range.selectExpr("parent", f"{child_index_sql} AS cell", "value"),
        buckets,
    )


def _histogram(
    placed: DataFrame, parents: Sequence[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Aggregate ``(parent, cell, value)`` rows into each parent's non-empty child buckets, in ascending order."""
    bucket_stats = placed.groupBy("parent", "cell").agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    children: dict[_Bucket, list[_Bucket]] = defaultdict(list)
    for index, _, low, high, size in sorted(bucket_stats.collect()):
        parent = parents[index]
        first = children[parent][-1].last + 1 if children[parent] else parent.first
        children[parent].append(
            _Bucket(parent.column, low, high, first, first + size - 1)
        )
    return children


def quantile_probabilities(bins: int) -> list[Fraction]:
    """Return the probabilities, including 0 and 1, that split a distribution into ``bins`` equal parts."""
    return [Fraction(step, bins) for step in range(bins + 1)]


def bin_by_edges(column: str, inner_edges: Iterable[Fraction | float]) -> Column:
    """Return the value's 1-based bin index. Each bin includes its upper edge."""
    comparisons_sql = "".join(
        f" + int(double(`{column}`) > {sql_double(edge)})" for edge in inner_edges
    )
    return F.expr(f"1L{comparisons_sql}")


def equal_width_bin(column: str, distribution: Distribution, bins: int = 5) -> Column:
    """Assign equal-width bins between the minimum and maximum. A constant column gets the middle bin."""
    low = distribution.quantile(Fraction(0))
    high = distribution.quantile(Fraction(1))
    if low == high:
        return F.when(F.isnotnull(column), (bins + 1) // 2).cast("long")
    return bin_by_edges(
        column, [low + (high - low) * p for p in quantile_probabilities(bins)[1:-1]]
    )


def quantile_bin(column: str, distribution: Distribution, bins: int = 5) -> Column:
    """Assign equal-frequency bins, falling back to equal-width bins if there are duplicate edges."""
    edges = [distribution.quantile(p) for p in quantile_probabilities(bins)]
    if any(lower == upper for lower, upper in pairwise(edges)):
        return equal_width_bin(column, distribution, bins)
    return bin_by_edges(column, edges[1:-1])
