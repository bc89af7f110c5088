"""Boosted-tree probabilities and exact SHAP values as Spark columns.

Spark has no per-row attributions and cannot load a model from a node table, so both are computed
with NumPy on Arrow batches, using the existing partitioning. The model is distributed as a
broadcast variable; :mod:`tallycart.model.registry` limits its size.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A leaf is (value in log-odds, path conditions, cover shares). There is one condition per feature,
# (feature index, low, high), which a row satisfies if low <= value < high. Its share is the fraction of
# the training weight that satisfied it. Plain tuples let any worker unpickle the broadcast.
Floats = tuple[float, ...]
Leaf = tuple[float, tuple[tuple[int, float, float], ...], Floats]
Tree = tuple[Leaf, ...]
# A node is (feature index, threshold, yes-child index, no-child index, value). Both child indices of a leaf
# point to the leaf itself.
Node = tuple[int, float, int, int, float]
# The rows of an Arrow batch, as one array per feature.
Batch = Sequence[np.ndarray]

# Maximum number of row masks cached per task: a few tens of megabytes at most.
_MASK_CACHE_SIZE = 4096
# Leaf lookup tables are cached across a task's batches up to this size (about 100,000 leaves at depth 8).
_TABLE_CACHE_BYTES = 384 << 20


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble over an ordered list of features, whose leaf values sum to the log-odds of churn.

    Each tree is stored twice: in ``nodes`` for prediction, and in ``trees`` as leaves for computing SHAP values.
    """

    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    nodes: tuple[tuple[Node, ...], ...]

    @property
    def base_value(self) -> float:
        """The SHAP base value in log-odds: the sum of leaf values weighted by their share of the cover."""
        return math.fsum(
            value * math.prod(shares)
            for tree in self.trees
            for value, _, shares in tree
        )

    def probabilities(self, spark: SparkSession, lengths: Sequence[int]) -> Column:
        """Return an array of churn probabilities using the first ``n`` trees, for each ``n`` in ``lengths``."""
        return self._per_row(
            spark, self.nodes, partial(_predict_probabilities, lengths=lengths)
        )

    def probability(self, spark: SparkSession) -> Column:
        """Return the churn probability using all trees."""
        return self.probabilities(spark, [len(self.trees)])[0]

    def shapley_values(self, spark: SparkSession) -> Column:
        """Return an array of SHAP values in log-odds, in the order of ``features``."""
        return self._per_row(spark, self.trees, _compute_shap_values)

    def _per_row(
        self,
        spark: SparkSession,
        trees: tuple,
        kernel: Callable[..., Iterator[np.ndarray]],
    ) -> Column:
        """Apply ``kernel`` as an Arrow UDF. It must yield one matrix of shape (outputs, rows) per batch."""
        broadcast_trees = spark.sparkContext.broadcast(trees)

        @F.arrow_udf("array<double>")
        def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            numpy_batches = (
                [column.to_numpy(zero_copy_only=False) for column in batch]
                for batch in batches
            )
            for results in kernel(broadcast_trees.value, numpy_batches):
                offsets = np.arange(0, results.size + 1, len(results), dtype=np.int32)
                yield pa.ListArray.from_arrays(offsets, results.T.ravel())

        return evaluate(*[F.expr(f"double(`{name}`)") for name in self.features])


def _condition_mask(batch: Batch, feature: int, low: float, high: float) -> np.ndarray:
    """Return a boolean mask of rows that satisfy a condition. Missing values are never below a threshold."""
    values = batch[feature]
    return ~(values < low) if high == math.inf else (values >= low) & (values < high)


def _predict_probabilities(
    trees: Sequence[Sequence[Node]], batches: Iterable[Batch], lengths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Predict probabilities for each batch using vectorized, level-by-level tree traversal."""
    tree_arrays = [
        [np.array(column) for column in zip(*tree, strict=True)]
        for tree in trees[: max(lengths)]
    ]
    for batch in batches:
        values = np.concatenate(batch)
        row_indices = np.arange(len(batch[0]))
        margin, staged_margins = np.zeros(len(row_indices)), {}
        for num_trees, (
            feature,
            threshold,
            yes_child,
            no_child,
            leaf_value,
        ) in enumerate(tree_arrays, start=1):
            nodes = np.zeros(len(row_indices), np.intp)
            feature_offsets = feature * len(row_indices)
            while ((yes_nodes := yes_child[nodes]) != nodes).any():
                nodes = np.where(
                    values[feature_offsets[nodes] + row_indices] < threshold[nodes],
                    yes_nodes,
                    no_child[nodes],
                )
            margin += leaf_value[nodes]
            if num_trees in lengths:
                staged_margins[num_trees] = margin.copy()
        with np.errstate(over="ignore"):
            inverse_odds = np.exp(
                -np.array([staged_margins[num_trees] for num_trees in lengths])
            )
        yield 1 / (1 + inverse_odds)


def _compute_shap_values(
    trees: Sequence[Tree], batches: Iterable[Batch]
) -> Iterator[np.ndarray]:
    """Sum SHAP contributions over leaves. Each depends only on which of the leaf's conditions a row satisfies."""
    leaves = [
        (value, conditions, shares)
        for tree in trees
        for value, conditions, shares in tree
        if conditions
    ]
    max_conditions = max((len(shares) for *_, shares in leaves), default=0)
    quadrature = [
        tuple(array)
        for array in np.polynomial.legendre.leggauss(max_conditions // 2 + 1)
    ]
    cumulative_bytes = np.cumsum(
        [8 * len(shares) << len(shares) for *_, shares in leaves]
    )
    cacheable_leaves = leaves[: np.searchsorted(cumulative_bytes, _TABLE_CACHE_BYTES)]
    cached_tables = [
        _leaf_tables(value, shares, *quadrature)
        for value, _, shares in cacheable_leaves
    ]
    for batch in batches:
        get_mask = lru_cache(_MASK_CACHE_SIZE)(partial(_condition_mask, batch))
        shap_values = np.zeros((len(batch), len(batch[0])))
        for i, (value, conditions, shares) in enumerate(leaves):
            tables = (
                cached_tables[i]
                if i < len(cached_tables)
                else _leaf_tables(value, shares, *quadrature)
            )
            bitmask = np.zeros(
                len(batch[0]), np.min_scalar_type(2 ** len(conditions) - 1)
            )
            for condition in reversed(conditions):
                bitmask += bitmask + get_mask(*condition).view(np.uint8)
            bitmask = bitmask.astype(np.intp)
            for (feature, _, _), table in zip(conditions, tables, strict=True):
                shap_values[feature] += table[bitmask]
        yield shap_values


def _leaf_tables(
    value: float, shares: Floats, points: Floats, weights: Floats
) -> np.ndarray:
    """Build a leaf's SHAP lookup tables: one row per condition, one column per bitmask of satisfied conditions.

    The leaf value is scaled by one factor per feature: 0 or 1 if the feature is known, otherwise its cover
    share. By Owen's multilinear extension (Management Science 18, 1972), a feature's SHAP value is the
    change in its own factor times the mean product of the others as they all move from unknown to
    known. That product is a polynomial, which Gauss-Legendre quadrature integrates exactly.
    """
    num_conditions = len(shares)
    baseline = np.array(shares)[:, None]
    delta = (
        (np.arange(2**num_conditions) >> np.arange(num_conditions)[:, None]) & 1
    ) - baseline
    factors = baseline[:, :, None] + delta[:, :, None] * ((np.array(points) + 1) / 2)
    return value / 2 * delta * ((factors.prod(axis=0) / factors) @ weights)
