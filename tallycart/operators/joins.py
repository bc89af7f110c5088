"""Join helpers for skewed, null and missing keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.runtime import shuffle_partitions

MAX_HOT_KEYS = 1000
MIN_HOT_KEY_ROWS = 5000
SALT = "_salt"

_SAMPLE_FRACTION = 0.01


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, that would each fill over half an average shuffle partition.

    Counts are estimated from a 1% sample of the key column. A missed hot key is left unsalted,
    which does not affect correctness.
    """
    sample_counts = (
        df.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("n"), F.grouping(key))
    )
    top_counts = (
        sample_counts.filter(f"n >= {MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION}")
        .orderBy(F.desc("n"))
        .take(MAX_HOT_KEYS + 1)
    )
    skew_threshold = max((row.n for row in top_counts), default=0) / (
        2 * shuffle_partitions(df.sparkSession)
    )
    return [
        value
        for value, n, is_total in top_counts
        if n > skew_threshold and not is_total
    ]


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: Sequence,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left or semi join, salting ``hot_keys`` to distribute their fact rows across partitions.

    Only dimension rows with hot keys are replicated. The salt is a hash of ``salt_by``, so partition
    assignment is deterministic across task retries.
    """
    if not hot_keys:
        return facts.join(dimension, key, how)
    facts, dimension = add_salt(facts, dimension, key, hot_keys, salt_by)
    return facts.join(dimension, [key, SALT], how).drop(SALT)


def add_salt(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: Sequence,
    salt_by: Column | str,
) -> tuple[DataFrame, DataFrame]:
    """Add the ``SALT`` column to both sides as in :func:`salted_join`, for joins with additional conditions."""
    num_salts = 4 * shuffle_partitions(facts.sparkSession)
    is_hot = F.col(key).isin([value for value in hot_keys if value is not None])
    fact_salt = F.when(
        is_hot | F.isnull(key), F.pmod(F.hash(salt_by), F.lit(num_salts))
    ).otherwise(0)
    dimension_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return facts.withColumn(SALT, fact_salt), dimension.withColumn(SALT, dimension_salt)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other, as in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def filter_new_records(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in the much larger ``existing`` table.

    An anti join can broadcast only its right side, so on its own it would shuffle every existing key. A semi
    join against the batch first lets Spark just scan those keys when the batch fits the broadcast threshold.
    """
    matched_keys = existing.select(*keys).join(
        batch.select(*keys), list(keys), "left_semi"
    )
    return batch.join(matched_keys, list(keys), "left_anti").select(*batch.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row. Using a union lets their scans run in parallel."""
    unioned = union_by_name(aggregates)
    return unioned.selectExpr(*[f"max({name}) AS {name}" for name in unioned.columns])
