"""Test distributed row numbers, running totals, ranks, ntiles, quantiles and joins against single-task equivalents."""

import math
import random
from fractions import Fraction
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallycart.operators import joins, ordering, quantiles
from tallycart.runtime import literal_frame
from tests.helpers import collect_sorted

pytestmark = pytest.mark.usefixtures("cluster_plans")


def make_skewed_df(spark, count):
    """Build a DataFrame where one group and one value each cover about half the rows. Both columns can be null."""
    rng = random.Random(count)

    def sample_skewed(hot, other):
        return rng.choice([hot, hot, hot, other, other, None])

    rows = [
        (
            f"{rng.choice('aZé😀ｚ')}{n}",
            sample_skewed("hot", f"g{n % 40}"),
            sample_skewed(7, n % 90),
        )
        for n in range(count)
    ]
    return literal_frame(spark, rows, "id string, grp string, value long")


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_row_numbers(spark, count):
    df = make_skewed_df(spark, count)
    order_by = [F.desc_nulls_last("value"), "id"]
    expected = df.withColumn("n", F.row_number().over(Window.orderBy(*order_by)))
    assert collect_sorted(
        ordering.with_row_number(df, order_by, "n")
    ) == collect_sorted(expected)


@pytest.mark.parametrize("limit", [3, ordering.MAX_TAKE_ORDERED_ROWS + 1])
def test_top_rows_handles_small_and_large_limits(spark, limit):
    top_df = ordering.top_rows(spark.range(20_000), [F.desc("id")], limit)
    assert dict(top_df.collect()) == {
        20_000 - position: position for position in range(1, limit + 1)
    }


@pytest.mark.parametrize("within", [[], ["grp"]])
def test_running_totals(spark, within):
    df = make_skewed_df(spark, 3000)
    amount = F.expr("coalesce(value, 0) - 20")
    expected = df.withColumn(
        "total", F.sum(amount).over(Window.partitionBy(*within).orderBy("value", "id"))
    )
    assert collect_sorted(
        ordering.with_running_totals(df, ["value", "id"], {"total": amount}, within)
    ) == collect_sorted(expected)


@pytest.mark.parametrize("within", [[], ["grp"]])
def test_tied_rows_have_equal_rank(spark, within):
    df = make_skewed_df(spark, 3000)
    rank = F.rank().over(
        Window.partitionBy(*within).orderBy(F.desc_nulls_last("value"))
    )
    assert collect_sorted(
        ordering.with_rank(df, "value", "id", "rank", within)
    ) == collect_sorted(df.withColumn("rank", rank))


@pytest.mark.parametrize("count", [0, 1, 3, 7, 2003])
def test_ntiles_match_window_ntile(spark, count):
    df = make_skewed_df(spark, count).withColumn("size", F.length("id"))
    measures = {"value_tile": "value", "size_tile": "size"}
    expected = df.withColumns(
        {
            name: F.ntile(5).over(Window.orderBy(col, "id"))
            for name, col in measures.items()
        }
    )
    assert collect_sorted(ordering.with_ntiles(df, measures, "id")) == collect_sorted(
        expected
    )


def test_range_partitions_stay_balanced_under_skew(spark):
    sizes_df = (
        ordering.range_partition(make_skewed_df(spark, 8000), ["grp", "value", "id"])
        .groupBy(ordering.RANGE_PARTITION_ID)
        .count()
    )
    assert max(size for _, size in sizes_df.collect()) < 8000 / 5


def test_quantiles_are_exact_within_five_passes_across_distributions(spark):
    rng = random.Random(3)
    samplers = {
        "cents": lambda: rng.randrange(-500, 10**7) / 100,
        "ties": lambda: float(rng.choice([1, 1, 1, 2, rng.randrange(50)])),
        "crowded": lambda: 1000 + rng.choice([1, 1e-4, 1e-9]) * rng.random(),
        "vast": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        "gappy": lambda: rng.choice([None, math.nan, math.inf, -0.0, rng.random()]),
        "absent": lambda: None,
    }
    rows = [tuple(sample() for sample in samplers.values()) for _ in range(20001)]
    df = literal_frame(spark, rows, ", ".join(f"{name} double" for name in samplers))
    probabilities = [Fraction(percent, 100) for percent in (0, 20, 33, 50, 99, 100)]
    with patch.object(
        quantiles, "_histogram", wraps=quantiles._histogram
    ) as histogram_spy:
        distributions = quantiles.compute_distributions(
            df, list(samplers), probabilities
        )
    assert histogram_spy.call_count <= 5
    for name, column in zip(samplers, zip(*rows, strict=True), strict=True):
        values = sorted(
            value for value in column if value is not None and math.isfinite(value)
        )
        assert distributions[name].count == len(values)
        for probability in probabilities if values else []:
            index, weight = divmod(probability * (len(values) - 1), 1)
            lower = Fraction(repr(values[index]))
            upper = Fraction(repr(values[index + math.ceil(weight)]))
            assert (
                distributions[name].quantile(probability)
                == lower * (1 - weight) + upper * weight
            )
    assert distributions["absent"].quantile(probabilities[0]) is None


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        (range(1, 11), [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]),
        (range(1, 7), [1, 1, 2, 3, 4, 5]),
        ([1, 1, 1, 1, 1, 1, 2, 3, 4, 6], [1, 1, 1, 1, 1, 1, 1, 2, 3, 5]),
        ([7, 7, 7], [3, 3, 3]),
    ],
    ids=["distinct edges", "values on the edges", "equal width after ties", "constant"],
)
def test_quantile_bins(spark, values, bins):
    df = literal_frame(spark, [(value,) for value in values], "x long")
    distribution = quantiles.compute_distributions(
        df, ["x"], quantiles.quantile_probabilities(5)
    )["x"]
    assert [
        row[0] for row in df.select(quantiles.quantile_bin("x", distribution)).collect()
    ] == bins


def test_capping_affects_only_values_above_quantile(spark):
    df = literal_frame(spark, [(0,), (None,), (10,), (110,)], "x long")
    probabilities = quantiles.quantile_probabilities(2)
    capped = quantiles.compute_distributions(
        df, ["x"], [*probabilities, Fraction(99, 100)]
    )["x"].capped_at(Fraction(99, 100))
    assert [capped.quantile(probability) for probability in probabilities] == [
        0,
        10,
        108,
    ]


def test_find_hot_keys_returns_only_skewed_keys(spark):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key", "id"
    )
    assert set(joins.find_hot_keys(df, "key")) == {"hot", None}
    assert joins.find_hot_keys(df, "id") == []
    assert joins.find_hot_keys(df.limit(0), "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("hot", [["hot", None, "absent"], [None]])
def test_salted_join_matches_unsalted_join(spark, how, hot):
    fact_df = make_skewed_df(spark, 2000)
    dimension_df = literal_frame(
        spark, [("hot", 1), ("g1", 2), ("g1", 3), (None, 4)], "grp string, extra int"
    )
    joined_df = joins.salted_join(fact_df, dimension_df, "grp", hot, "id", how)
    assert collect_sorted(joined_df) == collect_sorted(
        fact_df.join(dimension_df, "grp", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    fact_df = make_skewed_df(spark, 8000)
    joined_df = joins.salted_join(
        fact_df, fact_df.select("grp").distinct(), "grp", ["hot", None], "id"
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 8000 / 4
    )
