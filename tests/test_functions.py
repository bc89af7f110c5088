"""Test row-level functions against exact arithmetic and the standard library."""

import math
import random
from decimal import Decimal
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tallycart.functions.exact import percentage, ratio, round_with_tolerance
from tallycart.functions.power import (
    critical_value,
    critical_value_column,
    required_shift,
    required_shift_column,
)
from tallycart.functions.proportions import two_sided_p_value
from tallycart.functions.risk import format_percent, predicts_churn, risk_tier
from tallycart.operators.planning import with_sample_size
from tallycart.runtime import literal_frame


def evaluate(spark, column, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in literal_frame(spark, rows, schema).select(column).collect()
    ]


def round_half_away_from_zero(value, digits):
    return math.copysign(
        math.floor(abs(value) * 10**digits + Fraction(1, 2)) / 10**digits, value
    )


def test_ratio_rounds_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (
            Decimal(rng.randint(-9999, 9999)) / 100,
            rng.choice([-8, -2, 1, 2, 3, 4, 8, 200]),
        )
        for _ in range(2000)
    ]
    pairs += [(Decimal("2.01"), 2), (Decimal(5 * 10**13 - 1) / 100, 10**14)]
    expected = [
        round_half_away_from_zero(Fraction(numerator) / denominator, 2)
        for numerator, denominator in pairs
    ]
    assert (
        evaluate(spark, ratio("a", "b", 2), "a decimal(18,2), b long", pairs)
        == expected
    )


def test_ratio_handles_zero_divisor_nulls_and_large_values(spark):
    pairs = [(Decimal(1), 0), (None, 1), (Decimal(1), None), (Decimal(10**20), 2)]
    assert evaluate(spark, ratio("a", "b", 2), "a decimal(38,2), b long", pairs) == [
        None,
        None,
        None,
        5e19,
    ]


def test_percentage_accepts_sql_expressions(spark):
    assert evaluate(
        spark, percentage("a - b", "b + 0", 2), "a long, b long", [(82, 64), (46, 64)]
    ) == [28.13, -28.13]


def test_round_with_tolerance_ignores_floating_point_error(spark):
    assert evaluate(
        spark, round_with_tolerance("x", 2), "x double", [4.374999999999999, 4.3749]
    ) == [4.38, 4.37]


def test_two_sided_p_value_is_accurate_in_extreme_tails(spark):
    z_scores = [0.0, 1e-300, 1e-9, 0.0014, 0.0015, 8.88, 8.89] + [
        step / 7 for step in range(-250, 250)
    ]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert evaluate(
        spark, two_sided_p_value("z"), "z double", z_scores
    ) == pytest.approx(expected, rel=1e-12, abs=0)
    assert evaluate(spark, two_sided_p_value("z"), "z double", [None, 1e6]) == [
        None,
        0.0,
    ]


def test_sample_size_is_minimum_for_target_power(spark):
    rng, normal = random.Random(2), NormalDist()
    designs = [
        (
            rng.uniform(0.1, 0.8),
            rng.uniform(-0.1, 0.2),
            rng.uniform(0.001, 0.3),
            rng.uniform(0.31, 0.999),
        )
        for _ in range(300)
    ]
    df = literal_frame(
        spark, designs, "base double, mde double, alpha double, power double"
    )
    with_shift_df = df.withColumn(
        "shift", required_shift_column(F.col("alpha"), F.col("power"))
    )
    for row in with_sample_size(with_shift_df, "base", "mde", "shift").collect():
        effect = 2 * (
            math.asin(math.sqrt(row.base + row.mde)) - math.asin(math.sqrt(row.base))
        )
        z_critical = normal.inv_cdf(1 - row.alpha / 2)
        power_below_min, power_at_min = (
            normal.cdf(effect * math.sqrt(n / 2) - z_critical)
            + normal.cdf(-effect * math.sqrt(n / 2) - z_critical)
            for n in (row.min_sample_size - 1, row.min_sample_size)
        )
        assert power_below_min < row.power <= power_at_min
        assert row.total_users == 2 * row.min_sample_size


def test_known_sample_sizes(spark):
    designs = [
        (0.05, 0.005),
        (0.05, 0.01),
        (0.05, 0.02),
        (0.3, 0.001),
        (0.05, 0.0),
        (0.995, 0.01),
    ]
    df = literal_frame(spark, designs, "base double, mde double").withColumn(
        "shift", F.lit(required_shift(0.05, 0.8))
    )
    sizes = with_sample_size(df, "base", "mde", "shift").collect()
    assert [row.min_sample_size for row in sizes] == [
        31218,
        8143,
        2199,
        3299655,
        None,
        None,
    ]


def test_critical_values_per_row(spark):
    values = evaluate(
        spark,
        critical_value_column(F.col("alpha")),
        "alpha double",
        [0.05, None, 0.05, 5e-324],
    )
    assert values == pytest.approx(
        [1.959963984540054, None, 1.959963984540054, 38.4674056]
    )


def test_rejects_invalid_alpha_and_power():
    with pytest.raises(ValueError, match="alpha"):
        critical_value(1.0)
    with pytest.raises(ValueError, match="power"):
        required_shift(0.05, 0.04)


def test_risk_tier_lower_bounds_are_inclusive_and_churn_threshold_is_exclusive(spark):
    schema = "churn_probability double"
    probabilities = [0.0, 0.3499999, 0.35, 0.5, 0.6499999, 0.65, None]
    assert evaluate(spark, risk_tier(), schema, probabilities) == ["LOW"] * 2 + [
        "MEDIUM"
    ] * 3 + ["HIGH", None]
    assert evaluate(spark, predicts_churn(), schema, probabilities) == [False] * 4 + [
        True
    ] * 2 + [None]


def test_format_percent_rounds_decimal_representation(spark):
    actual = evaluate(
        spark,
        format_percent(),
        "churn_probability double",
        [0.973, 0.97305, 0.9730499, 0.99995, 1.0],
    )
    assert actual == ["97.30%", "97.31%", "97.30%", "100.00%", "100.00%"]
