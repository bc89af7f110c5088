"""Check error-prone metric definitions against hand-computed values."""

import logging
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallycart.operators import cohorts, experiments, features, monitoring, sellers
from tallycart.plans import customers, reports
from tallycart.runtime import literal_frame
from tests.helpers import collect_sorted, table


def test_total_revenue_includes_cancelled_orders_by_default(spark, worked_dir):
    assert collect_sorted(reports.kpis(spark, worked_dir)) == [
        (660, 5, 4, 132, 3.67, 25)
    ]
    assert collect_sorted(reports.kpis(spark, worked_dir, delivered_only=True)) == [
        (550, 5, 4, 110, 3.67, 25)
    ]


def test_revenue_trend_averages_per_item_and_sorts_by_month(spark, worked_dir):
    assert reports.revenue_trend(spark, worked_dir).collect() == [
        ("2018-01", 165, 1, 82.5, 165),
        ("2018-02", 55, 1, 55, 220),
        ("2018-04", 220, 2, 110, 440),
        ("2018-07", 110, 1, 110, 550),
    ]


def test_state_pareto_computes_shares_after_limit(spark, worked_dir):
    assert [
        row.cumulative_pct for row in reports.state_pareto(spark, worked_dir).collect()
    ] == [50, 80, 100]
    assert [
        row.pct_of_total
        for row in reports.state_pareto(spark, worked_dir, limit=2).collect()
    ] == [62.5, 37.5]


def test_category_revenue_excludes_freight(spark, worked_dir):
    assert collect_sorted(reports.category_revenue(spark, worked_dir)) == [
        ("books", 100, 2, 2),
        ("toys", 400, 4, 1),
    ]
    assert collect_sorted(reports.category_revenue(spark, worked_dir, limit=1)) == [
        ("toys", 400, 4, 1)
    ]


def test_scorecard_weights_by_item_and_full_ranking_by_order(spark, worked_dir):
    columns = (
        "seller_id",
        "total_orders",
        "total_revenue",
        "avg_review_score",
        "late_delivery_pct",
        "overall_rank",
    )
    scorecard_df = reports.seller_scorecard(spark, worked_dir, min_orders=1)
    ranking_df = reports.seller_ranking_full(spark, worked_dir, min_orders=1)
    assert collect_sorted(scorecard_df, *columns) == [
        ("x", 2, 250, 4, 33.3, 1),
        ("y", 3, 250, 4, 0, 1),
    ]
    assert collect_sorted(ranking_df, *columns) == [
        ("x", 2, 250, 3.5, 50, 1),
        ("y", 3, 250, 4, 0, 1),
    ]


def test_scorecard_handles_item_review_pair_count_exceeding_long_range(spark):
    schema = (
        "seller_id string, late boolean, review_count long, scored_reviews long, score_sum long, items long, "
        "priced_items long, price_sum decimal(28,2)"
    )
    count = 10**11
    sales_df = literal_frame(
        spark,
        [("x", True, count, count, 4 * count, count, count, Decimal(25 * count))],
        schema,
    )
    scorecard_df = sellers.seller_scorecard(
        table(spark, "sellers", [("x", "SP", None)]), sales_df, min_orders=1
    )
    assert collect_sorted(scorecard_df) == [
        ("x", "SP", None, 1, 25e22, 25, 4, 100, 1, 1)
    ]


def test_features_use_pre_snapshot_orders_and_fill_defaults(spark, worked_dir):
    columns = (
        "customer_id",
        "frequency",
        "monetary",
        "recency_days",
        *features.PROFILE_DEFAULTS,
        "churned",
    )
    assert collect_sorted(
        customers.customer_features(spark, worked_dir), *columns, "state_encoded"
    ) == [
        ("a", 2, 275, 90, 3.5, 2, 0.5, 10, 0, 1),
        ("b", 1, 55, 146, 4, 1, 0, 5, 1, 2),
        ("c", 1, 110, 91, 3, 0, 0, 10, 1, 0),
    ]


def test_forward_churn_features_do_not_leak_future_data(spark, worked_dir):
    churn_df = customers.forward_churn_dataset(
        spark, worked_dir, snapshot=date(2018, 4, 12)
    )
    columns = (
        "customer_id",
        "frequency",
        "review_count",
        "late_delivery_rate",
        "churned",
    )
    assert collect_sorted(churn_df, *columns) == [
        ("a", 2, 1, 0, 1),
        ("b", 1, 1, 0, 0),
        ("c", 1, 0, 0, 1),
    ]


def test_implausible_churn_rate_logs_warning(spark, worked_dir, caplog):
    with caplog.at_level(logging.WARNING):
        customers.customer_features(spark, worked_dir, snapshot=date(2020, 1, 1))
    assert "churn rate of 1.0000" in caplog.text


@pytest.mark.parametrize(
    ("column", "value"), [("log_recency", None), ("churned", 2), ("churned", None)]
)
def test_validate_features_rejects_invalid_values(spark, worked_dir, column, value):
    invalid_df = customers.customer_features(spark, worked_dir).withColumn(
        column, F.lit(value).cast("long")
    )
    with pytest.raises(ValueError, match="3 customers"):
        features.validate_features(invalid_df)


def test_february_cohort_first_30_day_period_spans_two_months(spark):
    orders = [
        ("1", "a", date(2018, 2, 10)),
        ("2", "a", date(2018, 3, 5)),
        ("3", "b", date(2018, 2, 20)),
    ]
    orders_df = table(
        spark, "shop_orders", [(*order, None, None, "delivered") for order in orders]
    )
    columns = ("period", "retention_pct")
    assert sorted(collect_sorted(cohorts.cohort_retention(orders_df), *columns)) == [
        (0, 50),
        (0, 100),
        (0, 100),
        (0, 200),
    ]
    assert sorted(collect_sorted(cohorts.cohort_activity(orders_df), *columns)) == [
        (0, 50),
        (0, 100),
    ]
    assert collect_sorted(cohorts.cohort_matrix(cohorts.cohort_heatmap(orders_df))) == [
        ("2018-02", 112.5, *[None] * 6)
    ]
    assert collect_sorted(
        cohorts.cohort_retention(orders_df, period_mode="calendar"), *columns
    ) == [(0, 100), (1, 50)]


def exposures(spark, conversions_by_arm, arm_size=2000):
    rows = [
        (0, "e", arm, None, "view", None, int(n < conversions))
        for arm, conversions in conversions_by_arm.items()
        for n in range(arm_size)
    ]
    return table(spark, "ab_events", rows)


@pytest.mark.parametrize(
    ("control", "treatment", "expected"),
    [
        (360, 440, (22.22, 3.1623, 0.001565, 0.0152, 0.0648, 0.1001, "WINNER ✓")),
        (440, 360, (-18.18, -3.1623, 0.001565, -0.0648, -0.0152, -0.1001, "LOSER ✗")),
        (64, 82, (28.13, 1.5176, 0.129104, -0.0026, 0.0206, 0.0481, "NO DIFFERENCE")),
        (0, 10, (0, 3.1662, 0.001544, 0.0019, 0.0081, 0.1415, "WINNER ✓")),
        (0, 0, (0, None, None, 0, 0, 0, "NO DIFFERENCE")),
    ],
)
def test_experiment_statistics(spark, control, treatment, expected):
    result_df = experiments.ab_tests(
        exposures(spark, {"control": control, "treatment": treatment})
    )
    columns = (
        "uplift_pct",
        "z_statistic",
        "p_value",
        "ci_lower",
        "ci_upper",
        "effect_size",
        "verdict",
    )
    assert collect_sorted(result_df, *columns) == [expected]


def test_arm_names_and_significance_level_are_configurable(spark):
    events_df = exposures(spark, {"old": 64, "new": 82})
    arms = experiments.Arms("old", "new")
    assert collect_sorted(
        experiments.ab_test(events_df, "e", alpha=0.2, arms=arms), "verdict"
    ) == [("WINNER ✓",)]
    assert collect_sorted(experiments.ab_test(events_df, "E", arms=arms)) == []


def test_prediction_metrics_without_grouping(spark):
    predictions = [(0.10, 0), (0.35, 1), (0.50, 0), (0.65, 0), (0.65, 1), (1.00, 1)]
    scored_df = literal_frame(
        spark, predictions, "churn_probability double, actual int"
    )
    assert collect_sorted(monitoring.roc_auc(scored_df, by=())) == [(3, 3, 6.5 / 9)]
    assert collect_sorted(monitoring.approx_roc_auc(scored_df, by=())) == [
        (3, 3, 6.5 / 9)
    ]
    assert collect_sorted(monitoring.classification_metrics(scored_df, by=())) == [
        (2, 1, 1, 2, 0.6667, 0.6667)
    ]
    assert collect_sorted(monitoring.risk_tier_counts(scored_df, by=())) == [
        ("HIGH", 3, 2),
        ("LOW", 1, 0),
        ("MEDIUM", 2, 1),
    ]
    assert max(collect_sorted(monitoring.probability_histogram(scored_df, by=()))) == (
        40,
        "HIGH",
        1,
    )
