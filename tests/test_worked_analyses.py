"""Check customer, experiment and model analyses against hand-computed values on both sides of each boundary."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallycart.model import scoring
from tallycart.operators import experiments, monitoring, rfm
from tallycart.plans.catalog import JOBS
from tallycart.runtime import literal_frame
from tests import shops
from tests.helpers import sort_rows, collect_sorted, table

NEW_YEAR = date(2018, 1, 1)


def day(offset):
    return NEW_YEAR + timedelta(offset)


def make_delivered_orders(*orders):
    """Build an order per ``(customer_id, order_day, delivery_days)``, due in 5 days and with one item totaling 10."""
    return {
        "shop_orders": [
            (
                str(i),
                customer_id,
                day(order_day),
                day(order_day + delivery_days),
                day(order_day + 5),
                "delivered",
            )
            for i, (customer_id, order_day, delivery_days) in enumerate(orders)
        ],
        "order_items": [
            (i, str(i), "p", "s", Decimal(9), Decimal(1)) for i in range(len(orders))
        ],
    }


def exposures(*events):
    """Build exposure rows for one experiment from ``(arm, customer_id, day offset, converted)`` tuples."""
    return [
        (i, "e", arm, customer_id, "view", day(offset), converted)
        for i, (arm, customer_id, offset, converted) in enumerate(events)
    ]


@pytest.fixture(scope="module")
def experiment_dir(tmp_path_factory):
    events = exposures(
        *[("control", "a", 0, 0)] * 3,
        ("control", "b", 1, 1),
        *[("treatment", "c", 1, 1)] * 3,
        ("treatment", "b", 3, 0),
        ("treatment", "d", 3, 1),
        ("holdout", "a", 2, 1),
    )
    customers = [
        ("a", "SP", None),
        ("b", "SP", None),
        ("c", "SP", None),
        ("d", None, None),
    ]
    return shops.write_shop(
        tmp_path_factory.mktemp("experiment"),
        {"ab_events": events, "customers": customers},
    )


def test_rfm_thresholds_for_all_six_segments(spark):
    expected = [
        (5, 5, 2, "Champions"),
        (4, 4, 3, "Loyal"),
        (1, 3, 5, "Loyal"),
        (3, 5, 5, "Champions"),
        (4, 2, 2, "New Customers"),
        (5, 1, 1, "New Customers"),
        (2, 3, 3, "At Risk"),
        (1, 4, 1, "At Risk"),
        (2, 2, 4, "Lost"),
        (3, 1, 4, "Potential Loyalists"),
    ]
    metrics = [
        (str(n), 60 - 10 * r, f, 100.0 * m, 1.0, 99)
        for n, (r, f, m, _) in enumerate(expected)
    ]
    metrics_ddl = "recency_days long, frequency long, monetary double, avg_order_value double, customer_age_days long"
    segments_df = rfm.rfm_segments(
        literal_frame(spark, metrics, f"customer_id string, {metrics_ddl}")
    )
    assert (
        segments_df.orderBy("customer_id")
        .select("r_score", "f_score", "m_score", "rfm_segment")
        .collect()
        == expected
    )


def test_segment_migration_recomputes_quintiles_per_snapshot(spark, worked_dir):
    # RFM scores in April: a = (4, 1, 2), b = (5, 2, 1). In July: a = (5, 3, 3), b = (3, 1, 1), c = (4, 2, 2).
    assert collect_sorted(JOBS["rfm_segment_migration"](spark, worked_dir)) == [
        ("New Customers", "Loyal", 1, 275),
        ("New Customers", "Potential Loyalists", 1, 55),
        ("No Orders", "New Customers", 1, 110),
    ]


def test_customer_pareto_computes_rank_and_cumulative_spend_share(spark, worked_dir):
    expected = [
        ("a", 275, 1, 275, 62.5),
        ("b", 55, 3, 440, 100),
        ("c", 110, 2, 385, 87.5),
    ]
    assert collect_sorted(JOBS["customer_pareto"](spark, worked_dir)) == expected


def test_cohort_revenue_accumulates_over_calendar_months(spark, tmp_path):
    data_dir = shops.write_shop(
        tmp_path,
        make_delivered_orders(
            ("a", 30, 1), ("a", 31, 1), ("b", 0, 1), ("c", 5, 1), ("c", 95, 1)
        ),
    )
    assert collect_sorted(JOBS["cohort_revenue"](spark, data_dir)) == [
        ("2018-01", 0, 3, 3, 30, 30, 10),
        ("2018-01", 1, 3, 1, 10, 40, 13.33),
        ("2018-01", 3, 3, 1, 10, 50, 16.67),
    ]


def test_reorder_window_includes_day_90_and_excludes_day_91_and_same_day(
    spark, tmp_path
):
    shop = make_delivered_orders(
        ("a", 0, 6), ("a", 90, 5), ("b", 0, 9), ("b", 91, 1), ("b", 91, 2)
    )
    shop |= {
        "customers": [(customer_id, "SP", None) for customer_id in "ab"],
        "reviews": [("r", "0", 1, None), ("s", "0", 2, None)],
    }
    effects_df = JOBS["late_delivery_effects"](spark, shops.write_shop(tmp_path, shop))
    assert collect_sorted(effects_df) == [
        ("SP", False, 3, 2.67, 0, None, 0),
        ("SP", True, 2, 7.5, 2, 1.5, 50),
    ]


def test_attribution_window_includes_day_29_and_excludes_day_30_and_pre_exposure(
    spark, tmp_path
):
    shop = make_delivered_orders(
        ("a", 9, 1), ("a", 10, 1), ("a", 39, 1), ("a", 40, 1), ("c", 30, 1)
    )
    events = exposures(
        ("treatment", "a", 20, 0),
        ("control", "a", 10, 0),
        ("control", "b", 0, 0),
        ("treatment", "c", 0, 0),
    )
    revenue_df = JOBS["experiment_revenue"](
        spark, shops.write_shop(tmp_path, shop | {"ab_events": events})
    )
    assert collect_sorted(revenue_df) == [
        ("e", "control", 2, 1, 2, 20, 10),
        ("e", "treatment", 1, 0, 0, 0, 0),
    ]


def test_ab_tests_by_state_evaluates_each_state_independently(spark, experiment_dir):
    # Conversion rates of 1/4 vs. 3/4 give z = sqrt(2).
    assert collect_sorted(JOBS["ab_tests_by_state"](spark, experiment_dir)) == [
        ("e", "SP", 4, 4, 0.25, 0.75, 1.4142, 0.157299, False),
        ("e", None, 0, 1, None, 1, None, None, False),
    ]


def test_ab_tests_by_risk_uses_exposures_on_or_after_scoring_date(spark):
    scores_df = literal_frame(
        spark,
        [("a", "HIGH"), ("b", "HIGH"), ("c", "LOW")],
        "customer_id string, risk_tier string",
    )
    eligible = [
        (arm, customer_id, 10, converted)
        for arm, customer_id in (("control", "a"), ("treatment", "b"))
        for converted in (0, 1)
    ]
    eligible += [("control", "a", 11, 0), ("treatment", "b", 11, 1)] * 2 + [
        ("treatment", "c", 10, 1)
    ]
    events_df = table(
        spark,
        "ab_events",
        exposures(*eligible, ("control", "a", 9, 1), ("control", "unscored", 10, 1)),
    )
    assert collect_sorted(
        experiments.ab_tests_by_risk(events_df, scores_df, day(10))
    ) == [
        ("e", "HIGH", 4, 4, 0.25, 0.75, 1.4142, 0.157299, False),
        ("e", "LOW", 0, 1, None, 1, None, None, False),
    ]


def test_ab_tests_per_customer_deduplicates_and_excludes_customers_in_both_arms(
    spark, experiment_dir
):
    # Conversion rates of 0/1 vs. 2/2 give z = sqrt(3).
    expected = [("e", 1, 1, 2, 0, 2, 1.7321, 0.083265, False)]
    assert (
        collect_sorted(JOBS["ab_tests_per_customer"](spark, experiment_dir)) == expected
    )


def test_daily_history_is_cumulative_and_skips_days_without_exposures(
    spark, experiment_dir
):
    history_df = JOBS["ab_test_daily_history"](spark, experiment_dir).drop(
        "experiment_id", "p_value"
    )
    assert collect_sorted(history_df) == [
        (day(0), 3, 0, 0, 0, None),
        (day(1), 4, 3, 1, 3, 1.9843),
        (day(3), 4, 5, 1, 4, 1.65),
    ]


def test_small_imbalance_is_not_flagged_as_sample_ratio_mismatch(spark, experiment_dir):
    # With 4 vs. 5 exposures, chi-squared is 1/9, so z is 1/3.
    assert collect_sorted(JOBS["sample_ratio_check"](spark, experiment_dir)) == [
        ("e", 4, 5, 0.5556, 0.738883, False)
    ]


def test_revenue_at_risk_weights_customer_spend_by_churn_probability(spark):
    scores = [("a", 0.75, "HIGH"), ("b", 1.0, "HIGH"), ("c", 0.25, "LOW")]
    segments = [
        ("a", "Lost", 100.0),
        ("b", "Lost", 20.0),
        ("c", "Lost", 8.0),
        ("unscored", "Lost", 5.0),
    ]
    at_risk_df = scoring.revenue_at_risk(
        literal_frame(
            spark,
            scores,
            "customer_id string, churn_probability double, risk_tier string",
        ),
        literal_frame(
            spark, segments, "customer_id string, rfm_segment string, monetary double"
        ),
    )
    assert collect_sorted(at_risk_df) == [
        ("Lost", "HIGH", 2, 120, 0.875, 95),
        ("Lost", "LOW", 1, 8, 0.25, 2),
    ]


def test_calibration_bins_are_left_closed_and_last_bin_includes_one(spark):
    predictions = [(0.0, 0), (0.0625, 1), (0.5, 1), (0.5, None), (0.9375, 0), (1.0, 1)]
    bins_df = monitoring.score_calibration(
        literal_frame(spark, predictions, "churn_probability double, actual int"), by=()
    )
    assert sorted(bins_df.collect()) == [
        (1, 2, 0.03125, 0.5),
        (6, 1, 0.5, 1),
        (10, 2, 0.96875, 0.5),
    ]


def test_attribution_summary_rounds_shap_values_to_nearest_bin(spark):
    rows = [("f", 1.0, -0.024), ("f", 4.0, 0.024), ("f", 7.0, 0.026)]
    attributions_df = literal_frame(
        spark, rows, "feature string, feature_value double, shap_value double"
    )
    summary_df = scoring.attribution_summary(attributions_df)
    assert sorted(summary_df.collect()) == [
        ("f", 0, 2, 1, 2.5, 4),
        ("f", 0.05, 1, 7, 7, 7),
    ]


def test_integrity_audit_distinguishes_null_keys_orphans_and_unreferenced_parents(
    spark, tmp_path
):
    shop = make_delivered_orders(
        *[(customer_id, 0, 1) for customer_id in ("a", "a", None, "x", "x", "x", "")]
    )
    shop |= {"customers": [(customer_id, "SP", None) for customer_id in "abc"]}
    audit_df = JOBS["store_integrity_audit"](spark, shops.write_shop(tmp_path, shop))
    assert collect_sorted(audit_df.filter("link LIKE '%customer_id'")) == sort_rows(
        [
            ("shop_orders.customer_id", 7, 1, 4, 2, 2, 2),
            ("ab_events.customer_id", 0, 0, 0, 0, 3, 0),
        ]
    )
