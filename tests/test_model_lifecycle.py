"""Test feature drift monitoring and churn model backtesting."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from functools import partial
from statistics import fmean
from unittest.mock import patch

import pytest
from tallycart.model.registry import load_model
from tallycart.operators import features
from tallycart.operators.features import MODEL_FEATURES
from tallycart.plans.catalog import JOBS
from tallycart.plans.inputs import read_orders_with_items
from tallycart.sources.tables import read_table
from tests.helpers import assert_same_rows, pairwise_auc, collect_sorted, table


@pytest.mark.parametrize("fixture", ["tiny_dir", "awkward_dir"])
def test_feature_drift_matches_reference_implementation(spark, request, fixture):
    input_dir = request.getfixturevalue(fixture)
    snapshots = [
        JOBS["customer_features"](spark, input_dir, day).collect()
        for day in (date(2018, 1, 1), date(2018, 7, 1))
    ]

    def compute_drift(name):
        old, new = (sorted(row[name] for row in rows) for rows in snapshots)
        edges = [old[math.ceil(decile * len(old) / 10) - 1] for decile in range(1, 10)]
        bins = [
            Counter(bisect_left(edges, value) for value in values)
            for values in (old, new)
        ]
        proportions = [
            [max(counts[bin_index] / counts.total(), 0.0001) for counts in bins]
            for bin_index in range(10)
        ]
        psi = sum(
            (current - baseline) * math.log(current / baseline)
            for baseline, current in proportions
        )
        ks_statistic = max(
            abs(bisect_right(old, x) / len(old) - bisect_right(new, x) / len(new))
            for x in old + new
        )
        severity = "major" if psi >= 0.25 else "moderate" if psi >= 0.1 else "stable"
        return (
            name,
            len(old),
            len(new),
            fmean(old),
            fmean(new),
            ks_statistic,
            psi,
            severity,
        )

    assert_same_rows(
        JOBS["feature_drift"](spark, input_dir).collect(),
        [compute_drift(name) for name in MODEL_FEATURES],
    )


def test_feature_drift_returns_no_rows_for_empty_baseline(spark, worked_dir):
    assert JOBS["feature_drift"](spark, worked_dir).collect() == []


def test_backtest_logs_each_customer_once_per_run_and_metrics_match_log(
    spark, tiny_dir, tmp_path
):
    JOBS["churn_backtest"](spark, tiny_dir, str(tmp_path), months=1)
    report = JOBS["churn_backtest"](spark, tiny_dir, str(tmp_path), months=3).collect()
    predictions_df = read_table(spark, str(tmp_path), "past_predictions")
    assert sorted(row.snapshot_date for row in report) == [
        date(2018, month, 1) for month in (5, 6, 7)
    ]
    for row in report:
        run_df = predictions_df.filter(f"run_id = '{row.snapshot_date}'")
        labelled_df = JOBS["forward_churn_dataset"](spark, tiny_dir, row.snapshot_date)
        assert collect_sorted(run_df, "customer_id", "actual") == collect_sorted(
            labelled_df, "customer_id", "churned"
        )
        pairs = collect_sorted(run_df, "churn_probability", "actual")
        assert row.avg_churn_probability == pytest.approx(
            fmean(score for score, _ in pairs)
        )
        assert row.auc == pytest.approx(pairwise_auc(pairs))
        assert row.accuracy == pytest.approx(
            fmean((score > 0.5) == actual for score, actual in pairs), abs=5e-5
        )
    assert JOBS["roc_auc"](spark, str(tmp_path)).count() == 3


def test_backtest_builds_all_snapshot_profiles_in_one_call(spark, tiny_dir):
    with patch.object(
        features, "customer_profile", wraps=features.customer_profile
    ) as profile_spy:
        assert JOBS["churn_backtest"](spark, tiny_dir, months=3).count() == 3
    assert profile_spy.call_count == 1


def test_multi_snapshot_profiles_match_single_snapshot_profiles(spark, awkward_dir):
    customers, reviews = (
        read_table(spark, awkward_dir, name) for name in ("customers", "reviews")
    )
    build_profiles = partial(
        features.forward_labelled_profile,
        customers,
        read_orders_with_items(spark, awkward_dir),
        reviews,
    )
    snapshot_dates = [date(2018, 7, 1), date(2018, 3, 1), date(2018, 4, 1)]
    expected = [
        (*row, day) for day in snapshot_dates for row in build_profiles(day).collect()
    ]
    assert {row[-1] for row in expected} == set(snapshot_dates)
    assert_same_rows(build_profiles(snapshot_dates).collect(), expected)


def test_backtest_returns_no_rows_without_customers(spark, empty_dir):
    assert JOBS["churn_backtest"](spark, empty_dir, months=1).collect() == []
