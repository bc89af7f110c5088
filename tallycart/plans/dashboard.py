"""Jobs that build and publish the dashboard datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycart.model.dashboard import publish_model_datasets
from tallycart.model.training import Artifacts
from tallycart.model.tuning import Search
from tallycart.operators import (
    cohorts,
    feature_stats,
    features,
    monitoring,
    revenue,
    sellers,
)
from tallycart.operators.joins import find_hot_keys, union_by_name
from tallycart.operators.rfm import SNAPSHOT
from tallycart.plans import experiments, training
from tallycart.plans.inputs import read_orders_with_totals
from tallycart.runtime import (
    map_concurrently,
    literal_frame,
    materialize_to_parquet,
    run_concurrently,
)
from tallycart.sources import files
from tallycart.sources.outputs import Outputs
from tallycart.sources.schemas import SCHEMAS
from tallycart.sources.tables import Tables

log = logging.getLogger(__name__)

Builders = dict[str, Callable[[], DataFrame]]

# Maps each dashboard dataset to the column summed as its control total for reconciliation.
CONTROL_COLUMNS = {
    "kpis": "total_revenue",
    "monthly_revenue": "revenue",
    "category_revenue": "revenue",
    "state_pareto": "revenue",
    "order_status_counts": "cnt",
    "cohort_matrix": "period_1",
    "seller_leaderboard": "revenue",
    "ab_tests": "n_control",
    "risk_tier_counts": "count",
    "probability_histogram": "count",
    "high_risk_customers": "churn_probability",
    "label_correlations": "correlation",
}


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all dashboard datasets and return the row count and control total of each written dataset."""
    source = Tables(spark, data_dir)
    outputs = Outputs.for_job(spark, out_dir, "dashboard_refresh")
    non_order_builders = {
        "ab_tests": lambda: experiments.ab_tests(spark, data_dir)
    } | _prediction_dataset_builders(source)
    control_totals = run_concurrently(
        spark,
        lambda: _publish(outputs, _order_dataset_builders(source)),
        lambda: _publish(outputs, non_order_builders),
    )
    return union_by_name(control_totals)


def model_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    artifacts_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    search: Search = training.STANDARD_SEARCH,
) -> DataFrame:
    """Train a churn model, then publish its metrics, trials, importances, risk tiers, histogram and high-risk list.

    Pass the ``artifacts_dir`` of a previous ``churn_training`` or ``setup_run`` to publish from it and skip training.
    """
    outputs = Outputs.for_job(spark, out_dir, "model_dashboard_refresh")
    if artifacts_dir is None:
        training.churn_training(
            spark, data_dir, outputs.path(training.TRAINING_FOLDER), snapshot, search
        )
    training_outputs = Outputs(spark, artifacts_dir or outputs.folder)
    if files.exists(spark, training_outputs.path(training.TRAINING_FOLDER)):
        training_outputs = training_outputs.child(training.TRAINING_FOLDER)
    return publish_model_datasets(Artifacts(training_outputs), outputs)


def _publish(outputs: Outputs, builders: Builders) -> DataFrame:
    def publish_dataset(name: str) -> DataFrame:
        return outputs.publish(name, builders[name]()).selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"double(sum({CONTROL_COLUMNS[name]})) AS control_total",
        )

    return union_by_name(
        map_concurrently(outputs.spark, publish_dataset, builders).values()
    )


def _order_dataset_builders(source: Tables) -> Builders:
    """Return builders for the order datasets. Orders are read, aggregated and checked for hot keys only once."""
    customers = source.read("customers")
    items = source.read("order_items")
    orders, hot_keys = run_concurrently(
        source.spark,
        lambda: materialize_to_parquet(
            read_orders_with_totals(source.spark, source.folder)
        ),
        lambda: find_hot_keys(items, "order_id"),
    )

    def build_seller_leaderboard() -> DataFrame:
        sales = sellers.seller_orders(orders, items, hot_keys)
        return sellers.seller_leaderboard(source.read("sellers"), sales)

    def build_label_correlations() -> DataFrame:
        profile = features.customer_profile(customers, features.buyer_histories(orders))
        return feature_stats.label_correlations(
            features.build_feature_table(features.label_by_recency(profile))
        )

    return {
        "label_correlations": build_label_correlations,
        "seller_leaderboard": build_seller_leaderboard,
        "category_revenue": lambda: revenue.category_revenue(
            source.read("products"), orders, items, hot_orders=hot_keys
        ),
        "cohort_matrix": lambda: cohorts.cohort_matrix(cohorts.cohort_heatmap(orders)),
        "kpis": lambda: revenue.kpis(customers, orders, items, source.read("reviews")),
        "order_status_counts": lambda: revenue.order_status_counts(orders),
        "state_pareto": lambda: revenue.state_pareto(customers, orders),
        "monthly_revenue": lambda: revenue.monthly_revenue(orders),
    }


def _prediction_dataset_builders(source: Tables) -> Builders:
    """Return builders for the prediction datasets. Without predictions, empty datasets overwrite any stale output."""
    if source.has("past_predictions"):
        predictions = monitoring.get_valid_predictions(source.read("past_predictions"))
    else:
        log.warning(
            "There are no predictions in %s, so their datasets will be empty.",
            source.folder,
        )
        predictions = literal_frame(source.spark, [], SCHEMAS["past_predictions"])
    return {
        "risk_tier_counts": lambda: monitoring.risk_tier_counts(predictions),
        "probability_histogram": lambda: monitoring.probability_histogram(predictions),
        "high_risk_customers": lambda: monitoring.high_risk_customers(predictions),
    }
