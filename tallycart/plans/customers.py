"""Jobs that compute customer metrics, segments and churn features as of a snapshot date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.operators import estimates, feature_stats, features, rfm
from tallycart.operators.requests import filter_by_endpoint
from tallycart.operators.rfm import SNAPSHOT
from tallycart.plans.inputs import (
    load_scoring_features,
    read_orders_with_totals,
    read_orders_with_items,
    read_orders_with_reviews,
)
from tallycart.runtime import map_concurrently, materialize, materialize_to_parquet
from tallycart.sources.tables import read_table, read_tables

QUARTER_BEFORE = date(2018, 4, 1)
HALF_YEAR_BEFORE = date(2018, 1, 1)


def rfm_metrics(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute recency, frequency and monetary metrics for each customer with a purchase."""
    return rfm.rfm_metrics(read_orders_with_items(spark, data_dir), snapshot)


def rfm_segments(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Assign RFM scores and a marketing segment to each customer with a purchase."""
    return rfm.rfm_segments(materialize(rfm_metrics(spark, data_dir, snapshot)))


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    earlier: date = QUARTER_BEFORE,
    snapshot: date = SNAPSHOT,
) -> DataFrame:
    """Aggregate customer count and spend for each segment transition from ``earlier`` to ``snapshot``."""
    return rfm.segment_migration(
        read_orders_with_items(spark, data_dir), earlier, snapshot
    )


def customer_pareto(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Rank customers by descending spend, with their cumulative share of total spend."""
    return rfm.customer_pareto(read_orders_with_items(spark, data_dir), snapshot)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Estimate quartiles, score bin edges and caps for the RFM metrics in one pass."""
    return estimates.estimate_rfm_quantiles(rfm_metrics(spark, data_dir, snapshot))


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute RFM scores from approximate quintiles to avoid a sort."""
    return estimates.rfm_scores(rfm_metrics(spark, data_dir, snapshot))


def review_stats(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute review frequency and score statistics per customer."""
    return features.review_stats(read_orders_with_reviews(spark, data_dir), snapshot)


def delivery_stats(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute delivery time and late delivery statistics per customer."""
    return features.delivery_stats(read_table(spark, data_dir, "shop_orders"), snapshot)


def customer_profile(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Combine purchase, review and delivery statistics into one row per known customer with a purchase."""
    histories = features.buyer_histories(
        read_orders_with_totals(spark, data_dir), snapshot
    )
    return features.customer_profile(
        read_table(spark, data_dir, "customers"), histories
    )


def customer_features(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Build the validated churn feature table with recency-based labels."""
    return load_scoring_features(spark, data_dir, snapshot)


def forward_churn_dataset(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Build a point-in-time feature table, labelled by customer activity after the snapshot."""
    customers, reviews = read_tables(spark, data_dir, "customers", "reviews")
    labelled_df = features.forward_labelled_profile(
        customers, read_orders_with_items(spark, data_dir), reviews, snapshot
    )
    return features.build_feature_table(labelled_df)


def describe_features(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute summary statistics for each model feature, for inspection before training."""
    return feature_stats.describe_features(customer_features(spark, data_dir, snapshot))


def label_correlations(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute the correlation between each model feature and the churn label."""
    return feature_stats.label_correlations(
        customer_features(spark, data_dir, snapshot)
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    baseline: date = HALF_YEAR_BEFORE,
    snapshot: date = SNAPSHOT,
) -> DataFrame:
    """Measure each model feature's drift from a baseline snapshot, to indicate when to retrain."""
    customers = read_table(spark, data_dir, "customers")
    orders = materialize_to_parquet(
        read_orders_with_totals(spark, data_dir).filter(
            F.col("order_date") < max(baseline, snapshot)
        )
    )

    def build_snapshot_features(snapshot_date: date) -> DataFrame:
        profile = features.customer_profile(
            customers, features.buyer_histories(orders, snapshot_date)
        )
        return features.build_feature_table(features.label_by_recency(profile))

    feature_tables = map_concurrently(
        spark, build_snapshot_features, {baseline, snapshot}
    )
    return feature_stats.feature_drift(
        feature_tables[baseline], feature_tables[snapshot]
    )


def churn_rate(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Compute the customer churn rate, overall and per state."""
    return feature_stats.churn_rate(
        features.label_by_recency(customer_profile(spark, data_dir, snapshot))
    )


def lookup_features(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Look up model features for the customers referenced in churn prediction requests."""
    predict_requests = filter_by_endpoint(
        read_table(spark, data_dir, "api_requests"), "predict"
    )
    return features.lookup_features(
        customer_features(spark, data_dir, snapshot), predict_requests
    )
