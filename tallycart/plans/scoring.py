"""Batch scoring with a saved churn model, loaded from ``model_dir`` (default: ``data_dir``).

The jobs build the feature table from ``data_dir``, unless ``features_dir`` points to the output directory of
``feature_table_export``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycart.functions.power import DEFAULT_ALPHA
from tallycart.model import scoring
from tallycart.model.registry import load_model
from tallycart.operators import experiments, features, requests, rfm
from tallycart.operators.rfm import SNAPSHOT
from tallycart.plans.inputs import load_scoring_features, read_orders_with_totals
from tallycart.runtime import materialize, run_concurrently
from tallycart.sources.tables import read_table


def score_customers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    features_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's churn probability and risk tier."""
    model = load_model(spark, model_dir or data_dir)
    return scoring.score(
        load_scoring_features(spark, data_dir, snapshot, features_dir), model
    )


def explain_customers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    features_dir: str | None = None,
) -> DataFrame:
    """Compute per-feature contributions to each customer's churn log-odds."""
    model = load_model(spark, model_dir or data_dir)
    attributions_df = scoring.explain(
        load_scoring_features(spark, data_dir, snapshot, features_dir), model
    )
    return attributions_df.drop("base_value", "churn_probability")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    features_dir: str | None = None,
) -> DataFrame:
    """Compute global feature importance across all customers."""
    return scoring.feature_importance(
        explain_customers(spark, data_dir, model_dir, snapshot, features_dir)
    )


def attribution_summary(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    features_dir: str | None = None,
) -> DataFrame:
    """Summarize which values of each feature raise or lower scores, with customer counts."""
    return scoring.attribution_summary(
        explain_customers(spark, data_dir, model_dir, snapshot, features_dir)
    )


def top_drivers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    features_dir: str | None = None,
) -> DataFrame:
    """Return the three features that contribute most to each customer's score."""
    model = load_model(spark, model_dir or data_dir)
    return scoring.top_drivers(
        load_scoring_features(spark, data_dir, snapshot, features_dir), model
    )


def predict_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    features_dir: str | None = None,
) -> DataFrame:
    """Build a response, including the top drivers, for each logged churn prediction request."""
    model = load_model(spark, model_dir or data_dir)
    features_df = load_scoring_features(spark, data_dir, snapshot, features_dir)
    return requests.answer_predictions(
        read_table(spark, data_dir, "api_requests"), features_df, model
    )


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    snapshot: date = SNAPSHOT,
) -> DataFrame:
    """Aggregate revenue at risk (spend times churn probability) by RFM segment and risk tier."""
    model = load_model(spark, model_dir or data_dir)
    history_df = materialize(
        features.buyer_histories(read_orders_with_totals(spark, data_dir), snapshot)
    )
    labelled_df = features.label_by_recency(
        features.customer_profile(read_table(spark, data_dir, "customers"), history_df)
    )
    features_df, segments_df = run_concurrently(
        spark,
        lambda: features.build_feature_table(labelled_df),
        lambda: rfm.rfm_segments(history_df),
    )
    return scoring.revenue_at_risk(scoring.score(features_df, model), segments_df)


def retention_uplift(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    features_dir: str | None = None,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Test each treatment's uplift within each churn risk tier, using events from the snapshot onwards."""
    scores_df = score_customers(spark, data_dir, model_dir, snapshot, features_dir)
    return experiments.ab_tests_by_risk(
        read_table(spark, data_dir, "ab_events"), scores_df, snapshot, alpha
    )
