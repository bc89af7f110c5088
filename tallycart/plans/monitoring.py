"""Model monitoring reports on the logged predictions of previous scoring runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.functions.months import month_starts
from tallycart.model import scoring
from tallycart.model.registry import load_model
from tallycart.operators import features, monitoring
from tallycart.operators.rfm import SNAPSHOT
from tallycart.plans.inputs import read_orders_with_items
from tallycart.runtime import map_concurrently, materialize_to_parquet
from tallycart.sources.outputs import Outputs
from tallycart.sources.tables import read_table, read_tables


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.get_valid_predictions(
        read_table(spark, data_dir, "past_predictions")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return monitoring.roc_auc(_read_predictions(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within half a percent, without sorting its scores."""
    return monitoring.approx_roc_auc(_read_predictions(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics for each run."""
    return monitoring.classification_metrics(_read_predictions(spark, data_dir))


def score_calibration(
    spark: SparkSession, data_dir: str, bins: int = monitoring.CALIBRATION_BINS
) -> DataFrame:
    """Compare each run's predicted probabilities with observed churn rates. Risk tiers assume calibrated scores."""
    return monitoring.score_calibration(_read_predictions(spark, data_dir), bins=bins)


def risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by run and risk tier."""
    return monitoring.risk_tier_counts(_read_predictions(spark, data_dir))


def probability_histogram(
    spark: SparkSession, data_dir: str, bins: int = monitoring.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of churn probabilities for each run."""
    return monitoring.probability_histogram(
        _read_predictions(spark, data_dir), bins=bins
    )


def high_risk_customers(
    spark: SparkSession, data_dir: str, limit: int = monitoring.HIGH_RISK_LIMIT
) -> DataFrame:
    """Return the customers with the highest churn risk in each run."""
    return monitoring.high_risk_customers(
        _read_predictions(spark, data_dir), limit=limit
    )


def churn_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    months: int = 12,
) -> DataFrame:
    """Backtest a saved model on monthly snapshots, evaluating its predictions against subsequent churn.

    Predictions and actual labels are logged as one run per snapshot, so ``out_dir`` can be used as the
    ``data_dir`` of the other jobs in this module. Rerunning overwrites each run.
    """
    model = load_model(spark, model_dir or data_dir)
    outputs = Outputs.for_job(spark, out_dir, "churn_backtest")
    customers, reviews = read_tables(spark, data_dir, "customers", "reviews")
    orders = read_orders_with_items(spark, data_dir)
    snapshot_dates = month_starts(snapshot, months)
    profiles = materialize_to_parquet(
        features.forward_labelled_profile(customers, orders, reviews, snapshot_dates),
        ["snapshot_date"],
    )

    def score_and_log_snapshot(snapshot_date: date) -> None:
        features_df = features.build_feature_table(
            profiles.filter(F.col("snapshot_date") == snapshot_date).drop(
                "snapshot_date"
            )
        )
        scores = scoring.score(features_df, model).selectExpr(
            "customer_id", "churn_probability", "int(actual) AS actual"
        )
        outputs.child("past_predictions.parquet").write(
            f"run_id={snapshot_date}", scores
        )

    map_concurrently(spark, score_and_log_snapshot, snapshot_dates)
    predictions = read_table(spark, outputs.folder, "past_predictions").filter(
        F.col("run_id").isin(list(map(str, snapshot_dates)))
    )
    avg_scores = predictions.groupBy("run_id").agg(
        F.avg("churn_probability").alias("avg_churn_probability")
    )
    metrics = (
        monitoring.roc_auc(predictions)
        .join(avg_scores, "run_id")
        .join(monitoring.classification_metrics(predictions), "run_id")
    )
    return metrics.selectExpr(
        "date(run_id) AS snapshot_date",
        "positives",
        "negatives",
        "avg_churn_probability",
        "auc",
        "accuracy",
        "f1",
    )
