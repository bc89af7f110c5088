"""Batch responses to logged service requests. Invalid requests get an error status and never fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.power import (
    DEFAULT_ALPHA,
    DEFAULT_POWER,
    critical_value_column,
    required_shift_column,
)
from tallycart.functions.risk import risk_tier
from tallycart.model import scoring
from tallycart.model.trees import TreeModel
from tallycart.operators.experiments import (
    RESULT_COLUMNS,
    arm_counts,
    with_comparison,
    with_significance,
)
from tallycart.operators.joins import find_hot_keys, salted_join
from tallycart.operators.planning import with_sample_size

MIN_EFFECT = 0.000001


def filter_by_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests logged for ``endpoint``, including duplicates."""
    return requests.filter(F.col("endpoint") == endpoint)


def deduplicate_requests(requests: DataFrame, *param_columns: str) -> DataFrame:
    """Select distinct ``request_id`` and ``param_columns`` rows. Repeated requests are always exact duplicates."""
    return requests.select("request_id", *param_columns).distinct()


def _status(is_valid: Column, is_found: Column) -> Column:
    return F.when(is_valid, F.when(is_found, "ok").otherwise("not_found")).otherwise(
        "invalid"
    )


def _if_ok(column: str) -> Column:
    return F.expr(f"if(status = 'ok', {column}, NULL)")


def answer_ab_tests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Analyse the experiment in each ``ab-test`` request at the requested significance level."""
    endpoint_requests = filter_by_endpoint(requests, "ab-test")
    unique_requests = deduplicate_requests(endpoint_requests, "experiment_id", "alpha")
    experiment_stats = with_comparison(
        events.groupBy("experiment_id").agg(*arm_counts())
    )
    is_valid = F.expr("experiment_id IS NOT NULL AND alpha > 0 AND alpha < 1")
    joined = (
        salted_join(
            unique_requests,
            experiment_stats,
            "experiment_id",
            find_hot_keys(endpoint_requests, "experiment_id"),
            "request_id",
            "left",
        )
        .withColumn("alpha", F.coalesce("alpha", F.lit(DEFAULT_ALPHA)))
        .withColumn("status", _status(is_valid, F.isnotnull("n_control")))
        .withColumn("critical", critical_value_column(_if_ok("alpha")))
    )
    response_columns = [
        name if name == "alpha" else _if_ok(name).alias(name) for name in RESULT_COLUMNS
    ]
    return with_significance(joined).select(
        "request_id", "experiment_id", "status", *response_columns
    )


def answer_power_analyses(requests: DataFrame) -> DataFrame:
    """Users needed per arm for each ``power-analysis`` request."""
    param_columns = ("base_rate", "mde", "alpha", "power")
    with_defaults = deduplicate_requests(
        filter_by_endpoint(requests, "power-analysis"), *param_columns
    ).withColumns(
        {
            "alpha": F.coalesce("alpha", F.lit(DEFAULT_ALPHA)),
            "power": F.coalesce("power", F.lit(DEFAULT_POWER)),
        }
    )
    # Spark orders NaN above every number, so a NaN parameter always fails one of the upper bound checks.
    is_valid = F.expr(
        f"base_rate BETWEEN 0 AND 1 AND base_rate + mde BETWEEN 0 AND 1 AND abs(mde) >= {MIN_EFFECT}D"
        " AND 0 < alpha AND alpha < power AND power < 1"
    )
    validated = with_defaults.select(
        "request_id", _status(is_valid, F.lit(True)).alias("status"), *param_columns
    )
    plans = validated.withColumn(
        "shift", required_shift_column(_if_ok("alpha"), _if_ok("power"))
    )
    return with_sample_size(
        plans, "if(status = 'ok', base_rate, NULL)", "mde", "shift"
    ).drop("shift")


def answer_predictions(
    requests: DataFrame, features: DataFrame, model: TreeModel
) -> DataFrame:
    """Return the churn probability, risk tier and top SHAP features for each ``predict`` request.

    ``features`` must cover the whole population, because scores are relative to it. Explanations are
    computed only for the requested customers, once per customer.
    """
    endpoint_requests = filter_by_endpoint(requests, "predict")
    requested_features = features.join(
        endpoint_requests.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    explained = scoring.with_explanation(requested_features, model).withColumn(
        "strongest", scoring.top_shap_features(model)
    )
    reason_columns = [
        column
        for n in range(1, scoring.TOP_FEATURE_COUNT + 1)
        for column in scoring.reason_columns(
            f"strongest[{n - 1}]", f"driver_{n}", f"shap_{n}", f"direction_{n}"
        )
    ]
    predictions = explained.select(
        "customer_id",
        F.expr("round(churn_probability, 4) AS churn_probability"),
        risk_tier().alias("risk_tier"),
        *reason_columns,
    )
    unique_requests = deduplicate_requests(endpoint_requests, "customer_id")
    responses = salted_join(
        unique_requests,
        predictions,
        "customer_id",
        find_hot_keys(endpoint_requests, "customer_id"),
        "request_id",
        "left",
    )
    status = _status(F.isnotnull("customer_id"), F.isnotnull("risk_tier"))
    return responses.select(
        "request_id", "customer_id", status.alias("status"), *predictions.columns[1:]
    )
