"""Customer churn scores and SHAP explanations. Scoring is row-wise and requires no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.exact import sql_double
from tallycart.functions.risk import predicts_churn, risk_tier
from tallycart.model.trees import TreeModel
from tallycart.operators.features import LABEL
from tallycart.operators.ordering import global_row_number

TOP_FEATURE_COUNT = 3


def with_probability(features: DataFrame, model: TreeModel) -> DataFrame:
    """Add the unrounded ``churn_probability``."""
    return features.withColumn(
        "churn_probability", model.probability(features.sparkSession)
    )


def with_explanation(features: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``churn_probability`` and the ``shap_values`` array. Spark prunes either column if it is unused."""
    return with_probability(features, model).withColumn(
        "shap_values", model.shapley_values(features.sparkSession)
    )


def score(features: DataFrame, model: TreeModel) -> DataFrame:
    """Return each customer's churn probability, predicted class, label and risk tier."""
    return with_probability(features, model).select(
        "customer_id",
        "churn_probability",
        predicts_churn().cast("long").alias("predicted"),
        F.col(LABEL).alias("actual"),
        risk_tier().alias("risk_tier"),
    )


def explain(features: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per customer and feature. A customer's SHAP values sum to their log-odds minus ``base_value``."""
    attribution_structs = ", ".join(
        f"struct('{name}' AS feature, double({name}) AS feature_value, shap_values[{index}] AS shap_value)"
        for index, name in enumerate(model.features)
    )
    return with_explanation(features, model).selectExpr(
        "customer_id",
        f"inline(array({attribution_structs}))",
        f"{sql_double(model.base_value)} AS base_value",
        "churn_probability",
    )


def feature_importance(attributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute SHAP value over all rows from :func:`explain`."""
    importance = attributions.groupBy("feature").agg(
        F.expr("avg(abs(shap_value)) AS mean_abs_shap")
    )
    return importance.withColumn(
        "position", global_row_number([F.desc("mean_abs_shap"), "feature"])
    )


def attribution_summary(attributions: DataFrame, bins_per_unit: int = 20) -> DataFrame:
    """Bin each feature's SHAP values and return the customer count and feature value statistics per bin.

    This is the data for a beeswarm plot, binned so that it scales to all rows from :func:`explain`.
    """
    nearest_bin = F.expr(
        f"floor(shap_value * {bins_per_unit} + 0.5) / {bins_per_unit} AS shap_bin"
    )
    return attributions.groupBy("feature", nearest_bin).agg(
        F.expr("count(*) AS customers"),
        F.expr("min(feature_value) AS min_value"),
        F.expr("avg(feature_value) AS mean_value"),
        F.expr("max(feature_value) AS max_value"),
    )


def top_shap_features(model: TreeModel, count: int = TOP_FEATURE_COUNT) -> Column:
    """Return an array of the top ``count`` features by absolute value in ``shap_values``, breaking ties by name."""
    feature_structs = ", ".join(
        f"struct(-abs(shap_values[{index}]) AS rank, '{name}' AS feature, shap_values[{index}] AS value)"
        for index, name in enumerate(model.features)
    )
    return F.expr(f"slice(sort_array(array({feature_structs})), 1, {count})")


def reason_columns(
    element: str, feature_alias: str, shap_alias: str, direction_alias: str
) -> list[Column]:
    """Expand one ``element`` of :func:`top_shap_features` into aliased feature, SHAP value and direction columns."""
    return [
        F.expr(f"{element}.feature AS {feature_alias}"),
        F.expr(f"round({element}.value, 4) AS {shap_alias}"),
        F.expr(
            f"if({element}.value > 0, 'increases', 'decreases') AS {direction_alias}"
        ),
    ]


def top_drivers(
    features: DataFrame, model: TreeModel, count: int = TOP_FEATURE_COUNT
) -> DataFrame:
    """Return each customer's top ``count`` SHAP features, ranked within the row to avoid a window function."""
    top_features = F.posexplode(top_shap_features(model, count)).alias(
        "place", "reason"
    )
    reason_cols = reason_columns("reason", "feature", "shap_value", "direction")
    ranked = with_explanation(features, model).select("customer_id", top_features)
    return ranked.select("customer_id", F.expr("place + 1L AS position"), *reason_cols)


def revenue_at_risk(scores: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate historical spend weighted by churn probability, per marketing segment and risk tier."""
    return (
        scores.join(segments, "customer_id")
        .groupBy("rfm_segment", "risk_tier")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("double(sum(CAST(monetary AS decimal(38,2)))) AS monetary"),
            F.expr("avg(churn_probability) AS avg_churn_probability"),
            F.expr("sum(churn_probability * monetary) AS revenue_at_risk"),
        )
    )
