"""Model quality and risk reports over scored customers.

The operators take rows of ``churn_probability`` and ``actual``, and report per group of ``by``
columns, such as a scoring run, a trial or a fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.exact import ratio
from tallycart.functions.risk import (
    HIGH_RISK,
    RISK_TIERS,
    format_percent,
    predicts_churn,
    risk_tier,
)
from tallycart.operators.joins import null_safe_join
from tallycart.operators.ordering import RANGE_PARTITION_ID, with_partition_row_number
from tallycart.runtime import materialize

BY_RUN = ("run_id",)
HISTOGRAM_BINS = 40
CALIBRATION_BINS = 10
HIGH_RISK_LIMIT = 20


def get_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return deduplicated predictions whose probability is in [0, 1]."""
    return prediction_log.filter(
        "churn_probability >= 0 AND churn_probability <= 1"
    ).distinct()


def _filter_labeled(scored: DataFrame) -> DataFrame:
    return scored.filter("actual IN (0, 1)")


def _class_counts() -> list[Column]:
    return [
        F.expr("count_if(actual = 1) AS positives"),
        F.expr("count_if(actual = 0) AS negatives"),
    ]


def _merge_score_ranges(
    range_stats: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Combine the ``positives``, ``negatives`` and ``wins`` (Mann-Whitney U) of disjoint score ranges.

    In addition to the concordant pairs within its own range, a positive outranks every negative in a lower range.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        range_stats.withColumn("beaten", F.sum("negatives").over(preceding_window))
        .groupBy(*keys)
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
            F.expr("sum(wins + double(positives) * coalesce(beaten, 0)) AS wins"),
            *extra_aggs,
        )
    )


def _with_tie_wins(class_counts: DataFrame) -> DataFrame:
    return class_counts.withColumn("wins", F.expr("double(positives) * negatives / 2"))


def _compute_auc(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    auc = F.expr("try_divide(wins, double(positives) * negatives)")
    return pair_counts.select(*by, "positives", "negatives", auc.alias("auc"))


def roc_auc(scored: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null if either class is missing.

    Each negative is exploded into two half-weight rows that sort before and after the positives with the same
    score, so a positive's row number gives the weight it outranks. Range partitions are aggregated locally and
    then merged, which avoids a pairwise join and keeps any one task from processing a whole run.
    """
    sides = F.expr("explode(if(actual = 1, array(0), array(-1, 1))) AS side")
    # Use the source partition ID as the last sort key to spread heavily tied scores across range partitions.
    exploded = (
        _filter_labeled(scored)
        .select(*by, "churn_probability", sides)
        .withColumn("origin", F.spark_partition_id())
    )
    range_stats = (
        with_partition_row_number(exploded, exploded.columns, "place")
        .groupBy(RANGE_PARTITION_ID, *by)
        .agg(
            F.expr("count_if(side = 0) AS positives"),
            F.expr("count_if(side != 0) / 2 AS negatives"),
            F.expr(
                "sum(if(side = 0, place, 0)) - count_if(side = 0) * min(place) AS passed"
            ),
        )
        .withColumn("wins", F.expr("(passed - positives * (positives - 1) DIV 2) / 2"))
    )
    return _compute_auc(
        _merge_score_ranges(range_stats, by, RANGE_PARTITION_ID).withColumn(
            "negatives", F.expr("bigint(negatives)")
        ),
        by,
    )


def approx_roc_auc(
    scored: DataFrame,
    by: Sequence[str] = BY_RUN,
    bins: int = 4096,
    relative_error: float = 0.005,
) -> DataFrame:
    """Estimate the ROC AUC from a fixed-width histogram, within ``relative_error`` of the exact value.

    Only pairs within a bin that has several distinct scores are ambiguous, which bounds the error. Groups
    whose scores are concentrated in too few bins to meet the tolerance fall back to the exact computation.
    """
    binned = (
        _filter_labeled(scored)
        .groupBy(*by, F.floor(F.col("churn_probability") * bins).alias("bin"))
        .agg(
            *_class_counts(),
            F.expr("min(churn_probability) < max(churn_probability) AS mixed"),
        )
    )
    error_bound = F.expr("sum(if(mixed, wins, 0)) AS doubt")
    estimates = materialize(
        _merge_score_ranges(_with_tie_wins(binned), by, "bin", error_bound)
    )
    exceeds_tolerance = F.col("doubt") > relative_error * F.expr("wins - doubt")
    fallback_groups = estimates.filter(exceeds_tolerance).select(*by)
    if fallback_groups.isEmpty():
        return _compute_auc(estimates, by)
    exact_auc = roc_auc(
        null_safe_join(scored, fallback_groups, by, "left_semi") if by else scored, by
    )
    return _compute_auc(estimates.filter(~exceeds_tolerance), by).unionByName(exact_auc)


def classification_metrics(scored: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute the confusion matrix, accuracy and F1 score for the churn class."""
    confusion_matrix = (
        _filter_labeled(scored)
        .withColumn("flagged", predicts_churn())
        .groupBy(*by)
        .agg(
            F.expr("count_if(flagged AND actual = 1) AS tp"),
            F.expr("count_if(flagged AND actual = 0) AS fp"),
            F.expr("count_if(NOT flagged AND actual = 1) AS fn"),
            F.expr("count_if(NOT flagged AND actual = 0) AS tn"),
        )
    )
    return confusion_matrix.withColumns(
        {
            "accuracy": ratio("tp + tn", "tp + fp + fn + tn", 4),
            "f1": F.coalesce(ratio("2 * tp", "2 * tp + fp + fn", 4), F.lit(0.0)),
        }
    )


def risk_tier_counts(scored: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Count customers per risk tier and add each tier's display order. Empty tiers are omitted."""
    counts = scored.groupBy(*by, risk_tier().alias("tier")).count()
    return counts.withColumn(
        "tier_order", F.array_position(F.lit(list(RISK_TIERS)), F.col("tier")) - 1
    )


def probability_bin(bins: int) -> Column:
    """Return the 1-based index of the probability's equal-width bin over [0, 1]. The last bin includes 1."""
    return F.least(F.floor(F.col("churn_probability") * bins) + 1, F.lit(bins))


def probability_histogram(
    scored: DataFrame, by: Sequence[str] = BY_RUN, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count customers per probability bin and risk tier. Empty bins are omitted."""
    return scored.groupBy(
        *by, probability_bin(bins).alias("bin"), risk_tier().alias("risk_tier")
    ).count()


def score_calibration(
    scored: DataFrame, by: Sequence[str] = BY_RUN, bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean predicted probability and observed churn rate per probability bin."""
    return (
        _filter_labeled(scored)
        .groupBy(*by, probability_bin(bins).alias("bin"))
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("avg(churn_probability) AS predicted_rate"),
            F.expr("avg(actual) AS observed_rate"),
        )
    )


def high_risk_customers(
    scored: DataFrame, by: Sequence[str] = BY_RUN, limit: int = HIGH_RISK_LIMIT
) -> DataFrame:
    """Return the top high-risk customers by churn probability. Spark applies ``limit`` per task before the shuffle."""
    risk_window = Window.partitionBy(*by).orderBy(
        F.desc("churn_probability"), "customer_id"
    )
    return (
        scored.filter(F.col("churn_probability") >= HIGH_RISK)
        .withColumn("position", F.row_number().over(risk_window))
        .filter(F.col("position") <= limit)
        .select(
            *by,
            F.expr("bigint(position) AS position"),
            "customer_id",
            "churn_probability",
            format_percent().alias("probability_text"),
            risk_tier().alias("risk_tier"),
        )
    )
