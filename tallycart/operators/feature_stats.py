"""Summary statistics for the churn feature table."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.exact import ratio, round_with_tolerance
from tallycart.operators.features import DISPLAY_NAMES, LABEL, MODEL_FEATURES
from tallycart.operators.ordering import with_running_totals
from tallycart.operators.quantiles import compute_distributions
from tallycart.runtime import literal_frame

# Population stability index (PSI) thresholds for major and moderate drift. Major drift calls for retraining.
MAJOR_DRIFT, MODERATE_DRIFT = 0.25, 0.1

_DRIFT_BINS = 10
_MIN_BIN_SHARE = 0.0001
_QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))


def describe_features(
    features: DataFrame, columns: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation, min, max and exact quartiles to 2 decimals."""
    quartiles = [
        (
            name,
            *[
                float(distribution.quantile(q)) if distribution.count else None
                for q in _QUARTILES
            ],
        )
        for name, distribution in compute_distributions(
            features, columns, _QUARTILES
        ).items()
    ]
    summary_stats = (
        _unpivot_features(features, columns)
        .groupBy("feature")
        .agg(
            *[
                F.expr(f"{statistic}(value) AS {statistic}")
                for statistic in ("count", "mean", "std", "min", "max")
            ]
        )
    )
    rounded = [
        round_with_tolerance(name, 2).alias(name)
        for name in ("mean", "std", "min", "p25", "p50", "p75", "max")
    ]
    return (
        literal_frame(
            features.sparkSession,
            quartiles,
            "feature string, p25 double, p50 double, p75 double",
        )
        .join(summary_stats, "feature", "left")
        .select("feature", F.expr("coalesce(count, 0) AS count"), *rounded)
    )


def label_correlations(
    features: DataFrame, columns: Sequence[str] = MODEL_FEATURES, label: str = LABEL
) -> DataFrame:
    """Compute each feature's Pearson correlation with the label, sorted ascending; null if either is constant."""
    # Detect constants with min and max, since merging partial variances does not always give exactly 0.
    has_variance = f"min(value) < max(value) AND min({label}) < max({label})"
    pearson = f"try_divide(covar_pop(value, {label}), stddev_pop(value) * stddev_pop({label}))"
    correlations = (
        _unpivot_features(features, columns, label)
        .dropna()
        .groupBy("feature")
        .agg(F.expr(f"if({has_variance}, {pearson}, NULL) AS r"))
        .selectExpr("feature", "if(abs(r) > 1, signum(r), r) AS correlation")
    )
    display_names = [(name, DISPLAY_NAMES.get(name, name)) for name in columns]
    return (
        literal_frame(
            features.sparkSession, display_names, "feature string, display_name string"
        )
        .join(correlations, "feature", "left")
        .orderBy("correlation", "feature")
    )


def feature_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Measure per-feature drift between two feature tables: means, Kolmogorov-Smirnov (KS) statistic and PSI.

    KS and PSI share one distributed running count over the distinct values. It gives both cumulative
    distributions, and the number of baseline rows below a value determines its baseline decile. The result is
    empty if either table is empty.
    """
    n_baseline = baseline.count()
    n_current = current.count()
    combined = baseline.withColumn("old", F.lit(True)).unionByName(
        current.withColumn("old", F.lit(False))
    )
    values = _unpivot_features(
        combined.filter(F.lit(n_baseline > 0 and n_current > 0)), columns, "old"
    )
    value_counts = values.groupBy("feature", "value").agg(
        F.expr("count_if(old) AS was"), F.expr("count_if(NOT old) AS now")
    )
    running_totals = {"all_was": F.col("was"), "all_now": F.col("now")}
    cumulative = with_running_totals(
        value_counts, ["value"], running_totals, ["feature"]
    )

    decile = F.expr(
        f"least({_DRIFT_BINS} * (all_was - was) DIV {n_baseline}, {_DRIFT_BINS - 1})"
    )
    bins = cumulative.groupBy("feature", decile).agg(
        F.expr("sum(value * was) AS baseline_sum"),
        F.expr("sum(value * now) AS current_sum"),
        F.expr(f"max(abs(all_was / {n_baseline} - all_now / {n_current})) AS gap"),
        F.expr(
            f"greatest(sum(was) / {n_baseline}, {_MIN_BIN_SHARE}D) AS baseline_share"
        ),
        F.expr(f"greatest(sum(now) / {n_current}, {_MIN_BIN_SHARE}D) AS current_share"),
    )
    drift_metrics = bins.groupBy("feature").agg(
        F.expr(f"{n_baseline}L AS n_baseline"),
        F.expr(f"{n_current}L AS n_current"),
        F.expr(f"sum(baseline_sum) / {n_baseline} AS mean_baseline"),
        F.expr(f"sum(current_sum) / {n_current} AS mean_current"),
        F.expr("max(gap) AS ks_statistic"),
        F.expr(
            "sum((current_share - baseline_share) * ln(current_share / baseline_share)) AS psi"
        ),
    )
    psi = F.col("psi")
    severity = (
        F.when(psi >= MAJOR_DRIFT, "major")
        .when(psi >= MODERATE_DRIFT, "moderate")
        .otherwise("stable")
    )
    return drift_metrics.withColumn("drift", severity)


def _unpivot_features(
    features: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    doubles = features.selectExpr(
        *id_columns, *[f"double({name}) AS {name}" for name in columns]
    )
    return doubles.unpivot(list(id_columns), None, "feature", "value")


def churn_rate(labelled: DataFrame) -> DataFrame:
    """Compute customer counts and churn rates overall (scope ``all``) and per state (scope ``state``)."""
    by_state = labelled.groupBy(F.expr("customer_state AS state")).agg(
        F.expr("count(*) AS n_customers"), F.expr(f"sum({LABEL}) AS n_churned")
    )
    overall = by_state.selectExpr(
        "'all' AS scope",
        "string(NULL) AS state",
        "coalesce(sum(n_customers), 0) AS n_customers",
        "coalesce(sum(n_churned), 0) AS n_churned",
    )
    combined = overall.unionByName(by_state.withColumn("scope", F.lit("state")))
    return combined.withColumn("churn_rate", ratio("n_churned", "n_customers", 4))
