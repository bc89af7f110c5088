"""A/B test analysis.

Each test needs only four additive counts: exposures and conversions per arm. They are partially
aggregated in each task before the shuffle, so a site-wide experiment costs no more than a small one.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.exact import percentage, ratio, sql_double
from tallycart.functions.power import DEFAULT_ALPHA, critical_value
from tallycart.functions.proportions import (
    cohens_h,
    pooled_z,
    two_sided_p_value,
    unpooled_standard_error,
)
from tallycart.operators.joins import SALT, find_hot_keys, add_salt, salted_join
from tallycart.operators.orders import filter_purchases


class Arms(NamedTuple):
    """The exact variant names that a test compares. Rows of any other variant are excluded."""

    control: str = "control"
    treatment: str = "treatment"


ARMS = Arms()
COUNT_COLUMNS = ("n_control", "n_treatment", "converted_control", "converted_treatment")
RESULT_COLUMNS = (
    "n_control",
    "n_treatment",
    "cvr_control",
    "cvr_treatment",
    "uplift_pct",
    "z_statistic",
    "p_value",
    "significant",
    "alpha",
    "ci_lower",
    "ci_upper",
    "effect_size",
    "verdict",
)
# Verdict labels for the treatment arm.
WINNER = "WINNER ✓"
LOSER = "LOSER ✗"
NO_DIFFERENCE = "NO DIFFERENCE"

# Every experiment is checked for sample ratio mismatch, so alpha is strict to limit false positives.
MISMATCH_ALPHA = 0.001

ATTRIBUTION_DAYS = 30
# Larger range-join blocks duplicate fewer daily spend rows but compare each exposure with more rows.
_SPANS_PER_BLOCK = 4


def arm_counts(arms: Arms = ARMS) -> list[Column]:
    """Build the aggregate expressions for ``COUNT_COLUMNS``. Only ``converted = 1`` counts as a conversion."""
    exposed = [F.col("variant") == variant for variant in arms]
    converted = [in_arm & F.expr("converted = 1") for in_arm in exposed]
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(COUNT_COLUMNS, exposed + converted, strict=True)
    ]


def filter_to_arms(events: DataFrame, arms: Arms = ARMS) -> DataFrame:
    """Keep exposures that have a non-null experiment id and belong to one of the two arms."""
    return events.filter(F.isnotnull("experiment_id") & F.col("variant").isin(*arms))


def _with_p_value(counts: DataFrame) -> DataFrame:
    z = pooled_z("converted_control", "n_control", "converted_treatment", "n_treatment")
    test_stats = counts.withColumn("z", z).withColumn("exact_p", two_sided_p_value("z"))
    return test_stats.selectExpr(
        "* EXCEPT (z)", "round(z, 4) AS z_statistic", "round(exact_p, 6) AS p_value"
    )


def with_z_test(counts: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Add a pooled two-sided z-test computed from ``COUNT_COLUMNS``. Significance uses the unrounded p-value."""
    is_significant = F.expr(f"coalesce(exact_p < {sql_double(alpha)}, false)")
    return (
        _with_p_value(counts).withColumn("significant", is_significant).drop("exact_p")
    )


def _rounded_rates() -> dict[str, Column]:
    return {
        f"cvr_{arm}": ratio(f"converted_{arm}", f"n_{arm}", 4) for arm in Arms._fields
    }


def with_comparison(counts: DataFrame) -> DataFrame:
    """Add the statistics that do not depend on the significance level, computed from ``COUNT_COLUMNS``."""
    rates = {
        f"{arm}_rate": F.expr(f"try_divide(converted_{arm}, n_{arm})")
        for arm in Arms._fields
    }
    # Cross-multiply the two rates so that the uplift is a ratio of integers.
    denominator = "CAST(converted_control AS decimal(18)) * n_treatment"
    numerator = f"CAST(converted_treatment AS decimal(18)) * n_control - {denominator}"
    uplift = F.when(
        F.expr("n_control > 0 AND n_treatment > 0"),
        F.coalesce(percentage(numerator, denominator, 2), F.lit(0.0)),
    )
    metrics = {
        **_rounded_rates(),
        "uplift_pct": uplift,
        "effect_size": F.round(cohens_h("control_rate", "treatment_rate"), 4),
        "difference": F.expr("treatment_rate - control_rate"),
        "standard_error": unpooled_standard_error(
            "control_rate", "n_control", "treatment_rate", "n_treatment"
        ),
    }
    return _with_p_value(counts).withColumns(rates).withColumns(metrics)


def with_significance(comparisons: DataFrame) -> DataFrame:
    """Add the remaining ``RESULT_COLUMNS`` to comparisons that have ``alpha`` and ``critical`` value columns."""
    significant_sql = "coalesce(exact_p < alpha, false)"
    return comparisons.selectExpr(
        "*",
        f"{significant_sql} AS significant",
        "round(difference - critical * standard_error, 4) AS ci_lower",
        "round(difference + critical * standard_error, 4) AS ci_upper",
        f"if({significant_sql}, if(difference > 0, '{WINNER}', '{LOSER}'), '{NO_DIFFERENCE}') AS verdict",
    )


def ab_tests(
    events: DataFrame, alpha: float = DEFAULT_ALPHA, arms: Arms = ARMS
) -> DataFrame:
    """Compute conversion rates, uplift, z-test, confidence interval, effect size and verdict per experiment.

    The unit of analysis is the exposure. The test uses a pooled standard error and the interval an
    unpooled one, so they can disagree on borderline results.
    """
    counts = (
        events.filter("experiment_id IS NOT NULL")
        .groupBy("experiment_id")
        .agg(*arm_counts(arms))
    )
    thresholds = {"alpha": F.lit(alpha), "critical": F.lit(critical_value(alpha))}
    return with_significance(
        with_comparison(counts).withColumns(thresholds)
    ).selectExpr("experiment_id", *RESULT_COLUMNS)


def ab_test(
    events: DataFrame,
    experiment_id: str,
    alpha: float = DEFAULT_ALPHA,
    arms: Arms = ARMS,
) -> DataFrame:
    """Run :func:`ab_tests` for one experiment. The result is empty if the id is unknown."""
    return ab_tests(events.filter(F.col("experiment_id") == experiment_id), alpha, arms)


def ab_tests_by_state(
    events: DataFrame, customers: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Run a z-test per experiment and customer state, without multiple testing correction."""
    return _tests_by_segment(
        events, customers, F.expr("customer_state AS state"), alpha
    )


def ab_tests_by_risk(
    events: DataFrame, scores: DataFrame, scored_on: date, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Run a z-test per experiment and ``risk_tier`` in ``scores``, without multiple testing correction.

    Exposures before ``scored_on`` are excluded because their outcomes may have leaked into the score.
    """
    return _tests_by_segment(
        events.filter(F.col("event_date") >= scored_on),
        scores,
        F.col("risk_tier"),
        alpha,
    )


def _tests_by_segment(
    events: DataFrame, customers: DataFrame, segment: Column, alpha: float
) -> DataFrame:
    exposures = filter_to_arms(events).filter("customer_id IS NOT NULL")
    joined = salted_join(
        exposures, customers, "customer_id", find_hot_keys(events, "customer_id"), "id"
    )
    counts = joined.groupBy("experiment_id", segment).agg(*arm_counts())
    return with_z_test(counts.withColumns(_rounded_rates()), alpha).drop(
        "converted_control", "converted_treatment"
    )


def ab_tests_per_customer(events: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Run a customer-level z-test per experiment. Customers exposed to both arms count only toward ``n_mixed``."""
    in_control = F.col("variant") == ARMS.control
    assigned_arm = F.when(F.bool_and(in_control), ARMS.control).when(
        ~F.bool_or(in_control), ARMS.treatment
    )
    participants = (
        filter_to_arms(events)
        .filter("customer_id IS NOT NULL")
        .groupBy("experiment_id", "customer_id")
        .agg(
            assigned_arm.alias("variant"),
            F.expr("max(int(converted = 1)) AS converted"),
        )
    )
    counts = participants.groupBy("experiment_id").agg(
        F.expr("count_if(variant IS NULL) AS n_mixed"), *arm_counts()
    )
    return with_z_test(counts, alpha)


def ab_test_daily_history(events: DataFrame) -> DataFrame:
    """Compute each experiment's cumulative counts and z-test as of the end of each day with exposures."""
    daily_counts = (
        filter_to_arms(events)
        .filter("event_date IS NOT NULL")
        .groupBy("experiment_id", "event_date")
        .agg(*arm_counts())
    )
    running_window = Window.partitionBy("experiment_id").orderBy("event_date")
    return with_z_test(
        daily_counts.withColumns(
            {name: F.sum(name).over(running_window) for name in COUNT_COLUMNS}
        )
    ).drop("significant")


def sample_ratio_check(
    events: DataFrame, treatment_share: float = 0.5, alpha: float = MISMATCH_ALPHA
) -> DataFrame:
    """Test each experiment for sample ratio mismatch (SRM) against the planned split. A mismatch may bias results."""
    share = sql_double(treatment_share)
    exposures = "(n_control + n_treatment)"
    z = F.expr(
        f"(n_treatment - {share} * {exposures}) / sqrt({share} * (1 - {share}) * {exposures})"
    )
    return (
        filter_to_arms(events)
        .groupBy("experiment_id")
        .agg(*arm_counts())
        .withColumn("z", z)
        .withColumn("p", two_sided_p_value("z"))
        .select(
            "experiment_id",
            "n_control",
            "n_treatment",
            ratio("n_treatment", exposures, 4).alias("treatment_share"),
            F.expr("round(p, 6) AS p_value"),
            (F.col("p") < alpha).alias("mismatch"),
        )
    )


def variant_summary(events: DataFrame) -> DataFrame:
    """Summarize exposures, conversions and dates per experiment and variant, including unexpected names and nulls."""
    return events.groupBy("experiment_id", "variant").agg(
        F.expr("count(*) AS total_exposed"),
        F.expr("sum(converted) AS total_converted"),
        percentage("sum(converted)", "count(converted)", 3).alias(
            "conversion_rate_pct"
        ),
        F.expr("min(event_date) AS experiment_start"),
        F.expr("max(event_date) AS experiment_end"),
    )


def experiment_events(events: DataFrame, experiment_id: str) -> DataFrame:
    """Return one experiment's raw exposures sorted by variant and date, nulls first."""
    return (
        events.filter(F.col("experiment_id") == experiment_id)
        # Adding id to the sort key avoids partition skew when many exposures fall on the launch day.
        .orderBy("variant", "event_date", "id").select(
            "variant", "customer_id", "converted", "event_date"
        )
    )


def list_experiments(events: DataFrame) -> DataFrame:
    """Return the distinct non-null experiment ids."""
    return events.select("experiment_id").dropna().distinct()


def experiment_revenue(
    events: DataFrame, orders: DataFrame, days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Compute orders and revenue per arm within ``days`` of each customer's first exposure.

    ``orders`` must include item totals. The range join is binned: exposure dates are grouped into blocks,
    and each daily spend row is assigned to the one or two blocks whose attribution windows can include it.
    An equi-join on one block then covers an exposure's whole window and compares a bounded number of rows,
    regardless of the customer's order volume or history. Customers in very many experiments are salted.
    """
    block_days = _SPANS_PER_BLOCK * days
    participants = (
        filter_to_arms(events)
        .filter("customer_id IS NOT NULL AND event_date IS NOT NULL")
        .groupBy("customer_id", "experiment_id")
        .agg(
            F.expr("min(struct(unix_date(event_date) AS start, id, variant)) AS first")
        )
        .selectExpr("customer_id", "experiment_id", "first.variant", "first.start")
        .withColumn("block", F.expr(f"floor(start / {block_days})"))
    )
    candidate_blocks = (
        f"sequence(floor((day - {days - 1}) / {block_days}), floor(day / {block_days}))"
    )
    daily_spend = (
        filter_purchases(orders)
        .groupBy("customer_id", F.expr("unix_date(order_date) AS day"))
        .agg(F.expr("count(*) AS placed"), F.expr("sum(gross) AS gross"))
        .withColumn("filed_under", F.explode(F.expr(candidate_blocks)))
    )
    hot_keys = find_hot_keys(events, "customer_id")
    participants, daily_spend = add_salt(
        participants, daily_spend, "customer_id", hot_keys, "experiment_id"
    )
    daily_spend = daily_spend.withColumnsRenamed({"customer_id": "buyer", SALT: "copy"})
    join_condition = F.expr(
        f"buyer = customer_id AND copy = {SALT} AND filed_under = block"
    )
    return (
        participants.join(
            daily_spend,
            join_condition & F.expr(f"day >= start AND day < start + {days}"),
            "left",
        )
        .groupBy("customer_id", SALT, "block", "experiment_id", "variant")
        .agg(
            F.expr("coalesce(sum(placed), 0) AS placed"),
            F.expr("coalesce(sum(gross), 0) AS gross"),
        )
        .groupBy("experiment_id", "variant")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(placed > 0) AS buyers"),
            F.expr("sum(placed) AS orders"),
            F.expr("double(sum(gross)) AS revenue"),
            ratio("sum(gross)", "count(*)", 2).alias("revenue_per_customer"),
        )
    )
