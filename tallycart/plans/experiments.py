"""Jobs for analysing and planning A/B tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallycart.functions.power import DEFAULT_ALPHA, DEFAULT_POWER
from tallycart.operators import experiments, planning, requests
from tallycart.plans.inputs import read_orders_with_items
from tallycart.sources.tables import read_table, read_tables

DEFAULT_EXPERIMENT = "free_shipping_banner"


def list_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the experiments that have exposure events."""
    return experiments.list_experiments(read_table(spark, data_dir, "ab_events"))


def experiment_events(
    spark: SparkSession, data_dir: str, experiment_id: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return one experiment's raw exposure events, sorted for downstream analysis."""
    return experiments.experiment_events(
        read_table(spark, data_dir, "ab_events"), experiment_id
    )


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size, conversion metrics and date range of each logged variant."""
    return experiments.variant_summary(read_table(spark, data_dir, "ab_events"))


def ab_test(
    spark: SparkSession,
    data_dir: str,
    experiment_id: str = DEFAULT_EXPERIMENT,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Test whether one experiment's treatment has a higher conversion rate than its control."""
    return experiments.ab_test(
        read_table(spark, data_dir, "ab_events"), experiment_id, alpha
    )


def ab_tests(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Return the significance test result, confidence interval, effect size and verdict for each experiment."""
    return experiments.ab_tests(read_table(spark, data_dir, "ab_events"), alpha)


def ab_tests_by_state(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Run each A/B test separately for every customer state."""
    return experiments.ab_tests_by_state(
        *read_tables(spark, data_dir, "ab_events", "customers"), alpha
    )


def ab_tests_per_customer(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Run each A/B test with the customer as the unit of analysis, so repeated exposures cannot bias it."""
    return experiments.ab_tests_per_customer(
        read_table(spark, data_dir, "ab_events"), alpha
    )


def ab_test_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily time series of results for each A/B test."""
    return experiments.ab_test_daily_history(read_table(spark, data_dir, "ab_events"))


def sample_ratio_check(
    spark: SparkSession, data_dir: str, treatment_share: float = 0.5
) -> DataFrame:
    """Check experiments for sample ratio mismatch (SRM), which indicates broken assignment or logging."""
    return experiments.sample_ratio_check(
        read_table(spark, data_dir, "ab_events"), treatment_share
    )


def experiment_revenue(
    spark: SparkSession, data_dir: str, days: int = experiments.ATTRIBUTION_DAYS
) -> DataFrame:
    """Compute revenue per variant within the attribution window after each customer's first exposure."""
    events = read_table(spark, data_dir, "ab_events")
    return experiments.experiment_revenue(
        events, read_orders_with_items(spark, data_dir), days
    )


def ab_test_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response to each logged request for an A/B test result."""
    return requests.answer_ab_tests(
        *read_tables(spark, data_dir, "api_requests", "ab_events")
    )


def power_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response to each logged request for a sample size calculation."""
    return requests.answer_power_analyses(read_table(spark, data_dir, "api_requests"))


def sample_size_by_state(
    spark: SparkSession, data_dir: str, power: float = DEFAULT_POWER
) -> DataFrame:
    """Compute the required sample size per state, by effect size and significance level."""
    return planning.sample_size_by_state(
        *read_tables(spark, data_dir, "ab_events", "customers"), power=power
    )


def experiment_power_check(
    spark: SparkSession, data_dir: str, mde: float = 0.01
) -> DataFrame:
    """Check whether each experiment has enough samples to detect a lift of ``mde`` and report any shortfall."""
    return planning.experiment_power_check(
        read_table(spark, data_dir, "ab_events"), mde
    )


def assign_variants(
    spark: SparkSession,
    data_dir: str,
    experiment_ids: Sequence[str] = planning.PLANNED_EXPERIMENTS,
    users_per_arm: int = planning.USERS_PER_ARM,
    seed: int = planning.SEED,
) -> DataFrame:
    """Randomly assign customers to control and treatment groups for planned experiments."""
    return planning.assign_variants(
        read_table(spark, data_dir, "customers"), experiment_ids, users_per_arm, seed
    )
