"""Experiment planning: sample size calculation and variant assignment."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.exact import sql_double
from tallycart.functions.power import DEFAULT_ALPHA, DEFAULT_POWER, required_shift
from tallycart.functions.proportions import cohens_h, sample_size
from tallycart.operators.experiments import ARMS, arm_counts, filter_to_arms
from tallycart.operators.joins import union_by_name
from tallycart.operators.ordering import top_rows

# Default experiments and sample size per arm.
PLANNED_EXPERIMENTS = ("checkout_button_color", "email_subject_line", "discount_offer")
USERS_PER_ARM = 2000
SEED = 42

# Default absolute minimum detectable effects (MDEs) and significance levels.
PLANNED_EFFECTS = (0.005, 0.01, 0.02)
PLANNED_ALPHAS = (0.01, 0.05, 0.1)


def with_sample_size(
    plans: DataFrame, base_rate: str, mde: str, shift: str
) -> DataFrame:
    """Add the per-arm and total sample sizes and the effect size; null unless both rates are in [0, 1]."""
    return (
        plans.withColumn("_effect", cohens_h(base_rate, f"{base_rate} + {mde}"))
        .withColumn("min_sample_size", sample_size("_effect", shift))
        .selectExpr(
            "*",
            "2 * min_sample_size AS total_users",
            "round(_effect, 4) AS effect_size_h",
        )
        .drop("_effect")
    )


def sample_size_by_state(
    events: DataFrame,
    customers: DataFrame,
    effects: Sequence[float] = PLANNED_EFFECTS,
    alphas: Sequence[float] = PLANNED_ALPHAS,
    power: float = DEFAULT_POWER,
) -> DataFrame:
    """Compute the sample size per state, MDE and alpha, using the state's control conversion rate as the baseline."""
    control_counts = (
        events.filter(F.col("variant") == ARMS.control)
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS seen"), F.expr("count_if(converted = 1) AS conversions")
        )
    )
    state_baselines = (
        control_counts.join(customers, "customer_id")
        .groupBy(F.expr("customer_state AS state"))
        .agg(
            F.expr("sum(seen) AS exposures"),
            F.expr("sum(conversions) / sum(seen) AS base_rate"),
        )
    )
    param_grid_sql = ", ".join(
        f"struct({sql_double(mde)} AS mde, {sql_double(alpha)} AS alpha, "
        f"{sql_double(required_shift(alpha, power))} AS shift)"
        for mde, alpha in product(effects, alphas)
    )
    plans = state_baselines.selectExpr(
        "state", f"inline(array({param_grid_sql}))", "exposures", "base_rate"
    )
    return with_sample_size(plans, "base_rate", "mde", "shift").drop("shift")


def experiment_power_check(
    events: DataFrame,
    mde: float = 0.01,
    alpha: float = DEFAULT_ALPHA,
    power: float = DEFAULT_POWER,
) -> DataFrame:
    """Check whether each experiment with a control arm has enough exposures to detect an absolute lift of ``mde``."""
    experiment_stats = (
        filter_to_arms(events)
        .groupBy("experiment_id")
        .agg(*arm_counts())
        .filter("n_control > 0")
        .selectExpr(
            "experiment_id",
            "n_control",
            "n_treatment",
            "converted_control / n_control AS base_rate",
        )
    )
    shortfall_sql = "2 * min_sample_size - least(n_control, min_sample_size) - least(n_treatment, min_sample_size)"
    return (
        with_sample_size(
            experiment_stats,
            "base_rate",
            sql_double(mde),
            sql_double(required_shift(alpha, power)),
        )
        .drop("total_users", "effect_size_h")
        .withColumn("missing_exposures", F.expr(shortfall_sql))
        .withColumn("enough", F.expr("missing_exposures = 0"))
    )


def assign_variants(
    customers: DataFrame,
    experiments: Sequence[str] = PLANNED_EXPERIMENTS,
    users_per_arm: int = USERS_PER_ARM,
    seed: int = SEED,
) -> DataFrame:
    """Sample customers into two fixed-size arms per experiment, filling the control arm first.

    Selects the customers with the lowest hash of seed, experiment and customer ID. The sample is therefore
    deterministic, independent across experiments, and needs no shuffle of the customer table.
    """

    def sample_customers(experiment: str) -> DataFrame:
        candidates = customers.select(
            F.lit(experiment).alias("experiment_id"), "customer_id"
        )
        candidates = candidates.withColumn(
            "ticket", F.xxhash64(F.lit(seed), "experiment_id", "customer_id")
        )
        return top_rows(
            candidates, ["ticket", "customer_id"], 2 * users_per_arm, "draw_number"
        )

    variant = F.when(F.col("draw_number") <= users_per_arm, ARMS.control).otherwise(
        ARMS.treatment
    )
    sampled = union_by_name(map(sample_customers, dict.fromkeys(experiments)))
    return sampled.select(
        "experiment_id", "draw_number", variant.alias("variant"), "customer_id"
    )
