"""Approximate, sketch-based customer metrics for when exact computation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.months import month_label, month_index, month_start
from tallycart.operators import rfm
from tallycart.operators.orders import filter_purchases
from tallycart.operators.quantiles import bin_by_edges
from tallycart.runtime import materialize

# 2^14 registers give distinct counts a standard error of 0.8% in about 16 KB.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# The quartiles, the quintile edges used for scoring and the capping percentile.
REPORTED_PERCENTS = (20, 25, 40, 50, 60, 75, 80, 99)


def active_customers(orders: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate distinct buyers per month, over a rolling three months and cumulatively.

    Only one HyperLogLog sketch per task and month is shuffled. The rolling and cumulative counts union
    the monthly sketches over a window with one row per calendar month.
    """
    monthly_sketches = (
        filter_purchases(orders).groupBy(month_start("order_date").alias("first_day"))
        # Hash the ids because the sketch ignores empty strings, which are valid customer ids.
        .agg(
            F.expr("count(*) AS orders"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), sketch_bits).alias("buyers"),
        )
    )
    running_window = Window.orderBy(month_index("first_day"))
    return monthly_sketches.select(
        month_label("first_day").alias("month"),
        "orders",
        F.hll_sketch_estimate("buyers").alias("monthly_buyers"),
        F.hll_sketch_estimate(
            F.hll_union_agg("buyers").over(running_window.rangeBetween(-2, 0))
        ).alias("quarter_buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(running_window)).alias(
            "buyers_to_date"
        ),
    )


def estimate_rfm_quantiles(
    metrics: DataFrame,
    percentiles: Sequence[int] = REPORTED_PERCENTS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate quantiles of the five RFM measures using one mergeable summary per measure."""
    probabilities_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    summaries_sql = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n, "
        f"percentile_approx(double({name}), array({probabilities_sql}), {accuracy}) AS estimates)"
        for name in rfm.MEASURES
    )
    return (
        metrics.selectExpr(f"array({summaries_sql}) AS summaries")
        .selectExpr("inline(summaries)")
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent"))
        .selectExpr(
            "measure", "bigint(percent) AS percent", "n", "estimates[index] AS value"
        )
    )


def rfm_scores(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Score buyers with non-null spend from 1 to 5 by approximate quintiles. Ties get the same score."""
    columns = ("recency_days", "frequency", "monetary")
    buyers = materialize(
        metrics.filter("monetary IS NOT NULL").select("customer_id", *columns)
    )
    quintile_exprs = [
        f"percentile_approx({name}, array(0.2, 0.4, 0.6, 0.8), {accuracy})"
        for name in columns
    ]
    # Estimates depend on merge order, so collect them once to use the same edges for all rows and retries.
    bin_edges = buyers.selectExpr(*quintile_exprs).first()
    return rfm.with_scores(
        buyers,
        *[
            bin_by_edges(name, edges or [])
            for name, edges in zip(columns, bin_edges, strict=True)
        ],
    )
