"""Customer recency, frequency and monetary value (RFM) metrics and marketing segments.

Operators that take ``orders`` expect it to include item totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.exact import percentage, ratio
from tallycart.operators.ordering import with_running_totals, with_ntiles
from tallycart.operators.orders import filter_purchases, filter_sales
from tallycart.runtime import map_concurrently, materialize

# A snapshot includes only orders dated strictly before the snapshot date.
SNAPSHOT = date(2018, 7, 1)
# A customer has churned after more than this many days without an order.
CHURN_DAYS = 90

# Marketing segment rules, evaluated in order; the first match determines the segment.
SEGMENT_RULES = {
    "Champions": "rfm_score >= 12",
    "Loyal": "rfm_score >= 9",
    "New Customers": "r_score >= 4 AND f_score <= 2",
    "At Risk": "r_score <= 2 AND f_score >= 3",
    "Lost": "r_score <= 2",
    "Potential Loyalists": "true",
}
NO_SEGMENT = "No Orders"

MEASURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "customer_age_days",
)


def measure_columns(snapshot: Column) -> dict[str, Column]:
    """Build the five RFM metric columns from ``frequency``, exact ``spend``, ``first_order`` and ``last_order``."""
    return {
        "recency_days": F.datediff(snapshot, "last_order").cast("long"),
        "frequency": F.col("frequency"),
        "monetary": F.col("spend").cast("double"),
        "avg_order_value": ratio("spend", "frequency", 2),
        "customer_age_days": F.datediff(snapshot, "first_order").cast("long"),
    }


def churned(days: int = CHURN_DAYS) -> Column:
    """Return the churn label: 1 if ``recency_days`` exceeds ``days``, else 0."""
    return (F.col("recency_days") > days).cast("long")


def with_scores(
    df: DataFrame, recency_bin: Column, frequency_bin: Column, monetary_bin: Column
) -> DataFrame:
    """Add R, F and M scores and their sum from ascending bins (1-5), inverting recency so recent scores higher."""
    scored_df = df.withColumns(
        {"r_score": 6 - recency_bin, "f_score": frequency_bin, "m_score": monetary_bin}
    )
    return scored_df.withColumn("rfm_score", F.expr("r_score + f_score + m_score"))


def _sales_before(orders: DataFrame, snapshot: date) -> DataFrame:
    return filter_purchases(filter_sales(orders)).filter(F.col("order_date") < snapshot)


def _aggregate_by_customer(sales: DataFrame, *keys: Column | str) -> DataFrame:
    return sales.groupBy("customer_id", *keys).agg(
        F.expr("count(*) AS frequency"),
        F.expr("sum(gross) AS spend"),
        F.expr("min(order_date) AS first_order"),
        F.expr("max(order_date) AS last_order"),
    )


def rfm_metrics(orders: DataFrame, snapshot: date = SNAPSHOT) -> DataFrame:
    """Compute RFM metrics for each customer with a delivered, non-empty order dated before ``snapshot``."""
    customer_totals = _aggregate_by_customer(_sales_before(orders, snapshot))
    return customer_totals.withColumns(measure_columns(F.lit(snapshot))).select(
        "customer_id", *MEASURES
    )


def rfm_history(orders: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Compute :func:`rfm_metrics` and exact ``spend`` for multiple snapshots in one pass over the orders.

    Orders are pre-aggregated by the earliest snapshot that includes them, giving at most one row per
    customer and snapshot. Each row's running totals stay valid until the customer's next row, so they
    are exploded to the intervening snapshots only after the last shuffle.
    """
    dates = sorted(set(snapshots))
    first_snapshot_index = F.expr(
        " + ".join(f"int(order_date >= DATE '{day}')" for day in dates)
    )
    increments = _aggregate_by_customer(
        _sales_before(orders, dates[-1]), first_snapshot_index.alias("step")
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("step")
    customer_totals = increments.select(
        "customer_id",
        "step",
        F.lead("step", default=len(dates)).over(cumulative_window).alias("next_step"),
        F.sum("frequency").over(cumulative_window).alias("frequency"),
        F.sum("spend").over(cumulative_window).alias("spend"),
        F.min("first_order").over(cumulative_window).alias("first_order"),
        "last_order",
    ).withColumn(
        "snapshot_date",
        F.explode(
            F.slice(F.lit(dates), F.expr("step + 1"), F.expr("next_step - step"))
        ),
    )
    metrics = customer_totals.withColumns(measure_columns(F.col("snapshot_date")))
    return metrics.select("snapshot_date", "customer_id", *MEASURES, "spend")


def rfm_segments(metrics: DataFrame) -> DataFrame:
    """Score customers by RFM quintile and assign their segment. Materialize ``metrics`` first.

    Quintiles are equal-sized, so tied values can fall in different ones; ties are broken by customer ID.
    """
    ntile_cols = {
        "_recency": "recency_days",
        "_frequency": "frequency",
        "_monetary": "monetary",
    }
    scored_df = with_scores(
        with_ntiles(metrics, ntile_cols, "customer_id"), *map(F.col, ntile_cols)
    ).drop(*ntile_cols)
    segment = F.coalesce(
        *[F.when(F.expr(rule), name) for name, rule in SEGMENT_RULES.items()]
    )
    return scored_df.withColumn("rfm_segment", segment)


def segment_migration(
    orders: DataFrame, from_date: date, to_date: date = SNAPSHOT
) -> DataFrame:
    """Aggregate customer count and spend to date for each segment transition between two snapshots."""
    if from_date >= to_date:
        raise ValueError(
            f"The first snapshot, {from_date}, must precede the second, {to_date}."
        )
    history = materialize(
        rfm_history(orders, [from_date, to_date]).drop(
            "avg_order_value", "customer_age_days"
        )
    )
    segments = map_concurrently(
        orders.sparkSession,
        lambda day: rfm_segments(history.filter(F.col("snapshot_date") == day)),
        [from_date, to_date],
    )
    from_segments = segments[from_date].selectExpr(
        "customer_id", "rfm_segment AS from_segment"
    )
    to_segments = segments[to_date].selectExpr(
        "customer_id", "rfm_segment AS to_segment", "spend"
    )
    return (
        to_segments.join(from_segments, "customer_id", "left")
        .fillna({"from_segment": NO_SEGMENT})
        .groupBy("from_segment", "to_segment")
        .agg(F.expr("count(*) AS customers"), F.expr("double(sum(spend)) AS monetary"))
    )


def customer_pareto(orders: DataFrame, snapshot: date = SNAPSHOT) -> DataFrame:
    """Rank customers by descending spend, with the running total and cumulative percentage of spend."""
    customer_spend = _aggregate_by_customer(_sales_before(orders, snapshot)).select(
        "customer_id", "spend"
    )
    ranked_df = with_running_totals(
        customer_spend.filter("spend IS NOT NULL"),
        [F.desc("spend"), "customer_id"],
        {"position": F.lit(1), "running_total": F.col("spend")},
    )
    return ranked_df.withColumn("total", ranked_df.agg(F.sum("spend")).scalar()).select(
        "customer_id",
        F.expr("double(spend) AS monetary"),
        "position",
        F.expr("double(running_total) AS running_total"),
        percentage("running_total", "total", 4).alias("cumulative_pct"),
    )
