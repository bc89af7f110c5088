"""Impact of late deliveries on review scores and reorder rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.exact import percentage, ratio
from tallycart.functions.orders import delivery_days, is_late
from tallycart.operators.orders import filter_purchases
from tallycart.operators.rfm import CHURN_DAYS, SNAPSHOT

_SUM_COLUMNS = ("orders", "days", "scored_reviews", "score_sum")


def late_delivery_effects(
    customers: DataFrame,
    orders: DataFrame,
    snapshot: date = SNAPSHOT,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Compare late and on-time deliveries per state, using orders with review totals placed before ``snapshot``.

    An order counts as reordered if its customer has another delivered order 1 to ``days`` days later.
    This depends only on the customer's next order date, so orders are pre-aggregated by customer and day.
    That avoids a self-join and limits each window partition to three rows per calendar day.
    """
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS]
    # Orders excluded from the comparison get a null flag; they can still count as a customer's next order.
    late_flag = F.when(
        F.isnotnull("delivered_date") & (F.col("order_date") < snapshot), is_late()
    )
    daily_orders = (
        filter_purchases(orders)
        .withColumns(
            {
                "late": late_flag,
                "orders": F.lit(1),
                "days": delivery_days(),
                "day": F.unix_date("order_date"),
            }
        )
        .groupBy("customer_id", "day", "late")
        .agg(*sum_exprs)
    )
    lookahead_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.desc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_orders.withColumn(
            "reordered", F.min("day").over(lookahead_window) - F.col("day") <= days
        )
        .filter("late IS NOT NULL")
        .join(customers, "customer_id")
        .groupBy(F.expr("customer_state AS state"), "late")
        .agg(*sum_exprs, F.expr("sum(if(reordered, orders, 0)) AS reorders"))
        .select(
            "state",
            "late",
            "orders",
            ratio("days", "orders", 2).alias("avg_delivery_days"),
            F.expr("coalesce(scored_reviews, 0) AS review_count"),
            ratio("score_sum", "scored_reviews", 2).alias("avg_review_score"),
            percentage("reorders", "orders", 1).alias("reorder_pct"),
        )
    )
