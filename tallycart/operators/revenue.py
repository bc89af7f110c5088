"""Revenue reports. Amounts are summed as decimals and cast to double only in the output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.exact import percentage, ratio
from tallycart.functions.months import month_label, month_start
from tallycart.functions.orders import gross, is_late
from tallycart.operators.joins import find_hot_keys, salted_join, combine_aggregates
from tallycart.operators.ordering import to_single_partition, top_rows
from tallycart.operators.orders import delivered, filter_sales, with_item_totals
from tallycart.runtime import materialize

TOP_STATES = 15


def _revenue_sort_keys(tie_breaker: str) -> list[Column]:
    return [F.desc_nulls_last("revenue"), F.asc_nulls_first(tie_breaker)]


def kpis(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    delivered_only: bool = False,
) -> DataFrame:
    """Compute the top-line KPIs as a single row.

    Revenue includes all items, even those of cancelled orders, while only delivered orders are counted.
    Set ``delivered_only`` to make revenue reconcile with the monthly report.
    """
    amounts = (
        filter_sales(with_item_totals(orders, items))
        if delivered_only
        else items.select(gross().alias("gross"))
    )
    totals = combine_aggregates(
        amounts.selectExpr("sum(gross) AS revenue"),
        delivered(orders).agg(
            F.expr("count(*) AS orders"),
            F.expr("count(delivered_date) AS handed_over"),
            F.count_if(is_late()).alias("late"),
        ),
        customers.selectExpr("count(*) AS customers"),
        reviews.selectExpr("sum(score) AS score_sum", "count(score) AS scores"),
    )
    return totals.select(
        F.expr("double(revenue) AS total_revenue"),
        F.expr("orders AS total_orders"),
        F.expr("customers AS total_customers"),
        F.when(F.expr("orders = 0"), 0.0)
        .otherwise(ratio("revenue", "orders", 2))
        .alias("avg_order_value"),
        ratio("score_sum", "scores", 2).alias("avg_review_score"),
        percentage("late", "handed_over", 1).alias("late_delivery_pct"),
    )


def _aggregate_by_month(orders: DataFrame) -> DataFrame:
    monthly_totals = (
        filter_sales(orders)
        .groupBy(month_start("order_date").alias("first_day"))
        .agg(
            F.expr("sum(gross) AS revenue"),
            F.expr("count(*) AS orders"),
            F.expr("sum(priced_items) AS items"),
        )
    )
    return to_single_partition(monthly_totals).withColumn(
        "month", month_label("first_day")
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Compute gross revenue and delivered order count per month.

    Expects orders with item totals. Orders without a date are grouped under a null month.
    """
    return (
        _aggregate_by_month(orders)
        .selectExpr("month", "double(revenue) AS revenue", "orders")
        .orderBy("month")
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return :func:`monthly_revenue` with a running total. Here ``avg_order_value`` is per item, not per order."""
    running_window = Window.orderBy("first_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return _aggregate_by_month(orders).select(
        "month",
        F.expr("double(revenue) AS monthly_revenue"),
        F.expr("orders AS order_count"),
        ratio("revenue", "items", 2).alias("avg_order_value"),
        F.sum("revenue")
        .over(running_window)
        .cast("double")
        .alias("running_total_revenue"),
    )


def _top_states_by_revenue(
    customers: DataFrame, orders: DataFrame, limit: int
) -> DataFrame:
    # Pre-aggregate per customer so that hot keys, such as a guest account, do not skew the join.
    customer_totals = (
        filter_sales(orders)
        .groupBy("customer_id")
        .agg(F.expr("sum(gross) AS gross"), F.expr("count(*) AS n"))
    )
    return (
        customer_totals.join(customers, "customer_id")
        .groupBy(F.expr("customer_state AS state"))
        .agg(F.expr("sum(gross) AS revenue"), F.expr("sum(n) AS orders"))
        .orderBy(*_revenue_sort_keys("state"))
        .limit(limit)
    )


def revenue_by_state(
    customers: DataFrame, orders: DataFrame, limit: int = TOP_STATES
) -> DataFrame:
    """Return the top customer states by gross revenue. Expects orders with item totals."""
    return _top_states_by_revenue(customers, orders, limit).selectExpr(
        "state", "double(revenue) AS revenue", "orders"
    )


def state_pareto(
    customers: DataFrame, orders: DataFrame, limit: int = TOP_STATES
) -> DataFrame:
    """Return :func:`revenue_by_state` with a running total and revenue percentages.

    Percentages are relative to the returned states only. ``cumulative_pct`` sums rounded percentages,
    so it may not end at exactly 100.
    """
    revenue_window = Window.orderBy(*_revenue_sort_keys("state"))
    running_window = revenue_window.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("revenue").over(
        revenue_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def cumulative_sum(value: Column) -> Column:
        return F.when(value.isNotNull(), F.sum(value).over(running_window)).cast(
            "double"
        )

    return (
        _top_states_by_revenue(customers, orders, limit)
        .withColumn("total", total)
        .withColumn("pct_of_total", percentage("revenue", "total", 1))
        .select(
            "state",
            F.expr("double(revenue) AS revenue"),
            "orders",
            cumulative_sum(F.col("revenue")).alias("running_total"),
            "pct_of_total",
            cumulative_sum(F.col("pct_of_total").cast("decimal(38,1)")).alias(
                "cumulative_pct"
            ),
        )
    )


def category_revenue(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    limit: int | None = None,
    hot_orders: Sequence | None = None,
) -> DataFrame:
    """Rank categories by revenue excluding freight, with units sold. Return all of them unless ``limit`` is set.

    The join is salted for ``hot_orders``, which are detected from ``items`` if not provided.
    """
    hot_keys = find_hot_keys(items, "order_id") if hot_orders is None else hot_orders
    sold_items = salted_join(
        items, delivered(orders).select("order_id"), "order_id", hot_keys, "id"
    )
    per_product = sold_items.groupBy("product_id").agg(
        F.expr("sum(price) AS revenue"), F.expr("count(*) AS items_sold")
    )
    per_category = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.expr("sum(revenue) AS revenue"), F.expr("sum(items_sold) AS items_sold"))
    )
    if limit is None:
        # Categories are free text with unknown cardinality, so count them to see if a distributed sort is needed.
        per_category = materialize(per_category)
        limit = per_category.count()
    ranked = top_rows(per_category, _revenue_sort_keys("category"), limit)
    return ranked.selectExpr(
        "category", "double(revenue) AS revenue", "items_sold", "position"
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Count orders per status, without normalizing the status text."""
    return orders.groupBy("status").agg(F.expr("count(*) AS cnt"))
