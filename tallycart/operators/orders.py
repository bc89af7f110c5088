"""Orders with their items and reviews rolled up.

Items and reviews are pre-aggregated per order. This makes downstream joins one-to-one, reduces a
bulk order to one row before the shuffle, and lets orders be counted without ``distinct``. Spark
prunes any totals that the caller does not select.

Operators that expect orders "with item totals" or "with review totals" take the output of
:func:`with_item_totals` and :func:`with_review_totals`. A job with several reports can compute those once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.months import month_label
from tallycart.functions.orders import delivery_days, gross, is_delivered, is_late
from tallycart.operators.joins import salted_join

ITEM_TOTALS = ("item_count", "priced_items", "gross")
REVIEW_TOTALS = ("review_count", "scored_reviews", "score_sum")


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate items per order into ``item_count``, ``priced_items`` (non-null gross) and total ``gross``."""
    return (
        items.filter("order_id IS NOT NULL")
        .select("order_id", gross().alias("gross"))
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("count(gross) AS priced_items"),
            F.expr("sum(gross) AS gross"),
        )
    )


def review_totals(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate reviews by order and ``keys`` into ``review_count``, ``scored_reviews`` and ``score_sum``."""
    return (
        reviews.filter("order_id IS NOT NULL")
        .groupBy("order_id", *keys)
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr("count(score) AS scored_reviews"),
            F.expr("sum(score) AS score_sum"),
        )
    )


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Left join orders to :func:`item_totals`. Totals are null for orders with no items."""
    return orders.join(item_totals(items), "order_id", "left")


def with_review_totals(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join orders to :func:`review_totals`. Totals are null for orders with no reviews."""
    return orders.join(review_totals(reviews), "order_id", "left")


def delivered(orders: DataFrame) -> DataFrame:
    """Return delivered orders, which are the ones that count toward revenue."""
    return orders.filter(is_delivered())


def filter_sales(orders: DataFrame) -> DataFrame:
    """Return delivered orders that have at least one item. Expects orders with item totals."""
    return delivered(orders).filter("item_count IS NOT NULL")


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return customer purchase history: delivered orders with a non-null customer ID and order date."""
    return delivered(orders).filter(
        "customer_id IS NOT NULL AND order_date IS NOT NULL"
    )


def order_facts(
    customers: DataFrame, orders: DataFrame, hot_customers: Sequence[str | None] = ()
) -> DataFrame:
    """Build one fact row per order from orders with item and review totals, salting the join for ``hot_customers``."""
    enriched_orders = salted_join(
        orders, customers, "customer_id", hot_customers, "order_id", "left"
    )
    return enriched_orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        month_label("order_date").alias("month"),
        "customer_state",
        F.expr("coalesce(item_count, 0) AS item_count"),
        F.expr("double(gross) AS gross"),
        F.expr("coalesce(review_count, 0) AS review_count"),
        F.expr("try_divide(score_sum, scored_reviews) AS avg_review_score"),
        delivery_days().alias("delivery_days"),
        F.when(F.isnotnull("delivered_date"), is_late()).alias("late"),
    )
