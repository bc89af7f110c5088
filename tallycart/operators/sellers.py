"""Seller reports built on the output of :func:`seller_orders`. Revenue excludes freight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.exact import percentage, ratio
from tallycart.functions.orders import is_late
from tallycart.operators.joins import find_hot_keys, salted_join
from tallycart.operators.ordering import top_rows, with_rank
from tallycart.operators.orders import REVIEW_TOTALS, delivered

MIN_ORDERS = 5
TOP_SELLERS = 50

# Sum expressions that reproduce the fan-out of left joining items to their order's reviews: each item-review
# pair counts once, as does an item without reviews. Multiplying the two counts avoids the join.
# The pair count of a very large order can overflow a long, so it is computed as a double.
_FAN_OUT_SUMS = {
    "revenue": "price_sum * greatest(review_count, 1)",
    "prices": "double(priced_items) * greatest(review_count, 1)",
    "score_sum": "double(items) * score_sum",
    "scores": "double(items) * scored_reviews",
    "late": "if(late, double(items) * greatest(review_count, 1), 0)",
    "deliveries": "double(items) * greatest(review_count, 1)",
}
# Sum expressions without fan-out: each item, review and order counts once.
_DEDUPLICATED_SUMS = {
    "revenue": "price_sum",
    "prices": "priced_items",
    "score_sum": "score_sum",
    "scores": "scored_reviews",
    "late": "int(late)",
    "deliveries": "1",
}


def seller_orders(
    orders: DataFrame, items: DataFrame, hot_orders: Sequence | None = None
) -> DataFrame:
    """Aggregate items to one row per seller and delivered order. ``orders`` must include review totals.

    Few items share an order and a seller, so they are aggregated after the join, reusing its
    partitioning to avoid an extra shuffle. Orders too large for one partition are salted;
    these hot keys are detected from ``items`` unless ``hot_orders`` is provided.
    """
    delivered_orders = delivered(orders).select(
        "order_id", is_late().alias("late"), *REVIEW_TOTALS
    )
    hot_keys = find_hot_keys(items, "order_id") if hot_orders is None else hot_orders
    return (
        salted_join(items, delivered_orders, "order_id", hot_keys, "id")
        .groupBy("seller_id", *delivered_orders.columns)
        .agg(
            F.expr("count(*) AS items"),
            F.expr("count(price) AS priced_items"),
            F.expr("sum(price) AS price_sum"),
        )
    )


def _aggregate_eligible_sellers(
    sellers: DataFrame, sales: DataFrame, sum_exprs: dict[str, str], min_orders: int
) -> DataFrame:
    """Compute exact ``revenue`` and rounded metrics for known sellers with at least ``min_orders`` delivered orders."""
    agg_exprs = [
        F.expr(f"CAST(sum({expr}) AS decimal(38,2)) AS {name}")
        for name, expr in sum_exprs.items()
    ]
    return (
        sales.groupBy("seller_id")
        .agg(F.expr("count(*) AS total_orders"), *agg_exprs)
        .filter(F.col("total_orders") >= min_orders)
        .join(sellers, "seller_id")
        .select(
            "seller_id",
            "seller_state",
            "category_focus",
            "total_orders",
            "revenue",
            F.expr("double(revenue) AS total_revenue"),
            ratio("revenue", "prices", 2).alias("avg_item_price"),
            ratio("score_sum", "scores", 2).alias("avg_review_score"),
            percentage("late", "deliveries", 1).alias("late_delivery_pct"),
        )
    )


def _top_sellers_by_revenue(
    sellers: DataFrame, sales: DataFrame, min_orders: int, limit: int
) -> DataFrame:
    eligible_sellers = _aggregate_eligible_sellers(
        sellers, sales, _FAN_OUT_SUMS, min_orders
    )
    return top_rows(
        eligible_sellers, [F.desc_nulls_last("revenue"), "seller_id"], limit
    )


def seller_scorecard(
    sellers: DataFrame,
    sales: DataFrame,
    min_orders: int = MIN_ORDERS,
    limit: int = TOP_SELLERS,
) -> DataFrame:
    """Return the top sellers by revenue, ranked overall and within their state.

    An item counts once per review of its order, including in revenue; :func:`seller_ranking` counts it once.
    Any seller that outranks a top-N seller is also in the top N, so ranks are computed after the limit.
    """
    by_revenue = F.desc_nulls_last("revenue")
    return (
        _top_sellers_by_revenue(sellers, sales, min_orders, limit)
        .withColumn(
            "rank_in_state",
            F.rank()
            .over(Window.partitionBy("seller_state").orderBy(by_revenue))
            .cast("long"),
        )
        .withColumn(
            "overall_rank", F.rank().over(Window.orderBy(by_revenue)).cast("long")
        )
        .orderBy("position")
        .drop("revenue", "position")
    )


def seller_leaderboard(
    sellers: DataFrame,
    sales: DataFrame,
    min_orders: int = MIN_ORDERS,
    limit: int = TOP_SELLERS,
) -> DataFrame:
    """Return the :func:`seller_scorecard` sellers and metrics by position, using the dashboard's column names."""
    return _top_sellers_by_revenue(sellers, sales, min_orders, limit).selectExpr(
        "seller_id",
        "seller_state",
        "total_orders AS orders",
        "total_revenue AS revenue",
        "avg_review_score AS avg_score",
        "late_delivery_pct AS late_pct",
        "position",
    )


def seller_ranking(
    sellers: DataFrame, sales: DataFrame, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Rank all eligible sellers, counting each item once and weighting reviews and late deliveries by order."""
    eligible_sellers = _aggregate_eligible_sellers(
        sellers, sales, _DEDUPLICATED_SUMS, min_orders
    ).drop("category_focus", "avg_item_price")
    ranked_by_state = with_rank(
        eligible_sellers,
        "revenue",
        "seller_id",
        "rank_in_state",
        within=["seller_state"],
    )
    return with_rank(ranked_by_state, "revenue", "seller_id", "overall_rank").drop(
        "revenue"
    )
