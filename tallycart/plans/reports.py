"""Revenue, seller and cohort reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycart.operators import cohorts, delivery, estimates, revenue, sellers
from tallycart.operators.revenue import TOP_STATES
from tallycart.operators.rfm import SNAPSHOT
from tallycart.operators.sellers import MIN_ORDERS, TOP_SELLERS
from tallycart.plans.inputs import read_orders_with_items, read_orders_with_reviews
from tallycart.sources.tables import read_table, read_tables


def _read_sellers_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sellers_df, items_df = read_tables(spark, data_dir, "sellers", "order_items")
    return sellers_df, sellers.seller_orders(
        read_orders_with_reviews(spark, data_dir), items_df
    )


def kpis(spark: SparkSession, data_dir: str, delivered_only: bool = False) -> DataFrame:
    """Compute top-line KPIs: revenue, orders, customers, order value, review score and late deliveries."""
    tables = read_tables(
        spark, data_dir, "customers", "shop_orders", "order_items", "reviews"
    )
    return revenue.kpis(*tables, delivered_only)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross revenue and delivered orders by month."""
    return revenue.monthly_revenue(read_orders_with_items(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, order count, mean item value and cumulative revenue."""
    return revenue.revenue_trend(read_orders_with_items(spark, data_dir))


def revenue_by_state(
    spark: SparkSession, data_dir: str, limit: int = TOP_STATES
) -> DataFrame:
    """Return the top customer states by gross revenue."""
    return revenue.revenue_by_state(
        read_table(spark, data_dir, "customers"),
        read_orders_with_items(spark, data_dir),
        limit,
    )


def state_pareto(
    spark: SparkSession, data_dir: str, limit: int = TOP_STATES
) -> DataFrame:
    """Measure revenue concentration across the top states."""
    return revenue.state_pareto(
        read_table(spark, data_dir, "customers"),
        read_orders_with_items(spark, data_dir),
        limit,
    )


def category_revenue(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Rank product categories by revenue, excluding freight."""
    return revenue.category_revenue(
        *read_tables(spark, data_dir, "products", "shop_orders", "order_items"), limit
    )


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status. Also useful for spotting misspelt statuses."""
    return revenue.order_status_counts(read_table(spark, data_dir, "shop_orders"))


def seller_scorecard(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = MIN_ORDERS,
    limit: int = TOP_SELLERS,
) -> DataFrame:
    """Return the top sellers with review and late-delivery metrics, ranked overall and within their state."""
    return sellers.seller_scorecard(
        *_read_sellers_and_orders(spark, data_dir), min_orders, limit
    )


def seller_leaderboard(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = MIN_ORDERS,
    limit: int = TOP_SELLERS,
) -> DataFrame:
    """Return the top sellers in the dashboard's format."""
    return sellers.seller_leaderboard(
        *_read_sellers_and_orders(spark, data_dir), min_orders, limit
    )


def seller_ranking_full(
    spark: SparkSession, data_dir: str, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Rank all sellers that meet ``min_orders``, counting revenue once for orders with multiple reviews."""
    return sellers.seller_ranking(
        *_read_sellers_and_orders(spark, data_dir), min_orders
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first: str = "2017-03",
    max_period: int = cohorts.PERIODS_SHOWN,
) -> DataFrame:
    """Compute retention for each monthly cohort over 30-day periods."""
    return cohorts.cohort_retention(
        read_table(spark, data_dir, "shop_orders"), first, None, max_period
    )


def cohort_retention_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for all cohorts by calendar month, avoiding the artefacts of 30-day periods."""
    return cohorts.cohort_retention(
        read_table(spark, data_dir, "shop_orders"), None, None, None, "calendar"
    )


def cohort_activity(
    spark: SparkSession, data_dir: str, first: str = "2017-02", last: str = "2018-03"
) -> DataFrame:
    """Compute the share of each cohort that is active in each month since acquisition."""
    return cohorts.cohort_activity(
        read_table(spark, data_dir, "shop_orders"), first, last
    )


def cohort_window(
    spark: SparkSession, data_dir: str, first: str = "2017-03", last: str = "2018-04"
) -> DataFrame:
    """Return the retention heatmap in long format, with one row per cell."""
    return cohorts.cohort_heatmap(
        read_table(spark, data_dir, "shop_orders"), first, last
    )


def cohort_matrix(
    spark: SparkSession, data_dir: str, first: str = "2017-03", last: str = "2018-04"
) -> DataFrame:
    """Pivot the retention heatmap to one row per cohort and one column per period."""
    return cohorts.cohort_matrix(cohort_window(spark, data_dir, first, last))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per customer by cohort and month."""
    return cohorts.cohort_revenue(read_orders_with_items(spark, data_dir))


def late_delivery_effects(
    spark: SparkSession, data_dir: str, snapshot: date = SNAPSHOT
) -> DataFrame:
    """Measure the effect of late delivery on review scores and repeat purchases, by state."""
    customers_df = read_table(spark, data_dir, "customers")
    return delivery.late_delivery_effects(
        customers_df, read_orders_with_reviews(spark, data_dir), snapshot
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct buyer counts: monthly, trailing-quarter and cumulative."""
    return estimates.active_customers(read_table(spark, data_dir, "shop_orders"))
