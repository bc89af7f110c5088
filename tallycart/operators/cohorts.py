"""Acquisition cohorts: customers grouped by the month of their first delivered order.

Orders are first reduced to one row per customer and month, so each customer's window partition is
bounded by the number of months. Later steps operate on a small cohort-by-month aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.exact import percentage, ratio
from tallycart.functions.months import (
    calendar_period,
    month_label,
    month_start,
    thirty_day_period,
)
from tallycart.operators.ordering import to_single_partition
from tallycart.operators.orders import filter_purchases

PERIOD_MODES = {"days30": thirty_day_period, "calendar": calendar_period}
PERIODS_SHOWN = 6


def _with_cohort(customer_months: DataFrame) -> DataFrame:
    return customer_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )


def _count_active_by_cohort(
    orders: DataFrame,
    period_mode: str,
    first_cohort: str | None,
    last_cohort: str | None,
) -> DataFrame:
    """Count active customers per cohort and month. The inclusive ``yyyy-MM`` bounds apply after cohort assignment."""
    if period_mode not in PERIOD_MODES:
        raise ValueError(
            f"period_mode must be one of {sorted(PERIOD_MODES)}, not {period_mode!r}."
        )
    active = (
        filter_purchases(orders)
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    counts = to_single_partition(
        _with_cohort(active)
        .groupBy("cohort", "month")
        .agg(F.expr("count(*) AS retained_users"))
    )
    period = PERIOD_MODES[period_mode]("cohort", "month")
    cohort_counts = counts.withColumns(
        {"cohort_month": month_label("cohort"), "period": period}
    )
    if first_cohort is not None:
        cohort_counts = cohort_counts.filter(F.col("cohort_month") >= first_cohort)
    if last_cohort is not None:
        cohort_counts = cohort_counts.filter(F.col("cohort_month") <= last_cohort)
    return cohort_counts


def cohort_retention(
    orders: DataFrame,
    first_cohort: str | None = "2017-03",
    last_cohort: str | None = None,
    max_period: int | None = PERIODS_SHOWN,
    period_mode: str = "days30",
) -> DataFrame:
    """Compute each cohort's active customers per period and its retention relative to period 0.

    With ``days30``, a February cohort has two months in period 0 and therefore two cohort sizes. Its rows
    appear once per size and retention can exceed 100%. The ``calendar`` mode is not affected.
    """
    cohort_counts = _count_active_by_cohort(
        orders, period_mode, first_cohort, last_cohort
    )
    if max_period is not None:
        cohort_counts = cohort_counts.filter(F.col("period") <= max_period)
    cohort_sizes = F.expr("collect_list(if(period = 0, retained_users, NULL))").over(
        Window.partitionBy("cohort")
    )
    return (
        cohort_counts.withColumn("sizes", cohort_sizes)
        .selectExpr(
            "cohort_month", "period", "retained_users", "explode(sizes) AS cohort_size"
        )
        .withColumn("retention_pct", percentage("retained_users", "cohort_size", 1))
        .orderBy("cohort_month", "period")
    )


def cohort_activity(
    orders: DataFrame,
    first_cohort: str | None = "2017-02",
    last_cohort: str | None = "2018-03",
    period_mode: str = "days30",
) -> DataFrame:
    """Compute the percentage of each cohort that orders in each month, starting with its acquisition month."""
    cohort_size = F.expr("max(if(month = cohort, retained_users, NULL))").over(
        Window.partitionBy("cohort")
    )
    return (
        _count_active_by_cohort(orders, period_mode, first_cohort, last_cohort)
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            month_label("month").alias("order_month"),
            "period",
            percentage("retained_users", "cohort_size", 1).alias("retention_pct"),
        )
        .orderBy("cohort_month", "order_month")
    )


def cohort_heatmap(
    orders: DataFrame,
    first_cohort: str = "2017-03",
    last_cohort: str = "2018-04",
    max_period: int = PERIODS_SHOWN,
    period_mode: str = "days30",
) -> DataFrame:
    """Return the retention heatmap cells (``cohort``, ``period``, ``retention``) for a range of cohorts."""
    retention = cohort_retention(
        orders, first_cohort, last_cohort, max_period, period_mode
    )
    return retention.selectExpr(
        "cohort_month AS cohort", "period", "retention_pct AS retention"
    )


def cohort_matrix(heatmap: DataFrame, max_period: int = PERIODS_SHOWN) -> DataFrame:
    """Pivot :func:`cohort_heatmap` to one column per period, averaging rows with the same cohort and period."""
    period_means = [
        F.expr(
            f"avg(round(retention * 10)) FILTER (WHERE period = {period}) / 10 AS period_{period}"
        )
        for period in range(max_period + 1)
    ]
    return heatmap.groupBy("cohort").agg(*period_means).orderBy("cohort")


def cohort_revenue(orders: DataFrame) -> DataFrame:
    """Compute each cohort's monthly revenue and cumulative value per customer from orders with item totals."""
    customer_months = (
        filter_purchases(orders)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.expr("count(*) AS orders"), F.expr("sum(gross) AS gross"))
    )
    cohort_totals = (
        _with_cohort(customer_months)
        .groupBy("cohort", "month")
        .agg(
            F.expr("count(*) AS active"),
            F.expr("sum(orders) AS orders"),
            F.expr("coalesce(sum(gross), 0) AS gross"),
        )
    )
    running_window = Window.partitionBy("cohort").orderBy("month")
    return (
        to_single_partition(cohort_totals)
        .withColumns(
            {
                "cohort_size": F.first("active").over(running_window),
                "to_date": F.sum("gross").over(running_window),
            }
        )
        .select(
            month_label("cohort").alias("cohort_month"),
            calendar_period("cohort", "month").alias("period"),
            "cohort_size",
            "orders",
            F.expr("double(gross) AS revenue"),
            F.expr("double(to_date) AS cumulative_revenue"),
            ratio("to_date", "cohort_size", 2).alias("value_per_customer"),
        )
        .orderBy("cohort_month", "period")
    )
