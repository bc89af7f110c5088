"""Streaming jobs that update reports incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.months import month_label, month_start
from tallycart.functions.orders import gross
from tallycart.operators import rfm
from tallycart.operators.experiments import arm_counts, filter_to_arms, with_z_test
from tallycart.operators.joins import union_by_name
from tallycart.operators.orders import delivered, filter_purchases
from tallycart.sources.outputs import Outputs
from tallycart.streaming.job import StreamJob
from tallycart.streaming.sinks import KeyedTable
from tallycart.streaming.state import split_rows_and_states, with_state


class ExperimentMonitor(StreamJob):
    """Tracks each experiment's counts and significance from an exposure stream, with one state row per experiment."""

    def __init__(self, outputs: Outputs) -> None:
        super().__init__(outputs)
        schema = (
            "experiment_id string, n_control long, n_treatment long, converted_control long, converted_treatment long, "
            "last_event_date date, z_statistic double, p_value double, significant boolean"
        )
        self.tests = KeyedTable(
            outputs.child("live_ab_tests"), schema, ["experiment_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_to_arms(stream_df)
            .groupBy("experiment_id")
            .agg(*arm_counts(), F.expr("max(event_date) AS last_event_date"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tests.upsert(with_z_test(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.tests.read()


class CustomerActivity(StreamJob):
    """Tracks each customer's cohort, order count and churn flag from an order stream.

    The state per customer is the order count, the first and last order dates and the set of active months.
    Recency is relative to the latest order across all customers, so it is computed on read; storing it
    would change every row on each new day.
    """

    def __init__(self, outputs: Outputs, churn_days: int = rfm.CHURN_DAYS) -> None:
        super().__init__(outputs)
        self.churn_days = churn_days
        schema = (
            "customer_id string, frequency long, first_order_date date, last_order_date date, "
            "cohort_month string, active_months long"
        )
        self.customers = KeyedTable(
            outputs.child("customer_activity"), schema, ["customer_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_purchases(stream_df)
            .groupBy("customer_id")
            .agg(
                F.expr("count(*) AS frequency"),
                F.expr("min(order_date) AS first_order_date"),
                F.expr("max(order_date) AS last_order_date"),
                month_label(F.min("order_date")).alias("cohort_month"),
                F.size(F.collect_set(month_start("order_date")))
                .cast("long")
                .alias("active_months"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        customers_df = self.customers.read()
        as_of_date = customers_df.agg(F.max("last_order_date")).scalar()
        recency_df = customers_df.withColumn(
            "recency_days", F.datediff(as_of_date, "last_order_date").cast("long")
        )
        return recency_df.withColumn("churned", rfm.churned(self.churn_days))


class DailyRevenue(StreamJob):
    """Aggregates revenue, items sold and order count per order date from an item stream and an order stream.

    The state holds each order's date and item totals, so orders are read only once. An order is counted in
    the first micro-batch by which both the order and at least one of its items have arrived.
    """

    def __init__(self, outputs: Outputs, orders: DataFrame) -> None:
        super().__init__(outputs)
        self.order_dates = (
            delivered(orders)
            .filter("order_date IS NOT NULL")
            .select("order_id", "order_date")
        )
        schema = "order_date date, revenue decimal(38,2), items_sold long, orders long"
        self.days = KeyedTable(
            outputs.child("daily_revenue"), schema, ["order_date"], rewrite_every=1
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        items_df = stream_df.filter("order_id IS NOT NULL").select(
            "order_id", gross().alias("gross")
        )
        agg_exprs = (
            "max(order_date) AS day",
            "sum(gross) AS all_gross",
            "count_if(order_date IS NULL) AS all_items",
        )
        combined_df = union_by_name([items_df, self.order_dates])
        return with_state(combined_df, combined_df, ["order_id"], *agg_exprs)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rows_df, state_df = split_rows_and_states(batch_df, ["order_id"])
        batch_totals_df = rows_df.groupBy("order_id").agg(
            F.expr("count(order_date) > 0 AS newly_dated"),
            F.expr("sum(gross) AS gross"),
            F.expr("count_if(order_date IS NULL) AS items"),
        )
        sales_df = batch_totals_df.join(
            state_df.filter("day IS NOT NULL AND all_items > 0"), "order_id"
        ).selectExpr(
            "day AS order_date",
            "if(newly_dated, all_gross, gross) AS revenue",
            "if(newly_dated, all_items, items) AS items_sold",
            "bigint(newly_dated OR items = all_items) AS orders",
        )
        self.days.add(sales_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read().withColumn("revenue", F.expr("double(revenue)"))
