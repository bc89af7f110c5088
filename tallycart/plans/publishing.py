"""Jobs that publish exports and shared tables for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.functions.months import month_starts
from tallycart.functions.risk import predicts_churn, risk_tier
from tallycart.operators import monitoring, orders, revenue, rfm
from tallycart.operators.joins import find_hot_keys, union_by_name
from tallycart.operators.rfm import SNAPSHOT
from tallycart.plans import reports
from tallycart.plans.inputs import (
    FEATURE_TABLE,
    load_scoring_features,
    read_orders_with_totals,
    read_orders_with_items,
)
from tallycart.runtime import materialize_to_parquet, run_concurrently
from tallycart.sources import exports, files, layout
from tallycart.sources.outputs import Outputs
from tallycart.sources.tables import Tables, read_table


def report_json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the three served reports as JSON Lines, then read back and return all records."""
    outputs = Outputs.for_job(spark, out_dir, "report_json_export")
    customers = read_table(spark, data_dir, "customers")

    def publish_report(
        report: str, df: DataFrame, label_expr: str, value_expr: str
    ) -> DataFrame:
        exports.write_report(outputs, report, df)
        records = exports.read_report(outputs, report)
        return records.selectExpr(
            f"'{report}' AS report",
            f"{label_expr} AS label",
            f"{value_expr} AS value",
            "record",
        )

    def publish_revenue_reports() -> DataFrame:
        sales = orders.filter_sales(read_orders_with_items(spark, data_dir))
        sales = materialize_to_parquet(
            sales.select("customer_id", "order_date", "status", *orders.ITEM_TOTALS)
        )
        monthly_df = publish_report(
            "monthly_revenue", revenue.monthly_revenue(sales), "month", "revenue"
        )
        return monthly_df.union(
            publish_report(
                "revenue_by_state",
                revenue.revenue_by_state(customers, sales),
                "state",
                "revenue",
            )
        )

    def publish_cohort_report() -> DataFrame:
        label_expr = "concat(cohort_month, '/', order_month)"
        return publish_report(
            "cohort_activity",
            reports.cohort_activity(spark, data_dir),
            label_expr,
            "retention_pct",
        )

    return union_by_name(
        run_concurrently(spark, publish_revenue_reports, publish_cohort_report)
    )


def predictions_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the logged predictions with predicted class and risk tier as CSV, then read back and return them."""
    outputs = Outputs.for_job(spark, out_dir, "predictions_csv_export")
    predictions = monitoring.get_valid_predictions(
        read_table(spark, data_dir, "past_predictions")
    )
    derived_cols = {"predicted": predicts_churn().cast("int"), "risk_tier": risk_tier()}
    exports.write_predictions(outputs, predictions.withColumns(derived_cols))
    return exports.read_predictions(outputs)


def feature_table_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot: date = SNAPSHOT,
) -> DataFrame:
    """Publish the feature table for one snapshot so that scoring jobs can reuse it."""
    feature_outputs = Outputs.for_job(spark, out_dir, "feature_table_export").child(
        FEATURE_TABLE
    )
    return feature_outputs.publish(
        f"snapshot_date={snapshot}", load_scoring_features(spark, data_dir, snapshot)
    )


def order_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Publish the month-partitioned order fact table, or overwrite one ``month`` (``yyyy-MM``), and return all rows."""
    outputs = Outputs.for_job(spark, out_dir, "order_facts")
    source = Tables(spark, data_dir)
    customers = source.read("customers")
    if month is None:
        hot_keys = find_hot_keys(source.read("shop_orders"), "customer_id")
        facts = orders.order_facts(
            customers, read_orders_with_totals(spark, data_dir), hot_keys
        )
        # Rebalance by month to avoid small files while still splitting large partitions.
        outputs.write(
            "order_facts", facts.hint("rebalance", "month"), partition_by=["month"]
        )
    else:
        month_orders, items, reviews = layout.read_sales_month(source, month)
        orders_with_totals = orders.with_review_totals(
            orders.with_item_totals(month_orders, items), reviews
        )
        facts = orders.order_facts(
            customers, orders_with_totals, find_hot_keys(month_orders, "customer_id")
        )
        outputs.child("order_facts").write(f"month={month}", facts.drop("month"))
    return outputs.read("order_facts", facts.schema).select(*facts.columns)


def rfm_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    months: int = 12,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill missing monthly RFM snapshot partitions and overwrite those listed in ``redo``."""
    outputs = Outputs.for_job(spark, out_dir, "rfm_backfill")
    history_outputs = outputs.child("rfm_history")

    def build_snapshots(snapshot_dates: Sequence[date]) -> DataFrame:
        metric_cols = ("frequency", "monetary", "recency_days", "customer_age_days")
        history = rfm.rfm_history(
            read_orders_with_items(spark, data_dir), snapshot_dates
        )
        return history.select(
            "snapshot_date", "customer_id", *metric_cols, rfm.churned().alias("churned")
        )

    for day in redo:
        history_outputs.write(
            f"snapshot_date={day}", build_snapshots([day]).drop("snapshot_date")
        )
    target_dates = month_starts(snapshot, months)
    missing_dates = [
        day for day in target_dates if not history_outputs.has(f"snapshot_date={day}")
    ]
    snapshots_df = build_snapshots(missing_dates or target_dates)
    if missing_dates:
        outputs.write_partitions("rfm_history", snapshots_df, "snapshot_date")
        for day in missing_dates:
            files.mark_complete(spark, history_outputs.path(f"snapshot_date={day}"))
    return (
        outputs.read("rfm_history", snapshots_df.schema)
        .filter(F.col("snapshot_date").isin(target_dates))
        .select(*snapshots_df.columns)
    )
