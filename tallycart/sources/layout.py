"""Cluster store tables so that reads of a single sales month or experiment can skip unrelated data.

Tables are globally sorted by slice (month or experiment), so Parquet statistics enable data skipping.
Unlike directory partitioning, this supports any number of experiments with arbitrary names, splits very large
slices across files, and accommodates incremental loads. The order month is denormalized onto items and reviews
for this purpose.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallycart.functions.months import month_label
from tallycart.operators.joins import find_hot_keys, salted_join, union_by_name
from tallycart.sources import formats
from tallycart.sources.schemas import SCHEMAS, STORE_TABLES, TEXT
from tallycart.sources.tables import Tables

ORDER_MONTH = "order_month"

_ORDER_CHILD_TABLES = ("order_items", "reviews")
_DATE_COLUMNS = {
    "customers": "signup_date",
    "shop_orders": "order_date",
    "reviews": "review_date",
    "ab_events": "event_date",
}


def arranged(source: Tables, table: str) -> DataFrame:
    """Return a table ready for writing, range-partitioned and sorted by its clustering column if it has one."""
    df = source.imported(table)
    primary_key = SCHEMAS[table].names[0]
    if table in _ORDER_CHILD_TABLES:
        months_df = source.imported("shop_orders").select(
            "order_id", month_label("order_date").alias(ORDER_MONTH)
        )
        joined_df = salted_join(
            df,
            months_df,
            "order_id",
            find_hot_keys(df, "order_id"),
            primary_key,
            "left",
        )
        df = joined_df.select(*df.columns, ORDER_MONTH)
    sort_column = {"shop_orders": "order_date", "ab_events": "experiment_id"}.get(
        table, ORDER_MONTH
    )
    return df.orderBy(sort_column, primary_key) if sort_column in df.columns else df


def read_sales_month(
    source: Tables, month: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the orders for a ``yyyy-MM`` month, along with their candidate items and reviews.

    Items and reviews with a null order month, such as those from incremental loads, are always included.
    """
    first_day = date.fromisoformat(f"{month}-01")
    orders_df = source.read("shop_orders").filter(
        F.col("order_date").between(first_day, F.last_day(F.lit(first_day)))
    )
    month_filter = (F.col(ORDER_MONTH) == month) | F.isnull(ORDER_MONTH)
    return orders_df, *(
        _read_with_order_month(source, table).filter(month_filter).drop(ORDER_MONTH)
        for table in _ORDER_CHILD_TABLES
    )


def summarize_partitions(store: Tables) -> DataFrame:
    """Return the row count and date range for each table and slice in a clustered store."""

    def read_slice_dates(table: str) -> DataFrame:
        date_column = (
            F.col(_DATE_COLUMNS[table])
            if table in _DATE_COLUMNS
            else F.lit(None).cast("date")
        )
        projection = {
            "table_name": F.lit(table),
            "slice": _slice(table),
            "day": date_column,
        }
        return (
            _read_with_order_month(store, table)
            .withColumns(projection)
            .select(*projection)
        )

    return (
        union_by_name(map(read_slice_dates, STORE_TABLES))
        .groupBy("table_name", "slice")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(day) AS first_date"),
            F.expr("max(day) AS last_date"),
        )
    )


def _slice(table: str) -> Column:
    slice_columns = {
        "shop_orders": month_label("order_date"),
        "ab_events": F.col("experiment_id"),
    }
    return slice_columns.get(table, F.col(ORDER_MONTH))


def _read_with_order_month(source: Tables, table: str) -> DataFrame:
    """Read a table with the ``ORDER_MONTH`` column, which is null for files that lack it."""
    schema = StructType([*SCHEMAS[table], StructField(ORDER_MONTH, TEXT)])
    return (
        formats.build_reader(source.spark, "parquet", schema)
        .load(source.path(table))
        .select(*schema.names)
    )
