"""Jobs that load landing records into the store at ``<out_dir>/store`` and audit store integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.operators import audit, landing
from tallycart.sources import layout, loading
from tallycart.sources.loading import Load
from tallycart.sources.outputs import Outputs
from tallycart.sources.schemas import QUARANTINE, SCHEMAS, STORE_TABLES
from tallycart.sources.store import Store
from tallycart.sources.tables import Tables, read_table


def _merge_into_copy(outputs: Outputs, data_dir: str, tables: Sequence[str]) -> Load:
    source = Tables(outputs.spark, data_dir)
    store = Store.inside(outputs)
    store.start_from(source, tables)
    return loading.merge(store, source.read("landing_lines"), tables)


def landing_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid landing records and return the rejection reason for each."""
    rejected_df = landing.rejected(
        landing.validate_lines(read_table(spark, data_dir, "landing_lines"))
    )
    return (
        Outputs.for_job(spark, out_dir, "landing_rejects")
        .publish(QUARANTINE, rejected_df)
        .drop("line")
    )


def store_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Populate a new store from Parquet, ORC, JSON or CSV tables.

    Columns are matched by name. Missing columns get their default value, but a missing key fails the
    import. Set ``multi_line`` if records contain line breaks.
    """
    store = Store.inside(Outputs.for_job(spark, out_dir, "store_import"))
    store.fill_from(Tables(spark, data_dir, file_format, multi_line))
    return store.row_counts()


def store_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a store that supports partition pruning by month or experiment, and summarize each partition."""
    store = Store.inside(Outputs.for_job(spark, out_dir, "store_layout"))
    store.fill_from(Tables(spark, data_dir), read=layout.arranged)
    return layout.summarize_partitions(Tables(spark, store.folder))


def store_full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the store using only the landing records."""
    store = Store.inside(Outputs.for_job(spark, out_dir, "store_full_refresh"))
    load = loading.full_refresh(store, read_table(spark, data_dir, "landing_lines"))
    return load.summary().selectExpr(
        "table_name", "received", "rejected", "ignored", "rows_after AS stored"
    )


def store_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the landing records into the store, which is initialized as a copy of the source tables."""
    load = _merge_into_copy(
        Outputs.for_job(spark, out_dir, "store_incremental_load"),
        data_dir,
        STORE_TABLES,
    )
    return load.summary().select(
        "table_name", "rows_before", "inserted", "ignored", "rejected", "rows_after"
    )


def insert_new_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge only the order landing records and return all orders with their source line reference."""
    load = _merge_into_copy(
        Outputs.for_job(spark, out_dir, "insert_new_orders"), data_dir, ["shop_orders"]
    )
    return load.store.read("shop_orders").drop("load")


def append_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append only the order item landing records and return the new rows with their IDs."""
    load = _merge_into_copy(
        Outputs.for_job(spark, out_dir, "append_order_items"), data_dir, ["order_items"]
    )
    appended_df = load.store.read("order_items").filter(F.col("load") == load.name)
    return appended_df.select("id", "line_id", *SCHEMAS["order_items"].names[1:])


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity and key skew for each foreign key relationship."""
    return audit.integrity_audit(
        {table: read_table(spark, data_dir, table) for table in STORE_TABLES}
    )
