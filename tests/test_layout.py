"""Test that the optimized store layout preserves rows and enables data skipping on filtered reads."""

import pytest

from tallycart.plans.catalog import JOBS
from tallycart.sources import layout
from tallycart.sources.schemas import STORE_TABLES, conform_to_schema
from tallycart.sources.tables import Tables, read_table
from tests.helpers import assert_matches_sql, collect_sorted


def count_scanned_rows(df):
    """Execute ``df`` and return the Parquet scan's output row count, before Spark applies its own filter."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_layout_preserves_rows_and_job_results_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        JOBS["store_layout"](spark, awkward_dir, str(tmp_path))
    store = str(tmp_path / "store")
    for table in STORE_TABLES:
        assert collect_sorted(read_table(spark, store, table)) == collect_sorted(
            read_table(spark, awkward_dir, table)
        )
    for name in ("experiment_events", "ab_tests", "order_facts"):
        assert_matches_sql(JOBS[name](spark, store), awkward_dir, name)
    month_df = JOBS["order_facts"](spark, store, month="2018-03")
    assert (
        collect_sorted(month_df)
        == collect_sorted(
            JOBS["order_facts"](spark, awkward_dir).filter("month = '2018-03'")
        )
        != []
    )


@pytest.mark.usefixtures("cluster_plans")
def test_month_and_experiment_filters_skip_most_rows(spark, tmp_path):
    bucket_expr = "pmod(hash(id), 600)"
    columns = {
        "shop_orders": [
            "id AS order_id",
            f"date_add(DATE '2017-01-01', {bucket_expr}) AS order_date",
        ],
        "order_items": ["id", "id AS order_id"],
        "reviews": ["id AS review_id", "id AS order_id"],
        "ab_events": ["id", f"{bucket_expr} AS experiment_id"],
    }
    for table in STORE_TABLES:
        synthetic_df = spark.range(16_000).selectExpr(
            *columns.get(table, [f"id AS {table[:-1]}_id"])
        )
        conform_to_schema(synthetic_df, table).write.parquet(
            f"{tmp_path}/given/{table}.parquet"
        )
    JOBS["store_layout"](spark, f"{tmp_path}/given", str(tmp_path))

    store = Tables(spark, f"{tmp_path}/store")
    filtered_dfs = [
        *layout.read_sales_month(store, "2017-08"),
        store.read("ab_events").filter("experiment_id = '42'"),
    ]
    assert all(0 < count_scanned_rows(df) < 16_000 / 3 for df in filtered_dfs)
