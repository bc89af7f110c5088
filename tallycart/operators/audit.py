"""Referential integrity checks for store tables, whose foreign keys are not enforced on load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.operators.joins import union_by_name

# Maps each parent table to its child tables. The foreign key has the same name as the parent's first column.
CHILD_TABLES = {
    "customers": ("shop_orders", "ab_events"),
    "shop_orders": ("order_items", "reviews"),
    "products": ("order_items",),
    "sellers": ("order_items",),
}


def audit_foreign_keys(
    parent_df: DataFrame, key: str, child_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of referential integrity metrics per child table of ``parent_df``.

    Keys from all tables are counted in a single aggregation. This avoids joins and sorts, scans the
    parent once for all its children, and partially aggregates skewed keys before the shuffle.
    """
    tables = {"parent": parent_df, **child_dfs}
    keys = union_by_name(
        df.selectExpr(f"{key} AS key", f"'{name}' AS source")
        for name, df in tables.items()
    )
    key_counts = keys.groupBy("key").agg(
        *[F.expr(f"count_if(source = '{name}') AS {name}") for name in tables]
    )
    is_orphan = "key IS NOT NULL AND parent = 0"

    def build_metrics_sql(child: str) -> str:
        return f"""struct(
            '{child}.{key}' AS link,
            coalesce(sum({child}), 0) AS child_rows,
            coalesce(sum({child}) FILTER (WHERE key IS NULL), 0) AS null_keys,
            coalesce(sum({child}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows,
            count_if({child} > 0 AND {is_orphan}) AS orphan_keys,
            count_if({child} = 0 AND parent > 0) AS childless_parents,
            coalesce(max({child}) FILTER (WHERE parent > 0), 0) AS max_children
        )"""

    return key_counts.selectExpr(
        f"array({', '.join(map(build_metrics_sql, child_dfs))}) AS links"
    ).selectExpr("inline(links)")


def integrity_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`audit_foreign_keys` for every relationship in ``CHILD_TABLES``."""
    return union_by_name(
        audit_foreign_keys(
            tables[parent],
            tables[parent].columns[0],
            {child: tables[child] for child in children},
        )
        for parent, children in CHILD_TABLES.items()
    )
