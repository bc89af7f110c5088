"""Readers for the order and feature tables that most jobs use as input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycart.operators import features
from tallycart.operators.orders import with_item_totals, with_review_totals
from tallycart.sources.outputs import Outputs
from tallycart.sources.tables import read_table, read_tables

FEATURE_TABLE = "customer_features"


def read_orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all orders with their item totals."""
    return with_item_totals(*read_tables(spark, data_dir, "shop_orders", "order_items"))


def read_orders_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all orders with their review totals."""
    return with_review_totals(*read_tables(spark, data_dir, "shop_orders", "reviews"))


def read_orders_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all orders with their item and review totals."""
    return with_review_totals(
        read_orders_with_items(spark, data_dir), read_table(spark, data_dir, "reviews")
    )


def load_scoring_features(
    spark: SparkSession, data_dir: str, snapshot: date, features_dir: str | None = None
) -> DataFrame:
    """Read the feature table for ``snapshot`` from ``features_dir`` if given, otherwise build it from ``data_dir``."""
    if features_dir is None:
        histories = features.buyer_histories(
            read_orders_with_totals(spark, data_dir), snapshot
        )
        profile = features.customer_profile(
            read_table(spark, data_dir, "customers"), histories
        )
        return features.build_feature_table(features.label_by_recency(profile))
    feature_outputs = Outputs(spark, features_dir).child(FEATURE_TABLE)
    partition = f"snapshot_date={snapshot}"
    if not feature_outputs.has(partition):
        raise FileNotFoundError(
            f"There is no feature table at {feature_outputs.path(partition)}. Run feature_table_export."
        )
    return spark.read.parquet(feature_outputs.path(partition))
