"""Streaming jobs that process all available input and then stop. Rerun with the same ``out_dir`` to resume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycart.model.registry import load_model
from tallycart.operators.rfm import SNAPSHOT
from tallycart.plans.inputs import load_scoring_features
from tallycart.sources.outputs import Outputs
from tallycart.sources.schemas import KEYED_TABLES
from tallycart.sources.tables import Tables
from tallycart.streaming.feeds import REPLAY_BATCHES, read_table_stream, replay_table
from tallycart.streaming.loads import ExposureLoad, KeyedLoad
from tallycart.streaming.metrics import (
    CustomerActivity,
    DailyRevenue,
    ExperimentMonitor,
)
from tallycart.streaming.scoring import RequestScoring


def stream_store_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream landing lines into copies of the five keyed tables."""
    source = Tables(spark, data_dir)
    job = KeyedLoad(Outputs.for_job(spark, out_dir, "stream_store_load"))
    job.store.start_from(source, KEYED_TABLES)
    return job.catch_up(replay_table(source, "landing_lines", job.outputs, batches))


def stream_exposure_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Append incoming exposure lines to a copy of ``ab_events``."""
    source = Tables(spark, data_dir)
    job = ExposureLoad(Outputs.for_job(spark, out_dir, "stream_exposure_load"))
    job.store.start_from(source, ["ab_events"])
    return job.catch_up(replay_table(source, "landing_lines", job.outputs, batches))


def stream_ab_tests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Monitor each experiment's statistical significance from the exposure stream."""
    job = ExperimentMonitor(Outputs.for_job(spark, out_dir, "stream_ab_tests"))
    return job.catch_up(
        replay_table(Tables(spark, data_dir), "ab_events", job.outputs, batches)
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Aggregate daily revenue from the order item stream, including late-arriving items."""
    source = Tables(spark, data_dir)
    orders_stream = read_table_stream(spark, source.path("shop_orders"), "shop_orders")
    job = DailyRevenue(
        Outputs.for_job(spark, out_dir, "stream_daily_revenue"), orders_stream
    )
    return job.catch_up(replay_table(source, "order_items", job.outputs, batches))


def stream_customer_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Track each customer's cohort, activity and churn flag from the order stream."""
    job = CustomerActivity(Outputs.for_job(spark, out_dir, "stream_customer_activity"))
    return job.catch_up(
        replay_table(Tables(spark, data_dir), "shop_orders", job.outputs, batches)
    )


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    model_dir: str | None = None,
    snapshot: date = SNAPSHOT,
    features_dir: str | None = None,
) -> DataFrame:
    """Score incoming churn prediction requests and aggregate the outcomes by hour."""
    model = load_model(spark, model_dir or data_dir)
    features_df = load_scoring_features(spark, data_dir, snapshot, features_dir)
    job = RequestScoring(
        Outputs.for_job(spark, out_dir, "stream_request_scoring"), features_df, model
    )
    return job.catch_up(
        replay_table(Tables(spark, data_dir), "api_requests", job.outputs, batches)
    )
