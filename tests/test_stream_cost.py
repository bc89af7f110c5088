"""Check that rows read per micro-batch stay bounded (per Spark's event log) and no temporary checkpoints leak."""

import json
import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallycart.plans.catalog import JOBS
from tallycart.session import build_session
from tests import shops

BATCHES, BATCH_ROWS = 5, 400
MEASURED_JOBS = [
    "stream_store_load",
    "stream_exposure_load",
    "stream_daily_revenue",
    "stream_request_scoring",
]


def growing_shop():
    """Build a synthetic dataset with unique keys, so that streaming state grows with every batch."""
    row_ids = range(BATCHES * BATCH_ROWS)
    day = date(2018, 1, 1)
    price = Decimal(1)
    lines = [
        (
            (n, "customers", f"new{n},SP,")
            if n % 2
            else (n, "ab_events", f"e,control,c{n},view,,1")
        )
        for n in row_ids
    ]
    return {
        "customers": [(f"c{n}", "SP", day) for n in row_ids],
        "shop_orders": [
            (f"o{n}", f"c{n}", day, day, day, "delivered") for n in row_ids
        ],
        "order_items": [(n, f"o{n}", "p", "s", price, price) for n in row_ids],
        "ab_events": [(n, "e", "control", f"c{n}", "view", day, 0) for n in row_ids],
        "landing_lines": shops.make_landing_rows(*lines),
        "api_requests": [
            (n, datetime(2018, 7, 1), "predict", f"c{n}", *[None] * 5) for n in row_ids
        ],
        "model_nodes": shops.random_model(),
    }


def run_with_event_log(folder):
    """Run the streaming jobs and return how many paths each leaves in the shared checkpoint directory."""
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    data_dir = shops.write_shop(folder / "shop", growing_shop())
    leak_counts = {}
    with build_session("local[4]", spark_conf) as spark:
        JOBS["feature_table_export"](spark, data_dir, str(folder))
        for name in MEASURED_JOBS:
            existing_paths = set((folder / "shared").rglob("*"))
            job_kwargs = (
                {"features_dir": str(folder)}
                if name == "stream_request_scoring"
                else {}
            )
            spark.sparkContext.setLocalProperty("measured.job", name)
            JOBS[name](spark, data_dir, str(folder / name), BATCHES, **job_kwargs)
            leak_counts[name] = len(
                set((folder / "shared").rglob("*")) - existing_paths
            )
    return leak_counts


@pytest.fixture(scope="module")
def measurements(tmp_path_factory):
    """Return the rows read per job and batch, and the number of leaked checkpoint paths per job."""
    folder = tmp_path_factory.mktemp("stream-events")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        leak_counts = pool.submit(run_with_event_log, folder).result()
    stage_to_batch, rows_read = {}, Counter()
    with next(folder.glob("local-*")).open() as log:
        for event in map(json.loads, log):
            if event["Event"] == "SparkListenerStageSubmitted":
                labels = map(
                    event["Properties"].get, ("measured.job", "streaming.sql.batchId")
                )
                stage_to_batch[event["Stage Info"]["Stage ID"]] = tuple(labels)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                rows_read[stage_to_batch[event["Stage ID"]]] += event["Task Metrics"][
                    "Input Metrics"
                ]["Records Read"]
    return rows_read, leak_counts


@pytest.mark.parametrize("name", MEASURED_JOBS)
def test_reads_are_bounded_after_first_batch_and_no_checkpoints_leak(
    measurements, name
):
    rows_read, leak_counts = measurements
    assert all(
        BATCH_ROWS <= rows_read[name, str(batch)] <= 3 * BATCH_ROWS
        for batch in range(1, BATCHES)
    ), rows_read
    assert rows_read[name, str(BATCHES - 1)] <= 1.02 * rows_read[name, "1"]
    assert leak_counts[name] == 0
