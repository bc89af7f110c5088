"""Check that streaming jobs match their batch equivalents regardless of arrival order, batch size or restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallycart.plans import loading, streams
from tallycart.runtime import literal_frame
from tallycart.sources.outputs import Outputs
from tallycart.sources.schemas import KEYED_TABLES, QUARANTINE
from tallycart.sources.tables import read_table
from tallycart.streaming import sinks
from tallycart.streaming.feeds import read_table_stream
from tallycart.streaming.loads import ExposureLoad, KeyedLoad
from tallycart.streaming.metrics import (
    CustomerActivity,
    DailyRevenue,
    ExperimentMonitor,
)
from tallycart.streaming.scoring import RequestScoring
from tallycart.streaming.sinks import KeyedTable
from tests import shops
from tests.helpers import assert_matches_sql, run_reference_sql, collect_sorted

STREAMED_TABLES = {
    "stream_store_load": "landing_lines",
    "stream_exposure_load": "landing_lines",
    "stream_ab_tests": "ab_events",
    "stream_daily_revenue": "order_items",
    "stream_customer_activity": "shop_orders",
    "stream_request_scoring": "api_requests",
}


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that fails a job between writing and committing its second batch, then restarts it."""

    def run(plan, job_class):
        write_batch = job_class.write_batch
        written_batch_ids = []

        def fail_once(job, batch_df, batch_id):
            write_batch(job, batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if written_batch_ids == [0, 1]:
                raise RuntimeError("stopped")

        monkeypatch.setattr(job_class, "write_batch", fail_once)
        with pytest.raises(StreamingQueryException, match="stopped"):
            plan(spark, awkward_dir, str(tmp_path), batches=4)
        result_df = plan(spark, awkward_dir, str(tmp_path), batches=4)
        assert written_batch_ids == [0, 1, 1, 2, 3]
        return result_df

    return run


def assert_quarantined(spark, output_dir, data_dir, target_tables):
    expected = [
        row
        for row in run_reference_sql(data_dir, "landing_rejects")[1]
        if row[1] in target_tables
    ]
    assert sorted(
        read_table(spark, f"{output_dir}/store", QUARANTINE).drop("line").collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("plan", "job_class"),
    [
        (streams.stream_ab_tests, ExperimentMonitor),
        (streams.stream_daily_revenue, DailyRevenue),
        (streams.stream_customer_activity, CustomerActivity),
        (streams.stream_request_scoring, RequestScoring),
    ],
)
def test_reports_resume_without_data_loss_or_duplicates(
    run_with_a_stop, awkward_dir, plan, job_class
):
    assert_matches_sql(run_with_a_stop(plan, job_class), awkward_dir, plan.__name__)


def test_keyed_load_resumes_after_failure(
    spark, run_with_a_stop, awkward_dir, tmp_path
):
    assert_matches_sql(
        run_with_a_stop(streams.stream_store_load, KeyedLoad),
        awkward_dir,
        "stream_store_load",
    )
    assert_quarantined(spark, tmp_path, awkward_dir, KEYED_TABLES)


def test_exposure_load_resumes_and_continues_id_sequence(
    spark, run_with_a_stop, awkward_dir, tmp_path
):
    loaded_df = run_with_a_stop(streams.stream_exposure_load, ExposureLoad)
    assert_matches_sql(loaded_df.drop("id"), awkward_dir, "landed_exposures")
    source_ids = sorted(
        row.id for row in read_table(spark, awkward_dir, "ab_events").collect()
    )
    stored_ids = sorted(
        row.id for row in read_table(spark, f"{tmp_path}/store", "ab_events").collect()
    )
    assert stored_ids == source_ids + [
        source_ids[-1] + offset + 1 for offset in range(loaded_df.count())
    ]
    assert_quarantined(spark, tmp_path, awkward_dir, ["ab_events"])


@pytest.mark.parametrize("fixture", ["data_dir", "empty_dir"])
def test_exposure_load_matches_sql_on_other_datasets(spark, request, fixture):
    input_dir = request.getfixturevalue(fixture)
    assert_matches_sql(
        streams.stream_exposure_load(spark, input_dir).drop("id"),
        input_dir,
        "landed_exposures",
    )


def test_late_arriving_line_with_lower_id_replaces_stored_row(spark, tmp_path):
    job = KeyedLoad(Outputs(spark, str(tmp_path)))
    landing_dir = tmp_path / "inbox"
    batches = [
        ([(30, "sellers", "s,third,"), (31, "sellers", "t,only,")], "third"),
        ([(20, "sellers", "s,second,")], "second"),
        ([(25, "sellers", "s,between,"), (20, "sellers", "s,second,")], "second"),
        ([(10, "sellers", "s,first,")], "first"),
    ]
    for batch_id, (lines, state) in enumerate(batches):
        shops.write_table(
            landing_dir / f"{batch_id}.parquet",
            "landing_lines",
            shops.make_landing_rows(*lines),
        )
        job.catch_up(read_table_stream(spark, str(landing_dir), "landing_lines"))
        assert collect_sorted(read_table(spark, job.store.folder, "sellers")) == [
            ("s", state, None),
            ("t", "only", None),
        ]


def test_each_request_is_scored_exactly_once(spark, awkward_dir, tmp_path):
    streams.stream_request_scoring(spark, awkward_dir, str(tmp_path), batches=2)
    requests_df = (
        read_table(spark, awkward_dir, "api_requests")
        .filter("endpoint = 'predict'")
        .select("request_id")
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "answers")), "request_id"
    ) == collect_sorted(requests_df.distinct())


def test_multi_file_partitioned_table_is_read_in_multiple_batches(
    spark, awkward_dir, tmp_path
):
    read_table(spark, awkward_dir, "ab_events").repartition(6).write.parquet(
        f"{tmp_path}/ab_events.parquet/load=x"
    )
    result_df = streams.stream_ab_tests(spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_sql(result_df, awkward_dir, "stream_ab_tests")
    assert len(list(tmp_path.glob("out/live_ab_tests/slot=*"))) >= 3


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_resume_reads_new_file_regardless_of_initial_file_count(
    spark, awkward_dir, tmp_path, name, table
):
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")

    def assert_resumes_after(file_count):
        input_dir = tmp_path / f"given-{file_count}"
        output_dir = str(tmp_path / f"out-{file_count}")
        shutil.copytree(
            awkward_dir, input_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        (input_dir / f"{table}.parquet").mkdir()
        for file_index in range(file_count + 1):
            part = rows.take(list(range(file_index, len(rows), file_count + 1)))
            pq.write_table(
                part, input_dir / f"{table}.parquet" / f"{file_index}.parquet"
            )
            if file_index >= file_count - 1:
                result_df = getattr(streams, name)(
                    spark, str(input_dir), output_dir, batches=1
                )
        assert_matches_sql(
            result_df.drop("id"),
            awkward_dir,
            "landed_exposures" if "exposure" in name else name,
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_resumes_after, (1, 2, 3)))


def test_streams_skip_lines_already_ingested_by_batch_load(
    spark, awkward_dir, tmp_path
):
    loading.store_incremental_load(spark, awkward_dir, str(tmp_path))
    loaded_df = streams.stream_exposure_load(
        spark, awkward_dir, str(tmp_path), batches=1
    )
    assert_matches_sql(loaded_df.drop("id"), awkward_dir, "landed_exposures")
    assert (
        streams.stream_store_load(spark, awkward_dir, str(tmp_path), batches=1).count()
        == 0
    )
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/store", QUARANTINE).drop("line"),
        awkward_dir,
        "landing_rejects",
    )


def test_daily_revenue_includes_items_of_late_arriving_orders(
    spark, worked_dir, tmp_path
):
    shop = shops.worked_example()
    shops.write_table(
        tmp_path / "order_items.parquet", "order_items", shop["order_items"]
    )
    for part in (0, 1):
        shops.write_table(
            tmp_path / f"shop_orders.parquet/{part}.parquet",
            "shop_orders",
            shop["shop_orders"][part::2],
        )
        result_df = streams.stream_daily_revenue(
            spark, str(tmp_path), str(tmp_path / "out"), batches=1
        )
    assert_matches_sql(result_df, worked_dir, "stream_daily_revenue")


def test_stream_uses_rocksdb_state_store_in_new_session(spark, worked_dir, tmp_path):
    new_session = spark.newSession()
    orders_df = read_table_stream(
        new_session, f"{worked_dir}/shop_orders.parquet", "shop_orders"
    )
    query = CustomerActivity(Outputs(new_session, str(tmp_path))).start(
        orders_df, availableNow=True
    )
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_keyed_table_writes_deltas_and_periodic_snapshots(spark, tmp_path):
    schema = "key string, total long"
    keyed_table = KeyedTable(
        Outputs(spark, str(tmp_path)), schema, ["key"], rewrite_every=2
    )
    batches = [
        [("a", 1), (None, 2), ("b", None)],
        [("a", 10), ("a", 10)],
        [(None, 100)],
        [("c", 5)],
    ]
    for batch_id, amounts in enumerate(batches):
        for _ in range(2):
            keyed_table.add(literal_frame(spark, amounts, schema), batch_id)
    assert dict(keyed_table.read().collect()) == {"a": 21, None: 102, "b": None, "c": 5}
    assert dict(keyed_table.read(before=2).collect()) == {"a": 21, None: 2, "b": None}
    assert collect_sorted(
        spark.read.parquet(str(tmp_path)).groupBy("batch").count()
    ) == [(0, 3), (1, 1), (2, 3), (3, 1)]


def test_keyed_table_reuses_slot_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "_SLOTS", 3)
    keyed_table = KeyedTable(
        Outputs(spark, str(tmp_path)), "key long, value long", ["key"], rewrite_every=2
    )
    for batch_id in range(8):
        keyed_table.upsert(
            literal_frame(spark, [(batch_id % 5, batch_id)], keyed_table.schema),
            batch_id,
        )
    assert dict(keyed_table.read().collect()) == {0: 5, 1: 6, 2: 7, 3: 3, 4: 4}
    assert len(list(tmp_path.iterdir())) == 3
