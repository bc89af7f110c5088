"""Test round trips and overwrite behavior for published datasets."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from tallycart.plans import dashboard, publishing
from tallycart.runtime import literal_frame
from tallycart.sources import exports
from tallycart.sources.outputs import OUTPUT_SETTING, Outputs
from tallycart.sources.schemas import STORE_TABLES
from tests import shops
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    collect_sorted,
)


def list_data_files(dataset_dir):
    """Return the data file names in each partition. Names change on every write, so they reveal rewrites."""
    return {
        path.name: sorted(file.name for file in path.glob("part-*"))
        for path in dataset_dir.glob("*=*")
    }


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_round_trip_preserves_strings_and_doubles(spark, tmp_path, file_format):
    rng = random.Random(5)
    # Generate strings from characters that commonly break parsers.
    strings = shops.EDGE_CASE_TEXTS + [
        "".join(rng.choices("a ,\"\\'\t\r\n#﻿ é", k=n % 6)) for n in range(3000)
    ]
    rows = [
        (text, rng.choice(strings), rng.choice([None, 0.0, 1e-300, 2e-3, rng.random()]))
        for text in strings
    ]
    df = literal_frame(spark, [*rows, ("a", "b", None)], "a string, b string, p double")
    assert collect_sorted(
        Outputs(spark, str(tmp_path)).publish("odd", df, file_format)
    ) == collect_sorted(df)


def test_reading_missing_or_incomplete_export_returns_none(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    (tmp_path / "monthly_revenue" / "_temporary").mkdir(parents=True)
    assert exports.read_predictions(outputs) is None
    assert exports.read_report(outputs, "monthly_revenue") is None


def test_csv_export_has_header_and_overwrites_previous_export(
    spark, awkward_dir, tiny_dir, tmp_path
):
    publishing.predictions_csv_export(spark, awkward_dir, str(tmp_path))
    exported_df = publishing.predictions_csv_export(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(exported_df, tiny_dir, "predictions_csv_export")
    headers = {
        path.read_text().splitlines()[0] for path in tmp_path.glob("predictions/*.csv")
    }
    assert headers == {",".join(exported_df.columns)}


def test_failed_overwrite_preserves_previous_dataset(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        outputs.write(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id"),
        )
    assert outputs.find("numbers", "id long").count() == 3
    assert (
        outputs.publish(
            "numbers", outputs.read("numbers", "id long").filter("id > 0")
        ).count()
        == 2
    )


def test_outputs_default_to_configured_root(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(OUTPUT_SETTING, str(tmp_path))
    assert Outputs.for_job(session, None, "report").folder.startswith(
        f"{tmp_path}/report-"
    )


def test_write_rejects_non_dataset_directories_and_invalid_names(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    notes_path = tmp_path / "summary" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        outputs.write("summary", spark.range(1))
    for name in ("", ".", "..", "../beside", "a/b"):
        with pytest.raises(ValueError, match="plain dataset name"):
            outputs.write(name, spark.range(1))
    assert notes_path.read_text() == "keep"


@pytest.mark.parametrize("fixture", ["data_dir", "awkward_dir", "empty_dir"])
def test_json_export_matches_reference_reports(spark, request, fixture):
    input_dir = request.getfixturevalue(fixture)
    exported_rows = publishing.report_json_export(spark, input_dir).collect()
    for report in ("monthly_revenue", "revenue_by_state", "cohort_activity"):
        dtypes, expected = run_reference_sql(input_dir, report)
        records = [
            (row, json.loads(row.record))
            for row in exported_rows
            if row.report == report
        ]
        assert_same_rows([tuple(record.values()) for _, record in records], expected)
        for row, record in records:
            assert list(record) == list(dict(dtypes))
            first, second, *_, last = record.values()
            is_cohort_report = report == "cohort_activity"
            assert (row.label, row.value) == (
                (f"{first}/{second}", last) if is_cohort_report else (first, second)
            )


def test_dashboard_refresh_matches_reports_and_handles_missing_predictions(
    spark, awkward_dir, tmp_path
):
    dashboard.dashboard_refresh(spark, awkward_dir, str(tmp_path))
    for name in dashboard.CONTROL_COLUMNS:
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), awkward_dir, name)
    for name in STORE_TABLES:
        shops.write_table(
            tmp_path / "bare" / f"{name}.parquet",
            name,
            shops.worked_example().get(name, []),
        )
    summary_df = dashboard.dashboard_refresh(
        spark, str(tmp_path / "bare"), str(tmp_path)
    )
    totals = {name: rest for name, *rest in summary_df.collect()}
    assert totals.keys() == dashboard.CONTROL_COLUMNS.keys()
    assert (totals["monthly_revenue"], totals["risk_tier_counts"]) == (
        [4, 550],
        [0, None],
    )


def test_order_facts_overwrites_only_requested_month_partition(
    spark, worked_dir, tmp_path
):
    publishing.order_facts(spark, worked_dir, str(tmp_path))
    before = list_data_files(tmp_path / "order_facts")
    shop = shops.worked_example()
    shop["order_items"].append((8, "2", "toy", "x", Decimal(1), Decimal(1)))
    updated_dir = shops.write_shop(tmp_path / "corrected", shop)
    assert_matches_sql(
        publishing.order_facts(spark, updated_dir, str(tmp_path), "2018-04"),
        updated_dir,
        "order_facts",
    )
    after = list_data_files(tmp_path / "order_facts")
    assert [name for name in after if after[name] != before[name]] == ["month=2018-04"]


def test_backfill_writes_only_missing_incomplete_and_requested_snapshots(
    spark, tiny_dir, tmp_path
):
    history_dir = tmp_path / "rfm_history"
    publishing.rfm_backfill(spark, tiny_dir, str(tmp_path), months=4)
    (history_dir / "snapshot_date=2018-05-01" / "_SUCCESS").unlink()
    before = list_data_files(history_dir)
    backfill_df = publishing.rfm_backfill(
        spark, tiny_dir, str(tmp_path), redo=[date(2018, 6, 1)]
    )
    assert_matches_sql(backfill_df, tiny_dir, "rfm_backfill")
    after = list_data_files(history_dir)
    unchanged_partitions = {name for name in before if before[name] == after[name]}
    assert unchanged_partitions == {
        "snapshot_date=2018-04-01",
        "snapshot_date=2018-07-01",
    }
    assert_matches_sql(
        publishing.rfm_backfill(spark, tiny_dir, str(tmp_path)),
        tiny_dir,
        "rfm_backfill",
    )
    assert list_data_files(history_dir) == after
