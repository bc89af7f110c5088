"""Test store contents after loads, including interrupted loads and reruns."""

from datetime import date
from decimal import Decimal

import pytest

from tallycart.operators import landing
from tallycart.plans import loading, reports
from tallycart.runtime import literal_frame
from tallycart.sources.loading import merge
from tallycart.sources.outputs import Outputs
from tallycart.sources.schemas import (
    QUARANTINE,
    SCHEMAS,
    STORE_TABLES,
    conform_to_schema,
)
from tallycart.sources.store import Store
from tallycart.sources.tables import Tables, read_table
from tests import shops
from tests.helpers import collect_sorted, session_settings, table

# Synthetic landing lines; some are intentionally malformed.
REJECTION_CASES = [
    ("customers", "k,,", None),
    ("customers", ' k ,"SP",2016-02-29', None),
    ("products", "p,toys,-0.5,-999999999", None),
    ("order_items", ",,,,", None),
    (None, "k,SP,", "unknown_target"),
    ("Customers", None, "unknown_target"),
    ("customers", None, "field_count"),
    ("customers", "", "field_count"),
    ("customers", 'k,"S,P",', "field_count"),
    ("customers", ",SP,junk", "missing_key"),
    ("customers", "k,SP,2018-02-29", "bad_value"),
    ("customers", "k,SP,2018-10-05\n", "bad_value"),
    ("customers", "k,SP,0000-01-01", "bad_value"),
    ("products", "p,toys,1.234,1", "bad_value"),
    ("products", "p,toys,1,１２", "bad_value"),
    ("products", "p,toys,1,1000000000", "bad_value"),
]
LINES = shops.make_landing_rows(
    (9, "customers", "e,RJ,"),
    (3, "customers", "e,SP,2018-01-02"),
    (3, "customers", "e,SP,2018-01-02"),
    (1, "customers", "e,XX,never"),
    (2, "customers", "a,ZZ,"),
    (8, "order_items", "9,toy,x,17,"),
    (5, "order_items", "9,toy,x,17,"),
    (6, "ab_events", "e,control,,view,,"),
    (7, "payments", "1,2"),
)


@pytest.fixture
def source(tmp_path):
    return shops.write_shop(
        tmp_path / "source", shops.worked_example() | {"landing_lines": LINES}
    )


def read_store_rows(spark, output_dir, name, *columns):
    return collect_sorted(read_table(spark, f"{output_dir}/store", name), *columns)


def read_all_store_tables(spark, output_dir):
    return {
        name: read_store_rows(spark, output_dir, name)
        for name in (*STORE_TABLES, QUARANTINE)
    }


def test_validation_assigns_first_matching_rejection_reason(spark):
    lines = shops.make_landing_rows(
        *[
            (line_id, target, line)
            for line_id, (target, line, _) in enumerate(REJECTION_CASES)
        ]
    )
    validated_df = landing.validate_lines(
        table(spark, "landing_lines", lines * 2)
    ).orderBy("line_id")
    assert [row[1:] for row in validated_df.collect()] == REJECTION_CASES


def test_date_validation_matches_calendar(spark):
    def is_valid_date(text):
        try:
            return bool(date.fromisoformat(text))
        except ValueError:
            return False

    date_strings = [f"{year:04}-02-29" for year in range(10_000)]
    date_strings += [
        f"{year}-{month:02}-{day:02}"
        for year in ("0000", "2018")
        for month in range(14)
        for day in range(33)
    ]
    lines = shops.make_landing_rows(
        *[
            (line_id, "customers", f"k,SP,{text}")
            for line_id, text in enumerate(date_strings)
        ]
    )
    parsed_df = landing.parse_lines(
        landing.filter_valid_lines(
            landing.validate_lines(table(spark, "landing_lines", lines))
        ),
        "customers",
    )
    assert sorted(row.signup_date.isoformat() for row in parsed_df.collect()) == sorted(
        filter(is_valid_date, date_strings)
    )


def test_full_refresh_overwrites_all_tables(spark, source, tmp_path):
    loading.store_incremental_load(spark, source, str(tmp_path))
    loading.store_full_refresh(spark, source, str(tmp_path))
    assert read_all_store_tables(spark, tmp_path) == {
        name: [] for name in STORE_TABLES
    } | {
        "customers": [("a", "ZZ", None), ("e", "SP", date(2018, 1, 2))],
        "order_items": [
            (1, "9", "toy", "x", Decimal(17), None),
            (2, "9", "toy", "x", Decimal(17), None),
        ],
        "ab_events": [(1, "e", "control", None, "view", None, 0)],
        QUARANTINE: [
            (1, "customers", "e,XX,never", "bad_value"),
            (7, "payments", "1,2", "unknown_target"),
        ],
    }


def test_rerun_completes_interrupted_load_idempotently(
    spark, source, tmp_path, monkeypatch
):
    clean_dir = str(tmp_path / "clean")
    interrupted_dir = str(tmp_path / "stopped")
    write_load = Store.write_load
    summary = collect_sorted(loading.store_incremental_load(spark, source, clean_dir))

    def fail_on_order_items(store, name, load_id, df):
        if name != "order_items":
            return write_load(store, name, load_id, df)
        partial_writer = df.limit(1).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        partial_writer.parquet(f"{store.folder}/{name}.parquet/load={load_id}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(Store, "write_load", fail_on_order_items)
        loading.store_incremental_load(spark, source, interrupted_dir)
    for _ in range(2):
        assert (
            collect_sorted(
                loading.store_incremental_load(spark, source, interrupted_dir)
            )
            == summary
        )
        assert read_all_store_tables(spark, interrupted_dir) == read_all_store_tables(
            spark, clean_dir
        )


def test_incremental_load_appends_only_new_lines_without_modifying_source(
    spark, source, tmp_path
):
    loading.store_incremental_load(spark, source, str(tmp_path))
    new_lines = shops.make_landing_rows(
        (4, "order_items", "10,book,y,5,1"), (0, "customers", "e,PR,")
    )
    shops.write_table(
        f"{source}/landing_lines.parquet", "landing_lines", LINES + new_lines
    )
    before = {path: path.read_bytes() for path in (tmp_path / "source").iterdir()}
    loading.store_incremental_load(spark, source, str(tmp_path))
    assert sorted(read_store_rows(spark, tmp_path, "order_items", "id", "order_id"))[
        7:
    ] == [(8, "9"), (9, "9"), (10, "10")]
    states = read_store_rows(
        spark, tmp_path, "customers", "customer_id", "customer_state"
    )
    assert states == [("a", "SP"), ("b", "RJ"), ("c", "BA"), ("d", "MG"), ("e", "SP")]
    assert read_store_rows(spark, tmp_path, QUARANTINE, "line_id") == [(1,), (7,)]
    assert {
        path: path.read_bytes() for path in (tmp_path / "source").iterdir()
    } == before


def test_initial_copy_does_not_overwrite_incrementally_loaded_table(
    spark, worked_dir, tmp_path
):
    store = Store.inside(Outputs(spark, str(tmp_path)))
    merge(store, table(spark, "landing_lines", LINES), ["customers"])
    store.start_from(Tables(spark, worked_dir), ["customers", "sellers"])
    assert read_store_rows(spark, tmp_path, "customers", "customer_id") == [
        ("a",),
        ("e",),
    ]
    assert read_store_rows(spark, tmp_path, "sellers", "seller_id") == [("x",), ("y",)]


def test_rejected_lines_are_quarantined_with_raw_text(spark, source, tmp_path):
    loading.landing_rejects(spark, source, str(tmp_path))
    quarantine_df = Outputs(spark, str(tmp_path)).find(QUARANTINE, SCHEMAS[QUARANTINE])
    assert collect_sorted(quarantine_df, "line", "reason") == [
        ("1,2", "unknown_target"),
        ("e,XX,never", "bad_value"),
    ]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_tables_can_be_imported_from_other_formats(
    spark, awkward_dir, tmp_path, file_format
):
    exported = Outputs(spark, str(tmp_path / "exported"))
    for name in STORE_TABLES:
        exported.write(
            f"{name}.{file_format}", read_table(spark, awkward_dir, name), file_format
        )
    loading.store_import(
        spark,
        exported.folder,
        str(tmp_path),
        file_format,
        multi_line=file_format == "csv",
    )
    for name in STORE_TABLES:
        assert read_store_rows(spark, tmp_path, name) == collect_sorted(
            read_table(spark, awkward_dir, name)
        )


def write_external_csv(csv_dir, **csv_by_table):
    """Write a CSV file for each store table, with only a header for tables not in ``csv_by_table``."""
    csv_dir.mkdir()
    for name in STORE_TABLES:
        (csv_dir / f"{name}.csv").write_bytes(
            csv_by_table.get(name, ",".join(SCHEMAS[name].names)).encode()
        )
    return str(csv_dir)


def test_import_handles_crlf_and_fills_missing_columns(spark, tmp_path):
    events = (
        'variant,note,ID,event_date\r\ncontrol,x,1,2018-01-02\r\n"a,""b""",y,2,\r\n'
    )
    loading.store_import(
        spark,
        write_external_csv(tmp_path / "given", ab_events=events),
        str(tmp_path),
        "csv",
    )
    assert read_store_rows(spark, tmp_path, "ab_events") == [
        (1, None, "control", None, None, date(2018, 1, 2), 0),
        (2, None, 'a,"b"', None, None, None, 0),
    ]


@pytest.mark.parametrize(
    ("header", "complaint"),
    [("cust_id", "need a customer_id column"), ("customer_id", "has no customer_id")],
)
def test_import_fails_on_missing_primary_key(spark, tmp_path, header, complaint):
    input_dir = write_external_csv(
        tmp_path / "given", customers=f"{header},customer_state\na,SP\n,RJ\n"
    )
    with pytest.raises(Exception, match=complaint):
        loading.store_import(spark, input_dir, str(tmp_path), "csv")


def test_large_csv_import_is_split_across_tasks(spark, tmp_path):
    input_dir = write_external_csv(
        tmp_path / "given",
        sellers="seller_id\n" + "".join(f"s{n}\n" for n in range(60_000)),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        counts = dict(
            loading.store_import(spark, input_dir, str(tmp_path), "csv").collect()
        )
    assert counts["sellers"] == 60_000
    assert len(list(tmp_path.glob("store/sellers.parquet/*/part-*"))) >= 4


def test_store_is_valid_input_but_cannot_be_imported_into_itself(
    spark, worked_dir, tmp_path
):
    loading.store_import(spark, worked_dir, str(tmp_path))
    with pytest.raises(ValueError, match="copy of itself"):
        loading.store_import(spark, f"file:{tmp_path}/store/", str(tmp_path))
    assert collect_sorted(
        loading.store_import(spark, f"{tmp_path}/store")
    ) == collect_sorted(loading.store_import(spark, worked_dir))
    assert collect_sorted(reports.kpis(spark, f"{tmp_path}/store")) == collect_sorted(
        reports.kpis(spark, worked_dir)
    )


def test_conform_to_schema_casts_reorders_and_fills_columns(spark):
    df = literal_frame(
        spark, [("x", "2018-01-02", "7")], "extra string, event_date string, id string"
    )
    assert collect_sorted(conform_to_schema(df, "ab_events")) == [
        (7, None, None, None, None, date(2018, 1, 2), 0)
    ]
    with pytest.raises(ValueError, match="customer_id"):
        conform_to_schema(df, "customers")
