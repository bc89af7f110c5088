"""Test helpers for running reference SQL on a data directory and comparing rows."""

import math
from contextlib import contextmanager
from statistics import fmean

import duckdb
import pytest

from tallycart.plans import sql
from tallycart.runtime import literal_frame
from tallycart.sources.schemas import SCHEMAS
from tests.shops import INPUT_TABLES

# Plan small tables like large ones by disabling automatic broadcast joins and shuffle partition coalescing.
CLUSTER_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def table(spark, name, rows):
    return literal_frame(spark, rows, SCHEMAS[name])


def collect_sorted(df, *columns):
    """Collect the rows as plain tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    def sort_key(row):
        exact = [repr(value) for value in row if not isinstance(value, float | None)]
        rounded = [
            f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)
            for value in row
        ]
        return exact, rounded, repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def run_reference_sql(data_dir, query_name):
    """Run the named query on ``data_dir`` in DuckDB and return its column types and rows."""
    with duckdb.connect() as conn:
        for table_name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = conn.sql(sql.build_statement(query_name))
        duckdb_types = [str(dtype).lower() for dtype in result.types]
        dtypes = [
            (column, _SPARK_TYPES.get(dtype, dtype))
            for column, dtype in zip(result.columns, duckdb_types, strict=True)
        ]
        return dtypes, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-12."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        if not all(map(_values_match, actual_row, expected_row)):
            pytest.fail(f"got      {actual_row}\nexpected {expected_row}")


def assert_matches_sql(df, data_dir, query_name):
    expected_dtypes, expected_rows = run_reference_sql(data_dir, query_name)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def pairwise_auc(score_label_pairs):
    positives, negatives = (
        [score for score, actual in score_label_pairs if actual == label]
        for label in (1, 0)
    )
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
