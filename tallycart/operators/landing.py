"""Validate and parse raw landing lines into typed store rows.

A line holds the columns of its target table in order, separated by commas. Nothing is quoted or
trimmed, and an empty field is null. Lines for tables with a surrogate key omit the ``id``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallycart.operators.joins import filter_new_records
from tallycart.operators.ordering import with_row_number
from tallycart.sources.schemas import (
    DATE,
    DEFAULTS,
    INT,
    KEYED_TABLES,
    MONEY,
    SCHEMAS,
    STORE_TABLES,
    TEXT,
)

_MULTIPLE_OF_FOUR = "(0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"([0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_DAY_OF_ANY_YEAR = "((0[1-9]|1[0-2])-(0[1-9]|1[0-9]|2[0-8])|(0[13-9]|1[0-2])-(29|30)|(0[13578]|1[02])-31)"

# Required format of a non-empty field, by type. Spark's casts would also accept padding and other formats.
_TYPE_PATTERNS = {
    TEXT: "[^,]++",
    INT: "-?[0-9]{1,9}",
    MONEY: "-?[0-9]{1,16}([.][0-9]{1,2})?",
    DATE: f"(?!0000)[0-9]{{4}}-{_DAY_OF_ANY_YEAR}|{_LEAP_YEAR}-02-29",
}


def get_line_fields(table: str) -> list[StructField]:
    """Return the schema fields expected in a line for ``table``."""
    fields = SCHEMAS[table].fields
    return fields if table in KEYED_TABLES else fields[1:]


def _is_valid_line_sql(table: str) -> str:
    """Build a whole-line regex predicate, so a valid line is checked in one pass without being split."""
    first, *rest = (
        f"({_TYPE_PATTERNS[field.dataType]})" for field in get_line_fields(table)
    )
    patterns = [
        first if table in KEYED_TABLES else f"{first}?",
        *(f"{pattern}?" for pattern in rest),
    ]
    return rf"line RLIKE r'\A{','.join(patterns)}\z'"


def _case_by_target(value_fn: Callable[[str], object]) -> str:
    return f"CASE target {' '.join(f'WHEN {table!r} THEN {value_fn(table)}' for table in STORE_TABLES)} END"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and validate lines, returning ``line_id``, ``target``, ``line`` and any rejection ``reason``.

    Redelivered lines are always exact duplicates, so each task can deduplicate before the shuffle.
    """
    return with_rejection_reason(lines.select("line_id", "target", "line").distinct())


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the first failed validation check, or null for a valid line."""
    field_count = _case_by_target(lambda table: len(get_line_fields(table)))
    reason = f"""CASE
        WHEN {_case_by_target(_is_valid_line_sql)} THEN NULL
        WHEN {field_count} IS NULL THEN 'unknown_target'
        WHEN size(split(line, ',')) IS DISTINCT FROM {field_count} THEN 'field_count'
        WHEN target IN {KEYED_TABLES} AND startswith(line, ',') THEN 'missing_key'
        ELSE 'bad_value'
    END"""
    return lines.withColumn("reason", F.expr(reason))


def rejected(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return validated_lines.filter("reason IS NOT NULL")


def filter_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation, without the ``reason`` column."""
    return validated_lines.filter("reason IS NULL").drop("reason")


def filter_by_target(lines: DataFrame, *tables: str) -> DataFrame:
    """Return the lines whose target exactly matches one of ``tables``."""
    return lines.filter(F.col("target").isin(*tables))


def parse_lines(valid_lines: DataFrame, table: str) -> DataFrame:
    """Parse the valid lines for ``table`` into typed columns, keeping ``line_id``."""

    def build_cast_sql(index: int, field: StructField) -> str:
        default = DEFAULTS.get((table, field.name), "NULL")
        value = f"try_cast(nullif(get(fields, {index}), '') AS {field.dataType.simpleString()})"
        return f"coalesce({value}, {default}) AS {field.name}"

    cast_exprs = [
        build_cast_sql(index, field)
        for index, field in enumerate(get_line_fields(table))
    ]
    return (
        filter_by_target(valid_lines, table)
        .withColumn("fields", F.split("line", ","))
        .selectExpr(*cast_exprs, "line_id")
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: str = "line_id"
) -> DataFrame:
    """Keep the earliest row per key. Uses an aggregation so that hot keys are reduced before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    earliest = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*value_columns), order_by).alias("_first")
    )
    return earliest.select(*keys, "_first.*").select(*rows.columns)


def get_rows_with_new_keys(
    existing: DataFrame, incoming: DataFrame, key: str, order_by: str = "line_id"
) -> DataFrame:
    """Return the earliest incoming row for each key not in ``existing`` (insert-or-ignore semantics)."""
    return filter_new_records(
        deduplicate_by_key(incoming, [key], order_by), existing, [key]
    )


def with_sequential_ids(
    existing: DataFrame, incoming: DataFrame, order_by: str = "line_id"
) -> DataFrame:
    """Assign incoming rows a gapless ``id`` in ``order_by`` order, continuing from the highest existing one."""
    max_id = existing.selectExpr("coalesce(max(id), 0)").first()[0]
    numbered = with_row_number(incoming, [order_by], "id")
    return numbered.select((F.col("id") + max_id).alias("id"), *incoming.columns)


def get_rows_to_insert(
    existing: DataFrame, valid_lines: DataFrame, table: str
) -> DataFrame:
    """Return the parsed rows to insert into ``table``, skipping those already in ``existing``."""
    incoming = parse_lines(valid_lines, table)
    if table in KEYED_TABLES:
        return get_rows_with_new_keys(existing, incoming, SCHEMAS[table].names[0])
    return with_sequential_ids(
        existing, filter_new_records(incoming, existing, ["line_id"])
    )
