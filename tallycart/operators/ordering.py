"""Exact row numbers, running totals, ranks and ntiles over tables of any size.

An unpartitioned window, or one partitioned by a heavily skewed key, bottlenecks on a single task.
These operators instead range-partition by the sort key, compute within each partition and then add an
offset from the preceding partitions. The offsets take one row per partition, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.operators.joins import null_safe_join
from tallycart.runtime import (
    map_concurrently,
    literal_frame,
    materialize,
    shuffle_partitions,
)

RANGE_PARTITION_ID = "_slice"
MAX_TAKE_ORDERED_ROWS = 10_000

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

SortKeys = Sequence[Column | str]
Materializer = Callable[[DataFrame], DataFrame]


def range_partition(rows: DataFrame, order_by: SortKeys) -> DataFrame:
    """Range-partition by ``order_by`` and add ``RANGE_PARTITION_ID``, which is non-decreasing in sort order.

    Equal keys share a partition, so use unique keys to avoid skew. Spark resamples the range boundaries
    on every scan, so materialize the result before reusing it.
    """
    return rows.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_ID, F.spark_partition_id()
    )


def one_task_per_slice(rows: DataFrame) -> DataFrame:
    """Repartition directly by ``RANGE_PARTITION_ID`` ahead of a window, as hash partitioning would be uneven."""
    return rows.repartitionById(
        shuffle_partitions(rows.sparkSession), RANGE_PARTITION_ID
    )


def with_partition_row_number(
    rows: DataFrame, order_by: SortKeys, name: str
) -> DataFrame:
    """Apply :func:`range_partition` and add a 1-based row number within each partition, with no extra shuffle."""
    row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    return (
        range_partition(rows, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(name, row_number)
    )


def with_row_number(
    rows: DataFrame,
    order_by: SortKeys,
    name: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add a 1-based global row number by a unique sort key, using one shuffle persisted by ``materializer``."""
    return _number_and_count_rows(rows, order_by, name, materializer)[0]


def _number_and_count_rows(
    rows: DataFrame,
    order_by: SortKeys,
    name: str,
    materializer: Materializer = materialize,
) -> tuple[DataFrame, int]:
    partitioned = materializer(with_partition_row_number(rows, order_by, name))
    partition_sizes = dict(
        sorted(partitioned.groupBy(RANGE_PARTITION_ID).count().collect())
    )
    offset_rows = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0), strict=False
    )
    offsets = literal_frame(
        rows.sparkSession, offset_rows, f"{RANGE_PARTITION_ID} int, _earlier long"
    )
    numbered = partitioned.join(F.broadcast(offsets), RANGE_PARTITION_ID).withColumn(
        name, F.col(name) + F.col("_earlier")
    )
    return numbered.drop(RANGE_PARTITION_ID, "_earlier"), sum(partition_sizes.values())


def with_running_totals(
    rows: DataFrame,
    order_by: SortKeys,
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of non-null values, including the current row, for each ``within`` group.

    ``order_by`` must be unique within a group.
    """
    partitioned = materialize(range_partition(rows, [*within, *order_by]))
    return _add_running_totals(
        one_task_per_slice(partitioned), partitioned, order_by, totals, within
    ).drop(RANGE_PARTITION_ID)


def with_rank(
    rows: DataFrame,
    value_column: str,
    unique_key: str,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the SQL ``rank`` within each group, ordered by ``value_column`` descending with nulls last.

    The rank is the row number in the group minus the row number among ties, plus 1. ``unique_key`` is
    only used to spread heavily tied values across partitions.
    """
    order_by = [F.desc_nulls_last(value_column), unique_key]
    partitioned = materialize(range_partition(rows, [*within, *order_by]))
    numbered = one_task_per_slice(partitioned)
    for count_column, group_keys in (
        ("_in_group", within),
        ("_among_ties", [*within, value_column]),
    ):
        numbered = _add_running_totals(
            numbered, partitioned, order_by, {count_column: F.lit(1)}, group_keys
        )
    return numbered.withColumn(name, F.expr("_in_group - _among_ties + 1")).drop(
        RANGE_PARTITION_ID, "_in_group", "_among_ties"
    )


def _add_running_totals(
    rows: DataFrame,
    partitioned: DataFrame,
    order_by: SortKeys,
    totals: Mapping[str, Column],
    within: Sequence[str],
) -> DataFrame:
    """Compute running totals per partition of ``rows``, offset by the group's preceding totals in ``partitioned``."""
    keys = [RANGE_PARTITION_ID, *within]
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(RANGE_PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(*keys).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    offset_struct = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in totals]
    )
    offsets = subtotals.select(
        *keys,
        offset_struct.alias("_carry"),
        F.count("*").over(preceding_window).alias("_earlier"),
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    offsets = F.broadcast(offsets.filter("_earlier > 0").drop("_earlier"))

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = rows.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    return (
        null_safe_join(local_totals, offsets, keys, "left")
        .withColumns(
            {name: F.expr(f"{name} + coalesce(_carry.{name}, 0)") for name in totals}
        )
        .drop("_carry")
    )


def with_ntiles(
    rows: DataFrame, measures: Mapping[str, str], unique_key: str, num_tiles: int = 5
) -> DataFrame:
    """Add the SQL ``ntile`` of several columns, ascending with nulls first and ties broken by ``unique_key``.

    ``measures`` maps each output column to its source column. Tile boundaries are found by sorting only the
    measure and key, and each row is then compared with them, which avoids a join. ``rows`` is scanned more
    than once, so materialize it first.
    """

    def build_ntile_column(name: str) -> Column:
        keys = rows.select(measures[name], unique_key)
        numbered, row_count = _number_and_count_rows(keys, keys.columns, "_position")
        boundaries = _ntile_boundaries(row_count, num_tiles)
        boundary_keys = {
            position: key
            for *key, position in numbered.filter(
                F.col("_position").isin(boundaries)
            ).collect()
        }
        row_key = F.struct(*keys.columns)
        comparisons = [
            row_key
            > F.struct(*map(F.lit, boundary_keys[boundary])).cast(
                keys.schema.simpleString()
            )
            for boundary in boundaries
        ]
        return sum((is_above.cast("int") for is_above in comparisons), F.lit(1)).cast(
            "long"
        )

    return rows.withColumns(
        map_concurrently(rows.sparkSession, build_ntile_column, measures)
    )


def _ntile_boundaries(row_count: int, num_tiles: int) -> list[int]:
    """Return the end position of each tile but the last. The first ``row_count % num_tiles`` get an extra row."""
    tile_size, remainder = divmod(row_count, num_tiles)
    return [
        tile * tile_size + min(tile, remainder)
        for tile in range(1, num_tiles)
        if row_count
    ]


def top_rows(
    rows: DataFrame, order_by: SortKeys, limit: int, name: str = "position"
) -> DataFrame:
    """Return the first ``limit`` rows by a unique sort key, numbered from 1.

    Small limits merge each partition's top rows in a single task. Large limits use a distributed sort.
    """
    if limit > MAX_TAKE_ORDERED_ROWS:
        return with_row_number(rows, order_by, name).filter(F.col(name) <= limit)
    return (
        rows.orderBy(*order_by)
        .limit(limit)
        .withColumn(name, global_row_number(order_by))
    )


def to_single_partition(rows: DataFrame) -> DataFrame:
    """Move a small per-period aggregate to one partition, so later windows and sorts need no further shuffles."""
    return rows.repartition(1)


def global_row_number(order_by: SortKeys) -> Column:
    """Return a row number over an unpartitioned window. Use only for small results, such as a top-N list."""
    return F.row_number().over(Window.orderBy(*order_by)).cast("long")
