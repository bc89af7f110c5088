"""Full and incremental loads of landing lines into a store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.operators import landing
from tallycart.operators.joins import union_by_name
from tallycart.runtime import map_concurrently, literal_frame, materialize_to_parquet
from tallycart.sources.schemas import QUARANTINE, STORE_TABLES
from tallycart.sources.store import INITIAL_LOAD, Store


@dataclass(frozen=True)
class Load:
    """A batch of validated lines, staged for loading into a set of store tables."""

    store: Store
    tables: Sequence[str]
    name: str
    staged: DataFrame

    def rows_for(self, destination: str, existing_df: DataFrame) -> DataFrame:
        """Return the rows to insert into a table or the quarantine, given its existing rows."""
        lines_df = self.staged.filter(F.col("destination") == destination).drop(
            "destination"
        )
        if destination == QUARANTINE:
            return lines_df.join(existing_df, "line_id", "left_anti")
        return landing.get_rows_to_insert(existing_df, lines_df, destination)

    def summary(self) -> DataFrame:
        """Return load metrics per table. Stored row counts come from the written files."""
        is_current_load = f"load = '{self.name}'"
        summary_inputs = [
            literal_frame(
                self.staged.sparkSession,
                [(table,) for table in self.tables],
                "table_name string",
            ),
            landing.filter_by_target(self.staged, *self.tables).selectExpr(
                "target AS table_name", "destination"
            ),
            self.store.rows_per_load(self.tables),
        ]
        return (
            union_by_name(summary_inputs)
            .groupBy("table_name")
            .agg(
                F.expr("count(destination) AS received"),
                F.expr(f"count_if(destination = '{QUARANTINE}') AS rejected"),
                F.expr(f"sum(if(NOT {is_current_load}, row_count, 0)) AS rows_before"),
                F.expr(f"sum(if({is_current_load}, row_count, 0)) AS inserted"),
                F.expr("coalesce(sum(row_count), 0) AS rows_after"),
            )
            .withColumn("ignored", F.expr("received - rejected - inserted"))
        )


def _stage_lines(lines_df: DataFrame) -> DataFrame:
    """Validate the lines once and stage them partitioned by destination, so each table reads only its partition."""
    destination = F.expr(f"if(reason IS NULL, target, '{QUARANTINE}')")
    return materialize_to_parquet(
        landing.validate_lines(lines_df).withColumn("destination", destination),
        partition_by=["destination"],
    )


def _compute_load_id(staged_df: DataFrame) -> str:
    """Derive a deterministic load ID from the batch's line IDs, so a restart can detect completed writes."""
    min_line_id, count, checksum = staged_df.selectExpr(
        "min(line_id)", "count(*)", "hex(bit_xor(xxhash64(line_id)))"
    ).first()
    return f"lines-{min_line_id}-{count}-{checksum}" if count else "no-lines"


def full_refresh(store: Store, lines_df: DataFrame) -> Load:
    """Rebuild all tables and the quarantine from ``lines_df``, replacing their contents."""
    load = Load(store, STORE_TABLES, INITIAL_LOAD, _stage_lines(lines_df))

    def rebuild_table(destination: str) -> None:
        store.replace(
            destination, load.rows_for(destination, store.read(destination).limit(0))
        )

    map_concurrently(lines_df.sparkSession, rebuild_table, (*STORE_TABLES, QUARANTINE))
    return load


def merge(
    store: Store, lines_df: DataFrame, tables: Sequence[str] = STORE_TABLES
) -> Load:
    """Merge ``lines_df`` into the tables: insert new keys, ignore existing keys, and append items and exposures.

    The merge is idempotent: replayed lines are stored only once, whether they arrive alone or within a
    larger batch. Only one load at a time may write to a store.
    """
    staged_df = _stage_lines(
        lines_df
        if set(tables) == set(STORE_TABLES)
        else landing.filter_by_target(lines_df, *tables)
    )
    load = Load(store, tables, _compute_load_id(staged_df), staged_df)

    def insert_new_rows(destination: str) -> None:
        if not store.has_load(destination, load.name):
            existing_df = store.read(destination).filter(F.col("load") != load.name)
            store.write_load(
                destination, load.name, load.rows_for(destination, existing_df)
            )

    map_concurrently(lines_df.sparkSession, insert_new_rows, (*tables, QUARANTINE))
    return load
