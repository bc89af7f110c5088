"""Streaming ingestion of landing lines into the store.

Rows written by batch loads are read into each stream's state once, so no micro-batch has to scan a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallycart.operators import landing
from tallycart.operators.joins import union_by_name
from tallycart.operators.ordering import with_row_number
from tallycart.runtime import map_concurrently
from tallycart.sources.outputs import Outputs
from tallycart.sources.schemas import KEYED_TABLES, QUARANTINE, SCHEMAS
from tallycart.sources.store import INITIAL_LOAD, Store
from tallycart.streaming.feeds import read_parquet_stream
from tallycart.streaming.job import StreamJob
from tallycart.streaming.sinks import KeyedTable
from tallycart.streaming.state import split_rows_and_states, with_state

_STREAM_LOAD_PREFIX = "stream-"
_BATCH_LOAD_GLOBS = f"load={INITIAL_LOAD},load=lines-*"
_ROW_KEY_COLUMNS = ["destination", "row_key"]


class ExposureLoad(StreamJob):
    """Appends each valid exposure line to ``ab_events`` once with the next sequential id, and quarantines the rest."""

    def __init__(self, outputs: Outputs) -> None:
        super().__init__(outputs)
        self.store = Store.inside(outputs)
        self.last_id = KeyedTable(
            outputs.child("last_exposure_id"), "id long", [], rewrite_every=1
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lines_df = landing.filter_by_target(stream_df, "ab_events").select(
            "line_id", "target", "line"
        )
        existing_dfs = [
            _stream_batch_loaded_rows(self.store, table, "id long, line_id long")
            for table in ("ab_events", QUARANTINE)
        ]
        combined_df = union_by_name([lines_df, *existing_dfs])
        return with_state(
            combined_df, combined_df, ["line_id"], "count(*) AS sightings"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rows_df, state_df = split_rows_and_states(batch_df, ["line_id"])
        line_counts_df = (
            landing.filter_by_target(rows_df, "ab_events")
            .groupBy("line_id", "target", "line")
            .count()
        )
        new_df = self.hold(
            landing.validate_lines(
                line_counts_df.join(state_df, "line_id").filter("count = sightings")
            )
        )
        max_id = (
            union_by_name([rows_df, self.last_id.read(before=batch_id)])
            .selectExpr("coalesce(max(id), 0)")
            .first()[0]
        )

        numbered_df = with_row_number(
            landing.parse_lines(landing.filter_valid_lines(new_df), "ab_events"),
            ["line_id"],
            "id",
            self.hold,
        )
        load = f"{_STREAM_LOAD_PREFIX}exposures-{batch_id}"
        self.store.write_load(
            "ab_events", load, numbered_df.withColumn("id", F.col("id") + max_id)
        )
        self.store.write_load(QUARANTINE, load, landing.rejected(new_df))
        self.last_id.upsert(
            landing.filter_valid_lines(new_df).selectExpr(f"count(*) + {max_id} AS id"),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the stored exposures that were loaded from landing lines."""
        return (
            self.store.read("ab_events")
            .filter("line_id IS NOT NULL")
            .select("line_id", *SCHEMAS["ab_events"].names)
        )


class KeyedLoad(StreamJob):
    """Loads lines into the five keyed tables, keeping the lowest ``line_id`` per new key even if it arrives late.

    The state tracks each key's winning line and the micro-batch it arrived in. Each batch writes its winning lines
    to its own load partition, named after the batch start time, and rewrites only the earlier partitions containing
    superseded rows. Readers therefore see one row per key. Rejected lines are keyed by ``line_id``.
    """

    def __init__(self, outputs: Outputs) -> None:
        super().__init__(outputs)
        self.store = Store.inside(outputs)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        def stream_existing_keys(table: str) -> DataFrame:
            keys_df = _stream_batch_loaded_rows(self.store, table, SCHEMAS[table][:1])
            return keys_df.selectExpr(
                f"'{table}' AS destination", f"string({keys_df.columns[0]}) AS row_key"
            )

        lines_df = landing.with_rejection_reason(
            landing.filter_by_target(stream_df, *KEYED_TABLES)
        ).selectExpr(
            f"if(reason IS NULL, target, '{QUARANTINE}') AS destination",
            "if(reason IS NULL, substring_index(line, ',', 1), string(line_id)) AS row_key",
            # Spark keeps this timestamp constant for a micro-batch, including on retries.
            "unix_millis(current_timestamp()) AS arrival",
            *SCHEMAS[QUARANTINE].names,
        )
        return with_state(
            lines_df,
            union_by_name(
                [lines_df, *map(stream_existing_keys, (*KEYED_TABLES, QUARANTINE))]
            ),
            _ROW_KEY_COLUMNS,
            "any(arrival IS NULL) AS fixed",
            "min(struct(line_id, arrival)) AS leader",
            "collect_set(arrival) AS arrivals",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rows_df, state_df = split_rows_and_states(batch_df, _ROW_KEY_COLUMNS)
        deduped_df = landing.deduplicate_by_key(
            rows_df.filter("arrival IS NOT NULL"), _ROW_KEY_COLUMNS
        ).join(state_df, _ROW_KEY_COLUMNS)
        upserts_df = self.hold(
            deduped_df.filter("NOT fixed AND leader = struct(line_id, arrival)")
        )

        def apply_change(change: tuple[str, int, bool]) -> None:
            table, arrival_ms, is_current_batch = change
            lines_df = upserts_df.filter(F.col("destination") == table)
            load = f"{_STREAM_LOAD_PREFIX}{arrival_ms}"
            lines_df = (
                lines_df.select(*SCHEMAS[table].names)
                if table == QUARANTINE
                else landing.parse_lines(lines_df, table)
            )
            (self.store.write_load if is_current_batch else self.store.withdraw_keys)(
                table, load, lines_df
            )

        # Safe to collect: at most one row per table and micro-batch.
        changes = upserts_df.selectExpr(
            "destination", "explode(arrivals) AS seen", "arrival"
        )
        changes = (
            changes.selectExpr("destination", "seen", "seen = arrival")
            .distinct()
            .collect()
        )
        for is_current_batch in (False, True):
            map_concurrently(
                batch_df.sparkSession,
                apply_change,
                [change for change in changes if change[2] == is_current_batch],
            )

    def result(self) -> DataFrame:
        """Return ``target``, ``row_key`` and ``line_id`` for the rows that the stream has added to the tables."""

        def read_streamed_keys(table: str) -> DataFrame:
            streamed_df = self.store.read(table).filter(
                F.col("load").startswith(_STREAM_LOAD_PREFIX)
            )
            return streamed_df.selectExpr(
                f"'{table}' AS target",
                f"{SCHEMAS[table].names[0]} AS row_key",
                "line_id",
            )

        return union_by_name(map(read_streamed_keys, KEYED_TABLES))


def _stream_batch_loaded_rows(
    store: Store, table: str, schema: StructType | str
) -> DataFrame:
    """Stream the rows written to a table by non-streaming loads."""
    return read_parquet_stream(
        store.outputs.spark, store.table_folder(table), _BATCH_LOAD_GLOBS, schema
    )
