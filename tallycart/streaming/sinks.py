"""Idempotent sinks for exactly-once streaming writes.

On restart, Spark replays the last micro-batch with the same id and rows. Each batch therefore
overwrites its own partition and reads only the partitions of earlier batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.runtime import literal_frame
from tallycart.sources.outputs import Outputs

_SLOTS = 33


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, where each micro-batch writes only its changed rows.

    Every ``rewrite_every``-th batch compacts the table by writing a full snapshot. Earlier partitions are then
    obsolete, so batches reuse a fixed ring buffer of partitions no matter how long the stream runs.
    """

    table: Outputs
    schema: str
    keys: Sequence[str]
    rewrite_every: int = _SLOTS - 1

    def __post_init__(self) -> None:
        if not 0 < self.rewrite_every < _SLOTS:
            raise ValueError(
                f"A keyed table must be rewritten at least every {_SLOTS - 1} batches."
            )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in ``updates_df`` by key."""
        if batch_id and batch_id % self.rewrite_every == 0:
            updates_df = self._newest(
                self._versions(batch_id).unionByName(
                    updates_df.withColumn("batch", F.lit(batch_id))
                )
            )
        self._write(updates_df, batch_id)

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add the per-key sums of ``increments_df``, which must have the table's columns, to the running totals."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self.keys
        ]
        current_df = self.read(before=batch_id)
        combined_df = current_df.unionByName(
            increments_df.withColumn("changed", F.lit(True)), allowMissingColumns=True
        )
        totals_df = combined_df.groupBy(*self.keys).agg(
            *sum_exprs, F.expr("max(changed) AS changed")
        )
        self._write(
            totals_df.filter(
                F.col("changed") | (batch_id % self.rewrite_every == 0)
            ).to(current_df.schema),
            batch_id,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key. Pass the in-progress batch id as ``before`` to read only earlier batches."""
        return self._newest(self._versions(before))

    def _write(self, df: DataFrame, batch_id: int) -> None:
        self.table.overwrite(
            _slot_partition(batch_id),
            df.withColumn("batch", F.lit(batch_id).cast("long")),
        )

    def _versions(self, before: int | None) -> DataFrame:
        if before is None:
            return self._scan(
                filter(self.table.has, map(_slot_partition, range(_SLOTS)))
            )
        last_snapshot_id = max(before - 1, 0) // self.rewrite_every * self.rewrite_every
        return self._scan(map(_slot_partition, range(last_snapshot_id, before)))

    def _scan(self, partitions: Iterable[str]) -> DataFrame:
        spark = self.table.spark
        schema = f"{self.schema}, batch long"
        paths = list(map(self.table.path, partitions))
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else literal_frame(spark, [], schema)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in versions_df.columns if name not in (*self.keys, "batch")
        ]
        return versions_df.groupBy(*self.keys).agg(
            *[F.expr(f"max_by({name}, batch) AS {name}") for name in value_columns]
        )


def _slot_partition(batch_id: int) -> str:
    return f"slot={batch_id % _SLOTS}"
