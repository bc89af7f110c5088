"""Parquet store for the shop's tables, in the layout that every job accepts as its ``data_dir``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.operators.joins import union_by_name
from tallycart.runtime import map_concurrently, literal_frame
from tallycart.sources import files
from tallycart.sources.outputs import Outputs
from tallycart.sources.schemas import LONG, SCHEMAS, STORE_TABLES, TEXT, columns
from tallycart.sources.tables import Tables

INITIAL_LOAD = "initial"


@dataclass(frozen=True)
class Store:
    """Parquet tables partitioned by ``load``.

    Each load writes only its own partition, so existing rows are never rewritten and a retry
    overwrites the previous attempt. Rows parsed from a landing line keep its ``line_id``.
    """

    outputs: Outputs

    @classmethod
    def inside(cls, outputs: Outputs) -> Store:
        """Return the store under a job's output directory."""
        return cls(outputs.child("store"))

    @property
    def folder(self) -> str:
        """The store's root directory, to pass to other jobs as their ``data_dir``."""
        return self.outputs.folder

    def table_folder(self, table: str) -> str:
        """Return the directory containing the table's load partitions."""
        return self.outputs.path(_dataset_name(table))

    def read(self, table: str) -> DataFrame:
        """Read the table's declared columns plus ``line_id`` and ``load``. A missing table reads as empty."""
        declared_types = {field.name: field.dataType for field in SCHEMAS[table]}
        schema = columns(**(declared_types | {"line_id": LONG, "load": TEXT}))
        if not files.exists(self.outputs.spark, self.table_folder(table)):
            return literal_frame(self.outputs.spark, [], schema)
        return self.outputs.read(_dataset_name(table), schema)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.outputs.write(
            _dataset_name(table),
            df.withColumn("load", F.lit(INITIAL_LOAD)),
            partition_by=["load"],
        )

    def write_load(self, table: str, load: str, df: DataFrame) -> None:
        """Overwrite the table's ``load`` partition with ``df``."""
        self.outputs.child(_dataset_name(table)).write(f"load={load}", df)

    def withdraw_keys(self, table: str, load: str, keys_df: DataFrame) -> None:
        """Delete the keys in ``keys_df`` from one load partition, rewriting it only if any of them match."""
        self.outputs.child(_dataset_name(table)).finish_switch(f"load={load}")
        if self.has_load(table, load):
            existing_df = self.outputs.spark.read.parquet(
                files.join(self.table_folder(table), f"load={load}")
            )
            key = SCHEMAS[table].names[0]
            if not existing_df.join(keys_df, key, "left_semi").isEmpty():
                self.write_load(
                    table, load, existing_df.join(keys_df, key, "left_anti")
                )

    def has_load(self, table: str, load: str) -> bool:
        """Return whether the table's ``load`` partition was completely written."""
        return self.outputs.child(_dataset_name(table)).has(f"load={load}")

    def fill_from(
        self,
        source: Tables,
        tables: Sequence[str] = STORE_TABLES,
        read: Callable[[Tables, str], DataFrame] = Tables.imported,
    ) -> None:
        """Overwrite ``tables`` with their counterparts in ``source``, loaded using ``read``."""
        spark = self.outputs.spark
        for table in tables:
            if files.qualify_path(spark, source.path(table)) == files.qualify_path(
                spark, self.table_folder(table)
            ):
                raise ValueError(
                    f"{source.path(table)} cannot be replaced by a copy of itself."
                )
        map_concurrently(
            spark, lambda table: self.replace(table, read(source, table)), tables
        )

    def start_from(self, source: Tables, tables: Sequence[str] = STORE_TABLES) -> None:
        """Initialize missing or partially copied tables from ``source``, leaving the others unchanged."""

        def copy_if_missing(table: str) -> None:
            loads = files.list_partition_values(
                self.outputs.spark, self.table_folder(table), "load"
            )
            if not self.outputs.has(_dataset_name(table)) and not any(
                self.has_load(table, load) for load in loads
            ):
                self.write_load(table, INITIAL_LOAD, source.imported(table))

        map_concurrently(self.outputs.spark, copy_if_missing, tables)

    def rows_per_load(self, tables: Sequence[str] = STORE_TABLES) -> DataFrame:
        """Return ``row_count`` per ``table_name`` and ``load``, computed from the written files."""
        tagged_dfs = [
            self.read(table).selectExpr(f"'{table}' AS table_name", "load")
            for table in tables
        ]
        return (
            union_by_name(tagged_dfs)
            .groupBy("table_name", "load")
            .agg(F.expr("count(*) AS row_count"))
        )

    def row_counts(self, tables: Sequence[str] = STORE_TABLES) -> DataFrame:
        """Return ``row_count`` per ``table_name``, including empty tables."""
        zeros_df = literal_frame(
            self.outputs.spark,
            [(table, 0) for table in tables],
            "table_name string, row_count long",
        )
        counts_df = zeros_df.unionByName(self.rows_per_load(tables).drop("load"))
        return counts_df.groupBy("table_name").agg(
            F.expr("sum(row_count) AS row_count")
        )


def _dataset_name(table: str) -> str:
    return f"{table}.parquet"
