"""Readers for a job's input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.sources import files, formats
from tallycart.sources.schemas import SCHEMAS, conform_to_schema


@dataclass(frozen=True)
class Tables:
    """A directory that stores each table as a file or subdirectory named ``<table>.<format>``."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    multi_line: bool = False

    def path(self, table: str) -> str:
        """Return the path of ``table``."""
        return files.join(self.folder, f"{table}.{self.file_format}")

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema, regardless of how its files are partitioned."""
        schema = SCHEMAS[table]
        return (
            formats.build_reader(self.spark, self.file_format, schema)
            .load(self.path(table))
            .selectExpr(*schema.names)
        )

    def imported(self, table: str) -> DataFrame:
        """Read ``table`` with the columns found in its files, then conform it to the declared schema.

        Applying the declared schema on read would turn a missing or misnamed column into nulls. Instead,
        the column gets its default value, and a row with a null key fails the scan.
        """
        reader = formats.build_import_reader(
            self.spark, self.file_format, self.multi_line
        )
        declared_df = self.read(table)
        if (
            not declared_df.inputFiles()
            or not (raw_df := reader.load(self.path(table))).columns
        ):
            return declared_df
        key = SCHEMAS[table].names[0]
        missing_key_error = F.raise_error(f"A row in {self.path(table)} has no {key}.")
        return conform_to_schema(raw_df, table).withColumn(
            key, F.coalesce(key, missing_key_error)
        )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table from ``data_dir``."""
    return Tables(spark, data_dir).read(table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several Parquet tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]
