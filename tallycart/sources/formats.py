"""Supported file formats, with reader and writer options for lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

TABLE_FORMATS = ("parquet", "orc", "json", "csv")

_CSV_DIALECT = {"header": True, "escape": '"'}

_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}

# An unquoted empty CSV field is always null. Setting nullValue to a sentinel that never occurs in
# the data prevents quoted empty strings from being read as null too.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": False,
}
_READ_OPTIONS = {"csv": {**_CSV_READ_OPTIONS, "lineSep": "\n", "multiLine": True}}
_IMPORT_OPTIONS = {
    "csv": _CSV_READ_OPTIONS,
    "json": {"primitivesAsString": True},
    "parquet": {"mergeSchema": True},
    "orc": {"mergeSchema": True},
}


def build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Build a writer for ``df`` that preserves whitespace, nulls and empty strings."""
    return df.write.format(file_format).options(**_WRITE_OPTIONS.get(file_format, {}))


def build_reader(
    spark: SparkSession, file_format: str, schema: StructType | str
) -> DataFrameReader:
    """Build a reader that uses an explicit schema and fails fast on malformed records."""
    options = _READ_OPTIONS.get(file_format, {})
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", **options)
    )


def build_import_reader(
    spark: SparkSession, file_format: str, multi_line: bool = False
) -> DataFrameReader:
    """Build a reader for external files that infers their columns. CSV and JSON values are read as strings.

    CSV line endings are detected automatically. With ``multi_line``, records may contain line breaks, but files
    are not splittable, so each is read by a single task.
    """
    return spark.read.format(file_format).options(
        mode="FAILFAST", multiLine=multi_line, **_IMPORT_OPTIONS[file_format]
    )
