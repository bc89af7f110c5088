"""Streaming sources for Parquet tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallycart.sources import files
from tallycart.sources.outputs import Outputs
from tallycart.sources.schemas import SCHEMAS
from tallycart.sources.tables import Tables

REPLAY_BATCHES = 3
BATCH_BYTES = 4 << 30

_ROWS_PER_CHUNK = 1_000_000


def read_parquet_stream(
    spark: SparkSession,
    base_dir: str,
    pattern: str,
    schema: StructType | str,
    **options,
) -> DataFrame:
    """Recursively stream existing and new Parquet files from the ``base_dir`` entries matching the glob ``pattern``."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d", **options
    )
    return reader.parquet(files.join(base_dir, f"{{{pattern}}}"))


def read_table_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream existing and new rows of ``table`` from a Parquet file or directory.

    Each micro-batch reads whole files up to a total of ``batch_bytes``, but always at least one file.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is nothing to stream at {path}.")
    parent_dir, _, name = files.qualify_path(spark, path).rpartition("/")
    return read_parquet_stream(
        spark,
        parent_dir,
        name,
        SCHEMAS[table],
        **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}),
    )


def replay_table(
    source: Tables, table: str, outputs: Outputs, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the rows added to a table since the last run on ``outputs``, in roughly ``num_batches`` or more batches.

    A file cannot span micro-batches, so every new source file, regardless of how many there are, is first split into
    smaller files exactly once. If the files are already small, use :func:`read_table_stream` to avoid the copy.
    """
    spark = source.spark
    feed = outputs.child(f"{table}_feed")

    def write_chunks(batch_df: DataFrame, delivery_id: int) -> None:
        rows_per_file = min(math.ceil(batch_df.count() / num_batches), _ROWS_PER_CHUNK)
        feed.overwrite(
            f"delivery={delivery_id}", batch_df, maxRecordsPerFile=rows_per_file
        )

    writer = read_table_stream(
        spark, source.path(table), table, batch_bytes=None
    ).writeStream.foreachBatch(write_chunks)
    checkpoint_dir = outputs.child("progress").path(f"{table}_feed")
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()

    latest_ids = sorted(
        files.list_partition_values(spark, feed.folder, "delivery"), key=int
    )[-1:]
    delivered_bytes = sum(
        files.size(spark, feed.path(f"delivery={delivery_id}"))
        for delivery_id in latest_ids
    )
    batch_bytes = min(delivered_bytes // num_batches + 1, BATCH_BYTES)
    return read_parquet_stream(
        spark, feed.folder, "delivery=*", SCHEMAS[table], maxBytesPerTrigger=batch_bytes
    )
