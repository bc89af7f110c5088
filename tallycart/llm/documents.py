"""Shared helpers for the corpus operators: word splitting, row keys and size-bounded Arrow batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycart.runtime import ship_library

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 1 << 21


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it is re-evaluated per array element."""
    return F.transform(F.array(value), func)[0]


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def row_key() -> Column:
    """Build a non-null join key that distinguishes documents even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, chosen deterministically by ordering on all columns except ``text``."""
    tiebreaker = F.to_json(
        F.struct(*[column(name) for name in df.columns if name != "text"])
    )
    row_number_col = unique_column_name(df, "place")
    ranked = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(tiebreaker))
    )
    return ranked.where(F.col(row_number_col) == 1).drop(row_number_col)


def bounded_sample(
    df: DataFrame, size: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect the distinct rows with the lowest hashes, up to both limits. The sample is independent of row order."""
    row_hash = F.xxhash64(*df.columns)
    eligible = df.where(size <= max_bytes)
    sizes = eligible.select(row_hash.alias("draw"), size.alias("size")).distinct()
    candidates = sizes.orderBy("draw").limit(max_rows).toArrow()
    sample_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    sample = eligible.where(
        row_hash <= int(sample_hashes[-1]) if len(sample_hashes) else F.lit(False)
    ).distinct()
    return (
        sample.withColumn("draw", row_hash)
        .toArrow()
        .sort_by("draw")
        .drop_columns("draw")
    )


def utf8_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as bytes, with nulls replaced by empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def with_batch_columns(
    df: DataFrame,
    columns_ddl: str,
    func: Callable[[pa.Array], Sequence[Sequence]],
    source: str = "text",
) -> DataFrame:
    """Add the columns declared in ``columns_ddl``, replacing existing columns with the same names.

    ``func`` receives the ``source`` column in chunks of about 2 MB, or a single larger value, and returns one
    sequence per new column.
    """
    new_schema = StructType.fromDDL(columns_ddl)
    new_types = to_arrow_schema(new_schema).types
    new_names = {name.lower() for name in new_schema.names}
    passthrough_indices = [
        index for index, name in enumerate(df.columns) if name.lower() not in new_names
    ]
    output_schema = StructType(
        [df.schema[index] for index in passthrough_indices] + new_schema.fields
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, source):
                arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(
                        func(chunk[source]), new_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [*map(chunk.column, passthrough_indices), *arrays],
                    names=output_schema.names,
                )

    ship_library(df.sparkSession)
    return df.mapInArrow(append_columns, output_schema)


def _split_batch(batch: pa.RecordBatch, source: str) -> Iterator[pa.RecordBatch]:
    length_func = (
        pc.list_value_length
        if pa.types.is_nested(batch[source].type)
        else pc.binary_length
    )
    chunk_ids = (
        np.cumsum(length_func(batch[source]).fill_null(0).to_numpy(), dtype=np.int64)
        // _SLICE_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)
