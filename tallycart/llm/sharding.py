"""Assign documents to shards of near-equal byte size using sample-based range partitioning.

Documents are ordered by a pseudorandom key that keeps identical texts adjacent. Quantiles of a size-weighted
sample split the key space into ranges much smaller than a shard. Actual range sizes are then measured, oversized
ranges are resampled and split again, and consecutive ranges are assigned to shards.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycart.llm.documents import text_or_empty, unique_column_name
from tallycart.operators.ordering import with_running_totals
from tallycart.runtime import materialize, ship_library, materialize_to_parquet

# A shard key is 38 bits of the text hash followed by this many bits of the id hash.
_ID_BITS = 24
_SAMPLES_PER_RANGE = 16
# Caps the split points and sample collected to the driver, regardless of corpus size.
_MAX_RANGES = 100_000
_MAX_RANGE_BYTES = 256 << 20


def document_size() -> Column:
    """Return the text's UTF-8 byte length (0 for null), plus one for the end-of-document marker."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame, shard_count: int, tolerance: float = 0.02
) -> DataFrame:
    """Add or replace ``size``, ``shard`` and ``slot`` (the row's zero-based position within its shard).

    A shard's byte size deviates from the mean by at most ``tolerance`` times the mean or the size of the largest
    document, whichever is greater. Identical texts share a shard unless their total size exceeds that tolerance, in
    which case they are distributed by id. Duplicate (id, text) rows each get a slot and are distributed similarly.
    Null ids are treated like any other id. The assignment of ids and texts to slots is independent of input row
    order and partitioning.
    """
    if shard_count < 1 or tolerance <= 0:
        raise ValueError("Sharding needs at least one shard and a positive tolerance.")
    spark = docs.sparkSession
    ship_library(spark)
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "home")
    keyed = docs.withColumns({key_col: _shard_key(), "size": document_size()})
    ranges = _compute_balanced_ranges(keyed, key_col, shard_count, tolerance)
    if skewed_keys := ranges.loc[
        ranges["overfull"] & (ranges["rows"] > 1), "low"
    ].tolist():
        is_skewed = F.col(key_col).isin(skewed_keys)
        keyed = keyed.where(~is_skewed).union(
            _salt_duplicate_keys(keyed.where(is_skewed), key_col)
        )
        ranges = _compute_balanced_ranges(keyed, key_col, shard_count, tolerance)
    midpoints = ranges["bytes"].cumsum() - ranges["bytes"] / 2
    ranges["shard"] = (midpoints / max(ranges["bytes"].sum(), 1) * shard_count).astype(
        "int32"
    )
    ranges["first_slot"] = ranges.groupby("shard")["rows"].cumsum() - ranges["rows"]

    assigned = keyed.withColumn(
        range_col,
        _lookup_range(spark, ranges[["low", "shard", "first_slot"]], F.col(key_col)),
    )
    slot_offset = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id"))
        - 1
    )
    output_cols = {
        "shard": F.col(range_col)["shard"].cast("int"),
        "slot": F.col(range_col)["first_slot"] + slot_offset,
    }
    return assigned.withColumns(output_cols).drop(key_col, range_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _shard_key() -> Column:
    text_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(text_or_empty()), _ID_BITS + 2), _ID_BITS
    )
    return text_bits + F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)


def _salt_duplicate_keys(keyed: DataFrame, key_col: str) -> DataFrame:
    """Number the rows within each key in parallel, then salt the key's id bits with a hash of the row number."""
    row_id = F.monotonically_increasing_id().alias("serial")
    rows = materialize_to_parquet(
        keyed.select(F.col(key_col).alias("key"), row_id, F.struct("*").alias("row"))
    )
    numbered = with_running_totals(rows, ["serial"], {"number": F.lit(1)}, ["key"])
    salted_key = F.col("key").bitwiseXOR(
        F.shiftrightunsigned(F.xxhash64("number"), 64 - _ID_BITS)
    )
    return numbered.withColumn(
        "row", F.col("row").withField(key_col, salted_key)
    ).select("row.*")


def _compute_balanced_ranges(
    keyed: DataFrame, key_col: str, shard_count: int, tolerance: float
) -> pd.DataFrame:
    """Compute key ranges, repeatedly splitting oversized ones until only single-key ranges can be ``overfull``."""
    keys = materialize(keyed.select(F.col(key_col).alias("key"), "size"))
    ranges = _collect_range_stats(keys, F.lit(0))
    total_bytes = ranges["bytes"].sum()
    limit = max(
        min(tolerance * total_bytes / shard_count, _MAX_RANGE_BYTES),
        2 * total_bytes / _MAX_RANGES,
    )
    while len(
        oversized := ranges[
            (ranges["bytes"] > limit) & (ranges["low"] < ranges["high"])
        ]
    ):
        sample = _weighted_sample(keys, oversized, 2 * _SAMPLES_PER_RANGE / limit)
        splits = [
            _choose_split_points(row, sample, math.ceil(2 * row.bytes / limit))
            for row in oversized.itertuples()
        ]
        lower_bounds = pd.DataFrame(
            {"low": np.unique(np.concatenate([ranges["low"], *splits]))}
        )
        ranges = _collect_range_stats(
            keys, _lookup_range(keys.sparkSession, lower_bounds, F.col("key"))["low"]
        )
    return ranges.assign(overfull=ranges["bytes"] > limit)


def _collect_range_stats(keys: DataFrame, range_id: Column) -> pd.DataFrame:
    """Collect the key bounds (``low``, ``high``), ``bytes`` and ``rows`` of each non-empty range, sorted by key."""
    ranges = keys.groupBy(range_id.alias("home")).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
    )
    return ranges.drop("home").toArrow().sort_by("low").to_pandas()


def _weighted_sample(
    keys: DataFrame, ranges: pd.DataFrame, rate: float
) -> pd.DataFrame:
    """Sample keys within ``ranges`` at ``rate`` per byte. Return them sorted, each with its sampling ``weight``."""
    key_range = _lookup_range(keys.sparkSession, ranges[["low", "high"]], F.col("key"))
    uniform_hash = F.shiftrightunsigned(F.xxhash64("key"), 11) / 2.0**53
    sampled = keys.where(uniform_hash < F.col("size") * rate).groupBy("key")
    weighted = sampled.agg(
        F.sum(F.greatest("size", F.lit(1 / rate))).alias("weight")
    ).withColumn("home", key_range)
    return (
        weighted.where("key BETWEEN home.low AND home.high")
        .drop("home")
        .toArrow()
        .sort_by("key")
        .to_pandas()
    )


def _choose_split_points(key_range, sample: pd.DataFrame, parts: int) -> np.ndarray:
    """Return lower bounds for a range's subranges, aligned to text boundaries unless the range has only one text."""
    start, end = sample["key"].searchsorted([key_range.low, key_range.high + 1])
    keys = sample["key"].to_numpy()[start:end]
    cum_weights = sample["weight"].to_numpy()[start:end].cumsum()
    quantiles = (
        keys[
            np.searchsorted(cum_weights, cum_weights[-1] * np.arange(1, parts) / parts)
        ]
        if len(keys)
        else keys
    )
    # Include the midpoint to guarantee a split even if the sample provides none.
    splits = np.append(quantiles, (key_range.low + key_range.high + 1) // 2)
    if key_range.low >> _ID_BITS == key_range.high >> _ID_BITS:
        return splits
    text_hashes = splits >> _ID_BITS
    return np.concatenate([text_hashes, text_hashes + 1]) << _ID_BITS


def _lookup_range(spark: SparkSession, ranges: pd.DataFrame, key: Column) -> Column:
    """Return the last row of ``ranges`` with ``low <= key`` as a struct, falling back to the first row."""
    broadcast_ranges = spark.sparkContext.broadcast(
        {name: values.to_numpy("int64") for name, values in ranges.items()}
    )

    @F.arrow_udf(", ".join(f"{name} long" for name in ranges.columns))
    def find_range(keys: pa.Array) -> pa.Array:
        table = broadcast_ranges.value
        indices = np.maximum(
            np.searchsorted(table["low"], keys.to_numpy(), "right") - 1, 0
        )
        return pa.StructArray.from_arrays(
            [pa.array(values[indices]) for values in table.values()], list(table)
        )

    return find_range(key)
