"""SimHash near-duplicate detection using exact Hamming distances (XOR and popcount) between tiles of fingerprints.

Fingerprints within Hamming distance ``radius`` have popcounts at most ``radius`` apart, so each tile holds a single
popcount and only tiles within that difference are compared. Such fingerprints also match on at least one of
``radius + 1`` bit bands. Tiles are therefore built within cells: buckets of bounded expected size, keyed by band
value. This finds every matching pair without an all-pairs comparison of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.llm.components import connected_components, star_edges
from tallycart.llm.documents import (
    deduplicate_by_key,
    row_key,
    unique_column_name,
    utf8_texts,
    with_batch_columns,
)
from tallycart.runtime import materialize, ship_library

SHINGLE_WORDS = 3
RADIUS = 3

_SEED = 42
_TILES_PER_CELL = 8


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bitwise majority of the XXH64 hashes of ASCII-lowercased word shingles.

    Text shorter than a shingle is treated as a single shingle. Text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))],
        strict=False,
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle, _SEED)
            for shingle in map(b" ".join, shingles)
        ],
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null and empty texts have fingerprint 0 and are clustered normally. Duplicate rows and null ids are preserved.
    ``component_id`` is null only if every id in the component is null. Other input columns are ignored.
    """
    clusters = _assign_clusters(docs, shingle_words, radius)
    return clusters.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per component, choosing one with the smallest id and leaving all columns unchanged."""
    key = unique_column_name(docs, "identity")
    leaders = (
        _assign_clusters(docs, shingle_words, radius)
        .filter("identity = leader")
        .select(F.col("leader").alias(key))
    )
    return (
        deduplicate_by_key(docs.withColumn(key, row_key()), key)
        .join(leaders.distinct(), key, "left_semi")
        .drop(key)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = 1024
) -> DataFrame:
    """Build (``high``, ``low``) edges between distinct fingerprints, with the same connectivity as all matching pairs.

    ``fingerprints`` is read several times, so materialize it first.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must be from 0 to 31 bits.")
    tiles = materialize(_build_tiles(fingerprints, radius, tile_size))
    left_tiles = tiles.select(
        "cell",
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
        F.struct("ones", "part").alias("one_place"),
        F.col("members").alias("one"),
    )
    tile_pairs = left_tiles.join(tiles, ["cell", "ones"]).filter(
        F.col("one_place") <= F.struct("ones", "part")
    )
    # Repartition by tile pair to distribute skewed cells across all tasks.
    repartitioned = tile_pairs.repartition("cell", "one_place", "ones", "part").select(
        "one", "members"
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns, strict=True):
                high, low = _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if len(high):
                    yield pa.record_batch({"high": high, "low": low})

    ship_library(fingerprints.sparkSession)
    return repartitioned.mapInArrow(compare_tile_pairs, "high long, low long")


def _assign_clusters(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key (``identity``), ``fingerprint`` and its component's canonical row key (``leader``)."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in utf8_texts(texts)]]

    texts = docs.select(row_key().alias("identity"), "text")
    rows = materialize(
        with_batch_columns(texts, "fingerprint long", compute_fingerprints).drop("text")
    )
    sort_key = F.struct(F.col("identity.doc_id").isNull().alias("nameless"), "identity")
    nodes = materialize(rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first")))

    roots = connected_components(
        build_fingerprint_edges(nodes, radius)
    ).withColumnRenamed("node", "fingerprint")
    root = F.coalesce("root", "fingerprint")
    components = materialize(
        nodes.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    leaders = materialize(
        components.groupBy("root").agg(F.min("first")["identity"].alias("leader"))
    )
    return rows.join(
        components.select("fingerprint", "root").join(leaders, "root"), "fingerprint"
    )


def _build_tiles(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Group fingerprints by ``cell`` and popcount (``ones``), splitting groups into tiles of about ``tile_size``."""
    cell_count = max(1, math.ceil(fingerprints.count() / (tile_size * _TILES_PER_CELL)))
    cell_ids = [
        band * cell_count
        + F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), cell_count)
        for band, mask in enumerate(_band_masks(radius, cell_count))
    ]
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*cell_ids)).alias("cell"),
    )
    tile_counts = materialize(
        bucketed.groupBy("cell", "ones").agg(
            F.ceil(F.count("*") / tile_size).alias("parts")
        )
    )
    return (
        bucketed.join(tile_counts, ["cell", "ones"])
        .groupBy(
            "cell", "ones", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _band_masks(radius: int, cell_count: int) -> list[int]:
    """Return signed bit masks, each wide enough to fill all cells. Any ``radius`` bit flips leave some band intact."""
    blocks_per_band = 1
    while 2 ** (64 * blocks_per_band // (radius + blocks_per_band)) < 16 * cell_count:
        blocks_per_band += 1
    block_count = radius + blocks_per_band
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, block_count))
        for first_bit in range(block_count)
    ]
    return (
        np.array(
            [sum(band) for band in combinations(blocks, blocks_per_band)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    left_indices, right_indices = np.divmod(
        np.flatnonzero(distances <= radius), len(right)
    )
    return star_edges(left[left_indices], right[right_indices])
